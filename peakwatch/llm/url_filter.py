"""URL filtering: explicit host and path rules, and a learned verdict for all other URLs.

The learned part is a logistic regression on hashed character n-grams of host
and path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
GRAMS = (3, 4, 5)
#: Invented URLs of kinds that a text corpus wants; the label of each is "allow".
ALLOWED = """
https://en.wiki.example/wiki/Photosynthesis https://news.example/2023/05/elections-report https://docs.example/guide/install.html
https://blog.example/posts/how-to-bake-bread https://www.university.example/physics/lectures/3 https://museum.example/collection/item/55
https://forum.example/t/question-about-gardening/812 https://journal.example/articles/10/full https://www.library.example/books/history
https://m.news.example/fr/article/1234 https://recipes.example/soup/lentil https://www.city.example/en/services/parks https://science.example/de/879
https://stories.example/en/40021 https://www.encyclopedia.example/es/20455.html https://howto.example/en/12774?page=2 https://weather.example/report/monday
https://kids.example/learn/planets https://review.example/films/2020/drama https://www.hospital.example/patients/advice https://travel.example/guides/lisbon
https://letters.example/archive/1912 https://code.example/tutorial/loops http://notes.example/en/7449/ http://press.example/en/9834 https://essays.example/fr/43790
""".split()
#: Invented URLs of kinds that it does not want: advertising, tracking, gambling, pills, fakes; the label of each is "block".
BLOCKED = """
http://ads.example/click?id=5 http://ad-server.example/banner/300x250 http://track.example/pixel.gif http://www.ads-track.example/en/882
http://tracker.example/r/redirect/99 http://casino-bonus.example/free-spins http://poker-win.example/jackpot http://bet365-promo.example/slots
http://cheap-pills.example/viagra http://online-pharmacy.example/order-now http://xxx-videos.example/watch/1 http://adult-cams.example/live
http://free-download-crack.example/keygen.exe http://warez.example/torrent/full http://login-verify-account.example/secure/update http://win-prize.example/claim-now
http://doubleclick-ads.example/serve http://popunder.example/adframe http://affiliate.example/track/click http://sponsor-ads.example/promo/offer http://m.ads-track.example/de/17
http://loan-fast-cash.example/apply http://replica-watches.example/sale http://spam-offers.example/deal/77 http://crypto-double.example/giveaway http://telemetry.example/track/event
""".split()


def labelled_urls() -> list[tuple[str, int]]:
    """The built-in training table: URL and 1 for block, 0 for allow."""
    return [(u, 0) for u in ALLOWED] + [(u, 1) for u in BLOCKED]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]], take=lambda rule, verdict: rule) -> Column:
    """``take`` of the longest rule (``host/path``, verdict) that covers the URL, else null.

    A rule covers its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        owner, slash, rest = rule.partition("/")
        inside = (host == owner) | host.endswith(f".{owner}")
        found = F.when(inside & path.startswith(slash + rest), F.lit(take(rule, verdict))).otherwise(found)
    return found


def buckets(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams of the host and of the path; digits count as one digit."""
    found = set()
    for part, text in (("h", f"^{host}$"), ("p", f"{path}$")):
        text = "".join("0" if c.isdigit() else c for c in text.lower())
        data = text.encode("utf-8", "replace")
        found.update(zlib.crc32(part.encode() + data[i:i + n]) % BUCKETS for n in GRAMS for i in range(len(data) - n + 1))
    return np.fromiter(found, np.int64, len(found))


def probability(weights: np.ndarray, host: str, path: str) -> float:
    """Probability of "block"; the last weight is the intercept."""
    at = buckets(host, path)
    return float(1 / (1 + np.exp(-(weights[-1] + weights[at].sum() / np.sqrt(len(at) + 1)))))


def train(urls: Iterable[tuple[str, int]], epochs: int = 60, rate: float = 0.5, ridge: float = 1e-3) -> np.ndarray:
    """Weights from labelled URLs by stochastic gradient steps; without URLs every verdict is "allow"."""
    rows = []
    for url, label in urls:
        rest = url.partition("://")[2]
        host, slash, path = rest.partition("/")
        rows.append((host, slash + path.split("?")[0].split("#")[0], label))
    weights, rng = np.zeros(BUCKETS + 1), np.random.default_rng(0)
    weights[-1] = -0.5
    for _ in range(epochs):
        for k in rng.permutation(len(rows)).tolist():
            host, path, label = rows[k]
            at = buckets(host, path)
            error = probability(weights, host, path) - label
            weights[at] -= rate * (error / np.sqrt(len(at) + 1) + ridge * weights[at])
            weights[-1] -= 0.1 * rate * error
    return weights


def filter_urls(pages: DataFrame, weights: np.ndarray, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest rule that fits decides, else the model.  A null URL, or one
    without ``://``, has an empty host and path and is judged by the model on
    those.  Existing columns of the four names are replaced.
    """
    rules = list(rules)

    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series(["block" if probability(weights, h, p) >= 0.5 else "allow" for h, p in zip(hosts, paths)], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*others, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    host, path = F.col("host"), F.col("path")
    return parts.select("*", matching_rule(host, path, rules).alias("rule"), F.coalesce(
        matching_rule(host, path, rules, lambda rule, verdict: verdict), F.pandas_udf(judge, "string")(host, path)).alias("verdict"))
