"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Text is folded first, so that look-alike letters, accents and digits used as
letters do not hide a word.  Entries are whole words or word beginnings; their
weights and the final scale are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.llm.tables import materialise

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвнгαεικνορτυχ", "aeopcyxijsdhkmtbhraeiknoptux"))
#: Digits and signs written for letters.
DIGIT_LETTERS = dict(zip("013457@$", "oieastas"))
#: Everyday phrases in which a listed word is harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "scum line", "pond scum")
PREFIX_LENGTHS = (4, 5, 6)


def _folding() -> dict[int, str]:
    """Letters to lower-case base letters; ASCII other than letters, and general punctuation, to a space."""
    table = {c: " " for c in [*range(128), *range(0xA0, 0xC0), *range(0x2000, 0x2070)]}
    for c in [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        base = unicodedata.normalize("NFKD", chr(c))
        table[c] = "".join(x for x in base if not unicodedata.combining(x)).lower()
    table.update({ord(k): v for k, v in DIGIT_LETTERS.items()} | {ord("ß"): "ss"})
    for k, v in LOOK_ALIKES.items():
        table[ord(k)] = table[ord(k.upper())] = v
    table.update({c: "" for c in [*range(0x300, 0x370), 0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]})
    return table


FOLDING = _folding()


def fold(text: str | None) -> str:
    """``text`` folded, with a space at either end so that word edges can be matched."""
    return f" {(text or '').translate(FOLDING)} "


@dataclass
class ToxicityModel:
    """Entries with weights (``" word "`` whole, ``" wor"`` as a beginning), harmless phrases and the scale."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slopes: tuple[float, float] = (2.0, 0.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def matcher(self):
        """The automaton, built once in each process."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(folded := fold(phrase), (len(folded), None))
            self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str | None) -> tuple[float, float]:
        """Weight of all matched words outside harmless phrases: in total, and for each hundred words (both as log1p)."""
        folded = fold(text)
        if not len(self.matcher()):
            return 0.0, 0.0
        words, harmless = {}, set()
        for end, (length, weight) in self.matcher().iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.update(range(start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        total = sum(w for at, w in words.items() if at not in harmless)
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 1)) if total else 0.0

    def score(self, text: str | None) -> float:
        total, dense = self.features(text)
        return 1 / (1 + math.exp(-(self.intercept + self.slopes[0] * total + self.slopes[1] * dense)))


def candidate_entries(text: str | None) -> set[str]:
    """Every word of the text as a whole, and its beginnings."""
    words = set(fold(text).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in PREFIX_LENGTHS if len(w) > n}


def sketch(text: str | None, seed: int) -> int:
    """Smallest hash over the text's longer words, which near copies nearly always share."""
    return min((zlib.crc32(w.encode("utf-8", "replace"), seed) for w in set(fold(text).split()) if len(w) > 6), default=0)


def without_near_copies(sample: DataFrame) -> DataFrame:
    """One document (the smallest ``k``) of those that share either of two sketches of ``t``, so that copies are no evidence."""
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(sketch(t, 1), sketch(t, 2)) for t in texts], columns=["first", "second"], dtype="int64")

    sample = sample.withColumn("sketches", F.pandas_udf(sketches, "first long, second long")("t"))
    for one in ("sketches.first", "sketches.second"):
        rank = F.row_number().over(Window.partitionBy("y", one).orderBy("k"))
        sample = sample.withColumn("rank", rank).where((F.col("rank") == 1) | (F.col(one) == 0)).drop("rank")
    return sample.drop("sketches")


def choose_entries(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int, size: int) -> dict[str, float]:
    """At most ``size`` entries that labelled documents tie to toxicity beyond chance, with log-odds weights.

    ``counts`` has, by entry, the toxic and the clean documents that hold it.
    The bar rises with the number of entries tried.  An entry that only repeats
    a shorter one is left out.
    """
    counts, prior = list(counts), toxic / max(1, toxic + clean)
    if not toxic or not clean:
        return {}
    bar, strong = math.log(max(2, len(counts))) + 2, {}
    for entry, bad, good in counts:
        share = bad / (bad + good)
        if share > max(0.9, prior):
            evidence = bad * math.log(share / prior) + (good * math.log((1 - share) / (1 - prior)) if good else 0)
            if evidence > bar:
                strong[entry] = (evidence, math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1)))
    chosen: dict[str, float] = {}
    for entry in sorted(strong, key=len):
        if not any(chosen.get(entry[:n], 0) > strong[entry][1] - 0.5 for n in range(4, len(entry))):
            chosen[entry] = strong[entry][1]
    return dict(sorted(chosen.items(), key=lambda x: (-strong[x[0]][0], x[0]))[:size])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          sample_rows: int = 8000, lexicon_size: int = 2000) -> ToxicityModel:
    """Learn the lexicon and its scale from about ``sample_rows`` labelled documents, chosen by a hash of ``key``, near copies apart.

    Documents without text and labels that are null are left out; without both
    kinds of label the lexicon is empty and every score is low.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    share = sample_rows / max(1, known.count())
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    # The sample of labels has a fixed size, so it can go to every task and texts need no shuffle.
    chosen = F.broadcast(known.where(draw < share).select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).distinct())
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null")
    sample = materialise(without_near_copies(texts.join(chosen, "k")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for t, y in zip(batch["t"], batch["y"]):
                found[int(y > 0)].update(candidate_entries(t))
            entries = list(found[0] | found[1])
            yield pd.DataFrame({"entry": entries, "bad": [found[1][e] for e in entries], "good": [found[0][e] for e in entries]})

    sizes = {r[0]: r[1] for r in sample.groupBy((F.col("y") > 0).cast("int")).count().collect()}
    counted = (sample.mapInPandas(count, "entry string, bad long, good long").groupBy("entry")
               .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    # Entries seen in fewer toxic documents than this cannot pass the bar.
    rows = counted.where("bad >= 4 and bad > good").collect()
    model = ToxicityModel(choose_entries([tuple(r) for r in rows], sizes.get(1, 0), sizes.get(0, 0), lexicon_size))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.features(t) for t in batch["t"]]
            yield pd.DataFrame({"total": [x[0] for x in found], "dense": [x[1] for x in found], "y": batch["y"].to_numpy()})

    if model.weights:
        fitted = sample.mapInPandas(measure, "total double, dense double, y int").toPandas()
        model.intercept, *model.slopes = fit_scale(fitted[["total", "dense"]].to_numpy(), (fitted["y"] > 0).to_numpy(float))
    return model


def fit_scale(features: np.ndarray, target: np.ndarray) -> list[float]:
    """Intercept and slopes of a lightly ridged logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * features.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - target) + ridge @ beta)
    return beta.tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for the whole text.

    Null and empty texts get the score of a text without matches.  Existing
    columns of the two names are replaced.
    """
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*others, F.pandas_udf(scores, "double")(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
