"""Remove every long substring that the corpus holds more than once, by longest-previous-factor arrays.

Suffixes are only compared where a repeat is possible.  Each window of
``length`` bytes is assigned to the smallest hashed gram inside it, which is
the same gram wherever the window occurs.  Windows of one gram lie next to each
other and form a piece of text; pieces whose gram occurs once are unique.  The
pieces of the other grams are sorted by suffix, and in that order the previous
and next smaller positions give each window's earlier match.  A gram with more
text than one task should sort is settled by comparing ranges of windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.byte_hash import gear_hash, merge_spans, sliding_min, without_spans
from peakwatch.llm.tables import materialise

LENGTH = 200
GRAM = 64
PART_BYTES = 1 << 20
PLACE_BITS = np.uint64(21)
PLACE_MASK = np.uint64((1 << 21) - 1)


def window_pieces(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the gram, start and stop of each piece; every window of ``length`` bytes lies in one piece."""
    hashes, starts, stops = [np.array([], np.int64)], [np.array([], np.int64)], [np.array([], np.int64)]
    for at in range(0, len(data) - length + 1, PART_BYTES):
        grams = gear_hash(data[at:at + PART_BYTES + length - 1], gram)[gram - 1:]
        packed = (grams & ~PLACE_MASK) | np.arange(len(grams), dtype=np.uint64)
        owner = sliding_min(packed, length - gram + 1) & PLACE_MASK
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        hashes.append(grams[owner[first]].view(np.int64))
        starts.append(at + first)
        stops.append(at + np.append(first[1:], len(owner)) - 1 + length)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(stops)


def settle_own_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Pieces with equal text in one document as one piece with their number ``n``; the spans of the others are merged and have ``n`` 0.

    A long run of one character, or of a few, has a piece for every position.
    """
    again = rows.duplicated(["owner", "gram", "piece"])
    if not again.any():
        return rows
    kept = rows[~again].assign(n=rows.groupby(["owner", "gram", "piece"], sort=False)["n"].transform("size")[~again])
    merged = []
    for owner, group in rows[again].groupby("owner"):
        starts, stops = merge_spans(group["start"].to_numpy(), group["stop"].to_numpy())
        merged.append(pd.DataFrame({"owner": owner, "gram": 0, "piece": 0, "start": starts, "stop": stops, "n": 0}))
    return pd.concat([kept, *merged], ignore_index=True)


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their next ``length`` bytes, equal ones by position, and a number for each distinct string.

    Ranks of short strings are doubled until they cover ``length``.  Rank pair
    and position share one 64-bit number, which sorts fast and bounds the text
    to 2 MB.
    """
    size = len(data)
    place = np.arange(size, dtype=np.uint64)

    def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(keys << PLACE_BITS | place)
        order, keys = (keys & PLACE_MASK).astype(np.int64), keys >> PLACE_BITS
        return order, np.cumsum(np.append(True, keys[1:] != keys[:-1])).astype(np.uint64)

    width = min(5, length)
    padded = np.concatenate([data, np.zeros(width, np.uint8)]).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for k in range(width):
        keys = keys << np.uint64(8) | padded[k:k + size]
    order, groups = ranked(keys)
    while width < length:
        step = min(width, length - width)
        rank = np.zeros(size + step, np.uint64)
        rank[order] = groups
        order, groups = ranked(rank[:size] << PLACE_BITS | rank[step:])
        width += step
    return order, groups


def smaller_neighbours(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, where the nearest smaller entry stands before it (-1: none) and after it (len: none)."""
    def nearest(values: np.ndarray) -> np.ndarray:
        # A sentinel at the front is smaller than all; larger candidates hand on their own candidate.
        values = np.append(-1, values)
        found = np.maximum(np.arange(len(values)) - 1, 0)
        open_ = np.flatnonzero(values[found] > values)
        while len(open_):
            found[open_] = found[found[open_]]
            open_ = open_[values[found[open_]] > values[open_]]
        return found[1:] - 1

    return nearest(order), len(order) - 1 - nearest(order[::-1])[::-1]


def earlier_matches(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """For each position, an earlier one with the same ``length`` bytes, or -1: where the longest previous factor is that long.

    Only positions marked ``valid`` are matched, with each other.
    """
    order, groups = suffix_order(data, length)
    chosen = valid[order]
    order, groups = order[chosen], groups[chosen]
    match = np.full(len(data), -1, np.int64)
    before, after = smaller_neighbours(order)
    for near, there in ((before, before >= 0), (after, after < len(order))):
        at = np.flatnonzero(there)
        at = at[groups[near[at]] == groups[at]]
        match[order[at]] = order[near[at]]
    return match


def repeated_parts(pieces: list[bytes], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each piece, the merged spans of its windows that occur anywhere else in the pieces."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    valid = np.arange(len(data)) + length <= np.repeat(ends, sizes)
    match = earlier_matches(data, valid, length)
    later = np.flatnonzero(match >= 0)
    hit = np.zeros(len(data), bool)
    hit[later] = hit[match[later]] = True
    places = np.flatnonzero(hit)
    bounds = np.searchsorted(places, np.append(0, ends))
    return [merge_spans(places[a:b] - start, places[a:b] - start + length)
            for a, b, start in zip(bounds, bounds[1:], (ends - sizes).tolist())]


def match_pieces(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated spans of distinct pieces that arrive sorted by gram.

    Whole grams are gathered into texts of about ``PART_BYTES``.  The pieces of
    a gram with more than that in different pieces come back with their text,
    for ``match_crowded``.  Pieces with copies are repeats as a whole.
    """
    held: list[tuple[int, int, int, bytes]] = []
    held_bytes, gram_from, gram_bytes, crowded = 0, 0, 0, None

    def settle(rows: list) -> pd.DataFrame:
        texts = [r[3] for r in rows]
        spans = repeated_parts(texts, length)
        spans = [(np.array([0]), np.array([len(t)])) if r[2] > 1 else s for r, t, s in zip(rows, texts, spans)]
        counts = [len(a) for a, _ in spans]
        return pd.DataFrame({"gram": np.repeat([r[0] for r in rows], counts), "piece": np.repeat([r[1] for r in rows], counts),
                             "start": np.concatenate([a for a, _ in spans]), "stop": np.concatenate([b for _, b in spans]), "copies": 0, "text": None})

    def unsettled(rows: list) -> pd.DataFrame:
        gram, piece, copies, text = zip(*rows)
        return pd.DataFrame({"gram": gram, "piece": piece, "start": 0, "stop": [len(t) for t in text], "copies": copies, "text": text})

    for batch in batches:
        rest = []
        for row in zip(batch["gram"].tolist(), batch["id"].tolist(), batch["copies"].tolist(), batch["piece"]):
            if row[0] == crowded:
                rest.append(row)
                continue
            if held and row[0] != held[-1][0]:
                if held_bytes > PART_BYTES // 2:
                    yield settle(held)
                    held, held_bytes = [], 0
                gram_from, gram_bytes = len(held), 0
            held.append(row)
            held_bytes += len(row[3])
            gram_bytes += len(row[3])
            if gram_bytes > PART_BYTES:
                crowded = row[0]
                rest += held[gram_from:]
                held, held_bytes, gram_bytes = held[:gram_from], held_bytes - gram_bytes, 0
        if rest:
            yield unsettled(rest)
    if held:
        yield settle(held)


def match_crowded(pieces: DataFrame, length: int, gram: int = GRAM) -> DataFrame:
    """``gram``, ``piece``, ``start``, ``stop`` of the repeated windows of ``pieces``, however many share a gram.

    Equal windows hold their gram at the same offset, so windows are compared
    by ranges of offsets.  What all windows of a range have in common must
    repeat, or none of them does; if the text that they cover together repeats,
    all do.  Only ranges in between are halved, which leaves a few for each
    piece.  One piece of every settled range stays for others to be compared with.
    """
    reach = length - gram

    @F.pandas_udf("int")
    def gram_offset(texts: pd.Series) -> pd.Series:
        # The smallest gram of a piece, the first if several are alike, as in ``window_pieces``.
        return pd.Series([int((gear_hash(np.frombuffer(t, np.uint8), gram)[gram - 1:] & ~PLACE_MASK).argmin()) for t in texts], dtype=np.int32)

    width = 1 << max(reach.bit_length() - 2, 0)
    open_ = (pieces.withColumn("at", gram_offset("text")).withColumn("silent", F.col("copies") > 1)
             .withColumn("lo", F.explode(F.array([F.lit(lo) for lo in range(0, reach + 1, width)]))))
    found = pieces.where("copies > 1").select("gram", "piece", "start", "stop")
    while True:
        lo, at, size = F.col("lo"), F.col("at"), F.length("text")
        hi = F.least(lo + F.lit(width - 1), F.lit(reach))
        right = size - at - F.lit(gram)
        part = lambda left, after: F.xxhash64(F.substring(F.col("text"), at - left + 1, left + F.lit(gram) + after))
        rows = materialise(open_.where((at >= lo) & (right >= F.lit(reach) - hi) & (at + right >= reach)).select(
            "gram", "piece", "text", "at", "silent", "lo", part(lo, F.lit(reach) - hi).alias("common"),
            F.when((at >= hi) & (right >= F.lit(reach) - lo), part(hi, F.lit(reach) - lo)).alias("whole")))
        shared = rows.groupBy("gram", "lo", "common").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        equal = (rows.where("whole is not null").groupBy("gram", "lo", "whole").agg(F.count("*").alias("n"), F.min("piece").alias("first"))
                 .where("n > 1").drop("n"))
        met = materialise(rows.join(shared, ["gram", "lo", "common"]).join(equal, ["gram", "lo", "whole"], "left")
                          .select("gram", "piece", "text", "at", "silent", "lo", "first"))
        found = found.unionAll(met.where("first is not null and not silent").select(
            "gram", "piece", (at - hi).alias("start"), (at + F.lit(gram + reach) - lo).alias("stop")))
        if width == 1 or met.isEmpty():
            return found
        width //= 2
        open_ = (met.where("first is null or first = piece").withColumn("silent", F.col("silent") | F.col("first").isNotNull()).drop("first")
                 .withColumn("lo", F.explode(F.array(lo, lo + F.lit(width)))))


def remove_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for every document.

    Every byte inside a string of ``length`` bytes that also starts anywhere
    else is removed, overlaps and repeats within the document included; first
    copies go too.  Matches never cross documents.  Null texts are empty.  Rows
    that repeat a key and text are copies of each other; rows without a key are
    returned whole and match nothing.
    """
    kind = docs.schema[key].dataType.simpleString()
    data = F.coalesce(F.col(text).cast("binary"), F.lit(bytearray()))
    whole = docs.select(F.col(key).alias("key"), F.hash(data).alias("version"), data.alias("data"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                found = [window_pieces(np.frombuffer(t, np.uint8), length) for t in part["data"]]
                content = [xxhash.xxh3_64_intdigest(t[a:b]) for t, (_, starts, stops) in zip(part["data"], found)
                           for a, b in zip(starts.tolist(), stops.tolist())]
                owner = np.repeat(np.arange(len(part)), [len(x[0]) for x in found])
                gram, start, stop = (np.concatenate(x) for x in zip(*found))
                rows = pd.DataFrame({"owner": owner, "gram": gram, "piece": np.array(content, np.uint64).view(np.int64), "start": start, "stop": stop, "n": 1})
                rows = settle_own_repeats(rows)
                owner = rows.pop("owner").to_numpy()
                yield rows.assign(key=part["key"].to_numpy()[owner], version=part["version"].to_numpy()[owner])

    pieces = materialise(whole.where((F.length("data") >= length) & F.col("key").isNotNull())
                         .mapInPandas(cut, f"key {kind}, version int, gram long, piece long, start int, stop int, n long"))
    # A gram whose pieces are all equal needs no sorting: each of them is a repeat as a whole.
    grams = (pieces.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n"), (F.min("piece") != F.max("piece")).alias("mixed"))
             .where("n > 1").select("gram", "mixed"))
    settled = pieces.where("n = 0").select("key", "version", "gram", "start", "stop", "n", F.lit(False).alias("mixed"))
    places = (pieces.where("n > 0").join(grams, "gram").select(settled.columns).unionAll(settled).groupBy("key", "version")
              .agg(F.collect_list(F.struct("gram", "start", "stop", "n", "mixed")).alias("places")))
    texts = materialise(whole.join(places, ["key", "version"]))

    mixed = F.filter("places", lambda p: p["mixed"])
    content = lambda p: F.substring(F.col("data"), p["start"] + 1, p["stop"] - p["start"])
    contents = F.transform(mixed, lambda p: F.struct(p["gram"].alias("gram"), content(p).alias("piece"), p["n"].alias("n")))
    distinct = (texts.select(F.explode(contents).alias("p")).select("p.*").groupBy("gram", "piece").agg(F.sum("n").alias("copies"))
                .withColumn("id", F.xxhash64("piece")))
    spans = materialise(distinct.repartition("gram").sortWithinPartitions("gram").mapInPandas(
        lambda batches: match_pieces(batches, length), "gram long, piece long, start int, stop int, copies long, text binary"))
    found = spans.where("text is null").select("gram", "piece", "start", "stop")
    crowded = spans.where("text is not null")
    if not crowded.isEmpty():
        found = found.unionAll(match_crowded(crowded, length))
    found = found.select("gram", "piece", F.col("start").alias("from"), F.col("stop").alias("to"))
    occurrences = F.transform(mixed, lambda p: F.struct(p["gram"].alias("gram"), F.xxhash64(content(p)).alias("piece"), p["start"].alias("at")))
    removed = (texts.select("key", "version", F.explode(occurrences).alias("p")).select("key", "version", "p.*")
               .join(found, ["gram", "piece"]).groupBy("key", "version")
               .agg(F.collect_list(F.struct((F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to")).alias("stop"))).alias("spans")))
    equal = F.transform(F.filter("places", lambda p: ~p["mixed"]), lambda p: F.struct(p["start"].alias("start"), p["stop"].alias("stop")))
    marked = (texts.join(removed, ["key", "version"], "left")
              .select("key", "version", "data", F.concat(equal, F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>"))).alias("spans"))
              .where(F.size("spans") > 0))

    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for contents, found in batches:
            rows = []
            for value, parts in zip(contents, found):
                starts, stops = merge_spans(np.array([p["start"] for p in parts]), np.array([p["stop"] for p in parts]))
                rows.append((int((stops - starts).sum()), len(starts), hashlib.sha256(without_spans(value, starts, stops)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    changed = (marked.select("key", "version", F.pandas_udf(keep, "n_removed long, n_spans long, kept_sha256 string")("data", "spans").alias("kept"))
               .dropDuplicates(["key", "version"]))
    return (whole.select("key", "version", F.length("data").cast("long").alias("n_bytes"), F.sha2("data", 256).alias("whole_sha256"))
            .join(changed, ["key", "version"], "left")
            .select(F.col("key").alias(key), "n_bytes", *[F.coalesce(f"kept.{c}", F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_spans")],
                    F.coalesce("kept.kept_sha256", "whole_sha256").alias("kept_sha256")))
