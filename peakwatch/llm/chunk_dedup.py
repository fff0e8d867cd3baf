"""Remove passages that repeat across documents, found by content-defined chunks.

A rolling gear hash runs over each text, and a chunk ends where that hash is
the smallest nearby.  Ends depend only on the bytes around them, so an
insertion moves no chunk but its own, and a shared passage is cut alike
everywhere.  Chunks are compared by digest; the copy in the document with the
smallest key stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.byte_hash import gear_hash, merge_spans, sliding_min, without_spans
from peakwatch.llm.tables import materialise

HASH_BYTES = 16
#: Chunks average twice this length, so that a passage of 50 short words (200 bytes) holds several whole ones.
REACH = 16
MIN_BYTES = 80


def chunk_edges(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Start of every chunk and the end of the text; chunks are ``reach`` bytes or longer, but for the first and last.

    Edges fall on positions whose hash is below those of the ``reach``
    positions before and not above those after, moved on to the start of a
    character.  Uniform runs have no such position and stay in one chunk.
    """
    size = len(data)
    if size <= 2 * reach:
        return np.array([0, size])
    hashes = gear_hash(data, HASH_BYTES)
    lowest = sliding_min(hashes, reach)
    middle = hashes[reach:size - reach]
    edges = np.flatnonzero((middle < lowest[:len(middle)]) & (middle <= lowest[reach + 1:reach + 1 + len(middle)])) + reach
    for _ in range(3):
        edges = np.where((edges < size) & (data[np.minimum(edges, size - 1)] & 0xC0 == 0x80), edges + 1, edges)
    return np.concatenate([[0], edges, [size]])


def chunk_rows(texts: list[bytes], keys: list) -> dict[str, np.ndarray]:
    """One row for each chunk of each text: key, span, digest, and whether the text had the chunk before."""
    at, starts, stops, digests, again = [], [], [], [], []
    for k, data in enumerate(texts):
        edges = chunk_edges(np.frombuffer(data, np.uint8)).tolist()
        found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(edges, edges[1:])]
        seen: set[int] = set()
        again += [d in seen or seen.add(d) is not None for d in found]
        at += [k] * len(found)
        starts += edges[:-1]
        stops += edges[1:]
        digests += found
    return {"key": np.array(keys, object)[at] if at else np.array([], object), "start": np.array(starts, np.int32),
            "stop": np.array(stops, np.int32), "digest": np.array(digests, np.uint64).view(np.int64), "again": np.array(again, bool)}


def repeated_spans(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key``, ``spans``: the chunks of each document that it or a document with a smaller key has before."""
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows = chunk_rows([bytes(t) for t in part["data"]], part["key"].tolist())
                yield pd.DataFrame(rows)

    whole = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("data")).where("key is not null and length(data) > 0")
    chunks = materialise(whole.mapInPandas(cut, f"key {kind}, start int, stop int, digest long, again boolean"))
    shared = chunks.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = chunks.join(shared, "digest").where("key > first or again")
    return later.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_removed`` bytes and ``n_spans`` passages.

    A passage is a run of neighbouring repeated chunks of at least
    ``min_bytes``; shorter runs are left, as common phrases are.  Null and
    empty texts and rows without a key are returned as they are.  Rows that
    repeat a key are taken as versions of one document: a chunk that one
    version repeats from another stays.  Existing columns of the two names are
    replaced.
    """
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = []
            for value, found in zip(texts, spans):
                if value is None or found is None or not len(found):
                    rows.append((value, 0, 0))
                    continue
                starts, stops = merge_spans(np.array([s["start"] for s in found]), np.array([s["stop"] for s in found]))
                data = value.encode("utf-8", "replace")
                long = (stops - starts >= min_bytes) & (stops <= len(data))
                starts, stops = starts[long], stops[long]
                rows.append((without_spans(data, starts, stops).decode("utf-8", "replace"), int((stops - starts).sum()), len(starts)))
            yield pd.DataFrame(rows, columns=["text", "n_removed", "n_spans"])

    names = [c for c in docs.columns if c not in ("n_removed", "n_spans")]
    spans = repeated_spans(docs, text, key).withColumnRenamed("key", "_key").withColumnRenamed("spans", "_spans")
    # A filter on the result would otherwise move below this step and cut every text a second time, in more Python workers.
    cut_once = F.pandas_udf(cut, "text string, n_removed long, n_spans long").asNondeterministic()
    cleaned = docs.join(spans, F.col(key) == F.col("_key"), "left").select(
        *[F.col(f"`{c}`") for c in names if c != text],
        cut_once(F.col(text), F.col("_spans")).alias("_cut"))
    return cleaned.select(*[F.col("_cut.text").alias(text) if c == text else F.col(f"`{c}`") for c in names],
                          "_cut.n_removed", "_cut.n_spans")
