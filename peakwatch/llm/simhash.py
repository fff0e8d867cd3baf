"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two fingerprints within ``max_bits`` differing bits are cut into so few
segments that some segment differs in at most one bit.  Every segment is
indexed once for each of its bits left out, so such a pair shares a key, and an
equality join with a check of the distance finds all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.components import connected_components
from peakwatch.llm.tables import materialise

SEED = 42
MAX_BITS = 4
SHINGLE_WORDS = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of all word shingles, repeats included; 0 without a word.

    A-Z are lower-cased and words end at ASCII white space.  A text shorter
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    edges = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(edges[:-size].tolist(), (edges[size:] - 1).tolist())]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.array(hashes[at:at + 4096], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, bits) of the fewest segments that leave one with at most one differing bit."""
    count = max_bits // 2 + 1
    edges = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(value, first: int, bits: int):
    """Bits ``first`` to ``first + bits`` of a 64-bit column."""
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a`` < ``b`` for all pairs of the distinct fingerprints ``f`` with 1 to ``max_bits`` differing bits.

    A pair that shares several keys is returned for its first only: the first
    segment with at most one differing bit, and the bit left out there.  Both
    sides are shuffled: Spark takes them to be as small as ``prints``, without
    the 64 rows that each fingerprint becomes, and would broadcast them.
    """
    variants, first_key = [], None
    differing = F.col("a").bitwiseXOR(F.col("b"))
    for number, (first, bits) in enumerate(segments(max_bits)):
        part = _segment(F.col("f"), first, bits)
        for bit in range(bits):
            left_out = part.bitwiseAND(F.lit(~(1 << bit)).cast("long"))
            variants.append(F.struct(F.lit(first + bit).alias("bit"), left_out.alias("rest")))
        change = _segment(differing, first, bits)
        place = F.lit(first) + F.when(change == 0, 0).otherwise(F.bit_count(change - 1))
        close = F.bit_count(change) <= 1
        first_key = F.when(close, place) if first_key is None else first_key.when(close, place)
    keyed = prints.select("f", F.explode(F.array(*variants)).alias("key")).select("f", "key.*")
    left = keyed.select(F.col("f").alias("a"), "bit", "rest")
    right = keyed.select(F.col("f").alias("b"), F.col("bit").alias("bit_b"), F.col("rest").alias("rest_b"))
    same_key = (F.col("bit") == F.col("bit_b")) & (F.col("rest") == F.col("rest_b"))
    return left.join(right.hint("merge"), same_key & (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
                     & (first_key == F.col("bit"))).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    The component is the smallest key reachable over links of at most
    ``max_bits`` bits.  Null, empty and blank texts share fingerprint 0.  Equal
    fingerprints are one node, so copies add no pairs.  Rows with a null key
    are kept, never chosen as a component unless all of it is null.  The join
    of documents with their components is shuffled: Spark goes by the compressed
    size of the stored fingerprints and would broadcast a row for every document.
    """
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(found.view(np.int64))

    marked = materialise(docs.select(F.col(key), F.pandas_udf(prints, "long")(F.col(text)).alias("f")))
    nodes = materialise(marked.groupBy("f").agg(F.min(key).alias("smallest")))
    groups = connected_components(fingerprint_links(nodes.select("f"), max_bits))
    labelled = nodes.join(groups, F.col("f") == F.col("node"), "left").select(
        "f", "smallest", F.coalesce("component", "f").alias("component"))
    roots = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    members = labelled.join(roots, "component").select("f", "component_id")
    return marked.join(members.hint("merge"), "f").select(key, F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
