"""How two tokenizers cut the same text, and which of their tokens belong together across a corpus.

Token pairs of a corpus are too many to count in one table in memory.  Each
block of documents notes which pair occurs in which document, sorts its pairs
by the second tokenizer's token and cuts them into compressed runs by the
digits of a hash.  Runs of the same digits meet in one task, where a heap merges
them: a pair's count is complete when the next pair arrives, and a token's
highest count when the next token does.  The counts go back to the runs in the
order in which these list their pairs, and from there to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.byte_bpe import ANY_TEXT, blocks, read_ranks
from peakwatch.llm.tables import materialise

#: Characters of text that one block covers, a longer text excepted.
BLOCK_CHARS = 4 << 20
#: Pairs of a run that are turned into Python numbers at a time.
CHUNK = 4096
A_BITS = 32
STATS = ("n_a", "n_b", "n_groups", "n_links")


def pack(*columns: np.ndarray) -> bytes:
    """Whole-number columns of equal length in one compressed value."""
    return zstandard.compress(np.concatenate([np.asarray(c, "<i8") for c in columns]).tobytes(), 1)


def unpack(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i8").reshape(columns, -1)


def flat_ids(found: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and how many each text has; a text's list is given up before the next one is made."""
    parts = [np.frombuffer(array("i", ids), np.int32) for ids in found]
    return np.concatenate([np.zeros(0, np.int32), *parts]), np.array([len(p) for p in parts], np.int64)


def joined(values: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The bytes of each text's ids, one after another; ``values`` has those of each id."""
    return pc.binary_join(pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values.take(pa.array(ids))), b"")


class ByteModel:
    """A byte-level vocabulary with the bytes of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.model = tiktoken.Encoding("bytes", pat_str=ANY_TEXT.pattern, mergeable_ranks=ranks, special_tokens={})
        names = {i: t for t, i in ranks.items()}
        self.tokens = [names.get(i, b"") for i in range(max(names) + 1)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat_ids(map(self.model.encode_ordinary, texts))


class PieceModel:
    """A sentencepiece model with the bytes that each of its pieces stands for."""

    def __init__(self, definition: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = range(self.model.get_piece_size())
        self.tokens = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat_ids(map(self.model.encode, texts))


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece model (B)."""

    def __init__(self, a: ByteModel, b: PieceModel):
        self.a, self.b = a, b
        self.a_bytes, self.b_bytes = (np.array([len(t) for t in side.tokens], np.int64) for side in (a, b))
        self.a_values, self.b_values = (pa.array(side.tokens, pa.binary()) for side in (a, b))
        # Each id as text, followed by a comma or by what ends its side of a group.
        self.names = pa.array([b"%d%c" % (i, end) for side, ends in ((a, b",|"), (b, b",;")) for i in range(len(side.tokens)) for end in ends], pa.binary())

    def tokens(self, texts: list[str]) -> tuple[list[int], tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Numbers of the texts that both cut without changing a byte, with ids and token counts of either side for these."""
        filled = [k for k, t in enumerate(texts) if t]
        spaced = [" " + texts[k] for k in filled]
        sides = [self.a.encode(spaced), self.b.encode([texts[k] for k in filled])]
        whole, read = np.ones(len(filled), bool), pa.array([t.encode("utf-8", "replace") for t in spaced], pa.binary())
        for side, values in zip(sides, (self.a_values, self.b_values)):
            whole &= pc.equal(joined(values, *side), read).to_numpy(zero_copy_only=False)
        a, b = ((ids[np.repeat(whole, counts)].astype(np.int64), counts[whole]) for ids, counts in sides)
        return [k for k, ok in zip(filled, whole) if ok], a, b

    def align(self, texts: list[str], with_groups: bool) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """Statistics of every text; of every link, its pair (B's id in the upper half) and its text's number.

        The ends of both sides' tokens cut a text into stretches; each lies in
        one token of either side and is their link.
        """
        stats = pd.DataFrame({name: np.zeros(len(texts), np.int64) for name in STATS})
        groups = np.full(len(texts), "", object)
        kept, (a, n_a), (b, n_b) = self.tokens(texts)
        kept = np.array(kept, np.int64)
        ends_a, ends_b = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        is_end = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 0), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        ends = is_end[:, is_end.any(axis=0)]
        # No token is empty, so as many tokens end before a cut as lie before the one that holds the stretch.
        in_a, in_b = np.cumsum(ends, axis=1) - ends
        text_of = np.repeat(np.arange(len(kept)), n_a)[in_a]
        shared = ends.all(axis=0)
        for name, values in zip(STATS, (n_a, n_b, np.bincount(text_of[shared], minlength=len(kept)), np.bincount(text_of, minlength=len(kept)))):
            stats.loc[kept, name] = values
        if len(kept):
            last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
            last_a[in_a[shared]] = last_b[in_b[shared]] = True
            # A group lists its A tokens, then its B tokens.
            listed = np.empty(len(a) + len(b), np.int64)
            listed[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[np.cumsum(last_a) - last_a]] = 2 * a + last_a
            listed[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]] = 2 * (len(self.a.tokens) + b) + last_b
            texts_of_groups = (t.as_py()[:-1] for t in joined(self.names, listed, n_a + n_b))
            groups[kept] = [t.decode() if with_groups else hashlib.sha256(t).hexdigest() for t in texts_of_groups]
        stats["groups"] = groups
        return stats, b[in_b] << A_BITS | a[in_a], kept[text_of]


def block_records(pairs: np.ndarray, texts: np.ndarray, parts: int) -> tuple[list[tuple[int, bytes]], bytes]:
    """A block's runs, one for each part that has pairs, and how often each text holds each pair.

    A run lists distinct pairs in order, with their counts.  Which part a pair
    belongs to depends on both ids, so a very common token is spread over all.
    """
    distinct, pair_of = np.unique(pairs, return_inverse=True)
    part_of = (distinct.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part_of, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    width = int(texts.max(initial=0)) + 1
    records, times = np.unique(place[pair_of] * width + texts, return_counts=True)
    counts = np.bincount(place[pair_of], minlength=len(order))
    found, starts = np.unique(part_of[order], return_index=True)
    runs = [(int(p), pack(np.diff(distinct[order[i:j]], prepend=0), counts[i:j]))
            for p, i, j in zip(found, starts, [*starts[1:], len(order)])]
    return runs, pack(records // width, records % width, times)


def run_pairs(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = unpack(run, 2)
    return np.cumsum(steps), counts


def merge_runs(runs: list[bytes]) -> tuple[list[array], dict[int, int]]:
    """For each run the corpus-wide counts of its pairs, in its order, and the highest count of every B token here."""
    def stream(number: int, run: bytes) -> Iterator[tuple[int, int, int]]:
        pairs, counts = run_pairs(run)
        for at in range(0, len(pairs), CHUNK):
            yield from zip(pairs[at:at + CHUNK].tolist(), repeat(number), counts[at:at + CHUNK].tolist())

    totals, highest = [array("q") for _ in runs], {}
    current, total, holders = None, 0, []

    def finish() -> None:
        for number in holders:
            totals[number].append(total)
        token = current >> A_BITS
        highest[token] = max(highest.get(token, 0), total)

    for pair, number, count in heapq.merge(*[stream(k, r) for k, r in enumerate(runs)]):
        if pair != current:
            if holders:
                finish()
            current, total, holders = pair, 0, []
        total += count
        holders.append(number)
    if holders:
        finish()
    return totals, highest


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str, text: str = "text", key: str = "doc_id",
                     with_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a piece model (B) overlap in every document.

    Returns ``key``, the numbers of tokens ``n_a`` and ``n_b``, of groups that
    no token crosses ``n_groups`` and of overlapping token pairs ``n_links``;
    ``n_best``, the links whose pair is the most frequent one of its B token in
    the corpus, ties included; ``count_sum``, the corpus-wide counts of all
    links together; and the groups as ``a1,a2|b1;a3|b2`` in ``groups``, or
    their digest in ``groups_sha256``.  Both read the text behind one space.
    A text that is null, empty or not kept byte for byte by both has zeros and
    an empty last column.  Repeated rows and null keys are documents of their
    own.  Runs are cut for as many tasks as ``spark.sql.shuffle.partitions``
    says.
    """
    spark = docs.sparkSession
    with open(pieces_path, "rb") as file:
        shipped = spark.sparkContext.broadcast((read_ranks(bytes_path), file.read()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    last = "groups" if with_groups else "groups_sha256"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, definition = shipped.value
        aligner = Aligner(ByteModel(ranks), PieceModel(definition))
        for batch in batches:
            texts, keys = [t or "" for t in batch["text"]], batch["key"].tolist()
            for part in blocks(texts, BLOCK_CHARS):
                stats, pairs, text_of = aligner.align(texts[part], with_groups)
                runs, records = block_records(pairs, text_of, parts)
                rows = [(k, *r) for k, r in zip(keys[part], stats.itertuples(index=False, name=None))]
                yield pd.DataFrame({"block": [uuid.uuid4().hex], "docs": [rows], "runs": [runs], "records": [records]})

    columns = [f"{n}:bigint" for n in STATS]
    found = materialise(docs.select(F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text")).mapInPandas(
        cut, f"block string, docs array<struct<key:string,{','.join(columns)},{last}:string>>, runs array<struct<part:int,run:binary>>, records binary"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        totals, highest = merge_runs(group["run"].tolist())
        return pd.DataFrame({"block": group["block"], "part": group["part"], "totals": [pack(np.frombuffer(t, np.int64)) for t in totals],
                             "highest": [list(highest.items()), *[None] * (len(totals) - 1)]})

    counted = materialise(found.select("block", F.explode("runs").alias("r")).select("block", "r.*").groupBy("part").applyInPandas(
        count, "block string, part int, totals binary, highest array<struct<token:bigint,n:bigint>>"))
    # At most one row for each piece of the model.
    tops = counted.select(F.explode("highest").alias("h")).groupBy("h.token").agg(F.max("h.n").alias("n")).collect()
    shipped_tops = spark.sparkContext.broadcast({r["token"]: r["n"] for r in tops})

    def hand_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shipped_tops.value
        top = np.zeros(max(known, default=0) + 1, np.int64)
        top[list(known)] = list(known.values())
        for batch in batches:
            for documents, runs, records, totals in zip(batch["docs"], batch["runs"], batch["records"], batch["totals"]):
                by_part = {t["part"]: t["totals"] for t in totals} if totals is not None else {}
                total = np.concatenate([np.zeros(0, np.int64), *[unpack(by_part[r["part"]], 1)[0] for r in runs]])
                pairs = np.concatenate([np.zeros(0, np.int64), *[run_pairs(r["run"])[0] for r in runs]])
                pair, document, times = unpack(records, 3)
                sums, best = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
                np.add.at(sums, document, times * total[pair])
                np.add.at(best, document, times * (total == top[pairs >> A_BITS])[pair])
                rows = pd.DataFrame({name: [d[name] for d in documents] for name in ("key", *STATS, last)})
                yield rows.assign(n_best=best, count_sum=sums)

    returned = counted.groupBy("block").agg(F.collect_list(F.struct("part", "totals")).alias("totals"))
    result = found.join(returned, "block", "left").select("docs", "runs", "records", "totals").mapInPandas(
        hand_back, f"key string, {', '.join(f'{n} long' for n in STATS)}, n_best long, count_sum long, {last} string")
    # Keys travel as text, as pandas would turn whole numbers beside nulls into fractions.
    return result.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
