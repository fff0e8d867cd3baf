"""Byte-level byte-pair encoding: whole words by a minimal perfect hash, all others by merging bytes from a heap.

Most words of a text are tokens as they stand.  A minimal perfect hash gives
every token of the vocabulary a slot of its own in a table without gaps, so one
hash and one comparison settle such a word.  The bytes of the other words are
linked to their neighbours, and a heap hands out the pair to merge next.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.bpe import byte_letters

#: Words and numbers with one leading space, contractions, symbols and white space.  No word or number begins with an
#: apostrophe, so they may stand before the contractions.
SPLIT = " ?{L}+| ?{N}+|'(?:[stmd]|re|ve|ll)| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
#: White_Space leaves out four control characters that \s has.
ANY_TEXT = regex.compile(SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}").replace("{S}", r"\p{White_Space}"))
#: The same for texts up to U+00FF, with their letters, numbers and spaces spelled out, which the plain module matches faster.
LATIN_TEXT = re.compile(SPLIT.replace("{L}+", "[{L}]+").replace("{N}+", "[{N}]+").replace("{L}", "A-Za-zªµºÀ-ÖØ-öø-ÿ")
                        .replace("{N}", "0-9²³¹¼½¾").replace("{S}", "\t-\r \x85\xa0"))
LATIN_ONLY = re.compile("[\x00-\xff]*")
#: Merged words kept for later texts: how many, and up to how many characters each.
KNOWN_WORDS, KNOWN_CHARS = 500_000, 64
#: Characters of text whose tokens are held at a time, a longer text excepted.
BLOCK_CHARS = 1 << 20
KEYS_PER_BUCKET = 2
LOW = (1 << 32) - 1


class PerfectHash:
    """A slot below ``len(keys)`` for every key, no two alike: hash, then displace.

    Keys share buckets by one half of their hash.  Starting with the fullest
    bucket, each gets the first displacement that sends all its keys to free
    slots; buckets of one key simply name a free slot, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // KEYS_PER_BUCKET)
        self.moves = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault((h >> 32) % self.buckets, []).append((h & LOW, key))
        free = None
        for bucket, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            if len(members) == 1:
                free = free or iter([s for s in range(self.size) if self.keys[s] is None])
                slot = next(free)
                self.moves[bucket], self.keys[slot] = -1 - slot, members[0][1]
                continue
            move = 0
            while True:
                slots = [self._slot(low, move) for low, _ in members]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                move += 1
            self.moves[bucket] = move
            for slot, (_, key) in zip(slots, members):
                self.keys[slot] = key

    def _slot(self, low: int, move: int) -> int:
        return ((low ^ move * 0x9E3779B1) * 0x85EBCA6B >> 15 & LOW) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 if it is none of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[(h >> 32) % self.buckets]
        slot = -1 - move if move < 0 else self._slot(h & LOW, move)
        return slot if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings; a lower id merges earlier."""

    def __init__(self, ids: dict[bytes, int]):
        self.table = PerfectHash(list(ids))
        self.slot_ids = [array("i", [ids[k]]).tobytes() for k in self.table.keys]
        self.tokens = {i: t for t, i in ids.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        # The token that two neighbours make, by left id * 2^20 + right id, for every way to cut a token in two tokens.
        self.merged = {ids[t[:k]] << 20 | ids[t[k:]]: i for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> bytes:
        """Ids of a word, four bytes each: of all neighbouring pairs, the one of the lowest merged id goes first, the left one if two are alike."""
        size, merged = len(word), self.merged.get
        ids = [self.byte_ids[b] for b in word]
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        # What each part would make with its right neighbour; a heap entry that says otherwise is out of date.
        makes = [merged(a << 20 | b, -1) for a, b in zip(ids, ids[1:])]
        makes.append(-1)
        heap = [m << 32 | k for k, m in enumerate(makes) if m >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            token, k = entry >> 32, entry & LOW
            if makes[k] != token:
                continue
            after = right[k]
            right[k] = beyond = right[after]
            ids[k], ids[after], makes[after], makes[k] = token, -1, -1, -1
            if beyond < size:
                left[beyond] = k
                makes[k] = m = merged(token << 20 | ids[beyond], -1)
                if m >= 0:
                    heappush(heap, m << 32 | k)
            before = left[k]
            if before >= 0:
                makes[before] = m = merged(ids[before] << 20 | token, -1)
                if m >= 0:
                    heappush(heap, m << 32 | before)
        return array("i", [i for i in ids if i >= 0]).tobytes()

    def encode_word(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        slot = self.table.find(data)
        return self.slot_ids[slot] if slot >= 0 else self.merge(data)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found = [(LATIN_TEXT if LATIN_ONLY.fullmatch(t) else ANY_TEXT).findall(t) for t in texts]
        codes, words = pd.factorize(np.array([w for f in found for w in f], object))
        word_ids = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= KNOWN_CHARS:
                    self.known[word] = ids
            word_ids.append(ids)
        sizes = np.array([len(i) for i in word_ids], np.int64) // 4
        flat = np.frombuffer(b"".join(word_ids), np.int32)
        # Place of every token: its word's first id in ``flat``, plus its number within the word.
        counts = sizes[codes]
        ends = np.cumsum(counts)
        places = np.arange(counts.sum()) - np.repeat(ends - counts, counts) + np.repeat((np.cumsum(sizes) - sizes)[codes], counts)
        text_ends = np.append(0, ends)[np.cumsum([len(f) for f in found])] if found else np.array([], np.int64)
        return flat[places], np.diff(text_ends, prepend=0)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a rank file, or of a byte-level tokenizer definition in JSON without its special tokens."""
    with open(path, "rb") as file:
        content = file.read()
    if path.endswith(".json"):
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        return {bytes(values[c] for c in token): i for token, i in json.loads(content)["model"]["vocab"].items()}
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def blocks(texts: list[str], size: int = BLOCK_CHARS) -> Iterator[slice]:
    """Runs of texts with about ``size`` characters together; a longer text is a run of its own."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, k)
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


_LOADED: dict[str, ByteBpe] = {}


def loaded(name: str, ids: dict[bytes, int]) -> ByteBpe:
    """One encoder for each vocabulary in a Python process, with the words it has seen."""
    if name not in _LOADED:
        _LOADED[name] = ByteBpe(ids)
    return _LOADED[name]


def encode_documents(docs: DataFrame, path: str, text: str = "text", with_ids: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if asked for, the ``ids`` themselves.

    ``path`` names the vocabulary, read once on the driver and sent to the
    tasks.  ``ids_sha256`` is the digest of the decimal ids with a space
    between, ``decoded_sha256`` that of the bytes they decode to.  Null texts
    count as empty.  Texts are encoded whole; existing columns of these names
    are replaced.
    """
    ranks = read_ranks(path)
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = ["n_tokens long", "ids_sha256 string", "decoded_sha256 string", *["ids array<int>"] * with_ids]

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = loaded(name, shipped.value)
        digits = {i: str(i) for i in bpe.tokens}
        for batch in batches:
            texts, rows = [t or "" for t in batch], []
            for part in blocks(texts):
                ids, counts = bpe.encode(texts[part])
                for one in np.split(ids, np.cumsum(counts)[:-1]):
                    listed = one.tolist()
                    rows.append((len(listed), hashlib.sha256(" ".join(map(digits.__getitem__, listed)).encode()).hexdigest(),
                                 hashlib.sha256(bpe.decode(listed)).hexdigest(), *[one] * with_ids))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields])

    names = [f.split()[0] for f in fields]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    encoded = docs.select(F.struct(*others).alias("row"), F.pandas_udf(encode, ", ".join(fields))(F.col(f"`{text}`")).alias("encoded"))
    return encoded.select("row.*", *[f"encoded.{n}" for n in names])
