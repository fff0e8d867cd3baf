"""Exact byte-pair encoding by dynamic programming over prefixes, and its decoding.

In a byte-pair vocabulary every prefix of a word has one last token.  It is the
token that ends there and that merges would keep apart from the last token of
what precedes it.  An automaton over the vocabulary lists the tokens that end
at each position; the last token of every prefix is stored, and following these
back from the end of the word gives its ids, without replaying merges.
"""

from __future__ import annotations

import hashlib
import json
import math
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words kept for later texts: how many since the last change of generation, and up to how many characters each.
CACHED_WORDS, CACHED_CHARS = 150_000, 40
#: Documents whose ids are held at a time.
PIECE_ROWS = 250
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable Latin-1, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class RecentAnswers(dict):
    """What ``work`` answers to each key, worked out when first asked for.

    Answers move to an older generation once there are ``most``, and are
    dropped at the next such change unless they were asked for in between, so
    common keys stay.  Keys of ``longest`` or more characters are not kept.
    """

    def __init__(self, work: Callable[[str], bytes], most: int, longest: int):
        super().__init__()
        self.work, self.most, self.longest = work, most, longest
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        answer = self.older.pop(key, None)
        if answer is None:
            answer = self.work(key)
        if len(key) < self.longest:
            self[key] = answer
        return answer

    def trim(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()


class WordBpe:
    """Encoder for a tokenizer file with lower-cased words, byte letters and a word-end mark."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.end, self.ids = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.texts = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        split = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        # rank: when a pair merges; made: the rank and parts of each merged token.
        self.rank, self.made = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = rank
            self.made.setdefault(self.ids[left + right], (rank, a, b))
        self.automaton = ahocorasick.Automaton()
        mark = len(self.end)
        for token, i in self.ids.items():
            plain = token[:-mark] if token.endswith(self.end) and len(token) > mark else token
            known = self.automaton.get(plain, None) or (len(plain), None, None)
            self.automaton.add_word(plain, (len(plain), known[1], i) if plain is not token else (len(plain), i, known[2]))
        self.automaton.make_automaton()
        # Answers of this process: ids of words and of parts, as a word alone is a part too, and pairs that stay apart.
        self.known = RecentAnswers(self.encode_part, CACHED_WORDS, CACHED_CHARS)
        self.apart: dict[int, bool] = {}

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the text of ``a`` followed by ``b`` leaves exactly these two tokens.

        Goes back in time along the seam: undo the later of the two merges next
        to it, and look whether the parts that met there would have merged
        with each other before they merged elsewhere.  Among equal ranks the
        left pair merges first.
        """
        a_until = b_until = math.inf
        while True:
            across = self.rank.get((a, b))
            if across is not None and across < a_until and across <= b_until:
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                a_until, a = made_a[0], made_a[2]
            else:
                b_until, b = made_b[0], made_b[1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word."""
        text = word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode("utf-8", "replace")))
        size, apart = len(text), self.apart
        last, start = [-1] * (size + 1), [0] * (size + 1)
        for end, (length, inner, final) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            token = final if end == size else inner
            if token is None:
                continue
            if before := end - length:
                previous = last[before]
                if previous < 0:
                    continue
                pair = previous << 32 | token
                separate = apart.get(pair)
                if separate is None:
                    separate = apart[pair] = self.stay_apart(previous, token)
                if not separate:
                    continue
            last[end], start[end] = token, before
        ids, end = [], size
        while end:
            ids.append(last[end])
            end = start[end]
        return ids[::-1]

    def encode_part(self, part: str) -> bytes:
        """Ids, as bytes, of a text in which words may follow each other."""
        words = [part] if part.isascii() and part.isalpha() else self.words.findall(part)
        if words == [part]:
            return array("I", self.encode_word(part)).tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers; special tokens in the text keep their ids."""
        self.known.trim()
        if len(self.apart) > CACHED_WORDS:
            self.apart.clear()
        out, ids_of = [], self.known.__getitem__
        text = text or ""
        for piece in self.special_split.split(text) if any(s in text for s in self.special) else [text]:
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
                continue
            # Letters are lower-cased one by one, so a capital sigma never becomes a final one.
            lowered = (piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")).lower()
            # No word crosses white space.  Python also splits at four control characters that are none.
            out += map(ids_of, [lowered] if any(c in lowered for c in SEPARATORS) else lowered.split())
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, special ones included, with a space between."""
        return " ".join(map(self.texts.__getitem__, ids.tolist()))


def load(path: str) -> WordBpe:
    """Read a tokenizer definition from a JSON file on the driver."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(json.load(file))


_LOADED: dict[str, WordBpe] = {}


def encode_documents(docs: DataFrame, path: str, text: str = "text", with_ids: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if asked for, the ``ids`` themselves.

    ``path`` is the tokenizer file, read once on the driver and sent to the
    tasks.  Null texts count as empty: no tokens, and the digests of nothing.
    Existing columns of these names are replaced.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    name = hashlib.sha256(definition.encode()).hexdigest()
    fields = ["n_tokens long", "ids_sha256 string", "decoded_sha256 string", *["ids array<int>"] * with_ids]

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if name not in _LOADED:
            _LOADED[name] = WordBpe(json.loads(shipped.value))
        bpe = _LOADED[name]
        for texts in batches:
            for at in range(0, len(texts), PIECE_ROWS):
                rows = []
                for t in texts.iloc[at:at + PIECE_ROWS]:
                    ids = bpe.encode(t)
                    decoded = bpe.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                                 *[ids.astype(np.int32)] * with_ids))
                yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields])

    names = [f.split()[0] for f in fields]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    encoded = docs.select(*others, F.pandas_udf(encode, ", ".join(fields))(F.col(text)).alias("_encoded"))
    return encoded.select(*others, *[f"_encoded.{n}" for n in names])
