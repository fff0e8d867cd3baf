"""Byte-level encoding, tokenizer alignment and spelling variants against plain versions.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peakwatch.llm import bpe, byte_bpe, language_id, spelling, token_alignment

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES_JSON, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))


def any_text(seed):
    """Random characters of all planes, with many spaces and line ends."""
    rng = random.Random(seed)
    pick = [lambda: rng.randrange(1, 256), lambda: rng.randrange(1, 0xD800), lambda: rng.randrange(0x10000, 0x1FFFF), lambda: 32, lambda: 10]
    return "".join(chr(rng.choice(pick)()) for _ in range(300))


TEXTS = [None, "", " ", " \n\n x", "It's 12³½ I'LL we've 'tis", "İSTANBUL ß’s", "a\x1c\x1d b\x85 c", "<|endoftext|> <s> <0x41>", "▁x", "a  b\tc\r\n", "漢字かな 한국어 ไทย " * 30,
         "na" * 40_000, *map(any_text, range(20)), "the cat sat on the mat. " * 50, "the cat sat on the mat. " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    """Two texts without an id, ids beyond 2^53 and columns named like those of the results."""
    rows = [(None if k in (3, 4) else (1 << 60) + k, t, 7, "row", "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, row string, key string")


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [os.urandom(k % 9 + 3) for k in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.find, keys)) == list(range(len(keys))) and table.find(b"other") == -1
    assert byte_bpe.PerfectHash([]).keys == [] and byte_bpe.PerfectHash([b"a"]).find(b"a") == 0


def test_byte_tokens_match_the_public_tokenizer(docs):
    import tiktoken

    encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    found = byte_bpe.encode_documents(docs, RANKS)
    assert found.columns == ["doc_id", "text", "row", "key", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    rows = found.collect()
    assert Counter(r.text for r in rows) == Counter(TEXTS)
    for r in rows:
        ids = encoder.encode_ordinary(r.text or "")
        assert r.ids == ids and r.n_tokens == len(ids), r.text
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def aligned(text, a_tokens, b_tokens):
    """Links and groups of one text, token by token; ``a_tokens`` and ``b_tokens`` pair ids with bytes."""
    links, groups, a_part, b_part = [], [], [], []
    a, b = iter(a_tokens), iter(b_tokens)
    a_end = b_end = 0
    while True:
        if a_end == b_end:
            if a_part:
                groups.append(f"{','.join(map(str, a_part))}|{','.join(map(str, b_part))}")
            if a_end == len(text):
                return links, ";".join(groups)
            (x, x_bytes), (y, y_bytes) = next(a), next(b)
            a_end, b_end, a_part, b_part = a_end + len(x_bytes), b_end + len(y_bytes), [x], [y]
        elif a_end < b_end:
            x, x_bytes = next(a)
            a_end += len(x_bytes)
            a_part.append(x)
        else:
            y, y_bytes = next(b)
            b_end += len(y_bytes)
            b_part.append(y)
        links.append((x, y))


def test_alignment_matches_walking_along_every_text(docs):
    import sentencepiece
    from tokenizers import Tokenizer

    bytes_of = {i: t for t, i in byte_bpe.read_ranks(BYTES_JSON).items()}
    a_model, b_model = Tokenizer.from_file(BYTES_JSON), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    piece = lambda i: bytes([i - 3]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    want = []
    for text in TEXTS:
        a = [(i, bytes_of[i]) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in b_model.encode(text or "")]
        whole = text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode()
        want.append((len(a), len(b), *aligned(f" {text}".encode(), a, b)) if whole else (0, 0, [], ""))
    counts = Counter(link for w in want for link in w[2])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = token_alignment.align_tokenizers(docs, BYTES_JSON, PIECES, with_groups=True).collect()
    expected = [(None if k in (3, 4) else (1 << 60) + k, a, b, len(groups.split(";")) if groups else 0, len(links),
                 sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
                for k, (a, b, links, groups) in enumerate(want)]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert any(w[3] == "" for w in want[8:9]), "a mark for spaces inside a text does not survive the piece model"


def test_alignment_counts_pairs_across_blocks(spark):
    rows = [(k, "alpha beta gamma") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = token_alignment.align_tokenizers(docs, BYTES_JSON, PIECES).collect()
    assert len(found) == 40 and {r.count_sum for r in found} == {40 * found[0].n_links} and {r.n_best for r in found} == {found[0].n_links}
    assert token_alignment.align_tokenizers(docs.where("doc_id < 0"), BYTES_JSON, PIECES).collect() == []


def spelled(texts):
    """Word, form, root, counts by trying every edit of every word."""
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters, near, form = {c for w in counts for c in w}, {}, {}
    for w, n in counts.items():
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = [x for x in edits if x in counts and x != w]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_spellings_match_trying_every_edit(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÄä", k=rng.randint(5, 8))) for _ in range(250)]
    times = [rng.choice([4, 5, 6, 30, 160]) for _ in words]
    texts = [None, "", "12 !", "lonely", "x" * 3000 + " " + "x" * 3001 + " "] + [f"{w} {w.upper()}" for w, n in zip(words, times) for _ in range(n // 2)]
    texts += [texts[4]] * 5 + ["aabbcc-aabbc aabbbcc 9"] * 7 + ["chained" * 1] * 5 + ["chainedd"] * 25 + ["chaineddd"] * 125 + ["chainedddd"] * 625
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, id int")
    found = spelling.group_spellings(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == spelled(texts)
    assert ("chained", "chainedd", "chainedddd", 5, 1, 25) in rows
    assert spelling.group_spellings(docs.where(F.col("text").isNull())).collect() == []


def test_number_signs_are_no_letters():
    assert not any(map(language_id.LETTER.search, ["½", "² ①", "12_", " "])) and all(map(language_id.LETTER.search, ["½ é", "漢", "ʰ"]))


def test_common_words_are_worked_out_once_while_rare_ones_pass():
    worked_out = []
    known = bpe.RecentAnswers(lambda word: worked_out.append(word) or word.encode(), most=10, longest=8)
    for k in range(200):
        known.trim()
        assert [known[w] for w in ("the", str(k), "long" * 3)] == [b"the", b"%d" % k, b"longlonglong"]
        assert len(known) + len(known.older) <= 2 * 12
    assert worked_out.count("the") == 1 and worked_out.count("long" * 3) == 200


def test_tokens_of_many_texts_are_joined_at_once():
    values = pa.array([b"a", b"", "é".encode()], pa.binary())
    joined = token_alignment.joined(values, np.array([0, 2, 2, 1], np.int32), np.array([2, 0, 1, 1]))
    assert joined.to_pylist() == ["aé".encode(), b"", "é".encode(), b""]
    assert token_alignment.joined(values, np.array([], np.int32), np.array([], np.int64)).to_pylist() == []
