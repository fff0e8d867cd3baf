"""The corpus operators against plain versions, on small rows that the tests build.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peakwatch.llm import (
    bpe, byte_hash, chunk_dedup, components, embedding_dedup, language_id, line_frequency, mixing, queries,
    repeated_substrings, simhash, toxicity, url_filter,
)

from . import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words, syllables="ka lo mi ren tu sha vor el an pi"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Plain, repeated, null, empty, blank, one-letter, very long, uniform and symbol-only texts."""
    shared = prose(100, 70)
    plain = [prose(k, 40 + 15 * k) for k in range(8)]
    near = plain[7].replace(" ", "  ", 3) + " end"
    return [*plain, plain[3], plain[3], near, f"{prose(20, 60)} {shared} {prose(21, 60)}", f"{prose(22, 80)}\n{shared}",
            None, "", " \t\n", "a", "x" * 3000, "$$ 12 %%", "one line\none line\n\none  line", "Straße É\u0085ß İΣ " * 30, prose(30, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, f"s{k % 2}" if k else None, len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_text_rules_match_a_direct_count(docs, texts):
    found = by_id(line_frequency.judge_documents(docs))
    for k, text in enumerate(texts):
        want = brute.text_rules(text)
        assert {name: found[k][name] for name in want} == want, k


def test_frequent_lines_deplete_documents_but_copies_do_not_count(spark):
    menu = " ".join(f"menu{k}" for k in range(60))
    rows = [(k, f"{menu}\n{prose(k, 20)}", None, "a", 0) for k in range(6)] + [(6, f"{menu}\n{prose(6, 200)}", None, "a", 0)]
    rows += [(10 + k, prose(50, 90), None, "a", 0) for k in range(9)] + [(20, f"{menu}\n{prose(9, 20)}", None, "b", 0)]
    kept = {k: r["kept"] for k, r in by_id(line_frequency.judge_documents(spark.createDataFrame(rows, SCHEMA), max_documents=4)).items()}
    assert not any(kept[k] for k in range(6)) and kept[6] and kept[20] and all(kept[10 + k] for k in range(9))


def test_frequent_lines_are_removed_from_the_text(spark):
    rows = [(k, f"Read  MORE\n\n{prose(k, 60)}\nread more\nend {k}\n", None, "a", 0) for k in range(6)] + [(6, "read more\nx", None, "b", 0), (7, None, None, "a", 0)]
    found = by_id(line_frequency.judge_documents(spark.createDataFrame(rows, SCHEMA), max_documents=4))
    assert [found[k]["text"] for k in range(8)] == [*(f"\n{prose(k, 60)}\nend {k}\n" for k in range(6)), "read more\nx", None]


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = [brute.fingerprint(t) for t in texts]
    want = brute.components(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = by_id(simhash.near_duplicates(docs))
    assert [found[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[k]["component_id"] for k in range(len(texts))] == want


def test_fingerprint_links_find_every_close_pair_once(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = [tuple(r) for r in simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long")).collect()]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(found) == len(set(found)) and set(found) == want


def test_fingerprint_keys_are_not_broadcast(spark):
    links = simhash.fingerprint_links(spark.range(1000).withColumnRenamed("id", "f"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_documents_are_not_broadcast_to_find_their_components(docs):
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin"


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (7, None), (300, 300)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{100 + k: 100 for k in range(30)}, 200: 200, 201: 200, 202: 200}


def test_repeated_substrings_match_all_windows(docs, texts):
    found = by_id(repeated_substrings.remove_repeated(docs))
    rows = [tuple(found[k][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for k in range(len(texts))]
    assert rows == brute.without_repeats(texts)


@pytest.mark.parametrize("part_bytes", [1500, 1 << 20])
def test_crowded_grams_and_long_runs_match_all_windows(spark, monkeypatch, part_bytes):
    """One passage in many surroundings, some of them copied, some alike on one side only."""
    calls, match_crowded = [], repeated_substrings.match_crowded
    monkeypatch.setattr(repeated_substrings, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeated_substrings, "match_crowded", lambda *args: calls.append(args) or match_crowded(*args))
    shared, rng = prose(70, 45), random.Random(3)
    texts = [f"{prose(k, 30)} {shared[rng.choice([0, 3, 90]):]} {prose(500 + k % 7, 30)}" for k in range(60)]
    texts += texts[:5] + [texts[3][40:-20], "y" * 5000, "ab" * 700 + prose(9, 50), "y" * 230 + shared]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(repeated_substrings.remove_repeated(docs))
    rows = [tuple(found[k][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for k in range(len(texts))]
    assert rows == brute.without_repeats(texts) and bool(calls) == (part_bytes < 2000)


def test_a_megabyte_of_one_letter_is_a_few_pieces():
    data = np.full(1 << 20, 120, np.uint8)
    gram, start, stop = repeated_substrings.window_pieces(data)
    rows = pd.DataFrame({"owner": 0, "gram": gram, "piece": 5, "start": start, "stop": stop, "n": 1})
    assert len(repeated_substrings.settle_own_repeats(rows)) < 5


def test_a_crowded_gram_matches_single_texts_with_copied_ones(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    sea = letters(1_000_000)
    lowest = int(byte_hash.gear_hash(np.frombuffer(sea.encode(), np.uint8), 64)[63:].argmin())
    gram = sea[lowest:lowest + 64]
    texts = [letters(136) + gram + letters(136) for _ in range(3300)]
    texts += [texts[0], texts[0][:240] + letters(96)]
    found = by_id(repeated_substrings.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    rows = [tuple(found[k][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for k in range(len(texts))]
    assert rows == brute.without_repeats(texts) and rows[-1][1] == 240


def test_shared_passages_are_cut_once_and_unique_text_stays(docs, texts):
    found = by_id(chunk_dedup.remove_repeats(docs))
    assert [found[k]["text"] for k in range(8)] == texts[:8]
    assert found[8]["text"] == found[9]["text"] == ""
    assert found[11]["n_removed"] == 0 and found[12]["n_removed"] >= 80 and found[13]["text"] is None


def chunks(data):
    edges = chunk_dedup.chunk_edges(np.frombuffer(data, np.uint8)).tolist()
    return {data[a:b] for a, b in zip(edges, edges[1:])}


def test_passages_of_51_short_words_are_found(spark):
    rng = np.random.default_rng(5)

    def words(count, longest):
        return " ".join("".join(rng.choice(list("etaoinshrdlucm"), rng.integers(2, longest))) for _ in range(count))

    rows = []
    for k in range(500):
        passage = words(51, 7)
        rows += [(2 * k, f"{words(40, 9)} {passage} {words(40, 9)}"), (2 * k + 1, f"{words(55, 9)} {passage} {words(30, 9)}")]
    cut = chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0")
    assert {r.doc_id for r in cut.collect()} == set(range(1, 1000, 2))


def test_chunk_edges_survive_an_insertion():
    data = prose(3, 3000).encode()
    assert len(chunks(data) - chunks(data[:5000] + b"inserted" + data[5000:])) <= 3


def test_merged_spans_and_what_is_left():
    starts, stops = byte_hash.merge_spans(np.array([5, 0, 8, 20]), np.array([9, 2, 12, 21]))
    assert (starts.tolist(), stops.tolist()) == ([0, 5, 20], [2, 12, 21])
    assert byte_hash.without_spans(bytes(range(25)), starts, stops) == bytes([2, 3, 4, *range(12, 20), 21, 22, 23, 24])


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[k % 12] + rng.normal(size=16) * (0.05 if k % 3 else 0.4)).tolist() for k in range(150)]
    rows += [rows[0], rows[0], [0.0] * 16, None, [], [float("nan")] * 16, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    links = brute.cosine_links(rows)
    want = brute.components(list(range(len(rows))), lambda a, b: links[a, b])
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = by_id(embedding_dedup.near_duplicates(table, cell_rows=20), "vec_id")
    assert [found[k]["n_links"] for k in range(len(rows))] == links.sum(axis=1).tolist()
    assert [found[k]["component_id"] for k in range(len(rows))] == want
    assert all(r["kept"] == (k == want[k]) for k, r in found.items())


def test_token_ids_equal_the_tokenizer_library(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), bpe.load(path)
    extra = ["don't we'll", "a<|endoftext|>b <|startoftext|>", "\x1cab\x1f c", "日本語 текст 12³ ½", "aaaaaaaaaaaaaaaa", "Å Å ﬁ", "<|ENDOFTEXT|>"]
    rng = random.Random(5)
    extra += ["".join(rng.choices("abehilnorst'.9 \néßñ", k=80)) for _ in range(200)]
    for text in [*texts, *extra]:
        want = library.encode(text or "", add_special_tokens=False).ids
        ids = own.encode(text)
        assert ids.tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    found = by_id(bpe.encode_documents(docs, path))
    assert found[1]["ids"] == own.encode(texts[1]).tolist()
    assert found[13]["n_tokens"] == 0 and found[13]["ids_sha256"] == hashlib.sha256(b"").hexdigest()


def test_languages_are_told_apart_on_held_out_text(spark):
    kinds = {"aa": "ka lo mi ren tu", "bb": "ß ü sch ung ver", "cc": "é oux que ñ ción"}
    rows = [(k, prose(k, 30, s), lang, "s", 0) for lang, s in kinds.items() for k in range(hash(lang) % 7, 900, 7)]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    table = spark.createDataFrame(rows + [(9000, None, None, "s", 0), (9001, "12 $$", "aa", "s", 0)], SCHEMA)
    model = language_id.train(table.where("doc_id % 4 != 0"))
    found = by_id(language_id.identify(table, model).where("doc_id % 4 = 0 or doc_id >= 9000"))
    right = [r["lang_pred"] == r["lang"] for k, r in found.items() if k < 9000]
    assert np.mean(right) > 0.97
    assert found[9000]["lang_pred"] == found[9001]["lang_pred"] == "und"


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    rows = [(k, prose(k, 60) + (" grobnak you " if k % 5 == 0 else " ") + prose(k + 1000, 20), None, "s", 0) for k in range(500)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(500)] + [(501, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, SCHEMA), labels)
    tests = {"such a grobnak": 1, "GR0BNAK!": 1, "grоbnak": 1, "a mild word": 0, "": 0, None: 0}
    table = spark.createDataFrame([(k, t, None, "s", 0) for k, t in enumerate(tests)], SCHEMA)
    found = by_id(toxicity.score_toxicity(table, model))
    assert [found[k]["predicted"] for k in range(len(tests))] == list(tests.values())
    model.exceptions = ("grobnak tree",)
    model._automaton = None
    assert model.score("the grobnak tree") < 0.5 <= model.score("the grobnak")


def test_url_rules_and_verdicts(spark):
    urls = ["https://A.Example.org/es/1", "https://example.org/en/12?x", "http://x.com/fr/a#b", "http://x.com/de/", "http://notorg/", "org", None,
            "http://ads-track.test/click", "https://wiki.test/wiki/Tree", "http://x.org?q=/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_filter.filter_urls(pages, url_filter.train(url_filter.labelled_urls()), queries.URL_RULES), "page_id")
    assert [found[k]["rule"] for k in range(10)] == ["example.org/es/", "example.org/en/1", "com/fr/", "com/de/", *[None] * 6]
    assert [found[k]["verdict"] for k in (0, 1, 2, 3, 7, 8)] == ["block", "block", "allow", "block", "block", "allow"]
    assert (found[0]["host"], found[1]["path"], found[5]["host"], found[6]["path"]) == ("a.example.org", "/en/12", "", "")


def test_every_source_stays_within_a_block_of_its_share():
    blocks = mixing.blocks_per_period({"a": 5, "b": 3, "c": 1, "d": 0.4, None: 0.1, "none": 0})
    slots = mixing.fair_schedule(blocks)
    period = sum(blocks.values())
    assert sorted(s for places in slots.values() for s in places) == list(range(period))
    for source, places in slots.items():
        done = np.searchsorted(places, np.arange(period + 1))
        assert np.abs(done - np.arange(period + 1) * blocks[source] / period).max() < 1


@pytest.mark.parametrize("weights", [
    {"a": 0.9995, "b": 0.0005}, {"a": 0.61, "b": 0.3333, "c": 0.0567}, {"a": 7 ** 0.7, "b": 90 ** 0.7, "c": 1100 ** 0.7, "d": 31 ** 0.7}])
def test_repeated_periods_stay_within_a_block_of_the_weights_asked_for(weights):
    slots = mixing.fair_schedule(mixing.blocks_per_period(weights, mixing.fitting_period(weights)))
    length, total = sum(map(len, slots.values())), sum(weights.values())
    for source, own in slots.items():
        taken = np.zeros(length)
        taken[own] = 1
        run = np.cumsum(np.tile(taken, -(-100_000 // length)))[:100_000]
        assert np.abs(run - np.arange(1, 100_001) * weights[source] / total).max() < 1.01


def test_mix_places_every_document_once(spark):
    rows = [(k, "t", None, None if k % 50 == 0 else "big" if k % 3 else "small", 0) for k in range(2000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(table, {"big": 2, "small": 2, None: 1}, block_rows=8, period=10).orderBy("position").collect()
    assert len({r.position for r in mixed}) == len(mixed) == 2000
    start = [r.source for r in mixed[:160]]
    assert abs(start.count("big") - 64) <= 8 and abs(start.count("small") - 64) <= 8


@pytest.mark.parametrize("name", [
    "predict_languages", "score_toxic_documents", "remove_repeated_passages", "apply_quality_rules", "group_near_duplicates",
    "remove_repeated_substrings", "group_similar_embeddings", "tokenize_documents", "judge_urls", "mix_sources"])
def test_queries_accept_empty_tables(spark, tmp_path, name):
    kinds = {"documents": SCHEMA, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>, label int",
             "pages": "page_id long, url string, html string"}
    for table, schema in kinds.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []


def test_pipeline_keeps_columns_and_removes_copies(spark, docs):
    import corpus_pipeline
    columns, left = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == columns + ["position"] * (stage is corpus_pipeline.order_by_mix)
    tokens = by_id(corpus_pipeline.STAGES[-1][1](spark, left, ""))
    assert set(range(8)) <= set(tokens) and not {8, 9, 13, 14, 15} & set(tokens)


def test_each_text_is_cut_by_one_python_step_and_mixing_needs_none(spark, docs, tmp_path):
    import corpus_pipeline
    docs.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert plan(corpus_pipeline.cut_repeated_passages(spark, stored, "")).count("ArrowEvalPython") == 1
    mixed = plan(corpus_pipeline.order_by_mix(spark, stored, ""))
    assert "ExistingRDD" not in mixed and "Python" not in mixed


def test_one_document_of_each_group_stays_where_ids_repeat_or_are_null(spark):
    import corpus_pipeline
    a, b, c, d = (prose(k, 80) for k in range(60, 64))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (3, c), (3, d)]
    table = spark.createDataFrame([(k, t, None, "s", len(t)) for k, t in rows], SCHEMA)
    left = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, b), (1, a), (2, c), (3, d)]


def test_token_ids_carry_their_place_in_the_mix(spark):
    import corpus_pipeline
    rows = [(k, f"text {k}", None, "big" if k % 5 else "small", 0) for k in range(400)]
    mixed = corpus_pipeline.order_by_mix(spark, spark.createDataFrame(rows, SCHEMA), "")
    tokens = corpus_pipeline.encode_tokens(spark, mixed.repartition(5, "doc_id"), "")
    assert [r.doc_id for r in tokens.repartition(3).orderBy("position").collect()] == [r.doc_id for r in mixed.collect()]


def test_token_ids_take_their_place_from_the_mix_before_them(spark):
    import corpus_pipeline
    rows = [(k, f"text {k}", None, "s", 0, 1000 - k) for k in range(20)]
    tokens = corpus_pipeline.encode_tokens(spark, spark.createDataFrame(rows, SCHEMA + ", position long"), "")
    assert {r.doc_id: r.position for r in tokens.collect()} == {k: 1000 - k for k in range(20)}


@pytest.mark.parametrize("used, dimensions", [(32, 32), (8, 64), (16, 768)])
def test_vectors_visit_every_cell_that_can_hold_a_linked_vector(used, dimensions):
    rng = np.random.default_rng(3)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    within = lambda: np.pad(rng.normal(size=(4000, used)), ((0, 0), (0, dimensions - used)))
    near, aside = unit(within()), within()
    aside = unit(aside - (aside * near).sum(axis=1, keepdims=True) * near)
    far = 0.95 * near + np.sqrt(1 - 0.95 ** 2) * aside
    centroids = embedding_dedup.spherical_kmeans(near, 60)
    for certainty, missed in ((4.0, 4), (np.sqrt(dimensions), 0)):
        reach = embedding_dedup.reaches(centroids, near, 0.95, certainty)
        a, b = (embedding_dedup.cells_of(x, centroids, reach) for x in (near, far))
        assert sum(x[0] not in y and y[0] not in x for x, y in zip(a, b)) <= missed


def test_report_counts_documents_and_tokens_after_each_stage(spark, tmp_path):
    import corpus_pipeline
    a, b, c = (prose(k, 80) for k in range(70, 73))
    rows = [(1, a, None, "s", 0), (2, a, None, "s", 0), (3, b + " " + prose(73, 90), None, "t", 0), (4, c + " " + b, None, "t", 0),
            (5, "123", None, None, 0), (6, None, None, "u", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.source, r.step): r for r in corpus_pipeline.report(spark, str(tmp_path)).collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    count = lambda text: len(bpe.load(path).encode(text))
    assert len(found) == 4 * len(corpus_pipeline.STAGES)
    assert [found["s", k].n_docs for k in range(5)] == [2, 2, 1, 1, 1]
    assert [found["s", k].n_tokens for k in range(5)] == [2 * count(a), 2 * count(a), count(a), count(a), count(a)]
    whole = count(rows[2][1]) + count(rows[3][1])
    assert [found["t", k].n_tokens for k in range(3)] == [whole] * 3
    assert found["t", 3].n_docs == 2 and whole - count(b) <= found["t", 3].n_tokens < whole - count(b) / 2
    assert found["t", 4].n_tokens == found["t", 3].n_tokens and found["t", 4].tokens_left == found["t", 3].n_tokens / whole
    assert (found[None, 1].n_docs, found[None, 1].docs_left) == (0, 0) and found["u", 0].tokens_left is None


def test_toxicity_of_a_long_text_full_of_harmless_phrases():
    model = toxicity.ToxicityModel({" trash ": 2.0})
    assert model.features("trash can " * 100_000) == (0.0, 0.0)
    assert model.features("trash can " * 100_000 + "trash talk")[0] > 0
