"""Spelling variants of words: pairs of trie nodes find every word one letter away.

The words' beginnings form a trie, and so do their endings, read backwards.  A
word passes through one node of either trie at each position.  The pair of
nodes around a skipped letter is the same for all words that differ in this
letter only, and for the word without it.  Joining on these pairs of whole
numbers finds exact neighbours without comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.tables import materialise

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times as frequent as a variant its usual form has to be.
DOMINANCE = 5
WORDS_AT_ONCE = 2000


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for every run of letters that is long and frequent enough; only A to Z are lower-cased."""
    runs = (docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("run"))
            .groupBy("run").agg(F.count("*").alias("n")))
    return (runs.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def node_numbers(word: str) -> list[int]:
    """Numbers of the trie nodes that ``word`` passes, root first.

    A node's number hashes its letter with the parent's number as seed, so
    every task numbers the same node alike without a shared table.
    """
    numbers = [0]
    for letter in word:
        numbers.append(xxhash.xxh3_64_intdigest(letter, numbers[-1]))
    return numbers


def node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of nodes around every letter of a word, and around every gap between letters.

    ``ends_run`` marks skipped letters that the next one does not repeat:
    skipping any letter of a run gives the same shorter word, which must count once.
    """
    for batch in batches:
        for at in range(0, len(batch), WORDS_AT_ONCE):
            part = batch.iloc[at:at + WORDS_AT_ONCE]
            prefix, suffix, skips, ends_run, sizes = [], [], [], [], []
            for word in part["word"]:
                size, before, after = len(word), node_numbers(word), node_numbers(word[::-1])[::-1]
                prefix += before[:-1] + before
                suffix += after[1:] + after
                skips += [True] * size + [False] * (size + 1)
                ends_run += [a != b for a, b in zip(word, word[1:])] + [True] + [False] * (size + 1)
                sizes.append(2 * size + 1)
            yield pd.DataFrame({"prefix": np.array(prefix, np.uint64).view(np.int64), "suffix": np.array(suffix, np.uint64).view(np.int64),
                                "id": part["id"].to_numpy().repeat(sizes), "n": part["n"].to_numpy().repeat(sizes), "skips": skips, "ends_run": ends_run})


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best``, the most frequent near word, for words with ``id``, ``word`` and ``n`` that have one.

    Words are near if they differ by one inserted, deleted or replaced letter.
    The words at one pair of nodes differ in one letter, so there are never
    more than the alphabet has, and one without it.
    """
    # Few rows become many, so the words are spread over all tasks first.
    pairs = words.repartition("id").mapInPandas(node_pairs, "prefix long, suffix long, id long, n long, skips boolean, ends_run boolean")
    # A larger rank is a more frequent word, then one earlier in the alphabet.
    member = F.struct(F.col("n"), (-F.col("id")).alias("order"))
    met = (pairs.groupBy("prefix", "suffix").agg(
        F.sort_array(F.collect_list(F.when(F.col("skips"), F.struct(*[member[c].alias(c) for c in ("n", "order")], "ends_run"))), asc=False).alias("longer"),
        F.max(F.when(~F.col("skips"), member)).alias("shorter"))
        .where((F.size("longer") > 1) | (F.size("longer") > 0) & F.col("shorter").isNotNull()))

    def plain(row: Column) -> Column:
        return F.struct(row["n"].alias("n"), row["order"].alias("order"))

    ending = F.filter("longer", lambda w: w["ends_run"])
    of_shorter = F.struct(F.col("shorter.order").alias("order"), F.size(ending).alias("near"), plain(F.get(ending, F.lit(0))).alias("best"))

    def of_longer(row: Column) -> Column:
        other = F.when(F.get("longer", F.lit(0))["order"] == row["order"], F.get("longer", F.lit(1))).otherwise(F.get("longer", F.lit(0)))
        other = F.when(other.isNotNull(), plain(other))
        without = F.when(row["ends_run"], F.col("shorter"))
        return F.struct(row["order"].alias("order"), (F.size("longer") - 1 + without.isNotNull().cast("int")).alias("near"),
                        F.greatest(other, without).alias("best"))

    found = met.select(F.explode(F.concat(F.transform("longer", of_longer), F.when(F.col("shorter").isNotNull(), F.array(of_shorter))
                                          .otherwise(F.array().cast("array<struct<order:bigint,near:int,best:struct<n:bigint,order:bigint>>>")))).alias("w"))
    return (found.select("w.*").where("near > 0").groupBy((-F.col("order")).alias("id"))
            .agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root`` for every ``id`` with a ``form``: where following forms ends.

    Each round doubles the steps taken.  Forms are several times as frequent as
    their variants, so even long chains end after a few rounds.
    """
    steps = materialise(forms.select("id", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        steps = materialise(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")


def group_spellings(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word with its usual form.

    Returns ``word``; ``form``, its most frequent near word if that is at least
    five times as frequent, the first in code-point order among equals, else
    null; ``root``, where following forms ends, the word itself without a form;
    ``n``, how often the word occurs; ``n_near``, how many near words it has;
    and ``form_n``, how often the form occurs.  Null and empty texts have no
    words; repeated rows count each time; without any frequent word the result
    is empty.
    """
    # Numbers given in sorted order put words in code-point order.
    words = materialise(count_words(docs, text, min_length, min_count).orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    near = materialise(near_words(words))
    formed = near.join(words, "id").where(F.col("best.n") >= DOMINANCE * F.col("n")).select("id", (-F.col("best.order")).alias("form"))
    roots = last_forms(formed).join(formed, "id")
    names = words.select("id", "word")
    named = (roots.join(names.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form")
             .join(names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "form_word", "root_word"))
    return (words.join(near, "id", "left").join(named, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(F.col("form_word").isNotNull(), F.col("best.n")).alias("form_n")))
