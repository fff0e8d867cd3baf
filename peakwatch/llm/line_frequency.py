"""Quality rules on words, symbols and repeats, and on lines that a host repeats over many documents.

Everything is DataFrame functions: repeats inside a text are found by sorting
its own arrays, repeats across documents by counting hashed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.tables import materialise

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MAX_DOCUMENTS = 50
MIN_LEFT = 0.5


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Windows are hashed and sorted with their positions, so equal ones are
    neighbours; each repeated window then adds the words that the next one
    doesn't cover.
    """
    def covered(windows: Column) -> Column:
        def count(places: Column) -> Column:
            steps = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(3)), F.lit(3)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        def repeated(ordered: Column) -> Column:
            same = lambda item, other: F.coalesce(item["hash"] == other["hash"], F.lit(False))
            twice = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k + 1)) | F.when(k > 0, same(x, F.get(ordered, k - 1))).otherwise(False))
            return _let(F.sort_array(F.transform(twice, lambda x: x["place"])), count)

        placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_let(placed, repeated))

    windows = F.transform(words, lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_let(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), covered))


def text_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    Null and empty texts have zero of everything and fail, as all texts under
    50 words do, and texts in which repeated windows hold over half the words.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    without = lambda signs: F.length(F.translate(value, signs, ""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    counts = _let(words_of(value), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeat_words(w).alias("n_repeat_words")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(
        *others, counts.alias("_counts"), without(SPACES).cast("long").alias("word_chars"),
        (F.length(value) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*others, "_counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "_counts.n_repeat_words").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with white space runs as one space."""
    return F.xxhash64(F.lower(F.regexp_replace(F.trim(F.translate(line, SPACES, " " * len(SPACES))), " +", " ")))


def line_rows(docs: DataFrame, text: str, host: str, key: str) -> DataFrame:
    """``key``, ``host``, ``line`` and ``copy`` (hashes of the normalised line and of the text), ``chars`` for each line with a word."""
    lines = F.transform(F.split(F.col(text), "\n"), lambda x: F.struct(
        line_hash(x).alias("line"), F.length(F.translate(x, SPACES, "")).alias("chars")))
    return (docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.xxhash64(text).alias("copy"),
                        F.explode(F.filter(lines, lambda x: x["chars"] > 0)).alias("x")).select("key", "host", "copy", "x.*"))


def frequent_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """``host``, ``line`` of lines in more than ``max_documents`` different texts of a host; exact copies count once."""
    return (lines.select("host", "line", "copy").distinct().groupBy("host", "line").count()
            .where(F.col("count") > max_documents).select(F.col("host").alias("at"), F.col("line").alias("frequent")))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id",
                    max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """``text_rules`` for each document, with its text without frequent lines, ``frequent_chars`` and ``kept``.

    ``frequent_chars`` are the characters in lines that the host repeats over
    more than ``max_documents`` documents.  A document is kept if it passes the
    text rules and at least ``min_left`` of its characters remain without those
    lines.  The rules count the text as it was.  Null is a host of its own.
    Rows that repeat a key share their frequent lines and characters; rows
    without a key keep all lines.
    """
    lines = materialise(line_rows(docs, text, host, key))
    same = F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("frequent"))
    lost = lines.join(frequent_lines(lines, max_documents), same).groupBy("key").agg(
        F.sum("chars").alias("frequent_chars"), F.collect_set("line").alias("_lost"))
    names = [c for c in docs.columns if c not in ("frequent_chars", "kept", "_lost")]
    ruled = text_rules(docs, text).select(*[F.col(f"`{c}`") for c in dict.fromkeys(
        [*names, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])])
    left = F.col("word_chars") - F.col("frequent_chars") >= min_left * F.col("word_chars")
    rest = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains("_lost", line_hash(x))), "\n")
    return (ruled.join(lost.withColumnRenamed("key", "_key"), F.col(key) == F.col("_key"), "left").drop("_key")
            .withColumn("frequent_chars", F.coalesce("frequent_chars", F.lit(0).cast("long")))
            .withColumn("kept", ~F.col("base_failed") & left)
            .withColumn(text, F.when(F.col("_lost").isNull(), F.col(text)).otherwise(rest)).drop("_lost"))
