"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
leaves, with the columns of ``documents``; the mix of sources adds each
document's place, as files keep no order among each other, and the last stage
returns token ids with that place.  ``run`` writes every stage's result before the next one reads it, so a lost executor
costs at most the stage at work.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import bpe, chunk_dedup, language_id, mixing, simhash
from peakwatch.llm.queries import TOKENIZER_FILE
from peakwatch.llm.tables import bound_batches
from peakwatch.session import shared_dir

#: Below this probability of its best language a text is taken to be in none of the known ones.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no known language.

    Without any labelled text there is nothing to learn from, and only texts
    without a letter go.
    """
    bound_batches(spark)
    model = language_id.train(docs)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if not model.classes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify(docs.select(F.struct(*columns).alias("row"), "text"), model)
    return judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id, without an id only if none has one.

    Id and text together tell documents apart, so an id may occur with several
    texts; rows that repeat both are copies, of which one stays.
    """
    bound_batches(spark)
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    named = docs.withColumn("_identity", identity)
    groups = simhash.near_duplicates(named, key="_identity")
    copies = groups.where("_identity != component_id").select(F.col("_identity").alias("_copy"))
    return (named.join(copies, F.col("_identity").eqNullSafe(F.col("_copy")), "left_anti")
            .dropDuplicates(["_identity"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without text go."""
    bound_batches(spark)
    cleaned = chunk_dedup.remove_repeats(docs)
    left = cleaned.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents into an even mix of sources at their target weights; ``position`` is each one's place."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).drop("block").orderBy("position")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text.

    ``position``, the document's place in the mix of sources, is kept to sort or cut by.
    """
    bound_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode_documents(docs.select("doc_id", "source", "text", "position"), path).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", order_by_mix),
    ("token ids", encode_tokens),
]


def staged(spark: SparkSession, docs: DataFrame, data_dir: str, stages: list) -> Iterator[DataFrame]:
    """What each stage leaves of ``docs``, read back from a new folder below the shared checkpoint folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(stages):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        yield docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one leaves."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for docs in staged(spark, docs, data_dir, STAGES):
        pass
    return docs


def count_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``tokens`` of each text; only texts that changed since they were ``counted`` are encoded."""
    if "counted" not in docs.columns:
        docs = docs.withColumns({name: F.lit(None).cast("long") for name in ("counted", "tokens")})
    version = F.xxhash64("text")
    changed = ~version.eqNullSafe(F.col("counted"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = bpe.encode_documents(docs.withColumn("uncounted", F.when(changed, F.col("text"))), path, text="uncounted", with_ids=False)
    return encoded.withColumns({"tokens": F.when(changed, F.col("n_tokens")).otherwise(F.col("tokens")), "counted": version}).select(docs.columns)


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cleaning costs: documents and tokens of every source before the first stage and after each.

    One row for each ``source`` (null included) and ``step``, also where
    nothing is left.  ``docs_left`` and ``tokens_left`` are shares of what the
    source had at first, null where it had none.  The last stage is left out:
    it removes nothing.
    """
    def counted(stage):
        return lambda spark, docs, data_dir: count_tokens(stage(spark, docs, data_dir))

    stages = [("documents read", lambda spark, docs, data_dir: docs), *STAGES[:-1]]
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    left = staged(spark, docs, data_dir, [(name, counted(stage)) for name, stage in stages])
    rows = reduce(DataFrame.unionAll, [docs.select("source", "tokens", F.lit(step).alias("at")) for step, docs in enumerate(left)])
    steps = F.array(*[F.struct(
        F.lit(step).alias("step"), F.lit(name).alias("stage"), F.count_if(F.col("at") == step).alias("n_docs"),
        F.coalesce(F.sum(F.when(F.col("at") == step, F.col("tokens"))), F.lit(0)).alias("n_tokens")) for step, (name, _) in enumerate(stages)])
    sources = rows.groupBy("source").agg(steps.alias("steps"))
    first = F.col("steps")[0]
    return sources.select("source", first["n_docs"].alias("docs"), first["n_tokens"].alias("tokens"), F.inline("steps")).select(
        "source", "step", "stage", "n_docs", "n_tokens",
        F.try_divide("n_docs", "docs").alias("docs_left"), F.try_divide("n_tokens", "tokens").alias("tokens_left"))
