"""Mix sources to target weights with a proportionate-fair schedule of blocks.

Each source's documents form blocks of equal size.  A source with weight w has
its k-th block released at slot floor(k / w), due by slot ceil((k + 1) / w), and
the released block that is due first gets the next slot.  So at any slot every
source is less than one block from its target share.  Weights are whole blocks
of a period, after which the schedule repeats: only one period is computed,
and every document finds its place by arithmetic.  The period is as long as whole
blocks need to meet the weights closely, so repeating it adds next to no error.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 16
PERIOD = 1000
LONGEST_PERIOD = 50_000
BUCKET_ROWS = 5000


def blocks_per_period(weights: Mapping[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Whole blocks of each source in a period, at least one each, by largest remainder.

    The period grows where there are more sources than slots for them.
    """
    weights = {k: w for k, w in weights.items() if w > 0}
    total, slots = sum(weights.values()), max(period, 10 * len(weights))
    exact = {k: slots * w / total for k, w in weights.items()}
    blocks = {k: max(1, math.floor(x)) for k, x in exact.items()}
    order = sorted(exact, key=lambda k: (blocks[k] - exact[k], str(k)))
    for k in order[:max(0, slots - sum(blocks.values()))]:
        blocks[k] += 1
    return blocks


def fitting_period(weights: Mapping[str | None, float], shortest: int = PERIOD, longest: int = LONGEST_PERIOD) -> int:
    """The period whose whole blocks drift least from the weights, per slot; the shortest of equals.

    Weights that are fractions of a period in this range are met exactly.  For
    others the drift over 100 periods of ``shortest`` stays below one block.
    """
    total = sum(w for w in weights.values() if w > 0)
    lengths = np.arange(shortest, max(shortest, longest) + 1)
    drift = np.zeros(len(lengths))
    for weight in weights.values():
        if weight > 0:
            exact = lengths * (weight / total)
            drift = np.maximum(drift, np.abs(np.maximum(1, np.rint(exact)) - exact) / lengths)
    return int(lengths[np.argmin(drift.round(12))])


def fair_schedule(blocks: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source's blocks in one period, earliest deadline first among released blocks."""
    period = sum(blocks.values())
    releases = sorted((k * period // n, -(-(k + 1) * period // n), str(source), source)
                      for source, n in blocks.items() for k in range(n))
    slots: dict[str | None, list[int]] = {source: [] for source in blocks}
    waiting: list[tuple] = []
    upcoming = iter(releases)
    nearest = next(upcoming, None)
    for slot in range(period):
        while nearest and nearest[0] <= slot:
            heapq.heappush(waiting, nearest[1:])
            nearest = next(upcoming, None)
        slots[heapq.heappop(waiting)[2]].append(slot)
    return slots


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.7) -> dict[str | None, float]:
    """Target weights that lift small sources: the number of documents to a power below 1."""
    return {r[0]: r[1] ** power for r in docs.groupBy(source).count().collect()}


def mix(docs: DataFrame, weights: Mapping[str | None, float], source: str = "source", key: str = "doc_id",
        block_rows: int = BLOCK_ROWS, period: int = PERIOD) -> DataFrame:
    """``docs`` with ``block`` (number in its source) and ``position`` in the mix, to sort or cut by.

    Every document of a source with a positive weight appears once, in an order
    drawn by a hash of ``key``; documents of other sources are left out.  Once a
    source has no blocks left its slots stay empty, and the others keep their
    weights relative to each other.  Null is a source of its own if it has a
    weight.  Rows that repeat a key stay apart.  Existing columns of the two
    names are replaced.
    """
    blocks = blocks_per_period(weights, fitting_period(weights, period))
    slots = fair_schedule(blocks)
    length = sum(blocks.values())
    schema = T.StructType([T.StructField("_source", docs.schema[source].dataType), T.StructField("_slots", T.ArrayType(T.IntegerType()))])
    # One row for each source and one number for each slot: at most LONGEST_PERIOD of them, or ten for each source if that is more.
    # As an Arrow table it reaches Spark without Python workers, which would stay in memory beside those of other stages.
    rows = pa.table({"_source": list(slots), "_slots": pa.array(list(slots.values()), pa.list_(pa.int32()))})
    table = F.broadcast(docs.sparkSession.createDataFrame(rows, schema))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("block", "position")]
    buckets = max(1, -(-docs.count() // BUCKET_ROWS))
    drawn = F.xxhash64(F.lit("order"), F.col(key))
    spread = (docs.select(*others, drawn.alias("_draw"))
              .withColumn("_bucket", F.pmod(F.shiftright("_draw", 20), F.lit(buckets))))
    # Row numbers of a large source come from its buckets: the rows of earlier buckets, plus the rank in its own.
    sizes = spread.groupBy(F.col(source).alias("_of"), F.col("_bucket").alias("_b")).count()
    before = sizes.withColumn("_before", F.sum("count").over(Window.partitionBy("_of").orderBy("_b")) - F.col("count"))
    ranked = spread.withColumn("_rank", F.row_number().over(Window.partitionBy(source, "_bucket").orderBy("_draw", key)) - 1)
    row = F.col("_before") + F.col("_rank")
    block, share = F.col("block"), F.size("_slots")
    slot = F.floor(block / share) * length + F.element_at("_slots", (block % share + 1).cast("int"))
    return (ranked.join(before.drop("count"), F.col(source).eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_b")))
            .join(table, F.col(source).eqNullSafe(F.col("_source")))
            .select(*others, F.floor(row / block_rows).alias("block"), (row % block_rows).alias("_place"), "_slots")
            .select(*others, "block", (slot * block_rows + F.col("_place")).cast("long").alias("position")))
