"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one representative for each group.

Every vector lives in the cell of its nearest centroid and visits each cell of a
smaller number in which a linked vector may live.  Residents and visitors are
compared in blocks, so a crowded cell becomes more tasks, not a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.components import connected_components
from peakwatch.llm.tables import materialise

CELL_ROWS = 2000
HOST_ROWS = 2000
GUEST_ROWS = 3000
CERTAINTY = 4.0
SAMPLE_ROWS = 20_000


def spherical_kmeans(sample: np.ndarray, cells: int, steps: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centroids of unit vectors; a cell that runs empty keeps its centroid."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(steps):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(sample, -(-len(sample) // 2000))])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit rows in double precision."""
    rows = np.stack([np.asarray(v, float) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def reaches(centroids: np.ndarray, sample: np.ndarray, threshold: float, certainty: float) -> np.ndarray:
    """How strongly a vector may prefer its cell (row) to another (column) and still have links there.

    A linked vector differs by at most the sine of the threshold's angle, and
    lives elsewhere only if that difference, seen along the line between the
    two centroids, outweighs the preference.  The differences are taken to
    spread over the dimensions evenly or as the sampled vectors do, whichever
    puts more on that line, so vectors that use few of their dimensions look
    further.  ``certainty`` counts standard deviations; from the square root of
    the dimensions on, all of the difference may lie on the line.
    """
    centred = sample - sample.mean(axis=0)
    seen = centroids @ centred.T / max(np.linalg.norm(centred), 1e-300)
    spread, distance = (np.sqrt(np.maximum(0, np.add.outer(np.diag(g), np.diag(g)) - 2 * g)) for g in (seen @ seen.T, centroids @ centroids.T))
    likely = certainty * np.maximum(spread, distance / np.sqrt(centroids.shape[1]))
    return np.minimum(distance, likely) * np.sqrt(max(0.0, 1 - threshold ** 2)) + 1e-9


def cells_of(unit: np.ndarray, centroids: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
    """For each unit vector its home cell, followed by the cells of smaller numbers within its ``reaches``."""
    found = []
    for at in range(0, len(unit), 1000):
        near = unit[at:at + 1000] @ centroids.T
        home = near.argmax(axis=1)
        preference = near.max(axis=1, keepdims=True) - near
        visited = (preference <= reach[home]) & (np.arange(len(centroids)) < home[:, None])
        found += [np.concatenate([[h], np.flatnonzero(v)]).astype(np.int32) for h, v in zip(home, visited)]
    return found


def block_links(batch: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``node``, ``links`` and ``root`` for the hosts and guests of one cell that are compared together.

    Hosts are residents of the cell; guests are its residents and visitors.  Two
    residents meet twice, and count where the host is the smaller node.
    ``root`` is the smallest node connected by the pairs found here.
    """
    batch = batch.sort_values("node", ignore_index=True)
    unit, nodes = _matrix(batch["vector"]), batch["node"].to_numpy()
    copies, visitor = batch["copies"].to_numpy(), batch["visitor"].to_numpy(bool)
    first, second = np.flatnonzero(batch["host"]), np.flatnonzero(~batch["host"].to_numpy(bool))
    a, b = np.nonzero(unit[first] @ unit[second].T >= threshold)
    a, b = first[a], second[b]
    keep = visitor[b] | (nodes[a] < nodes[b])
    a, b = a[keep], b[keep]
    links = np.bincount(a, copies[b], len(batch)) + np.bincount(b, copies[a], len(batch))
    root = np.arange(len(batch))
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (before == root).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": nodes[root[linked]]})


def near_duplicates(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", threshold: float = 0.95,
                    cell_rows: int = CELL_ROWS, certainty: float = CERTAINTY) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Links join vectors with a cosine of at least ``threshold``.  Vectors that
    are null, empty or zero, or hold null or non-finite components, link with
    nothing, as do vectors of different lengths.  Equal vectors are compared
    once and count as often as they occur.  The centroids come from a bounded
    sample of ``SAMPLE_ROWS`` vectors; all vectors are indexed and compared.
    ``certainty`` says how far around its cell a vector looks for links (see
    ``reaches``); from the square root of the dimensions on, none can be missed.
    A null key is its own component.
    """
    value = F.col("vector")
    usable = F.coalesce(F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    good = rows.where(usable & F.col("id").isNotNull())
    nodes = materialise(good.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    sizes = {r[0]: r[1] for r in nodes.groupBy(F.size("vector")).count().collect()}
    found = None
    for length, count in sorted(sizes.items()):
        part = _cell_links(nodes.where(F.size("vector") == length), count, threshold, cell_rows, certainty)
        found = part if found is None else found.unionAll(part)
    result = rows.select(F.col("id"), F.when(usable & F.col("id").isNotNull(), value).alias("vector"))
    if found is None:
        return result.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialise(found)
    groups = connected_components(found.select("node", "root"), "node", "root").withColumnRenamed("node", "member")
    links = found.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "linked")
    known = (nodes.join(links, F.col("node") == F.col("linked"), "left").join(groups, F.col("node") == F.col("member"), "left")
             .select(F.col("vector").alias("of"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return result.join(known, F.col("vector") == F.col("of"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _cell_links(nodes: DataFrame, count: int, threshold: float, cell_rows: int, certainty: float) -> DataFrame:
    """``block_links`` over all cells of vectors of one length."""
    share = min(1.0, SAMPLE_ROWS / count)
    draw = F.pmod(F.xxhash64(F.lit("cells"), "node"), F.lit(1_000_000)) / 1_000_000
    sample = [r[0] for r in nodes.where(draw <= share).select("vector").collect()]
    cells = max(1, min(-(-count // cell_rows), max(1, len(sample) // 8)))
    known = _matrix(pd.Series(sample or [nodes.first()[0]]))
    centroids = spherical_kmeans(known, cells)
    reach = reaches(centroids, known, threshold, certainty)

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(cells_of(_matrix(batch), centroids, reach))

    placed = materialise(nodes.withColumn("cells", F.pandas_udf(place, "array<int>")("vector")))
    guests = placed.select("node", "vector", "copies", F.posexplode("cells").alias("nth", "cell")).withColumn("visitor", F.col("nth") > 0)
    # One row for each cell: how many blocks its residents and its guests fill.
    sizes = guests.groupBy("cell").agg(
        F.ceil(F.count(F.when(~F.col("visitor"), 1)) / HOST_ROWS).cast("int").alias("host_blocks"),
        F.ceil(F.count("*") / GUEST_ROWS).cast("int").alias("guest_blocks"))
    dealt = guests.join(F.broadcast(sizes), "cell")

    def in_blocks(rows: DataFrame, own: str, other: str, is_host: bool) -> DataFrame:
        """Each row in one of its side's blocks, once for each block of the other side."""
        return (rows.where(F.col("host_blocks") > 0)
                .withColumn(f"{own}_block", F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .select("node", "vector", "copies", "visitor", F.lit(is_host).alias("host"), "cell", "host_block", "guest_block"))

    spread = in_blocks(dealt.where(~F.col("visitor")), "host", "guest", True).unionAll(in_blocks(dealt, "guest", "host", False))
    kind = nodes.schema["node"].dataType.simpleString()
    return spread.groupBy("cell", "host_block", "guest_block").applyInPandas(
        lambda batch: block_links(batch, threshold), f"node {kind}, links long, root {kind}")
