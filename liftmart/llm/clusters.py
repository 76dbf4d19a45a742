"""Clusters of vectors around centroids, in exact whole numbers.

With |x - c|² = |x|² - 2xc + |c|², all that a round needs of a vector are its
products with the centroids. They are stored beside it, and when centroids
move, only the components that changed are multiplied and added. Whole numbers
make the sums exact, so results are the same on any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.session import run_dir

#: Components beyond this have no distances that fit into 64 bits.
LARGEST = 1 << 27

STATE = "vec_id long, components array<long>, products array<long>, cluster int, distance long"


@dataclass
class Clustering:
    """``members`` has ``vec_id``, ``cluster`` and ``distance`` (squared); ``centroids`` one row of components for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def whole_vectors(table: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``components``, floor(``scale`` * x) of each, of the vectors that can be clustered."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    return table.where((F.size("embedding") == width) & usable).select(F.col("vec_id").cast("long"), scaled.alias("components"))


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` with the products, clusters and distances that follow when the centroids move from ``before`` to ``after``."""
    change, squares = after - before, (after * after).sum(1)
    changed = [np.flatnonzero(row) for row in change]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = (batch[name].flatten().to_numpy().reshape(len(batch), -1) for name in ("components", "products"))
            products = products.copy()
            for k, columns in enumerate(changed):
                products[:, k] += vectors[:, columns] @ change[k, columns]
            away = (vectors * vectors).sum(1)[:, None] - 2 * products + squares
            nearest = away.argmin(1)
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(after)
            yield pa.record_batch([
                batch["vec_id"], batch["components"], pa.ListArray.from_arrays(bounds, products.ravel()),
                nearest.astype(np.int32), away[np.arange(len(batch)), nearest],
            ], names=["vec_id", "components", "products", "cluster", "distance"])

    return state.select("vec_id", "components", "products").mapInArrow(run, STATE)


def means(members: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; an empty cluster keeps its centroid.

    Sums are made before the shuffle, so one row of each task and cluster is sent.
    """
    sums = [F.sum(F.col("components")[k]).alias(f"sum_{k}") for k in range(centroids.shape[1])]
    after = centroids.copy()
    for cluster, count, *totals in members.groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[cluster] = [total // count for total in totals]
    return after


def cluster_vectors(table: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: str = "1") -> Clustering:
    """Group the vectors in ``vec_id`` and ``embedding`` around ``clusters`` centroids that move ``rounds`` times.

    A component x counts as floor(``scale`` * x). The first centroids are the
    vectors with the smallest SHA-256 of ``seed:vec_id``, in its order; rows
    without an id come last, and of equal ids the smaller vector first. A
    vector belongs to the nearest centroid, of equals to the first. Fewer
    vectors than ``clusters`` give as many clusters as vectors; repeated rows
    count as often as they occur. Left out are null vectors, those without
    exactly ``width`` components, with a null or non-finite one, or with one of
    ``LARGEST`` / ``scale`` or more, whose distances have no 64-bit value.
    Other columns are left out too.
    """
    spark, folder = table.sparkSession, run_dir(table.sparkSession, "clusters")
    vectors = whole_vectors(table, width, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "components").limit(clusters).collect()
    after = np.array([row.components for row in first], np.int64).reshape(-1, width)
    before = np.zeros_like(after)
    state = vectors.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(after)))
    for turn in range(rounds + 1):
        moved(state, before, after).write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{turn}")
        if turn < rounds:
            before, after = after, means(state, after)
    return Clustering(state.select("vec_id", "cluster", "distance"), after)
