"""Nearest vectors by cosine, found through low-dimensional projections.

Each vector is scaled to length 1 and projected on ``PROJECTED`` random
directions. Projections are normally distributed, hence stable: the squared
distance of two projections is that of the vectors times a chi-square variable
with ``PROJECTED`` degrees of freedom. So once ``k`` candidates are known,
anything nearer than the worst of them has a projection within a known radius,
except with probability ``MISS``.

A kd-tree over the projections, fitted on a sample, deals all vectors into
cells. A query first searches its own cell, then those that its radius
reaches. In a cell it verifies neighbours leaf by leaf, by growing projected
distance, until the chi-square test says that the rest are too far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.hashing import unit_draw
from liftmart.session import ensure_checkpoint_dir

PROJECTED = 8
MISS = 0.02
#: The quantile of the chi-square distribution with 8 degrees of freedom that leaves out MISS.
CHI_SQUARE = 18.168
#: Vectors that the outer tree is fitted on, at most.
SAMPLE = 20_000
#: Vectors in a cell, about, and in a leaf of a cell's own tree.
CELL = 8_000
LEAF = 64

FOUND = "query_id long, vec_id long, score double"
FOUND_TYPE = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def split(points: np.ndarray, size: int) -> list[np.ndarray]:
    """A kd-tree's leaves: rows of ``points``, halved along the widest side until at most ``size`` remain."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argsort(points[rows, axis], kind="stable")]
        todo += [order[: len(order) // 2], order[len(order) // 2 :]]
    return leaves


def cells(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Boxes (lower and upper corners) that fill all space, each with at most ``size`` of ``points``."""
    todo = [(np.arange(len(points)), np.full(PROJECTED, -np.inf), np.full(PROJECTED, np.inf))]
    lows, highs = [], []
    while todo:
        rows, low, high = todo.pop()
        axis = np.ptp(points[rows], axis=0).argmax() if len(rows) else 0
        cut = np.median(points[rows, axis]) if len(rows) else 0.0
        left = points[rows, axis] < cut
        if len(rows) <= size or not left.any():
            lows.append(low)
            highs.append(high)
            continue
        upper, lower = high.copy(), low.copy()
        upper[axis] = lower[axis] = cut
        todo += [(rows[left], low, upper), (rows[~left], lower, high)]
    return np.array(lows), np.array(highs)


def gaps(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    return sum(np.maximum(np.maximum(lows[:, d] - points[:, d, None], points[:, d, None] - highs[:, d]), 0) ** 2 for d in range(PROJECTED))


def nearest(
    queries: np.ndarray, query_ids: np.ndarray, query_points: np.ndarray, bounds: np.ndarray,
    vectors: np.ndarray, ids: np.ndarray, points: np.ndarray, count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``count`` nearest of ``vectors``: query ids, vector ids and cosines.

    ``bounds`` are squared distances within which the answers must lie.
    """
    leaves = split(points, LEAF)
    lows, highs = (np.array([side(points[leaf], axis=0) for leaf in leaves]) for side in (np.min, np.max))
    away = gaps(query_points, lows, highs)
    found = []
    for query, own, gap, bound in zip(queries, query_ids, away, bounds):
        order = np.argsort(gap, kind="stable")
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), 8):
            # nearer ones would have shown up by this projected distance
            if gap[order[at]] > CHI_SQUARE * bound:
                break
            rows = np.concatenate([leaves[k] for k in order[at : at + 8]])
            rows = rows[ids[rows] != own]
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, vectors[rows] @ query)
            keep = np.lexsort((best_ids, -best))[:count]
            best_ids, best = best_ids[keep], best[keep]
            if len(best) == count:
                bound = min(bound, 2 - 2 * best[-1] + 1e-12)
        found.append((np.full(len(best), own), best_ids, best))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def unit_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit`` (the vector at length 1, in double precision) of the usable rows."""
    wide = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    usable = table.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), wide.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = usable.where(finite).where(largest > 0).select("vec_id", F.transform("v", lambda x: x / largest).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.select("vec_id", F.transform("v", lambda x: x / norm).alias("unit"))


def nearest_vectors(table: DataFrame, is_query: str, count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows for every query row of ``vec_id`` and ``embedding``.

    ``is_query`` is an SQL condition on ``vec_id``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine; of equals the smaller id comes
    first. Vectors that are null or zero, or hold a null or non-finite
    component, take no part; of rows with one id each is a candidate. All
    vectors are expected to have the same length. Every row is indexed.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    units = unit_vectors(table)
    total, width = units.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    directions = np.random.default_rng(11).normal(size=(width, PROJECTED))
    sample = units.where(unit_draw("vectors", "vec_id") < min(1.0, SAMPLE / total)).select("unit").toPandas()
    points = np.stack([*sample["unit"], np.zeros(width)]) @ directions
    lows, highs = cells(points, max(1, int(CELL * len(points) / total)))

    @F.pandas_udf("int")
    def own_cell(unit: pd.Series) -> pd.Series:
        return pd.Series(gaps(np.stack(unit) @ directions, lows, highs).argmin(1))

    @F.pandas_udf("array<int>")
    def other_cells(unit: pd.Series, bound: pd.Series) -> pd.Series:
        away = gaps(np.stack(unit) @ directions, lows, highs)
        away[np.arange(len(away)), away.argmin(1)] = np.inf
        return pd.Series([np.flatnonzero(row <= CHI_SQUARE * most).tolist() for row, most in zip(away, bound)])

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return FOUND_TYPE.empty_table()
        wanted, vectors = (np.stack(side.to_numpy()) for side in (queries["unit"], members["member_unit"]))
        found = nearest(wanted, queries["vec_id"].to_numpy(), wanted @ directions, queries["bound"].to_numpy(), vectors, members["member_vec_id"].to_numpy(), vectors @ directions, count)
        return pa.table(found, schema=FOUND_TYPE)

    indexed = units.withColumn("cell", own_cell("unit"))
    queries = indexed.where(is_query).withColumn("bound", F.lit(4.0))
    by_cell = indexed.select(*(F.col(c).alias(f"member_{c}") for c in indexed.columns)).groupBy("member_cell")
    near = queries.groupBy("cell").cogroup(by_cell).applyInArrow(search, FOUND).checkpoint()
    worst = near.groupBy("query_id").agg(F.when(F.count("*") >= count, 2 - 2 * F.min("score") + 1e-12).alias("bound"))
    wide = queries.drop("cell", "bound").join(worst, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "unit", F.coalesce("bound", F.lit(4.0)).alias("bound"))
    further = wide.withColumn("cell", F.explode(other_cells("unit", "bound"))).select("vec_id", "unit", "cell", "bound")
    found = near.unionByName(further.groupBy("cell").cogroup(by_cell).applyInArrow(search, FOUND))
    nearest_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id")))
    return (
        found.groupBy("query_id").agg(F.slice(nearest_first, 1, count).alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "one"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.vec_id", (-F.col("one.away")).alias("score"))
    )
