"""Mixing the sources of a corpus to target weights, by repeating or thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftmart.functions.hashing import unit_draw
from liftmart.session import ensure_checkpoint_dir

#: A source's words are repeated so many times at most.
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Up to so many sources are sent to every executor; beyond that the join shuffles.
BROADCAST_SOURCES = 10_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the whole corpus by them. No target exceeds ``MOST_REPEATS`` times its
    source; what that leaves goes to the others by weight. Only the sums per
    source are ordered, never documents.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double").alias("weight"),
        (F.lit(MOST_REPEATS) * F.col("source_size")).alias("cap"),
    )
    # sources meet their caps in the order of cap / weight, so sums over the earlier ones tell who is capped
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    before = weighted.select(
        "*",
        (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))).alias("left"),
        (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))).alias("left_weight"),
    ).withColumn("capped", F.col("cap") * F.col("left_weight") <= F.col("left") * F.col("weight"))
    # the first source below its cap has what is left to share
    share = F.max(F.when(~F.col("capped"), F.struct(F.col("left_weight"), (F.col("left") / F.col("left_weight")).alias("each")))).over(everyone)["each"]
    return before.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * share).cast("double").alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: str = "mix") -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    A document of a source whose target is r times its size is taken floor(r)
    times, and once more with the remaining probability, drawn from a hash of
    ``seed`` and ``doc_id``, or the text where there is no id: reruns agree. Null texts count no words; null
    sources are one source. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    ensure_checkpoint_dir(docs.sparkSession)
    targets = source_targets(docs, weights).withColumnRenamed("source", "_source").checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = F.floor(rate) + (unit_draw(seed, F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), "text"), F.lit(""))) < rate - F.floor(rate)).cast("long")
    return (
        docs.join(targets, docs["source"].eqNullSafe(targets["_source"])).drop("_source")
        .withColumn("size", word_count("text")).withColumn("copies", copies)
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` as often as they are taken."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")
