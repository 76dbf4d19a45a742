"""Per-key sequences (next row, position) that stay parallel under a hot key.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of one key
to one task. One account (a guest checkout, a bot) can hold a large share of
all touches, so that task would process it alone. Here rows are partitioned
by ``(key, time bucket)`` instead: the window runs inside each bucket, and a
second, much smaller window over one summary row per ``(key, bucket)`` carries
the values across bucket edges (the first time of the following bucket, the
number of rows in earlier buckets). A hot key spreads over as many tasks as
it has buckets. Results are exact for any bucket width; the width only
changes how the work is split.

Rows with a NULL time sort after every dated row; they share one bucket per
key, keyed by a sentinel so that the equi-joins stay plain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftmart.session import ensure_checkpoint_dir

_NULL_BUCKET = 9_223_372_036_854_775_807
_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 for a TIMESTAMP_NTZ, without time zones."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Order-preserving bucket number of a timestamp; NULL sorts last."""
    width = F.lit(int(bucket_seconds) * 1_000_000)
    micros = epoch_micros(ts)
    return F.coalesce(((micros - F.pmod(micros, width)) / width).cast("bigint"), F.lit(_NULL_BUCKET))


def next_in_sequence(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    out: str,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Add ``out``: the ``ts`` of the next row of the same ``key``.

    Rows are sequenced by ``ts`` ascending with NULL last, ties broken by
    ``tie`` ascending; the last row gets NULL.
    """
    w_in = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc())
    rows = (
        df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
        .withColumn("_next_in_bucket", F.lead(ts).over(w_in))
        .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(w_in).isNull())
    )
    edges = (
        rows.groupBy(key, "_bucket")
        .agg(F.min(ts).alias("_first"))
        .withColumn("_after", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")))
        .select(key, "_bucket", "_after")
    )
    return (
        rows.join(edges, [key, "_bucket"], "left")
        .withColumn(
            out,
            F.when(F.col("_last_in_bucket"), F.col("_after")).otherwise(F.col("_next_in_bucket")),
        )
        .drop("_bucket", "_next_in_bucket", "_last_in_bucket", "_after")
    )


def position_in_sequence(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    out: str,
    bucket_seconds: int = 3_600,
) -> DataFrame:
    """Add ``out``: 1-based position of each row among its ``key``'s rows.

    Rows are sequenced by ``ts`` ascending with NULL last, ties broken by
    ``tie`` ascending.
    """
    w_in = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc())
    rows = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds)).withColumn(
        "_pos_in_bucket", F.row_number().over(w_in)
    )
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(key, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select(key, "_bucket", "_offset")
    )
    return (
        rows.join(offsets, [key, "_bucket"], "inner")
        .withColumn(out, (F.col("_pos_in_bucket") + F.col("_offset")).cast("bigint"))
        .drop("_bucket", "_pos_in_bucket", "_offset")
    )


def totals_before(df: DataFrame, order: Sequence[Column], sums: Sequence[str]) -> DataFrame:
    """``df`` with ``before_<name>`` for each of ``sums``: its total over all rows earlier in ``order``.

    Rows are dealt into ranges of about equal size, whatever their values, and
    stored, so that the ranges stay the same. Only one row for each range is
    ordered by a single task. ``order`` has to tell rows apart.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part").agg(*(F.sum(name).alias(name) for name in sums)).select(
        "_part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_offset_{name}") for name in sums)
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # one row for each shuffle partition
    placed = parts.join(F.broadcast(offsets), "_part")
    before = [(F.col(f"_offset_{name}") + F.coalesce(F.sum(name).over(inside), F.lit(0))).alias(f"before_{name}") for name in sums]
    return placed.select(*df.columns, *before)
