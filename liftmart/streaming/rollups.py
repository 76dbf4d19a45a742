"""Per-customer and per-day rollups kept current from arriving touches and sessions.

Each job is one Structured Streaming query over a folder that receives new
Parquet files:

* re-delivered rows are removed with a streaming ``dropDuplicates`` on the
  identity key (session_id); its state holds every key seen, so a copy is
  recognised even when it arrives many batches later, and no watermark ever
  expires a late row;
* the rollup is a streaming aggregation in update mode: min, max, counts and
  sums are kept per key in the state store, and distinct channels as a
  set bounded by the channel catalogue;
* each micro-batch's changed rows are written by ``foreachBatch`` into
  ``<table>/batch_id=<n>``, overwriting that one folder. A batch that is
  replayed after a restart rewrites the same folder, so the table never
  loses or doubles a row; progress and state live in the checkpoint.

:func:`current_rows` reads the table back as one row per key: the row of the
latest batch that changed it. After every hundredth batch the stream stores
these rows, so that a read takes at most a hundred batches of changes into account.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from liftmart.sources.sinks import write_table
from liftmart.sources.versions import current_version

#: Where the current rows of a table are stored, beside it, and after how many batches.
COMPACTED = "-compacted"
COMPACT_EVERY = 100

TOUCH_STREAM_COLUMNS = [
    "customer_id", "session_id", "touch_timestamp", "channel", "campaign_id", "click_flag", "cost", "received_at",
]


def read_arrivals(spark: SparkSession, landing: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land under ``landing`` (sub-folders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def touch_rollup_updates(touches: DataFrame) -> DataFrame:
    """Streaming per-customer touch summary (update mode), copies counted once."""
    distinct = touches.dropDuplicates(["session_id"])
    return distinct.groupBy("customer_id").agg(
        F.min("touch_timestamp").alias("first_touch"),
        F.max("touch_timestamp").alias("last_touch"),
        F.count("channel").alias("num_touches"),
        F.coalesce(F.sum("click_flag"), F.lit(0)).cast("bigint").alias("num_clicks"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).cast("double").alias("total_marketing_cost"),
        F.size(F.collect_set("channel")).cast("bigint").alias("unique_channels"),
    )


def session_rollup_updates(sessions: DataFrame) -> DataFrame:
    """Streaming per-customer session summary (update mode), copies counted once."""
    distinct = sessions.dropDuplicates(["session_id"])
    return distinct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("pages_viewed").cast("double").alias("avg_pages_viewed"),
        F.avg("session_duration_seconds").cast("double").alias("avg_session_duration"),
        F.sum("add_to_cart_flag").cast("bigint").alias("add_to_cart_sessions"),
        F.sum("checkout_started_flag").cast("bigint").alias("checkout_sessions"),
        F.sum("purchase_flag").cast("bigint").alias("purchase_sessions"),
    )


def daily_channel_updates(touches: DataFrame) -> DataFrame:
    """Streaming per (touch day, channel) counts; a late touch updates its own past day."""
    distinct = touches.dropDuplicates(["session_id"])
    return distinct.groupBy(F.to_date("touch_timestamp").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.coalesce(F.sum("click_flag"), F.lit(0)).cast("bigint").alias("clicks"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).cast("double").alias("total_cost"),
    )


def batch_writer(table: str, keys: Sequence[str] = (), compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to ``<table>/batch_id=<n>``.

    With ``keys`` it stores the current row of each key after every so many batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if keys and (batch_id + 1) % compact_every == 0:
            write_table(_latest(batch.sparkSession, table, keys), f"{table}{COMPACTED}")

    return write


def start_rollup(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str] = (),
    compact_every: int = COMPACT_EVERY,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a rollup query in update mode. ``available_now`` drains what has landed and stops;
    otherwise it runs on ``processing_time`` triggers until stopped. ``keys`` are those of the rollup,
    by which its table is compacted."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_writer(table, keys, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row written by the latest batch that changed it."""
    return _latest(spark, table, keys).drop("batch_id")


def _latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current rows with the batch that wrote each."""
    changes = spark.read.parquet(table)
    folder = current_version(spark, f"{table}{COMPACTED}")
    if folder:
        # folders of earlier batches are not opened
        compacted = spark.read.parquet(folder)
        through = compacted.agg(F.max("batch_id")).first()[0]
        changes = changes.where(F.col("batch_id") > through).unionByName(compacted)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")
