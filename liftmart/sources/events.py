"""Loading exported touches and web sessions, whose times are text, all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.sources.sinks import refused_times
from liftmart.sources.tables import EVENT_TIMES, conform, read_table
from liftmart.sources.versions import current_version, new_version


def load_marketing_events(touches: DataFrame, sessions: DataFrame, out: str) -> DataFrame:
    """Write both exports as typed tables into one new version of ``out`` and return their events, one a row.

    Missing and empty times become NULL. Any other time that cannot be read
    stops the load with an ``UnreadableTimeError`` that names table and column;
    then neither table is there, and an earlier load stays current. Each export
    is read once.
    """
    spark = touches.sparkSession
    with refused_times(), new_version(spark, out) as folder:
        for table, export in {"touchpoints": touches, "web_sessions": sessions}.items():
            conform(export, table).write.parquet(f"{folder}/{table}.parquet")
    events = []
    for (table, time), source in zip(EVENT_TIMES.items(), ("touch", "session")):
        typed = read_table(spark, current_version(spark, out), table)
        events.append(typed.select(F.lit(source).alias("source"), "session_id", "customer_id", F.col(time).alias("event_time")))
    return events[0].unionByName(events[1])
