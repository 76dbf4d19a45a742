"""Whole days between two timestamps, flooring elapsed time.

30 days and 2 hours is 30; minus one hour is -1. Spark's ``datediff`` counts
calendar boundaries and ``timestampdiff(DAY, ...)`` truncates toward zero, so
neither gives these values. The difference is taken in microseconds on
TIMESTAMP_NTZ values, which involves no time zone, and floored with exact
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def whole_days(start: Column | str, end: Column | str) -> Column:
    """floor((end - start) / 1 day) as BIGINT; NULL when either end is NULL."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def whole_days_sql(start: str, end: str) -> str:
    """The same count as DuckDB SQL text."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / {MICROS_PER_DAY}.0) AS BIGINT)"
