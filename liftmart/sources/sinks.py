"""Writing tables and reports."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from liftmart.functions.timeparse import UNREADABLE
from liftmart.sources.versions import current_version, new_version


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Make ``df`` the current version of the table at ``path``, as Parquet or headered CSV, and return it as stored.

    Until it is complete, and if the job stops, readers get the version before.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    with refused_times(), new_version(df.sparkSession, path) as folder:
        df.write.options(header=True).partitionBy(*partition_by or []).format(fmt).save(folder)
    return read_saved(df.sparkSession, path, fmt)


def read_saved(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a table that ``write_table`` wrote; ``FileNotFoundError`` when there is none.

    CSV comes back as text.
    """
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table under {path}")
    return spark.read.options(header=True).format(fmt).load(folder)


class UnreadableTimeError(ValueError):
    """A table holds an event time that is neither empty nor a real date and time."""


@contextmanager
def refused_times() -> Iterator[None]:
    """Turn the failure of a job over an unreadable time into an :class:`UnreadableTimeError` that says where it is."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        found = re.search(rf"\S+ {UNREADABLE}: .*", str(error))
        if found:
            raise UnreadableTimeError(found[0]) from error
        raise


def write_report(df: DataFrame, path: str) -> None:
    """Make a small report the current version at ``path``, as one JSON document per row.

    NULL fields are written as ``null`` rather than dropped, so an undefined
    statistic is explicit; NaN never reaches the file because report columns
    are computed with ``try_divide`` and guarded square roots.
    """
    with new_version(df.sparkSession, path) as folder:
        df.coalesce(1).write.option("ignoreNullFields", False).json(folder)


def read_report(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    """Read a report written by :func:`write_report` back as dictionaries."""
    return [json.loads(row["value"]) for row in read_saved(spark, path, "text").collect()]


def clean_json_value(value: Any) -> Any:
    """NaN and infinities become None, recursively, for JSON metadata files."""
    if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
        return None
    if isinstance(value, dict):
        return {k: clean_json_value(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [clean_json_value(v) for v in value]
    return value
