"""Raw tables by logical name, and the check that they are all there.

A *location* is a folder (any Hadoop-compatible URI) holding one table per
logical name, stored as ``<name>.parquet`` (file or folder), ``<name>`` (a
Parquet folder) or ``<name>.csv`` (headered CSV, read as text and cast by
column name). Parquet is the default; CSV matches exports from an operational
store.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftmart.functions.timeparse import parse_timestamp_strict, parse_timestamp_text

# Every raw table the build, analyze and train jobs need, in load order.
REQUIRED_TABLES = (
    "shoppers",
    "purchases",
    "basket_lines",
    "payments",
    "reviews",
    "products",
    "leads",
    "deals",
    "touchpoints",
    "web_sessions",
    "assignments",
)

# Declared types of the columns the jobs use; other columns pass through.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "shoppers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "purchases": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "basket_lines": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "touchpoints": {
        "customer_id": "string",
        "session_id": "string",
        "touch_timestamp": "timestamp_ntz",
        "channel": "string",
        "campaign_id": "string",
        "campaign_type": "string",
        "impression_flag": "int",
        "click_flag": "int",
        "cost": "double",
        "device_type": "string",
        "geo_region": "string",
        "received_at": "timestamp_ntz",
    },
    "web_sessions": {
        "session_id": "string",
        "customer_id": "string",
        "session_start": "timestamp_ntz",
        "landing_channel": "string",
        "pages_viewed": "bigint",
        "session_duration_seconds": "bigint",
        "add_to_cart_flag": "int",
        "checkout_started_flag": "int",
        "purchase_flag": "int",
    },
    "assignments": {
        "customer_id": "string",
        "experiment_id": "string",
        "variant": "string",
        "assignment_date": "timestamp_ntz",
        "eligibility_flag": "int",
        "exposed_flag": "int",
    },
    "campaigns": {
        "campaign_id": "string",
        "campaign_name": "string",
        "channel": "string",
        "campaign_type": "string",
        "audience_segment": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "creative_type": "string",
        "target_objective": "string",
        "daily_budget": "bigint",
    },
    "leads": {
        "mql_id": "string",
        "first_contact_date": "string",
        "landing_page_id": "string",
        "origin": "string",
    },
    "deals": {
        "mql_id": "string",
        "seller_id": "string",
        "sdr_id": "string",
        "sr_id": "string",
        "won_date": "string",
        "business_segment": "string",
        "lead_type": "string",
        "lead_behaviour_profile": "string",
        "declared_monthly_revenue": "double",
    },
}

#: Times without which an event means nothing: a text that cannot be read as one stops the job.
EVENT_TIMES = {"touchpoints": "touch_timestamp", "web_sessions": "session_start"}


def _candidates(root: str, name: str) -> list[tuple[str, str]]:
    root = root.rstrip("/")
    return [
        (f"{root}/{name}.parquet", "parquet"),
        (f"{root}/{name}", "parquet"),
        (f"{root}/{name}.csv", "csv"),
    ]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast known columns to their declared types; keep the rest as they are.

    Values that do not fit become NULL, except unreadable event times: the job
    that reads one stops with an error naming table and column.
    """
    types = COLUMN_TYPES.get(name, {})
    columns = []
    for field in df.schema.fields:
        wanted = types.get(field.name)
        if wanted is None or field.dataType.simpleString() == wanted:
            columns.append(F.col(field.name))
        elif wanted == "timestamp_ntz" and isinstance(field.dataType, T.StringType):
            strict = EVENT_TIMES.get(name) == field.name
            parsed = parse_timestamp_strict(field.name, f"{name}.{field.name}") if strict else parse_timestamp_text(field.name)
            columns.append(parsed.alias(field.name))
        else:
            columns.append(F.col(field.name).try_cast(wanted).alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by logical name; raises ``FileNotFoundError`` when it is absent or cannot be read.

    Only reviews have line breaks inside CSV fields; files of other tables are split among tasks.
    """
    last_error: Exception | None = None
    for path, fmt in _candidates(root, name):
        try:
            if fmt == "csv":
                df = (
                    spark.read.option("header", True)
                    .option("escape", '"')
                    .option("multiLine", name == "reviews")
                    .csv(path)
                )
            else:
                df = spark.read.parquet(path)
            return conform(df, name)
        except AnalysisException as error:
            last_error = error
        except (PySparkException, Py4JJavaError) as error:
            raise FileNotFoundError(f"table {name!r} cannot be read from {path}") from error
    raise FileNotFoundError(f"table {name!r} not found under {root}") from last_error


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables, failing once with every absent name."""
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            found[name] = read_table(spark, root, name)
        except FileNotFoundError:
            missing.append(name)
    if missing:
        raise MissingTablesError(root, missing)
    return found


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every required table that is absent or cannot be read."""

    def __init__(self, root: str, missing: list[str]):
        self.missing = list(missing)
        super().__init__(f"missing or unreadable raw tables under {root}: {', '.join(self.missing)}")


def source_inventory(
    spark: SparkSession, root: str, names: Iterable[str] = REQUIRED_TABLES
) -> DataFrame:
    """One row per required name: table_name, present, row_count (NULL when absent).

    Row counts come from one aggregate per present table; Parquet answers a
    bare count from file footers without decoding columns.
    """
    return _inventory(spark, root, list(names), {})


def _inventory(spark: SparkSession, root: str, names: list[str], found: dict[str, DataFrame]) -> DataFrame:
    schema = "table_name string, present boolean, row_count bigint"
    parts: list[DataFrame] = []
    for name in names:
        df = found.get(name)
        if df is None:
            try:
                df = read_table(spark, root, name)
            except FileNotFoundError:
                parts.append(spark.createDataFrame([(name, False, None)], schema))
                continue
        parts.append(
            df.select(F.lit(1).alias("one"))
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("present"),
                F.col("row_count").cast("bigint"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def check_raw_sources(
    spark: SparkSession, root: str, names: Iterable[str] = REQUIRED_TABLES
) -> DataFrame:
    """Check every required table; fail once naming all absent ones, else return the inventory.

    Each table is opened once: the frames found while checking are the ones
    the inventory counts.
    """
    names = list(names)
    found: dict[str, DataFrame] = {}
    missing = []
    for name in names:
        try:
            found[name] = read_table(spark, root, name)
        except FileNotFoundError:
            missing.append(name)
    if missing:
        raise MissingTablesError(root, missing)
    return _inventory(spark, root, names, found)
