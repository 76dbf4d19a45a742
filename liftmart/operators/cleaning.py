"""Typing raw date texts, collapsing re-delivered touches, and quarantining bad touches.

Date cleaning is a single projection per table: every raw text column is
parsed in place by :func:`liftmart.functions.timeparse.parse_timestamp_text`,
so the job is one narrow scan-project-write stage with no shuffle, and an
unreadable value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftmart.functions.timeparse import parse_timestamp_text, parse_timestamp_text_sql

# Raw date-text columns per table, in the table's column order.
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchases": (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "reviews": ("review_creation_date", "review_answer_timestamp"),
    "leads": ("first_contact_date",),
    "deals": ("won_date",),
}

# Output columns per cleaned table.
CLEAN_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchases": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "reviews": (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ),
    "leads": ("mql_id", "first_contact_date", "landing_page_id", "origin"),
    "deals": ("mql_id", "seller_id", "won_date", "business_segment", "lead_type", "declared_monthly_revenue"),
}


def parse_date_columns(df: DataFrame, table: str) -> DataFrame:
    """The table's output columns with its raw date texts parsed; no row is dropped."""
    dates = DATE_TEXT_COLUMNS[table]
    return df.select(
        *[
            parse_timestamp_text(F.col(name)).alias(name) if name in dates else F.col(name)
            for name in CLEAN_COLUMNS[table]
        ]
    )


def clean_dates_sql(table: str) -> str:
    """DuckDB text of the same cleaning for one table."""
    dates = DATE_TEXT_COLUMNS[table]
    cols = ",\n       ".join(
        f"{parse_timestamp_text_sql(name)} AS {name}" if name in dates else name for name in CLEAN_COLUMNS[table]
    )
    return f"SELECT {cols}\nFROM {table}"


CLEAN_PURCHASE_DATES_SQL = clean_dates_sql("purchases")
CLEAN_REVIEW_DATES_SQL = clean_dates_sql("reviews")
CLEAN_LEAD_DATES_SQL = clean_dates_sql("leads")
CLEAN_DEAL_DATES_SQL = clean_dates_sql("deals")


def dedupe_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """One row per distinct touch: rows equal in every column (NULLs equal) collapse to one.

    ``dropDuplicates`` plans a partial aggregate before the shuffle, so most
    copies are removed on the map side.
    """
    return touchpoints.dropDuplicates()


DEDUPE_TOUCHPOINTS_SQL = "SELECT DISTINCT * FROM touchpoints"

# Problem codes of a touch, in the order they are reported.
TOUCH_PROBLEMS = ("duplicate", "unknown_customer", "null_channel", "null_campaign", "unknown_campaign", "null_cost")


def touch_problems(touchpoints: DataFrame, shoppers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every distinct touch with its copy count and the ordered array of its problems.

    Customer and campaign existence are left joins against the distinct key
    sets. The campaign catalogue is small and fixed, so the planner
    broadcasts it from its measured size; the account keys are a shuffle join
    on customer_id, which adaptive execution splits when the guest account
    makes one partition heavy.
    """
    touches = touchpoints.groupBy(*touchpoints.columns).agg(F.count(F.lit(1)).alias("copies"))
    known_customers = shoppers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    known_campaigns = campaigns.select("campaign_id").distinct().withColumn("_known_campaign", F.lit(True))
    joined = touches.join(known_customers, "customer_id", "left").join(known_campaigns, "campaign_id", "left")
    checks = [
        F.when(F.col("copies") > 1, F.lit("duplicate")),
        F.when(F.col("_known_customer").isNull(), F.lit("unknown_customer")),
        F.when(F.col("channel").isNull(), F.lit("null_channel")),
        F.when(F.col("campaign_id").isNull(), F.lit("null_campaign")),
        F.when(F.col("campaign_id").isNotNull() & F.col("_known_campaign").isNull(), F.lit("unknown_campaign")),
        F.when(F.col("cost").isNull(), F.lit("null_cost")),
    ]
    return joined.withColumn("reasons", F.filter(F.array(*checks), lambda r: r.isNotNull())).drop(
        "_known_customer", "_known_campaign"
    )


def problem_report(checked: DataFrame) -> DataFrame:
    """From :func:`touch_problems`: one row per touch with a problem: session_id, customer_id, copies, reasons."""
    return checked.where(F.size("reasons") > 0).select(
        "session_id", "customer_id", F.col("copies").cast("bigint"), "reasons"
    )


def touch_quarantine(touchpoints: DataFrame, shoppers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per distinct touch with at least one problem: session_id, customer_id, copies, reasons."""
    return problem_report(touch_problems(touchpoints, shoppers, campaigns))


def split_touches_from(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) from :func:`touch_problems`.

    Clean holds one copy of every touch whose only problem, if any, is being
    a copy; quarantined holds the touches with any other problem, with their
    copies and reasons.
    """
    bad = F.size(F.filter("reasons", lambda r: r != F.lit("duplicate"))) > 0
    clean = checked.where(~bad).select(*columns)
    quarantined = checked.where(bad)
    return clean, quarantined


def split_touches(touchpoints: DataFrame, shoppers: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) touches; see :func:`split_touches_from`."""
    return split_touches_from(touch_problems(touchpoints, shoppers, campaigns), touchpoints.columns)


TOUCH_QUARANTINE_SQL = """
WITH t AS (SELECT *, count(*) AS copies FROM touchpoints GROUP BY ALL),
     k AS (SELECT DISTINCT customer_id FROM shoppers),
     c AS (SELECT DISTINCT campaign_id FROM campaigns),
     r AS (
        SELECT t.session_id, t.customer_id, CAST(t.copies AS BIGINT) AS copies,
               list_filter([
                   CASE WHEN t.copies > 1 THEN 'duplicate' END,
                   CASE WHEN k.customer_id IS NULL THEN 'unknown_customer' END,
                   CASE WHEN t.channel IS NULL THEN 'null_channel' END,
                   CASE WHEN t.campaign_id IS NULL THEN 'null_campaign' END,
                   CASE WHEN t.campaign_id IS NOT NULL AND c.campaign_id IS NULL THEN 'unknown_campaign' END,
                   CASE WHEN t.cost IS NULL THEN 'null_cost' END], lambda x: x IS NOT NULL) AS reasons
        FROM t LEFT JOIN k ON t.customer_id = k.customer_id
               LEFT JOIN c ON t.campaign_id = c.campaign_id)
SELECT session_id, customer_id, copies, reasons FROM r WHERE len(reasons) > 0
"""


def session_touch_reconciliation(touchpoints: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """One row per session id seen in either table: where it occurs and whether customer and start agree.

    Each side is first reduced to one row per session id (a partial
    aggregate keyed by session_id) holding the smallest and largest customer
    and time; "all pairs agree" is then exactly "both sides hold a single
    value and it is the same", so the full outer join is one-to-one.
    """
    touch_side = touchpoints.groupBy("session_id").agg(
        F.min("customer_id").alias("t_cmin"), F.max("customer_id").alias("t_cmax"),
        F.min("touch_timestamp").alias("t_smin"), F.max("touch_timestamp").alias("t_smax"),
        F.count(F.lit(1)).alias("t_rows"),
        F.count("customer_id").alias("t_cnn"), F.count("touch_timestamp").alias("t_snn"),
    )
    session_side = web_sessions.groupBy("session_id").agg(
        F.min("customer_id").alias("w_cmin"), F.max("customer_id").alias("w_cmax"),
        F.min("session_start").alias("w_smin"), F.max("session_start").alias("w_smax"),
        F.count(F.lit(1)).alias("w_rows"),
        F.count("customer_id").alias("w_cnn"), F.count("session_start").alias("w_snn"),
    )
    both = touch_side.join(session_side, "session_id", "full_outer")
    in_t = F.col("t_rows").isNotNull()
    in_w = F.col("w_rows").isNotNull()

    def agree(tmin: str, tmax: str, tnn: str, trows: str, wmin: str, wmax: str, wnn: str, wrows: str):
        single = (
            (F.col(tmin) == F.col(tmax)) & (F.col(wmin) == F.col(wmax))
            & (F.col(tnn) == F.col(trows)) & (F.col(wnn) == F.col(wrows))
        )
        return F.when(in_t & in_w, F.coalesce(single & (F.col(tmin) == F.col(wmin)), F.lit(False)))

    return both.select(
        "session_id",
        in_t.alias("in_touches"),
        in_w.alias("in_sessions"),
        agree("t_cmin", "t_cmax", "t_cnn", "t_rows", "w_cmin", "w_cmax", "w_cnn", "w_rows").alias("customer_match"),
        agree("t_smin", "t_smax", "t_snn", "t_rows", "w_smin", "w_smax", "w_snn", "w_rows").alias("start_match"),
    )


SESSION_TOUCH_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT session_id, customer_id, touch_timestamp FROM touchpoints),
     w AS (SELECT DISTINCT session_id, customer_id, session_start FROM web_sessions),
     ids AS (SELECT session_id FROM t UNION SELECT session_id FROM w),
     pairs AS (
        SELECT t.session_id,
               bool_and(coalesce(t.customer_id = w.customer_id, false)) AS cm,
               bool_and(coalesce(t.touch_timestamp = w.session_start, false)) AS sm
        FROM t JOIN w ON t.session_id = w.session_id
        GROUP BY t.session_id)
SELECT ids.session_id,
       ids.session_id IN (SELECT session_id FROM t) AS in_touches,
       ids.session_id IN (SELECT session_id FROM w) AS in_sessions,
       pairs.cm AS customer_match,
       pairs.sm AS start_match
FROM ids LEFT JOIN pairs ON ids.session_id = pairs.session_id
"""
