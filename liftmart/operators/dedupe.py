"""Collapsing re-delivered rows.

Several raw tables carry exact copies of rows (re-delivered touches, sessions,
payments, order lines, assignments). Each table has an identity key whose
equal rows are copies of one another, so the distinct rows of
``key + the columns a job uses`` are exactly the distinct full rows projected
to those columns. Deduplicating on that narrow projection keeps column
pruning at the scan and shuffles only the bytes the job needs; the map-side
partial aggregate of ``dropDuplicates`` also drops most copies before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Identity key per raw table: rows equal in these columns are copies.
IDENTITY_KEYS: dict[str, tuple[str, ...]] = {
    "shoppers": ("customer_id",),
    "purchases": ("order_id",),
    "basket_lines": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "touchpoints": ("session_id",),
    "web_sessions": ("session_id",),
    "assignments": ("customer_id", "experiment_id"),
    "campaigns": ("campaign_id",),
    "products": ("product_id",),
    "leads": ("mql_id",),
    "deals": ("mql_id",),
}


def distinct_rows(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One copy of every distinct row of ``table``, projected to ``columns``.

    The identity key is kept through the distinct so that two different rows
    that agree on ``columns`` stay two rows; it is dropped afterwards unless
    asked for.
    """
    key = IDENTITY_KEYS.get(table)
    if key is None:
        return df.select(*columns).dropDuplicates()
    key = [k for k in key if k in df.columns]
    wanted = list(dict.fromkeys([*key, *columns]))
    deduped = df.select(*wanted).dropDuplicates()
    return deduped.select(*columns)


def distinct_full_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) collapse to one."""
    return df.dropDuplicates()
