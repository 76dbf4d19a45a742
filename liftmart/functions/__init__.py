"""Column expressions shared by the operators.

Each helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation. Several also have a SQL text form
used by the warehouse queries, written to run unchanged in Spark SQL and in
DuckDB.
"""

from liftmart.functions.days import whole_days, whole_days_sql
from liftmart.functions.hashing import unit_draw, unit_draw_sql
from liftmart.functions.naming import channel_slug, slug_of
from liftmart.functions.normal import two_sided_p, two_sided_p_sql
from liftmart.functions.timeparse import parse_timestamp_text, parse_timestamp_text_sql

__all__ = [
    "channel_slug",
    "parse_timestamp_text",
    "parse_timestamp_text_sql",
    "slug_of",
    "two_sided_p",
    "two_sided_p_sql",
    "unit_draw",
    "unit_draw_sql",
    "whole_days",
    "whole_days_sql",
]
