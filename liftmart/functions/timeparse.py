"""Parsing of raw date texts into TIMESTAMP_NTZ.

A text is readable when, after trimming surrounding white space, it is
``YYYY-MM-DD``, or that date followed by a space or ``T`` and ``HH:MM:SS`` with
optional fractional seconds, and it names a real calendar date and time. A
date alone means midnight. Everything else (NULL, empty, ``n/a``, zero dates,
day-first forms) becomes NULL, or stops the job where a column must be readable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes: ISO date, optionally followed by ' ' or 'T' and a time.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

# Trimmed on both sides: space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"

UNREADABLE = "holds an unreadable time"


def parse_timestamp_text(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from an ISO-like text, NULL when unreadable."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    # try_cast rejects impossible dates (2023-02-30) and times (25:00:00)
    return F.when(trimmed.rlike(ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_timestamp_strict(text: Column | str, name: str) -> Column:
    """TIMESTAMP_NTZ from an ISO-like text; NULL when missing or empty.

    Any other text stops the job that reads it with an error that names the
    column as ``name``. The check is part of the scan: no row is read twice.
    """
    text = F.col(text) if isinstance(text, str) else text
    stated = F.btrim(text, F.lit(WHITE_SPACE)) != ""
    refusal = F.raise_error(F.concat(F.lit(f"{name} {UNREADABLE}: "), text)).cast("timestamp_ntz")
    return F.coalesce(parse_timestamp_text(text), F.when(stated, refusal))


def parse_timestamp_text_sql(column: str) -> str:
    """The same parse as DuckDB SQL text."""
    spaces = " || ".join(f"chr({ord(space)})" for space in WHITE_SPACE)
    trimmed = f"trim({column}, {spaces})"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '{ISO_TIMESTAMP_PATTERN[1:-1]}') "
        f"THEN TRY_CAST({trimmed} AS TIMESTAMP) END"
    )
