"""Repeatable uniform draws from salted MD5 hashes.

``rand(seed)`` depends on partitioning, so it cannot give an assignment that
survives reruns, re-partitioning or added customers. A draw here is the first
eight hex digits of ``md5(salt || key)`` read as an unsigned 32-bit integer and
scaled to [0, 1). Spark and DuckDB compute the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_draw(salt: str, key: Column | str) -> Column:
    """Uniform value in [0, 1) that depends only on ``salt`` and ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def wide_draw(salt: str, key: Column | str) -> Column:
    """A 60-bit integer draw, for ordering many keys with few ties."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_draw_sql(salt: str, key: str) -> str:
    """The same draw as DuckDB SQL text."""
    return (
        f"(CAST(('0x' || substr(md5('{salt}' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT)"
        f" / {TWO_POW_32})"
    )
