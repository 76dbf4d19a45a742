"""Channel names turned into mart column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug_of(channel: str) -> str:
    """Lower-case, with every space turned into an underscore."""
    return channel.lower().replace(" ", "_")


def channel_slug(channel: Column | str) -> Column:
    """Column form of :func:`slug_of`."""
    channel = F.col(channel) if isinstance(channel, str) else channel
    return F.replace(F.lower(channel), F.lit(" "), F.lit("_"))
