"""Small helpers that the text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a few fixed-width columns that may be broadcast: about 40 MB.
BROADCAST_ROWS = 1_000_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df``, whatever characters its name holds."""
    return df["`" + name.replace("`", "``") + "`"]


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``rows`` rows.

    Larger ones are left to a shuffled join, in which Spark splits hot keys.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored
