"""Latest version per key, for append-only tables that allow duplicates.

Stores append every version of a row (replays, re-sent windows, delete
markers) and resolve versions on read. The winner per key is taken with
``max`` over ``struct(order columns..., row)``: a partial aggregate, so each
task reduces its rows per key before the shuffle, and ties are broken by the
whole row, which makes the result independent of input order. Delete markers
are applied only after the winner is chosen, so an older live version never
reappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the highest ``order`` (lexicographic), then the highest row.

    NULL order values rank lowest. Returns ``columns`` (default: all) of the
    winning rows.
    """
    columns = columns or df.columns
    # (has value, value) pairs per order column, so NULLs rank lowest.
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNotNull().alias(f"_h{i}"), F.col(c).alias(f"_o{i}")]
    ranked = F.struct(*fields, F.struct(*[F.col(c) for c in columns]).alias("row"))
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.groupBy(*key_cols).agg(F.max(ranked).alias("_v")).select("_v.row.*")


def drop_deleted(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    return df.where(~F.coalesce(F.col(flag), F.lit(False)))


def compact_log(messages: DataFrame, drop_tombstones: bool = False) -> DataFrame:
    """Keep the last record per (topic, partition, key), as a log cleaner would.

    Records without a key are dropped; key bytes compare exactly. With
    ``drop_tombstones`` a kept record whose value is NULL is removed too.
    """
    keyed = messages.where(F.col("key").isNotNull())
    kept = latest_per_key(keyed, ["topic", "partition", "key"], ["offset"])
    if drop_tombstones:
        kept = kept.where(F.col("value").isNotNull())
    return kept
