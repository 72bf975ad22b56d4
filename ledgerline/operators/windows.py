"""Event-time tumbling windows and signed totals.

Totals are grouped by window and entity id, with partial aggregation before
the shuffle, so a hot entity (a merchant with a tenth of all payments) is
summed in every task before one row per window reaches the final aggregate.
Descriptive attributes (name, category) are attached after aggregation by id:
a rename in the middle of a window then cannot split its total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import floor_ntz


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tumbling_totals(
    df: DataFrame,
    time_col: Column | str,
    keys: list[str],
    amount_col: Column | str,
    window_seconds: int = 60,
    sum_name: str = "total_revenue",
    count_name: str | None = "transaction_count",
) -> DataFrame:
    """Sum and count per epoch-aligned window of ``window_seconds`` and ``keys``.

    Windows are ``[k*w, (k+1)*w)`` on a UTC wall-time column; empty windows
    give no row. Adds ``window_start`` and ``window_end``.
    """
    start = floor_ntz(time_col, window_seconds).alias("window_start")
    aggs = [F.sum(_c(amount_col)).alias(sum_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(start, *keys).agg(*aggs)
    return out.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS"))


def signed_totals(
    signed: DataFrame,
    group_cols: list[Column | str],
    amount_col: Column | str = "amount",
    sign_col: str = "sign",
    sum_name: str = "total_revenue",
    count_name: str = "transaction_count",
) -> DataFrame:
    """Net totals of signed rows: ``sum(sign * amount)`` and ``sum(sign)``.

    Retractions subtract. Groups whose net count is zero are dropped, so a
    payment that entered and left a window leaves no trace in it.
    """
    out = signed.groupBy(*group_cols).agg(
        F.sum(F.col(sign_col) * _c(amount_col)).alias(sum_name),
        F.sum(F.col(sign_col)).cast("bigint").alias(count_name),
    )
    return out.where(F.col(count_name) != 0)


def merge_totals(
    totals: DataFrame, keys: list[str], sum_name: str = "total_revenue", count_name: str = "transaction_count"
) -> DataFrame:
    """Add up partial totals (one row per batch and key) and drop keys whose net count is zero."""
    out = totals.groupBy(*keys).agg(F.sum(sum_name).alias(sum_name), F.sum(count_name).cast("bigint").alias(count_name))
    return out.where(F.col(count_name) != 0)


def table_count(df: DataFrame, name: str) -> DataFrame:
    """A one-row count of a table, labelled with its name."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
