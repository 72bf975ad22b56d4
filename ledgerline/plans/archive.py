"""Raw change archive: the unfiltered log in date folders, for replay and back-tests.

The archive keeps every change as captured, duplicates included, under
``year=/month=/day=`` of its capture time (UTC). Re-archiving the same input
replaces those day folders instead of adding rows. A replay reads only the
days up to the last one asked for: the filter is on partition columns, so
later folders are never listed or read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import event_time, ntz_from_millis
from ledgerline.plans.payments import changes_table, current_payments, valid_only
from ledgerline.schemas import TRANSACTION_CHANGES
from ledgerline.session import new_run_dir
from ledgerline.sinks import write_partitioned
from ledgerline.operators.windows import tumbling_totals

PARTS = ["year", "month", "day"]

# The archive read back: every change with its UTC capture date parts.
ARCHIVED_CHANGES_SQL = """SELECT *, CAST(year(make_timestamp(ts_ms * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts_ms * 1000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(ts_ms * 1000)) AS INTEGER) AS day
FROM transaction_changes"""


def with_capture_date(changes: DataFrame) -> DataFrame:
    captured = ntz_from_millis("ts_ms")
    return changes.withColumns(
        {"year": F.year(captured).cast("int"), "month": F.month(captured).cast("int"), "day": F.dayofmonth(captured).cast("int")}
    )


def archive_changes(changes: DataFrame, target: str) -> None:
    """Write the change log to ``target`` partitioned by capture date; re-runs replace days."""
    write_partitioned(with_capture_date(changes), target, PARTS, ["seq"])


def read_archive(spark: SparkSession, target: str, last_day: str | None = None) -> DataFrame:
    """Read the archive, only the day folders up to ``last_day`` (UTC date text) when given."""
    df = spark.read.schema(_archive_schema()).parquet(target)
    if last_day:
        d = dt.date.fromisoformat(last_day)
        y, m, dd = F.col("year"), F.col("month"), F.col("day")
        up_to = (y < d.year) | ((y == d.year) & ((m < d.month) | ((m == d.month) & (dd <= d.day))))
        df = df.where(up_to)
    return df


def _archive_schema():
    from pyspark.sql import types as T

    return T.StructType(TRANSACTION_CHANGES.fields + [T.StructField(p, T.IntegerType()) for p in PARTS])


def replay_minute_revenue(spark: SparkSession, archive: str, first_day: str, last_day: str) -> DataFrame:
    """Complete minute revenue for windows in [first_day, last_day], replayed from the archive."""
    changes = read_archive(spark, archive, last_day).drop(*PARTS)
    valid = valid_only(current_payments(changes))
    totals = tumbling_totals(valid, event_time("transaction_time"), ["merchant_id"], "amount", 60)
    day = F.to_date("window_start")
    in_range = (day >= F.lit(first_day).cast("date")) & (day <= F.lit(last_day).cast("date"))
    return totals.where(in_range).select(
        "window_start", "merchant_id", F.col("total_revenue").cast("decimal(25,2)").alias("total_revenue"), "transaction_count"
    )


def raw_change_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the payment change log by capture date and return the archive read back."""
    target = new_run_dir(spark, "raw_change_archive") + "/changes"
    archive_changes(changes_table(spark, tables_dir), target)
    return read_archive(spark, target)
