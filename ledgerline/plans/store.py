"""Jobs over the stored serving tables.

``enriched_store`` and ``revenue_store`` are append-only: replayed batches,
later versions, re-sent windows and delete markers all land as new rows. The
reads here resolve them (latest version per key, deletes applied after the
choice), and the upkeep jobs compact month partitions or rewrite them in key
order so month filters prune folders and key filters skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import floor_ntz, utc_wall, year_month
from ledgerline.operators.versions import drop_deleted, latest_per_key
from ledgerline.schemas import ENRICHED_COLUMNS, REVENUE_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sinks import write_sorted_partitions
from ledgerline.sources.tables import read_table

STORE_COLUMNS = ENRICHED_COLUMNS + ["ingested_at", "is_deleted", "batch_id", "seq"]
PAYMENT_VERSION = ["transaction_time", "seq"]
WINDOW_VERSION = ["ingested_at", "batch_id", "transaction_count", "total_revenue"]

# ---------------------------------------------------------------- DuckDB check queries
_LATEST_PAYMENT = """WITH s AS (SELECT DISTINCT * FROM enriched_store),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_time DESC, seq DESC,
                                   is_deleted DESC, ingested_at DESC, batch_id DESC) AS rn FROM s)"""

LATEST_PAYMENTS_SQL = f"""{_LATEST_PAYMENT}
SELECT transaction_id, customer_id, customer_name, customer_city, merchant_id, merchant_name, merchant_category,
       amount, currency, status, payment_method, transaction_time
FROM r WHERE rn = 1 AND NOT is_deleted"""

_LATEST_WINDOW = """WITH s AS (SELECT DISTINCT * FROM revenue_store),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, merchant_id
                                   ORDER BY ingested_at DESC, batch_id DESC, transaction_count DESC, total_revenue DESC,
                                            window_end DESC, merchant_name DESC, merchant_category DESC) AS rn FROM s)"""

LATEST_WINDOWS_SQL = f"""{_LATEST_WINDOW}
SELECT window_start, window_end, merchant_id, merchant_name, merchant_category, total_revenue, transaction_count
FROM r WHERE rn = 1"""

STORE_DAILY_REVENUE_SQL = f"""{_LATEST_WINDOW}
SELECT CAST(window_start AS DATE) AS day, merchant_id, CAST(sum(total_revenue) AS DECIMAL(25,2)) AS revenue,
       CAST(sum(transaction_count) AS BIGINT) AS payments, CAST(count(*) AS BIGINT) AS windows
FROM r WHERE rn = 1 GROUP BY 1, 2"""

STORE_MINUTE_REVENUE_SQL = f"""{_LATEST_PAYMENT}
SELECT date_trunc('minute', CAST(transaction_time AS TIMESTAMP)) AS window_start, merchant_id,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_revenue
FROM r WHERE rn = 1 AND NOT is_deleted GROUP BY 1, 2"""

MONTHLY_COMPACTION_SQL = """WITH s AS (SELECT DISTINCT *, CAST(year(transaction_time) * 100 + month(transaction_time) AS INTEGER) AS year_month
                 FROM enriched_store),
r AS (SELECT *, row_number() OVER (PARTITION BY year_month, transaction_id ORDER BY transaction_time DESC, seq DESC,
                                   is_deleted DESC, ingested_at DESC, batch_id DESC) AS rn FROM s)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1"""

MONTHLY_REVENUE_SQL = """SELECT *, CAST(year(window_start) * 100 + month(window_start) AS INTEGER) AS year_month FROM revenue_store"""


# ---------------------------------------------------------------- building blocks
def latest_payments(store: DataFrame) -> DataFrame:
    """Latest stored row per payment (highest transaction_time, then seq), deletes applied after."""
    latest = latest_per_key(store, ["transaction_id"], PAYMENT_VERSION, STORE_COLUMNS)
    return drop_deleted(latest)


def latest_windows_of(store: DataFrame) -> DataFrame:
    """One row per (window_start, merchant_id): a re-sent window replaces, never adds."""
    cols = [c for c in store.columns]
    return latest_per_key(store, ["window_start", "merchant_id"], WINDOW_VERSION, cols)


def compact_months(store: DataFrame) -> DataFrame:
    """Per month of transaction_time and payment, the latest row; delete markers stay."""
    with_month = store.withColumn("year_month", year_month(utc_wall("transaction_time")))
    return latest_per_key(with_month, ["year_month", "transaction_id"], PAYMENT_VERSION, STORE_COLUMNS + ["year_month"])


# ---------------------------------------------------------------- jobs
def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored enriched payments as one latest row per payment."""
    return latest_payments(read_table(spark, tables_dir, "enriched_store")).select(*ENRICHED_COLUMNS)


def latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute revenue as one row per window and merchant."""
    return latest_windows_of(read_table(spark, tables_dir, "revenue_store")).select(*REVENUE_COLUMNS)


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per merchant from the stored minute windows, each window counted once."""
    windows = latest_windows_of(read_table(spark, tables_dir, "revenue_store"))
    return windows.groupBy(F.to_date(utc_wall("window_start")).alias("day"), "merchant_id").agg(
        F.sum("total_revenue").cast("decimal(25,2)").alias("revenue"),
        F.sum("transaction_count").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("windows"),
    )


def store_revenue(spark: SparkSession, tables_dir: str, window_seconds: int = 60) -> DataFrame:
    """Revenue per epoch-aligned window of ``window_seconds`` and merchant from stored payments."""
    payments = latest_payments(read_table(spark, tables_dir, "enriched_store"))
    start = floor_ntz(utc_wall("transaction_time"), window_seconds).alias("window_start")
    return payments.groupBy(start, "merchant_id").agg(F.sum("amount").cast("decimal(25,2)").alias("total_revenue"))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` stored enriched rows, without deduplication."""
    return read_table(spark, tables_dir, "enriched_store").limit(n)


def compact_store(store: DataFrame, target: str) -> DataFrame:
    """Write the month-compacted store to ``target`` (partitioned by year_month, sorted by id) and read it back."""
    write_sorted_partitions(compact_months(store), target, ["year_month"], ["transaction_id"])
    return store.sparkSession.read.parquet(target)


def store_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored enriched payments month by month into a new location."""
    target = new_run_dir(spark, "store_compaction") + "/enriched"
    out = compact_store(read_table(spark, tables_dir, "enriched_store"), target)
    return out.select(*STORE_COLUMNS, F.col("year_month").cast("int"))


def store_monthly(df: DataFrame, target: str, time_col: str, keys: list[str]) -> DataFrame:
    """Write every row into one folder per year_month of ``time_col``, sorted by ``keys``; read it back."""
    with_month = df.withColumn("year_month", year_month(utc_wall(time_col)))
    write_sorted_partitions(with_month, target, ["year_month"], keys)
    return df.sparkSession.read.parquet(target)


def write_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the minute revenue table by month in key order and return the stored rows."""
    store = read_table(spark, tables_dir, "revenue_store")
    target = new_run_dir(spark, "write_monthly") + "/revenue"
    out = store_monthly(store, target, "window_start", ["window_start", "merchant_id"])
    return out.select(*store.columns, F.col("year_month").cast("int"))
