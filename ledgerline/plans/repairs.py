"""Repairs of the stored serving tables.

Stored rows are never changed. A repair appends newer versions of the rows that
were wrong, and readers take the newest. Running a repair again finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import narrow_money
from ledgerline.functions.time import floor_ntz, instant_from_ntz, utc_wall
from ledgerline.operators.lookups import lookup_join
from ledgerline.plans.dimensions import current_merchants
from ledgerline.plans.messages import customer_dimension_from_messages
from ledgerline.plans.store import latest_payments, latest_windows_of
from ledgerline.schemas import ENRICHED_COLUMNS, REVENUE_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table
from ledgerline.streaming.store import BatchTable

CUSTOMER_NAMES = {"full_name": "known_customer_name", "city": "known_customer_city"}
MERCHANT_NAMES = {"merchant_name": "known_merchant_name", "category": "known_merchant_category"}
ATTRIBUTES = ["customer_name", "customer_city", "merchant_name", "merchant_category"]


class RepairedTable:
    """A stored table together with the versions that repairs have appended in ``folder``."""

    def __init__(self, stored: DataFrame, folder: str):
        # The writer's batch is the folder of its rows.
        own = T.StructType([f for f in stored.schema.fields if f.name != "batch_id"])
        self.appended = BatchTable(stored.sparkSession, folder, own)
        self.rows = stored.unionByName(self.appended.read().select(stored.columns))

    def append(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the batch after the last one, never with an earlier ingest time; returns them as stored."""
        batch, latest = self.rows.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0)), F.max("ingested_at")).first()
        now = F.greatest(F.date_trunc("second", F.current_timestamp()), F.lit(latest).cast("timestamp"))
        self.appended.write(rows.withColumn("ingested_at", now), batch)
        return self.appended.read_batch(batch)


def fill_attributes(payments: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """The payments with an empty name, city or category that is known by now, filled; the others are left out."""
    lacking = payments.where(" OR ".join(f"{a} = ''" for a in ATTRIBUTES))
    known = lookup_join(lacking, customers, "customer_id", CUSTOMER_NAMES, broadcast=False)
    known = lookup_join(known, merchants, "merchant_id", MERCHANT_NAMES, broadcast=False)
    fills = {a: f"({a} = '' AND coalesce(known_{a}, '') <> '')" for a in ATTRIBUTES}
    found = known.where(" OR ".join(fills.values()))
    filled = {a: F.expr(f"CASE WHEN {fill} THEN known_{a} ELSE {a} END") for a, fill in fills.items()}
    return found.select([filled[c].alias(c) if c in filled else c for c in payments.columns])


def enriched_backfill_job(spark: SparkSession, tables_dir: str, repairs_dir: str | None = None) -> DataFrame:
    """Complete stored payments that were written before their customer or merchant was known.

    ``repairs_dir`` holds the versions that earlier runs appended.
    """
    store = RepairedTable(read_table(spark, tables_dir, "enriched_store"), repairs_dir or new_run_dir(spark, "enriched_backfill"))
    merchants = current_merchants(read_table(spark, tables_dir, "merchants"), read_table(spark, tables_dir, "merchant_changes"))
    repaired = fill_attributes(latest_payments(store.rows), customer_dimension_from_messages(spark, tables_dir), merchants)
    # The higher seq wins among versions with the same event time.
    last = store.rows.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    return store.append(repaired.withColumn("seq", F.monotonically_increasing_id() + F.lit(last + 1))).select(*ENRICHED_COLUMNS)


def corrected_windows(payments: DataFrame, windows: DataFrame) -> DataFrame:
    """The minutes whose stored revenue or count differs from that of ``payments``, as they should be.

    A stored minute without payments is due nothing. A total beyond
    decimal(15,2) fails the job.
    """
    start = instant_from_ntz(floor_ntz(utc_wall("transaction_time"), 60)).alias("window_start")
    due = payments.groupBy(start, "merchant_id").agg(
        F.sum("amount").alias("due"), F.count("*").alias("due_count"), F.max(F.struct("merchant_name", "merchant_category")).alias("names")
    )
    stored = windows.select("window_start", "merchant_id", F.struct("merchant_name", "merchant_category").alias("stored_names"), "total_revenue", "transaction_count")
    both = due.join(stored, ["window_start", "merchant_id"], "full")
    revenue, count = F.coalesce("due", F.lit(0)), F.coalesce("due_count", F.lit(0))
    right = (revenue == F.col("total_revenue")) & (count == F.col("transaction_count"))
    names = F.coalesce("names", "stored_names")
    return both.where(~F.coalesce(right, F.lit(False))).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "merchant_id",
        names["merchant_name"].alias("merchant_name"), names["merchant_category"].alias("merchant_category"),
        narrow_money(revenue, what="minute revenue").alias("total_revenue"), count.alias("transaction_count"),
    )


def revenue_store_repair_job(spark: SparkSession, tables_dir: str, repairs_dir: str | None = None) -> DataFrame:
    """Correct stored minute revenue that misses payments confirmed or refunded after their minute was written.

    ``repairs_dir`` holds the versions that earlier runs appended.
    """
    store = RepairedTable(read_table(spark, tables_dir, "revenue_store"), repairs_dir or new_run_dir(spark, "revenue_repair"))
    payments = latest_payments(read_table(spark, tables_dir, "enriched_store"))
    return store.append(corrected_windows(payments, latest_windows_of(store.rows))).select(*REVENUE_COLUMNS)
