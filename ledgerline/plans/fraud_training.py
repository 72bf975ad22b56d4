"""The table that a fraud model learns from: reviewed payments with what was known when they appeared.

A payment's current row knows too much: a fraudulent one has often been refunded
since. So everything here is taken from the payment's first image, and the
history of its customer and merchant is counted up to that moment only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import lookup_join
from ledgerline.operators.running import totals_before
from ledgerline.plans.payments import KEY, changes_table
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

HOUR_MS = 60 * 60 * 1000
FIRST_FIELDS = ["customer_id", "merchant_id", "amount", "payment_method", "transaction_time", "updated_at"]
COUNTS = ["customer_payments", "customer_last_hour", "merchant_payments", "merchant_refunds"]


def first_images(changes: DataFrame) -> DataFrame:
    """Each payment as it first appeared, by its lowest-``seq`` insert or snapshot row, with the capture time ``at_ms``."""
    created = changes.where(F.col("op").isin(*ch.INSERT_OPS) & F.col(f"after.{KEY}").isNotNull())
    first = created.groupBy(F.col(f"after.{KEY}").alias(KEY)).agg(F.min(F.struct("seq", "ts_ms", "after")).alias("first"))
    return first.select(KEY, F.col("first.ts_ms").alias("at_ms"), *[F.col(f"first.after.{name}").alias(name) for name in FIRST_FIELDS])


def refunds(changes: DataFrame) -> DataFrame:
    """(merchant_id, at_ms) of each update that refunds a payment."""
    refunded = lambda image: F.col(f"{image}.status").eqNullSafe("REFUNDED")
    found = changes.where((F.col("op") == "u") & refunded("after") & ~refunded("before"))
    return ch.distinct_changes(found).select("after.merchant_id", F.col("ts_ms").alias("at_ms"))


def history_counts(payments: DataFrame, refunded: DataFrame, wanted: DataFrame) -> DataFrame:
    """How much had happened before each ``wanted`` payment: its id and COUNTS.

    Payments and refunds are events of a customer or a merchant. A wanted payment
    asks for the events before it, and a second time for those of its customer
    more than an hour before it. All go through one running total, in which the
    events of a busy merchant spread over many tasks.
    """
    def entries(df: DataFrame, who: str, paid: int, refund: int, asks: str | None = None, shift_ms: int = 0) -> DataFrame:
        known = df.where(F.col(f"{who}_id").isNotNull() & F.col("at_ms").isNotNull())
        return known.select(
            F.lit(who).alias("who"), F.col(f"{who}_id").alias("id"), (F.col("at_ms") - shift_ms).alias("at_ms"),
            (F.col(KEY) if asks else F.lit(None).cast("string")).alias(KEY), F.lit(asks).cast("string").alias("asks"),
            F.lit(paid).cast("bigint").alias("paid"), F.lit(refund).cast("bigint").alias("refunded"),
        )

    events = entries(payments, "customer", 1, 0).unionByName(entries(payments, "merchant", 1, 0)).unionByName(entries(refunded, "merchant", 0, 1))
    points = entries(wanted, "customer", 0, 0, "now").unionByName(entries(wanted, "customer", 0, 0, "hour", HOUR_MS)).unionByName(entries(wanted, "merchant", 0, 0, "now"))
    answers = totals_before(events.unionByName(points), ["who", "id"], "at_ms", ["paid", "refunded"]).where(F.col("asks").isNotNull())
    answer = lambda who, asks, value: F.coalesce(F.max(F.when((F.col("who") == who) & (F.col("asks") == asks), F.col(value))), F.lit(0))
    paid = answer("customer", "now", "paid")
    return answers.groupBy(KEY).agg(
        paid.alias("customer_payments"), (paid - answer("customer", "hour", "paid")).alias("customer_last_hour"),
        answer("merchant", "now", "paid").alias("merchant_payments"), answer("merchant", "now", "refunded").alias("merchant_refunds"),
    )


def training_set(changes: DataFrame, reviews: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per review of a payment that appeared: verdict, first image, customer and merchant, and counts of what came before."""
    payments = write_and_reread(first_images(changes), "first_images")
    wanted = payments.join(reviews.select(KEY), KEY, "left_semi")
    reviewed = reviews.select(KEY, "is_fraud").join(payments, KEY).join(history_counts(payments, refunds(changes), wanted), KEY, "left")
    named = lookup_join(reviewed, customers, "customer_id", {"created_at": "customer_since"})
    named = lookup_join(named, merchants, "merchant_id", {"category": "merchant_category"})
    return named.select(KEY, "is_fraud", *FIRST_FIELDS, "customer_since", "merchant_category", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTS])


def fraud_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reviewed payment with its verdict and what was known when it appeared."""
    tables = [read_table(spark, tables_dir, name) for name in ("fraud_reviews", "customers", "merchants")]
    return training_set(changes_table(spark, tables_dir), *tables)
