"""Encoding the two outputs as messages.

Enriched payments leave as an upsert topic: the key is the transaction id,
the value the other eleven columns as JSON, and a payment leaving the valid
set sends a NULL value (a delete). Minute revenue leaves as an append-only
topic keyed by window start and merchant. Money travels as a two-place decimal
string and times as ``YYYY-MM-DD HH:MM:SS.mmm`` UTC text; NULL attributes are
written as JSON nulls, not dropped. The messages are stored with a Kafka
record's key and value columns, so ``write.format("kafka")`` can take them
as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.predicates import is_valid_payment
from ledgerline.functions.time import event_time, format_millis
from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import lookup_join
from ledgerline.plans.payments import CUSTOMER_ATTRS, KEY, MERCHANT_ATTRS, changes_table, merchant_revenue_1min
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table

JSON_OPTIONS = {"ignoreNullFields": "false"}
VALUE_COLUMNS = [
    "customer_id",
    "customer_name",
    "customer_city",
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "amount",
    "currency",
    "status",
    "payment_method",
    "transaction_time",
]


def json_bytes(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), JSON_OPTIONS).cast("binary")


def enriched_value(time: F.Column | str) -> F.Column:
    """The value of an enriched payment's message; ``time`` is its event time as UTC wall time."""
    encoded = {"amount": F.col("amount").cast("string"), "transaction_time": format_millis(time)}
    return json_bytes(*[encoded.get(c, F.col(c)).alias(c) for c in VALUE_COLUMNS])


def upsert_messages(changes: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One message per distinct change that enters, changes or leaves the valid set."""
    distinct = ch.distinct_changes(changes)
    after_ok = is_valid_payment("after")
    before_ok = is_valid_payment("before")
    upserts = distinct.where(after_ok).select("seq", "after.*")
    upserts = lookup_join(upserts, customers, "customer_id", CUSTOMER_ATTRS)
    upserts = lookup_join(upserts, merchants, "merchant_id", MERCHANT_ATTRS)
    value = enriched_value(event_time("transaction_time"))
    up = upserts.select("seq", F.col(KEY).cast("binary").alias("key"), value.alias("value"))
    deletes = distinct.where(~after_ok & before_ok).select(
        "seq", F.col("before.transaction_id").cast("binary").alias("key"), F.lit(None).cast("binary").alias("value")
    )
    return up.unionByName(deletes)


def upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and store the enriched payments as keyed upsert messages; return them."""
    messages = upsert_messages(
        changes_table(spark, tables_dir), read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "merchants")
    )
    target = new_run_dir(spark, "upsert_sink") + "/enriched_transactions"
    messages.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("seq", "key", "value")


def revenue_messages(revenue: DataFrame, *more: str) -> DataFrame:
    """Append-only messages of minute revenue rows, keyed by window start and merchant; ``more`` names further columns to keep."""
    key = json_bytes(format_millis("window_start").alias("window_start"), F.col("merchant_id"))
    value = json_bytes(
        format_millis("window_end").alias("window_end"),
        F.col("merchant_name"),
        F.col("merchant_category"),
        F.col("total_revenue").cast("string").alias("total_revenue"),
        F.col("transaction_count"),
    )
    return revenue.select("window_start", "merchant_id", key.alias("key"), value.alias("value"), *more)


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode minute revenue as append-only messages, append them to the topic folder, return them."""
    target = new_run_dir(spark, "append_sink") + "/merchant_revenue_1min"
    revenue_messages(merchant_revenue_1min(spark, tables_dir)).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("window_start", "merchant_id", "key", "value")
