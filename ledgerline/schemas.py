"""Declared schemas of the payment tables, change envelopes and outputs.

Streams are read with these schemas (never inferred), and decoded messages are
cast to them, so a file or message written under another layout fails loudly
or is routed to dead letters instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
# Sums of money: Spark widens decimal(15,2) by ten digits when summing.
WIDE_MONEY = T.DecimalType(25, 2)

TRANSACTION_IMAGE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_time", T.LongType()),
        T.StructField("updated_at", T.LongType()),
    ]
)
TRANSACTION_FIELDS = [f.name for f in TRANSACTION_IMAGE.fields]

MERCHANT_IMAGE = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CUSTOMER_IMAGE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def change_log(image: T.StructType) -> T.StructType:
    """Schema of a change log: arrival order, op, both row images, capture time."""
    return T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("ts_ms", T.LongType()),
        ]
    )


TRANSACTION_CHANGES = change_log(TRANSACTION_IMAGE)
MERCHANT_CHANGES = change_log(MERCHANT_IMAGE)

MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ENRICHED_COLUMNS = [
    "transaction_id",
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

ENRICHED = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
    ]
)

ENRICHED_STORE = T.StructType(
    [f if f.name != "transaction_time" else T.StructField("transaction_time", T.TimestampType()) for f in ENRICHED.fields]
    + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

REVENUE_COLUMNS = [
    "window_start",
    "window_end",
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "total_revenue",
    "transaction_count",
]

REVENUE_STORE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("total_revenue", MONEY),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("raw_message", T.BinaryType()),
    ]
)

CUSTOMERS = CUSTOMER_IMAGE
MERCHANTS = MERCHANT_IMAGE

# Declared schema of each stored input table, by table name.
TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "merchants": MERCHANTS,
    "merchant_changes": MERCHANT_CHANGES,
    "transaction_changes": TRANSACTION_CHANGES,
    "topic_messages": MESSAGES,
    "enriched_store": ENRICHED_STORE,
    "revenue_store": REVENUE_STORE,
}
