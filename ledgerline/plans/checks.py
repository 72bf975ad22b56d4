"""Integrity checks: the constraints the source database enforces, as jobs.

Parquet accepts any row, so each constraint (primary key, unique email,
foreign key, column type) becomes a job that returns the violating rows.
Each is a partial aggregate or an anti join; none orders or collects a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import fits_broadcast
from ledgerline.plans.payments import CURRENT_PAYMENTS_CTE, KEY, changes_table, current_payments
from ledgerline.sources.tables import read_table

UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z"

# Declared text lengths of the source tables, in characters.
TEXT_LIMITS = {
    "customers": {"full_name": 100, "email": 100, "city": 50},
    "merchants": {"merchant_name": 100, "category": 50},
    "transactions": {"currency": 3, "status": 20, "payment_method": 20},
}

# ---------------------------------------------------------------- DuckDB check queries
DUPLICATE_KEYS_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
ids AS (SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM customers
        UNION ALL SELECT 'merchants', 'merchant_id', CAST(merchant_id AS VARCHAR) FROM merchants
        UNION ALL SELECT 'transactions', 'transaction_id', after.transaction_id FROM changes WHERE op IN ('c', 'r'))
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS occurrences FROM ids
GROUP BY 1, 2, 3 HAVING count(*) > 1 OR value IS NULL
UNION ALL
SELECT 'customers', 'email', email, CAST(count(*) AS BIGINT) FROM customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

ORPHAN_ROWS_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT transaction_id, 'customer_id' AS column_name, customer_id AS value FROM cur
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT transaction_id, 'merchant_id', merchant_id FROM cur
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)"""

TYPE_VIOLATIONS_SQL = f"""{CURRENT_PAYMENTS_CTE},
t AS (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'full_name' AS column_name, full_name AS v, 100 AS lim FROM customers
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'email', email, 100 FROM customers
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'city', city, 50 FROM customers
  UNION ALL SELECT 'merchants', CAST(merchant_id AS VARCHAR), 'merchant_name', merchant_name, 100 FROM merchants
  UNION ALL SELECT 'merchants', CAST(merchant_id AS VARCHAR), 'category', category, 50 FROM merchants
  UNION ALL SELECT 'transactions', transaction_id, 'currency', currency, 3 FROM cur
  UNION ALL SELECT 'transactions', transaction_id, 'status', status, 20 FROM cur
  UNION ALL SELECT 'transactions', transaction_id, 'payment_method', payment_method, 20 FROM cur)
SELECT table_name, row_key, column_name, 'too_long' AS rule, v AS value FROM t WHERE length(v) > lim
UNION ALL
SELECT 'transactions', transaction_id, 'transaction_id', 'bad_uuid', transaction_id FROM cur
WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id, '{UUID_PATTERN}')"""


# ---------------------------------------------------------------- jobs
def _repeats(values: DataFrame, table: str, column: str, null_is_violation: bool) -> DataFrame:
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
    bad = F.col("occurrences") > 1
    if null_is_violation:
        bad = bad | F.col("value").isNull()
    return counted.where(bad).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL primary keys, and non-NULL emails shared by several customers."""
    customers = read_table(spark, tables_dir, "customers")
    merchants = read_table(spark, tables_dir, "merchants")
    inserts = ch.distinct_changes(changes_table(spark, tables_dir)).where(F.col("op").isin(*ch.INSERT_OPS))
    parts = [
        _repeats(customers.select(F.col("customer_id").cast("string").alias("value")), "customers", "customer_id", True),
        _repeats(merchants.select(F.col("merchant_id").cast("string").alias("value")), "merchants", "merchant_id", True),
        _repeats(inserts.select(F.col("after.transaction_id").alias("value")), "transactions", "transaction_id", True),
        _repeats(customers.where(F.col("email").isNotNull()).select(F.col("email").alias("value")), "customers", "email", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _anti(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    keys = parents.select(key).where(F.col(key).isNotNull())
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    return facts.where(F.col(key).isNotNull()).join(keys, on=key, how="left_anti")


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments whose non-NULL customer or merchant id has no parent row."""
    current = current_payments(changes_table(spark, tables_dir)).select(KEY, "customer_id", "merchant_id")
    no_customer = _anti(current, read_table(spark, tables_dir, "customers"), "customer_id").select(
        KEY, F.lit("customer_id").alias("column_name"), F.col("customer_id").alias("value")
    )
    no_merchant = _anti(current, read_table(spark, tables_dir, "merchants"), "merchant_id").select(
        KEY, F.lit("merchant_id").alias("column_name"), F.col("merchant_id").alias("value")
    )
    return no_customer.unionByName(no_merchant)


def _too_long(df: DataFrame, table: str, key: F.Column, limits: dict[str, int]) -> DataFrame:
    entries = F.array(
        *[
            F.when(F.char_length(F.col(c)) > F.lit(n), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, n in limits.items()
        ]
    )
    exploded = df.select(key.alias("row_key"), F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return exploded.select(
        F.lit(table).alias("table_name"), "row_key", F.col("e.column_name").alias("column_name"), F.lit("too_long").alias("rule"), F.col("e.value").alias("value")
    )


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text longer than declared, malformed payment UUIDs; NULLs never violate."""
    customers = read_table(spark, tables_dir, "customers")
    merchants = read_table(spark, tables_dir, "merchants")
    current = current_payments(changes_table(spark, tables_dir))
    bad_uuid = current.where(F.col(KEY).isNotNull() & ~F.col(KEY).rlike(UUID_PATTERN)).select(
        F.lit("transactions").alias("table_name"),
        F.col(KEY).alias("row_key"),
        F.lit(KEY).alias("column_name"),
        F.lit("bad_uuid").alias("rule"),
        F.col(KEY).alias("value"),
    )
    return (
        _too_long(customers, "customers", F.col("customer_id").cast("string"), TEXT_LIMITS["customers"])
        .unionByName(_too_long(merchants, "merchants", F.col("merchant_id").cast("string"), TEXT_LIMITS["merchants"]))
        .unionByName(_too_long(current, "transactions", F.col(KEY), TEXT_LIMITS["transactions"]))
        .unionByName(bad_uuid)
    )
