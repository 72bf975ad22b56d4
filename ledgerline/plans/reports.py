"""Operational reports over the payment change log.

Each report is one or two partial aggregates over the current payments or the
distinct changes. Per-payment facts that need a payment's whole history (did
it ever succeed?) are computed in the same ``groupBy(transaction_id)`` that
finds its latest change, so the log is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.predicates import PENDING, REFUNDED, SUCCESS, has_error, is_valid_payment
from ledgerline.functions.time import event_millis, event_time, hour_start, ntz_from_millis, utc_wall
from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import lookup_join
from ledgerline.plans.payments import (
    CURRENT_PAYMENTS_CTE,
    KEY,
    changes_table,
    current_payments,
    duck_event_time,
    valid_transactions,
)
from ledgerline.sources.tables import read_table

# ---------------------------------------------------------------- DuckDB check queries
REFUND_SUMMARY_SQL = f"""{CURRENT_PAYMENTS_CTE},
ever AS (SELECT after.transaction_id AS transaction_id FROM changes
         WHERE after.status = 'SUCCESS' AND after.amount > 0 GROUP BY 1),
s AS (SELECT cur.merchant_id, cur.status, cur.amount FROM cur JOIN ever USING (transaction_id))
SELECT merchant_id, CAST(count(*) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'REFUNDED') AS BIGINT) AS refunded,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'REFUNDED'), 0) AS DECIMAL(25,2)) AS refunded_amount,
       CAST(count(*) FILTER (WHERE status = 'REFUNDED') AS DOUBLE) / count(*) AS refund_rate
FROM s GROUP BY merchant_id"""

PENDING_BACKLOG_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT merchant_id, CAST(count(*) AS BIGINT) AS pending, CAST(sum(amount) AS DECIMAL(25,2)) AS pending_amount,
       min({duck_event_time('transaction_time')}) AS oldest
FROM cur WHERE status = 'PENDING' GROUP BY merchant_id"""

STATUS_TRANSITIONS_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes)
SELECT before.status AS from_status, after.status AS to_status, CAST(count(*) AS BIGINT) AS changes
FROM changes WHERE op = 'u' GROUP BY 1, 2"""

CUSTOMER_SPEND_SQL = f"""{CURRENT_PAYMENTS_CTE},
s AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(25,2)) AS spend,
             CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants,
             min({duck_event_time('transaction_time')}) AS first_payment, max({duck_event_time('transaction_time')}) AS last_payment
      FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, c.full_name, s.payments, s.spend, s.merchants, s.first_payment, s.last_payment
FROM s LEFT JOIN customers c ON c.customer_id = s.customer_id"""

_CONFIRMATIONS = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
c AS (SELECT *, row_number() OVER (PARTITION BY coalesce(after.transaction_id, before.transaction_id) ORDER BY seq) AS rn
      FROM changes WHERE op = 'u' AND before.status = 'PENDING' AND after.status = 'SUCCESS'),
d AS (SELECT after.merchant_id AS merchant_id,
             CAST(after.updated_at - after.transaction_time AS DOUBLE) / 1000000 AS delay FROM c WHERE rn = 1)"""

CONFIRMATION_LATENCY_SQL = f"""{_CONFIRMATIONS}
SELECT merchant_id, CAST(count(delay) AS BIGINT) AS confirmed, avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM d GROUP BY merchant_id"""

PAYMENT_METHOD_MIX_SQL = f"""{CURRENT_PAYMENTS_CTE},
d AS (SELECT CAST({duck_event_time('transaction_time')} AS DATE) AS day, merchant_id, payment_method,
             CAST(sum(amount) AS DECIMAL(25,2)) AS revenue, CAST(count(*) AS BIGINT) AS payments
      FROM valid GROUP BY 1, 2, 3)
SELECT day, merchant_id, payment_method, revenue, payments,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY day, merchant_id) AS DOUBLE) AS revenue_share
FROM d"""

BACKDATED_INSERTS_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
i AS (SELECT seq, after.transaction_id AS transaction_id, after.merchant_id AS merchant_id,
             (after.transaction_time - ((after.transaction_time % 1000) + 1000) % 1000) // 1000 AS event_ms, ts_ms
      FROM changes WHERE op = 'c' AND after IS NOT NULL AND after.transaction_time IS NOT NULL)
SELECT seq, transaction_id, merchant_id, make_timestamp(event_ms * 1000) AS event_time,
       make_timestamp(ts_ms * 1000) AS captured_at, CAST(ts_ms - event_ms AS DOUBLE) / 1000 AS lag_seconds
FROM i WHERE ts_ms - event_ms > 3600000"""

DEAD_LETTER_SUMMARY_SQL = """SELECT source_table, CAST(ingested_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS letters,
       CAST(count(DISTINCT (topic, "partition", "offset")) AS BIGINT) AS distinct_positions,
       min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM dlq_history WHERE octet_length(CAST(error AS BLOB)) > 0 GROUP BY 1, 2"""


# ---------------------------------------------------------------- jobs
def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: payments that succeeded, how many are now refunded, and the money returned."""
    changes = changes_table(spark, tables_dir)
    last = F.struct(F.col("seq"), F.col("op"), F.col("after"))
    per_payment = changes.groupBy(ch.change_key(KEY).alias(KEY)).agg(
        F.max(last).alias("last"), F.max(is_valid_payment("after")).alias("ever_valid")
    )
    live = per_payment.where((F.col("last.op") != "d") & F.col("last.after").isNotNull() & F.col("ever_valid"))
    refunded = F.col("last.after.status") == F.lit(REFUNDED)
    out = live.groupBy(F.col("last.after.merchant_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("succeeded"),
        F.count(F.when(refunded, 1)).alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("last.after.amount"))), F.lit(0)).cast("decimal(25,2)").alias("refunded_amount"),
    )
    return out.withColumn("refund_rate", F.col("refunded").cast("double") / F.col("succeeded"))


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments still pending at the end of the log, per merchant."""
    current = current_payments(changes_table(spark, tables_dir))
    pending = current.where(F.col("status") == F.lit(PENDING))
    return pending.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("pending"),
        F.sum("amount").cast("decimal(25,2)").alias("pending_amount"),
        F.min(event_time("transaction_time")).alias("oldest"),
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (old status, new status) over distinct update changes."""
    updates = ch.distinct_changes(changes_table(spark, tables_dir)).where(F.col("op") == "u")
    return updates.groupBy(F.col("before.status").alias("from_status"), F.col("after.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: valid payments, spend, distinct merchants, first and last payment."""
    valid = valid_transactions(spark, tables_dir).where(F.col("customer_id").isNotNull())
    et = event_time("transaction_time")
    per_customer = valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("spend"),
        F.countDistinct("merchant_id").alias("merchants"),
        F.min(et).alias("first_payment"),
        F.max(et).alias("last_payment"),
    )
    named = lookup_join(per_customer, read_table(spark, tables_dir, "customers"), "customer_id", {"full_name": "full_name"})
    return named.select("customer_id", "full_name", "payments", "spend", "merchants", "first_payment", "last_payment")


def confirmations(changes: DataFrame) -> DataFrame:
    """The first PENDING-to-SUCCESS update of each payment, with its delay in seconds."""
    conf = changes.where(
        (F.col("op") == "u") & (F.col("before.status") == F.lit(PENDING)) & (F.col("after.status") == F.lit(SUCCESS))
    )
    first = conf.groupBy(ch.change_key(KEY).alias(KEY)).agg(F.min(F.struct("seq", "after")).alias("c"))
    delay = (F.col("c.after.updated_at") - F.col("c.after.transaction_time")).cast("double") / F.lit(1_000_000.0)
    return first.select(KEY, F.col("c.after.merchant_id").alias("merchant_id"), delay.alias("delay"))


def confirmation_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: confirmed payments and the mean and maximum confirmation delay."""
    conf = confirmations(changes_table(spark, tables_dir))
    return conf.groupBy("merchant_id").agg(
        F.count("delay").alias("confirmed"), F.avg("delay").alias("mean_seconds"), F.max("delay").alias("max_seconds")
    )


def approx_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per merchant: approximate median, 90th and 99th percentile confirmation delay.

    ``percentile_approx`` keeps a bounded-size summary per merchant in each
    task, so a merchant with a tenth of all payments costs no more memory
    than any other; ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    conf = confirmations(changes_table(spark, tables_dir))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = conf.groupBy("merchant_id").agg(F.count("delay").alias("confirmed"), q.alias("q"))
    return out.select("merchant_id", "confirmed", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paying customers per merchant and UTC hour.

    Counted exactly, as two partial aggregates: first the distinct
    (hour, merchant, customer) triples, then their number per (hour,
    merchant). A HyperLogLog sketch would save the first shuffle but errs on
    small groups (two of four payers hashing to one register), beyond the
    5% this report allows; the exact form spreads a hot merchant's hour over
    its customers just as well.
    """
    valid = valid_transactions(spark, tables_dir).where(F.col("customer_id").isNotNull())
    hour = hour_start(event_time("transaction_time")).alias("hour_start")
    pairs = valid.select(hour, "merchant_id", "customer_id").distinct()
    return pairs.groupBy("hour_start", "merchant_id").agg(F.count(F.lit(1)).cast("double").alias("payers"))


def heavy_hitter_merchants(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    """Merchants carrying at least ``threshold`` of all current valid payments, with their share.

    Counting per merchant is one partial aggregate whose output has one row
    per merchant, far smaller than the payments; the grand total is a scalar
    aggregate of those counts. Shares are exact, which is within any error
    an approximate sketch would be allowed.
    """
    valid = valid_transactions(spark, tables_dir)
    per_merchant = valid.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_merchant.agg(F.sum("n")).first()[0] or 0
    out = per_merchant.select("merchant_id", (F.col("n") / F.lit(max(total, 1))).cast("double").alias("share"))
    return out.where(F.col("share") >= F.lit(threshold))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and merchant, revenue and payments by payment method and each method's revenue share.

    The share window runs over the per-(day, merchant, method) totals, at
    most a handful of rows per day and merchant, never over payments.
    """
    from pyspark.sql import Window

    valid = valid_transactions(spark, tables_dir)
    mix = valid.groupBy(F.to_date(event_time("transaction_time")).alias("day"), "merchant_id", "payment_method").agg(
        F.sum("amount").cast("decimal(25,2)").alias("revenue"), F.count(F.lit(1)).alias("payments")
    )
    day_total = F.sum("revenue").over(Window.partitionBy("day", "merchant_id"))
    return mix.withColumn("revenue_share", F.col("revenue").cast("double") / day_total.cast("double"))


def backdated_inserts(spark: SparkSession, tables_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Inserted payments captured more than ``threshold_ms`` after their event time.

    A back-dated payment lands in a minute window the stream closed long ago,
    so it is both a revenue gap for on-time figures and a fraud signal.
    """
    inserts = ch.distinct_changes(changes_table(spark, tables_dir)).where(
        (F.col("op") == "c") & F.col("after").isNotNull() & F.col("after.transaction_time").isNotNull()
    )
    timed = inserts.select(
        "seq",
        F.col("after.transaction_id").alias("transaction_id"),
        F.col("after.merchant_id").alias("merchant_id"),
        event_millis("after.transaction_time").alias("event_ms"),
        "ts_ms",
    )
    late = timed.where(F.col("ts_ms") - F.col("event_ms") > F.lit(threshold_ms))
    return late.select(
        "seq",
        "transaction_id",
        "merchant_id",
        ntz_from_millis("event_ms").alias("event_time"),
        ntz_from_millis("ts_ms").alias("captured_at"),
        ((F.col("ts_ms") - F.col("event_ms")).cast("double") / F.lit(1000.0)).alias("lag_seconds"),
    )


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dead-letter counts per source table, over rows with a non-empty error."""
    dlq = read_table(spark, tables_dir, "dlq_history").where(has_error("error"))
    return dlq.groupBy("source_table", F.to_date(utc_wall("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("letters"),
        F.countDistinct("topic", "partition", "offset").alias("distinct_positions"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
