"""Batch jobs over the payment change log.

Every job here starts from ``transaction_changes`` and the two dimension
exports in a folder of Parquet tables, and returns a DataFrame; nothing is
collected. The shared steps:

1. fold the change log into current payments (latest change per id, partial
   aggregation, deletes drop the id);
2. keep valid payments: status exactly 'SUCCESS' and a positive amount;
3. attach customer and merchant attributes by id with left joins, after any
   aggregation by id.

Each job has a DuckDB check query over the same tables (registered as
views under their table names) stating what it returns; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import narrow_money
from ledgerline.functions.predicates import PENDING, REFUNDED, SUCCESS, is_valid_payment
from ledgerline.functions.time import event_millis, event_time, hour_start, minute_start, ntz_from_millis, shift, year_month
from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import lookup_join, semi_join_keys
from ledgerline.operators.windows import signed_totals, table_count, tumbling_totals
from ledgerline.schemas import ENRICHED_COLUMNS, TRANSACTION_FIELDS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table

KEY = "transaction_id"
CUSTOMER_ATTRS = {"full_name": "customer_name", "city": "customer_city"}
MERCHANT_ATTRS = {"merchant_name": "merchant_name", "category": "merchant_category"}

# ---------------------------------------------------------------- DuckDB check queries
# Shared DuckDB fragments: distinct changes, the latest change per payment, the
# current images, and event time floored to milliseconds.
_DISTINCT_CHANGES = "changes AS (SELECT DISTINCT * FROM transaction_changes)"
_LATEST = (
    "latest AS (SELECT *, coalesce(after.transaction_id, before.transaction_id) AS k, "
    "row_number() OVER (PARTITION BY coalesce(after.transaction_id, before.transaction_id) ORDER BY seq DESC) AS rn "
    "FROM changes)"
)
_CURRENT = (
    "cur AS (SELECT after.transaction_id AS transaction_id, after.customer_id AS customer_id, "
    "after.merchant_id AS merchant_id, after.amount AS amount, after.currency AS currency, "
    "after.status AS status, after.payment_method AS payment_method, "
    "after.transaction_time AS transaction_time, after.updated_at AS updated_at, seq AS last_seq, ts_ms AS last_ts_ms "
    "FROM latest WHERE rn = 1 AND op <> 'd' AND after IS NOT NULL)"
)
_VALID = "valid AS (SELECT * FROM cur WHERE status = 'SUCCESS' AND amount > 0)"
CURRENT_PAYMENTS_CTE = f"WITH {_DISTINCT_CHANGES}, {_LATEST}, {_CURRENT}, {_VALID}"


def duck_event_time(micros: str) -> str:
    """DuckDB: epoch microseconds floored to milliseconds, as a timestamp."""
    return f"make_timestamp(({micros} - ((({micros}) % 1000) + 1000) % 1000))"


CURRENT_STATE_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT transaction_id, customer_id, merchant_id, amount, currency, status, payment_method,
       transaction_time, updated_at FROM cur"""

VALID_TRANSACTIONS_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT transaction_id, customer_id, merchant_id, amount, currency, status, payment_method,
       transaction_time, updated_at FROM valid"""

ENRICHED_TRANSACTIONS_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT v.transaction_id, v.customer_id, c.full_name AS customer_name, c.city AS customer_city,
       v.merchant_id, m.merchant_name, m.category AS merchant_category, v.amount, v.currency,
       v.status, v.payment_method, {duck_event_time('v.transaction_time')} AS transaction_time
FROM valid v LEFT JOIN customers c ON c.customer_id = v.customer_id
LEFT JOIN merchants m ON m.merchant_id = v.merchant_id"""

CONFORMED_ENRICHED_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT v.transaction_id, coalesce(v.customer_id, 0) AS customer_id, coalesce(c.full_name, '') AS customer_name,
       coalesce(c.city, '') AS customer_city, coalesce(v.merchant_id, 0) AS merchant_id,
       coalesce(m.merchant_name, '') AS merchant_name, coalesce(m.category, '') AS merchant_category,
       v.amount, coalesce(v.currency, '') AS currency, coalesce(v.status, '') AS status,
       coalesce(v.payment_method, '') AS payment_method, {duck_event_time('v.transaction_time')} AS transaction_time
FROM valid v LEFT JOIN customers c ON c.customer_id = v.customer_id
LEFT JOIN merchants m ON m.merchant_id = v.merchant_id"""

CUSTOMER_LOOKUP_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT p.transaction_id, p.customer_id, c.full_name AS customer_name, c.city AS customer_city
FROM cur p LEFT JOIN customers c ON c.customer_id = p.customer_id"""

MERCHANT_LOOKUP_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT p.transaction_id, p.merchant_id, m.merchant_name, m.category AS merchant_category
FROM cur p LEFT JOIN merchants m ON m.merchant_id = p.merchant_id"""

MINUTE_REVENUE_SQL = f"""{CURRENT_PAYMENTS_CTE},
w AS (SELECT date_trunc('minute', {duck_event_time('transaction_time')}) AS window_start, merchant_id,
             CAST(sum(amount) AS DECIMAL(15,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
      FROM valid GROUP BY 1, 2)
SELECT w.window_start, w.window_start + INTERVAL 1 MINUTE AS window_end, w.merchant_id, m.merchant_name,
       m.category AS merchant_category, w.total_revenue, w.transaction_count
FROM w LEFT JOIN merchants m ON m.merchant_id = w.merchant_id"""

SIGNED_ROWS_CTE = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
s AS (SELECT seq, 1 AS sign, after AS img FROM changes WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
      UNION ALL SELECT seq, -1, before FROM changes WHERE op IN ('u', 'd') AND before IS NOT NULL),
sv AS (SELECT * FROM s WHERE img.status = 'SUCCESS' AND img.amount > 0)"""

SIGNED_MINUTE_REVENUE_SQL = f"""{SIGNED_ROWS_CTE},
w AS (SELECT date_trunc('minute', {duck_event_time('img.transaction_time')}) AS window_start, img.merchant_id AS merchant_id,
             CAST(sum(sign * img.amount) AS DECIMAL(15,2)) AS total_revenue, CAST(sum(sign) AS BIGINT) AS transaction_count
      FROM sv GROUP BY 1, 2)
SELECT w.window_start, w.window_start + INTERVAL 1 MINUTE AS window_end, w.merchant_id, m.merchant_name,
       m.category AS merchant_category, w.total_revenue, w.transaction_count
FROM w LEFT JOIN merchants m ON m.merchant_id = w.merchant_id WHERE w.transaction_count <> 0"""

HOURLY_REVENUE_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT date_trunc('hour', {duck_event_time('transaction_time')}) AS hour_start, merchant_id,
       CAST(sum(amount) AS DECIMAL(15,2)) AS total_revenue
FROM valid GROUP BY 1, 2"""

DAILY_MERCHANT_REVENUE_SQL = f"""{CURRENT_PAYMENTS_CTE},
d AS (SELECT CAST({duck_event_time('transaction_time')} AS DATE) AS day, merchant_id,
             CAST(sum(amount) AS DECIMAL(25,2)) AS revenue, CAST(count(*) AS BIGINT) AS payments
      FROM valid GROUP BY 1, 2)
SELECT d.day, d.merchant_id, m.merchant_name, d.revenue, d.payments
FROM d LEFT JOIN merchants m ON m.merchant_id = d.merchant_id"""

TOP_MERCHANTS_DAILY_SQL = f"""{CURRENT_PAYMENTS_CTE},
d AS (SELECT CAST({duck_event_time('transaction_time')} AS DATE) AS day, merchant_id,
             CAST(sum(amount) AS DECIMAL(25,2)) AS revenue FROM valid GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, merchant_id ASC NULLS LAST) AS INTEGER) AS rank FROM d)
SELECT day, rank, merchant_id, revenue FROM r WHERE rank <= 10"""

TABLE_COUNTS_SQL = f"""{CURRENT_PAYMENTS_CTE}
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'merchants', CAST(count(*) AS BIGINT) FROM merchants
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM cur"""

SIGNED_ROWS_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes)
SELECT seq, op, CAST(1 AS INTEGER) AS sign, unnest(after)
FROM changes WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
UNION ALL
SELECT seq, op, CAST(-1 AS INTEGER) AS sign, unnest(before)
FROM changes WHERE op IN ('u', 'd') AND before IS NOT NULL"""

UPSERT_DELETE_ACTIONS_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
a AS (SELECT seq, coalesce(after.transaction_id, before.transaction_id) AS transaction_id,
             CASE WHEN coalesce(after.status = 'SUCCESS' AND after.amount > 0, false) THEN 'upsert'
                  WHEN coalesce(before.status = 'SUCCESS' AND before.amount > 0, false) THEN 'delete' END AS action
      FROM changes)
SELECT * FROM a WHERE action IS NOT NULL"""

REFUNDED_HISTORY_SQL = """SELECT * FROM transaction_changes
WHERE coalesce(after.transaction_id, before.transaction_id) IN
      (SELECT after.transaction_id FROM transaction_changes WHERE after.status = 'REFUNDED')"""

EVENT_TIME_FIELDS_SQL = f"""WITH changes AS (SELECT DISTINCT * FROM transaction_changes
                 WHERE after IS NOT NULL AND after.transaction_time IS NOT NULL),
e AS (SELECT seq, {duck_event_time('after.transaction_time')} AS event_time,
             (after.transaction_time - ((after.transaction_time % 1000) + 1000) % 1000) // 1000 AS event_millis
      FROM changes)
SELECT seq, event_time, date_trunc('minute', event_time) AS minute_start,
       CAST(year(event_time) * 100 + month(event_time) AS INTEGER) AS year_month,
       event_time + INTERVAL 30 DAY AS expires_at, event_millis
FROM e"""

NEWEST_BY_UPDATE_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
cand AS (SELECT seq, after AS img, false AS is_delete FROM changes WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
         UNION ALL SELECT seq, before, true FROM changes WHERE op = 'd' AND before IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY img.transaction_id ORDER BY img.updated_at DESC NULLS LAST, seq DESC) AS rn FROM cand)
SELECT img.transaction_id AS transaction_id, img.customer_id AS customer_id, img.merchant_id AS merchant_id,
       img.amount AS amount, img.currency AS currency, img.status AS status, img.payment_method AS payment_method,
       img.transaction_time AS transaction_time, img.updated_at AS updated_at
FROM r WHERE rn = 1 AND NOT is_delete"""

ENVELOPE_RULES_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
r AS (SELECT seq, op, CASE
    WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
    WHEN (op IN ('r', 'c') AND NOT (after IS NOT NULL AND before IS NULL))
      OR (op = 'd' AND NOT (before IS NOT NULL AND after IS NULL))
      OR (op = 'u' AND NOT (before IS NOT NULL AND after IS NOT NULL)) THEN 'bad_images'
    WHEN (after IS NOT NULL AND after.transaction_id IS NULL) OR (before IS NOT NULL AND before.transaction_id IS NULL) THEN 'null_id'
    WHEN op = 'u' AND after.transaction_id <> before.transaction_id THEN 'id_mismatch'
    WHEN op = 'u' AND after.transaction_time IS DISTINCT FROM before.transaction_time THEN 'time_changed'
  END AS reason FROM changes)
SELECT * FROM r WHERE reason IS NOT NULL"""


# ---------------------------------------------------------------- building blocks
def changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transaction_changes")


def current_payments(changes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current payments: nine image fields, plus ``last_<c>`` for each ``extra`` change column."""
    live = ch.current_images(changes, KEY, extra)
    return live.select("last.after.*", *[F.col(f"last.{c}").alias(f"last_{c}") for c in extra])


def valid_only(payments: DataFrame) -> DataFrame:
    return payments.where(is_valid_payment())


def enrich(payments: DataFrame, customers: DataFrame, merchants: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach customer and merchant attributes; event time becomes a UTC wall time.

    Returns the twelve enriched columns, then any ``keep`` columns of ``payments``.
    """
    with_customers = lookup_join(payments, customers, "customer_id", CUSTOMER_ATTRS)
    joined = lookup_join(with_customers, merchants, "merchant_id", MERCHANT_ATTRS)
    return joined.withColumn("transaction_time", event_time("transaction_time")).select(*ENRICHED_COLUMNS, *keep)


def attach_merchants(totals: DataFrame, merchants: DataFrame) -> DataFrame:
    return lookup_join(totals, merchants, "merchant_id", MERCHANT_ATTRS)


def minute_revenue(valid: DataFrame, merchants: DataFrame) -> DataFrame:
    """Complete-mode revenue per minute and merchant over valid current payments."""
    totals = tumbling_totals(valid, event_time("transaction_time"), ["merchant_id"], "amount", 60)
    totals = totals.withColumn("total_revenue", narrow_money("total_revenue", what="minute revenue"))
    return attach_merchants(totals, merchants).select(
        "window_start", "window_end", "merchant_id", "merchant_name", "merchant_category", "total_revenue", "transaction_count"
    )


def signed_valid_rows(changes: DataFrame) -> DataFrame:
    """Signed images of distinct changes that pass the payment filter, flattened."""
    return ch.signed_images(changes).where(is_valid_payment("image")).select("seq", "sign", "image.*")


# ---------------------------------------------------------------- jobs
def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment table as of the last change."""
    return current_payments(changes_table(spark, tables_dir))


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments that succeeded with a strictly positive amount."""
    return valid_only(current_state(spark, tables_dir))


def enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-column enriched view of valid current payments."""
    return enrich(
        valid_transactions(spark, tables_dir),
        read_table(spark, tables_dir, "customers"),
        read_table(spark, tables_dir, "merchants"),
    )


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched view projected onto non-nullable serving columns."""
    return conform_enriched(enriched_transactions(spark, tables_dir))


def conform_enriched(df: DataFrame) -> DataFrame:
    """NULL text becomes '' and NULL ids become 0; other values pass unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.coalesce(c, F.lit(""))
        elif f.name in ("customer_id", "merchant_id"):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current payment with its customer's name and city (NULL when unmatched)."""
    payments = current_state(spark, tables_dir).select(KEY, "customer_id")
    return lookup_join(payments, read_table(spark, tables_dir, "customers"), "customer_id", CUSTOMER_ATTRS).select(
        KEY, "customer_id", "customer_name", "customer_city"
    )


def join_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current payment with its merchant's name and category (NULL when unmatched)."""
    payments = current_state(spark, tables_dir).select(KEY, "merchant_id")
    return lookup_join(payments, read_table(spark, tables_dir, "merchants"), "merchant_id", MERCHANT_ATTRS).select(
        KEY, "merchant_id", "merchant_name", "merchant_category"
    )


def merchant_revenue_1min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-mode revenue and payment count per merchant and UTC minute."""
    return minute_revenue(valid_transactions(spark, tables_dir), read_table(spark, tables_dir, "merchants"))


def signed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute revenue from the change stream itself: retractions subtract.

    Needs only one pass over distinct changes and no per-payment state, which
    is what a stream can do; it equals :func:`merchant_revenue_1min`.
    """
    signed = signed_valid_rows(changes_table(spark, tables_dir))
    window_start = minute_start(event_time("transaction_time")).alias("window_start")
    totals = signed_totals(signed, [window_start, "merchant_id"])
    totals = totals.withColumn("total_revenue", narrow_money("total_revenue", what="minute revenue")).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    )
    return attach_merchants(totals, read_table(spark, tables_dir, "merchants")).select(
        "window_start", "window_end", "merchant_id", "merchant_name", "merchant_category", "total_revenue", "transaction_count"
    )


def narrow_money_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue per merchant as ``decimal(15,2)``; a total that does not fit fails the job."""
    valid = valid_transactions(spark, tables_dir)
    totals = valid.groupBy(hour_start(event_time("transaction_time")).alias("hour_start"), "merchant_id").agg(
        F.sum("amount").alias("total_revenue")
    )
    return totals.withColumn("total_revenue", narrow_money("total_revenue", what="hourly revenue"))


def daily_merchant_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue (``decimal(25,2)``) and payment count per UTC day and merchant."""
    valid = valid_transactions(spark, tables_dir)
    daily = valid.groupBy(F.to_date(event_time("transaction_time")).alias("day"), "merchant_id").agg(
        F.sum("amount").cast("decimal(25,2)").alias("revenue"), F.count(F.lit(1)).alias("payments")
    )
    named = lookup_join(daily, read_table(spark, tables_dir, "merchants"), "merchant_id", {"merchant_name": "merchant_name"})
    return named.select("day", "merchant_id", "merchant_name", "revenue", "payments")


def top_merchants_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest revenue on each UTC day.

    Revenue is first reduced to one row per day and merchant; the ranking
    window then sorts only those rows per day, and the filter on the rank lets
    Spark keep at most ``k`` rows per day in each task before the shuffle.
    """
    from pyspark.sql import Window

    valid = valid_transactions(spark, tables_dir)
    daily = valid.groupBy(F.to_date(event_time("transaction_time")).alias("day"), "merchant_id").agg(
        F.sum("amount").cast("decimal(25,2)").alias("revenue")
    )
    w = Window.partitionBy("day").orderBy(F.col("revenue").desc(), F.col("merchant_id").asc_nulls_last())
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int").alias("rank"), "merchant_id", "revenue")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the customer, merchant and current payment tables."""
    return (
        table_count(read_table(spark, tables_dir, "customers"), "customers")
        .unionByName(table_count(read_table(spark, tables_dir, "merchants"), "merchants"))
        .unionByName(table_count(current_state(spark, tables_dir), "transactions"))
    )


def unwrap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed row images: +1 for new images, -1 for old ones."""
    return ch.unwrap_changes(changes_table(spark, tables_dir))


def filter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid-payment filter over the change stream as keyed upserts and deletes."""
    return ch.filter_changes(changes_table(spark, tables_dir), KEY, is_valid_payment)


def apply_update(spark: SparkSession, tables_dir: str, now_us: int = 1775174400000000) -> DataFrame:
    """Confirm every currently pending payment at ``now_us``: one update change each."""
    current = current_payments(changes_table(spark, tables_dir))
    pending = current.where(F.col("status") == F.lit(PENDING)).select(F.struct(*TRANSACTION_FIELDS).alias("image"))
    return ch.update_changes(pending, KEY, {"status": F.lit(SUCCESS), "updated_at": F.lit(now_us).cast("bigint")})


def semi_join_refunded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full change history of every payment that was ever refunded."""
    changes = changes_table(spark, tables_dir)
    keys = changes.where(F.col("after.status") == F.lit(REFUNDED)).select(F.col("after.transaction_id").alias(KEY))
    keyed = changes.withColumn(KEY, ch.change_key(KEY))
    return semi_join_keys(keyed, keys, KEY).select("seq", "op", "before", "after", "ts_ms")


def sample_pending(spark: SparkSession, tables_dir: str, k: int = 1, seed: int = 7) -> DataFrame:
    """``k`` pending current payments, equally likely and repeatable for ``seed``.

    Each candidate gets a pseudo-random rank from a hash of the seed and its
    id; the ``k`` lowest ranks win. Spark keeps ``k`` rows per task before
    the final merge, so no task holds all candidates.
    """
    current = current_payments(changes_table(spark, tables_dir))
    pending = current.where(F.col("status") == F.lit(PENDING))
    rank = F.xxhash64(F.lit(seed), F.col(KEY))
    return pending.orderBy(rank, F.col(KEY)).limit(k).select(*TRANSACTION_FIELDS)


def scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time fields of each change's new image: event time, minute, month, expiry, millis."""
    changes = ch.distinct_changes(changes_table(spark, tables_dir))
    tt = F.col("after.transaction_time")
    base = changes.where(F.col("after").isNotNull() & tt.isNotNull()).select(
        "seq", event_millis(tt).alias("event_millis")
    )
    et = ntz_from_millis("event_millis")
    return base.select(
        "seq",
        et.alias("event_time"),
        minute_start(et).alias("minute_start"),
        year_month(et).alias("year_month"),
        shift(et, "30 DAYS").alias("expires_at"),
        "event_millis",
    )


def latest_by_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest image of each payment by ``updated_at`` (then ``seq``); deletes remove it.

    The group-by form of a deduplicating read: one partial aggregate of
    ``max(struct(updated_at, seq, ...))`` per id, NULL update times ranking
    lowest.
    """
    # Copies of a change are equal, so the maximum needs no removal of them.
    changes = changes_table(spark, tables_dir)
    cand = changes.select(
        "seq",
        F.when(F.col("op").isin(*ch.AFTER_OPS), F.col("after")).when(F.col("op") == "d", F.col("before")).alias("img"),
        (F.col("op") == "d").alias("is_delete"),
    ).where(F.col("img").isNotNull())
    version = F.struct(
        F.col("img.updated_at").isNotNull().alias("has_time"),
        F.col("img.updated_at").alias("updated_at"),
        F.col("seq"),
        F.col("is_delete"),
        F.col("img"),
    )
    latest = cand.groupBy(F.col("img.transaction_id").alias("_id")).agg(F.max(version).alias("v"))
    return latest.where(~F.col("v.is_delete")).select("v.img.*")


CLEAN = "ok"


def validate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the changes that break the envelope rules; return them with the first rule broken.

    The checked log is written once, split by reason; the breaking rows are
    read back from the quarantine folders and the clean ones stay available
    downstream (:func:`quarantine_changes`).
    """
    target = new_run_dir(spark, "validate_changes") + "/checked"
    quarantine_changes(changes_table(spark, tables_dir), target)
    stored = spark.read.parquet(target)
    return stored.where(F.col("reason") != F.lit(CLEAN)).select("seq", "op", "reason")


def quarantine_changes(changes: DataFrame, quarantine_path: str) -> DataFrame:
    """Write breaking changes to a quarantine table; return the clean ones.

    The checked changes are written once to ``quarantine_path`` with their
    reason, partitioned by ``reason``, and the clean rows are read back from
    the same write, so the rule is evaluated once. Clean rows sit in the
    ``reason=ok`` folder; every other folder is a quarantine.
    """
    checked = ch.validate_changes(changes, KEY, "transaction_time")
    checked.withColumn("reason", F.coalesce("reason", F.lit(CLEAN))).write.mode("overwrite").partitionBy("reason").parquet(
        quarantine_path
    )
    stored = changes.sparkSession.read.parquet(quarantine_path)
    return stored.where(F.col("reason") == F.lit(CLEAN)).drop("reason")
