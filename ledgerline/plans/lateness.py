"""On-time revenue: the minute totals a 5-second event-time watermark lets through.

A streaming job declares its watermark as the highest event time seen minus
5 seconds and ignores changes for windows the watermark has already closed.
These jobs state that rule per change, independent of how a stream happens to
cut its micro-batches: a change is late when

    M - 5 s >= end of its event-time minute - 1 ms

where M is the highest event time of all changes with a lower ``seq`` (valid
or not). M comes from the two-pass running maximum in
:mod:`ledgerline.operators.watermark`; everything else is one pass over the
distinct changes and one partial aggregate, with no join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import narrow_money
from ledgerline.functions.predicates import is_valid_payment
from ledgerline.functions.time import event_millis, ntz_from_millis
from ledgerline.operators import changes as ch
from ledgerline.operators.watermark import max_before
from ledgerline.operators.windows import signed_totals
from ledgerline.plans.payments import KEY, attach_merchants, changes_table, duck_event_time
from ledgerline.sources.tables import read_table

DELAY_MS = 5_000
WINDOW_MS = 60_000

# ---------------------------------------------------------------- DuckDB check queries
_LATE_FLAGS = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
et AS (SELECT *, coalesce(after.transaction_time, before.transaction_time) AS tt,
              (coalesce(after.transaction_time, before.transaction_time)
               - ((coalesce(after.transaction_time, before.transaction_time) % 1000) + 1000) % 1000) // 1000 AS em
       FROM changes),
m AS (SELECT *, max(em) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM et),
f AS (SELECT *, coalesce(mb - 5000 >= (em - ((em % 60000) + 60000) % 60000) + 60000 - 1, false) AS is_late FROM m),
s AS (SELECT seq, is_late, 1 AS sign, after AS img FROM f WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
      UNION ALL SELECT seq, is_late, -1, before FROM f WHERE op IN ('u', 'd') AND before IS NOT NULL),
sv AS (SELECT * FROM s WHERE img.status = 'SUCCESS' AND img.amount > 0)"""

ON_TIME_REVENUE_SQL = f"""{_LATE_FLAGS},
w AS (SELECT date_trunc('minute', {duck_event_time('img.transaction_time')}) AS window_start, img.merchant_id AS merchant_id,
             CAST(sum(sign * img.amount) AS DECIMAL(15,2)) AS total_revenue, CAST(sum(sign) AS BIGINT) AS transaction_count
      FROM sv WHERE NOT is_late GROUP BY 1, 2)
SELECT w.window_start, w.window_start + INTERVAL 1 MINUTE AS window_end, w.merchant_id, m.merchant_name,
       m.category AS merchant_category, w.total_revenue, w.transaction_count
FROM w LEFT JOIN merchants m ON m.merchant_id = w.merchant_id WHERE w.transaction_count <> 0"""

LATE_CHANGES_SQL = f"""{_LATE_FLAGS}
SELECT f.seq, coalesce(f.after.transaction_id, f.before.transaction_id) AS transaction_id,
       coalesce(f.after.merchant_id, f.before.merchant_id) AS merchant_id,
       date_trunc('minute', make_timestamp(f.em * 1000)) AS window_start,
       CAST(sum(sv.sign * sv.img.amount) AS DECIMAL(25,2)) AS revenue_delta, CAST(sum(sv.sign) AS BIGINT) AS count_delta
FROM f JOIN sv ON sv.seq = f.seq
WHERE f.is_late
GROUP BY f.seq, 2, 3, 4"""

REVENUE_RECONCILIATION_SQL = f"""{_LATE_FLAGS},
w AS (SELECT date_trunc('minute', {duck_event_time('img.transaction_time')}) AS window_start, img.merchant_id AS merchant_id,
             CAST(sum(sign * img.amount) AS DECIMAL(25,2)) AS complete_revenue, CAST(sum(sign) AS BIGINT) AS complete_count,
             CAST(coalesce(sum(sign * img.amount) FILTER (WHERE NOT is_late), 0) AS DECIMAL(25,2)) AS on_time_revenue,
             CAST(coalesce(sum(sign) FILTER (WHERE NOT is_late), 0) AS BIGINT) AS on_time_count
      FROM sv GROUP BY 1, 2)
SELECT *, CAST(complete_revenue - on_time_revenue AS DECIMAL(25,2)) AS missing_revenue FROM w
WHERE complete_count <> 0 OR on_time_count <> 0"""

WATERMARK_SQL = """WITH changes AS (SELECT DISTINCT * FROM transaction_changes),
et AS (SELECT seq, (coalesce(after.transaction_time, before.transaction_time)
               - ((coalesce(after.transaction_time, before.transaction_time) % 1000) + 1000) % 1000) // 1000 AS em
       FROM changes),
m AS (SELECT *, max(em) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM et)
SELECT seq, make_timestamp(em * 1000) AS event_time, make_timestamp(wm * 1000) AS watermark,
       coalesce(wm >= (em - ((em % 60000) + 60000) % 60000) + 60000 - 1, false) AS is_late
FROM m"""

# Windows an append-mode stream has emitted once all changes are read.
CLOSED_WINDOWS_SQL = f"""{_LATE_FLAGS},
top AS (SELECT max(em) AS mx FROM f),
w AS (SELECT date_trunc('minute', {duck_event_time('img.transaction_time')}) AS window_start, img.merchant_id AS merchant_id,
             CAST(sum(sign * img.amount) AS DECIMAL(15,2)) AS total_revenue, CAST(sum(sign) AS BIGINT) AS transaction_count
      FROM sv WHERE NOT is_late GROUP BY 1, 2)
SELECT w.window_start, w.window_start + INTERVAL 1 MINUTE AS window_end, w.merchant_id, m.merchant_name,
       m.category AS merchant_category, w.total_revenue, w.transaction_count
FROM w LEFT JOIN merchants m ON m.merchant_id = w.merchant_id, top
WHERE w.transaction_count <> 0
  AND epoch_ms(w.window_start + INTERVAL 1 MINUTE) - 1 <= top.mx - 5000"""


# ---------------------------------------------------------------- building blocks
def change_event_millis(df: DataFrame) -> DataFrame:
    """Add ``event_ms``: the change's event time (new image, else old) in epoch milliseconds."""
    tt = F.coalesce(F.col("after.transaction_time"), F.col("before.transaction_time"))
    return df.withColumn("event_ms", event_millis(tt))


def window_start_ms(ms_col: str) -> F.Column:
    c = F.col(ms_col)
    return c - F.pmod(c, F.lit(WINDOW_MS))


# What lateness and revenue need of an image.
NEEDED = [KEY, "merchant_id", "amount", "status", "transaction_time"]


def flag_late(changes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Distinct changes with ``event_ms``, ``watermark_ms`` and ``is_late``; their images hold only the fields needed here."""
    images = [F.when(F.col(i).isNotNull(), F.struct(*[F.col(f"{i}.{name}") for name in NEEDED])).alias(i) for i in ("before", "after")]
    with_max = max_before(change_event_millis(changes.select("seq", "op", *images)), "seq", "event_ms", "max_before_ms", distinct=True)
    watermark = F.col("max_before_ms") - F.lit(delay_ms)
    window_end = window_start_ms("event_ms") + F.lit(WINDOW_MS)
    late = F.coalesce(watermark >= window_end - F.lit(1), F.lit(False))
    return with_max.withColumn("watermark_ms", watermark).withColumn("is_late", late)


def signed_flagged_rows(flagged: DataFrame) -> DataFrame:
    """Signed valid images of flagged changes, keeping the change's flag and seq."""
    entries = F.array(
        F.when(F.col("op").isin(*ch.AFTER_OPS) & F.col("after").isNotNull(), F.struct(F.lit(1).alias("sign"), F.col("after").alias("image"))),
        F.when(F.col("op").isin(*ch.BEFORE_OPS) & F.col("before").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("image"))),
    )
    exploded = flagged.select(
        "seq", "is_late", "event_ms", "after", "before", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    )
    return exploded.select(
        "seq", "is_late", "event_ms", "after", "before", F.col("e.sign").alias("sign"), F.col("e.image").alias("image")
    ).where(is_valid_payment("image"))


def image_window_start() -> F.Column:
    return ntz_from_millis(window_start_ms_expr(event_millis(F.col("image.transaction_time"))))


def window_start_ms_expr(ms: F.Column) -> F.Column:
    return ms - F.pmod(ms, F.lit(WINDOW_MS))


def on_time_totals(changes: DataFrame, merchants: DataFrame) -> DataFrame:
    rows = signed_flagged_rows(flag_late(changes)).where(~F.col("is_late"))
    totals = signed_totals(
        rows.select(image_window_start().alias("window_start"), F.col("image.merchant_id").alias("merchant_id"), "sign", F.col("image.amount").alias("amount")),
        ["window_start", "merchant_id"],
    )
    totals = totals.withColumn("total_revenue", narrow_money("total_revenue", what="minute revenue")).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    )
    return attach_merchants(totals, merchants).select(
        "window_start", "window_end", "merchant_id", "merchant_name", "merchant_category", "total_revenue", "transaction_count"
    )


# ---------------------------------------------------------------- jobs
def on_time_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute revenue per merchant that ignores changes arriving after their window closed."""
    return on_time_totals(changes_table(spark, tables_dir), read_table(spark, tables_dir, "merchants"))


def late_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late changes with the revenue and count they would have moved."""
    rows = signed_flagged_rows(flag_late(changes_table(spark, tables_dir))).where(F.col("is_late"))
    per_change = rows.groupBy(
        "seq",
        ch.change_key(KEY).alias(KEY),
        F.coalesce(F.col("after.merchant_id"), F.col("before.merchant_id")).alias("merchant_id"),
        ntz_from_millis(window_start_ms("event_ms")).alias("window_start"),
    ).agg(
        F.sum(F.col("sign") * F.col("image.amount")).cast("decimal(25,2)").alias("revenue_delta"),
        F.sum("sign").cast("bigint").alias("count_delta"),
    )
    return per_change


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete and on-time minute revenue side by side, with the revenue the on-time rule misses.

    One aggregate with conditional sums; no join between the two figures.
    """
    rows = signed_flagged_rows(flag_late(changes_table(spark, tables_dir)))
    on_time = ~F.col("is_late")
    delta = F.col("sign") * F.col("image.amount")
    out = rows.groupBy(image_window_start().alias("window_start"), F.col("image.merchant_id").alias("merchant_id")).agg(
        F.sum(delta).cast("decimal(25,2)").alias("complete_revenue"),
        F.sum("sign").cast("bigint").alias("complete_count"),
        F.coalesce(F.sum(F.when(on_time, delta)), F.lit(0)).cast("decimal(25,2)").alias("on_time_revenue"),
        F.coalesce(F.sum(F.when(on_time, F.col("sign"))), F.lit(0)).cast("bigint").alias("on_time_count"),
    )
    out = out.where((F.col("complete_count") != 0) | (F.col("on_time_count") != 0))
    return out.withColumn("missing_revenue", (F.col("complete_revenue") - F.col("on_time_revenue")).cast("decimal(25,2)"))


def stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change with the 5-second watermark in force when it arrived and its lateness."""
    flagged = flag_late(changes_table(spark, tables_dir))
    return flagged.select(
        "seq",
        ntz_from_millis("event_ms").alias("event_time"),
        ntz_from_millis("watermark_ms").alias("watermark"),
        "is_late",
    )


def watermark_backtest(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = (5, 60, 600, 3_600, 86_400)) -> DataFrame:
    """How much minute revenue would go wrong under each watermark delay, in seconds.

    One pass serves all delays: each change knows the longest delay that still
    finds it late, and each window is summed once for every delay.
    """
    flagged = flag_late(changes_table(spark, tables_dir))
    # How far the highest event time had passed the end of the change's window.
    behind = F.col("watermark_ms") + F.lit(DELAY_MS) - (window_start_ms("event_ms") + F.lit(WINDOW_MS - 1))
    entry = lambda ops, image, sign: F.when(F.col("op").isin(*ops) & is_valid_payment(image), F.struct(F.lit(sign).alias("sign"), F.col(image).alias("image")))
    counted = F.array_compact(F.array(entry(ch.AFTER_OPS, "after", 1), entry(ch.BEFORE_OPS, "before", -1)))
    rows = flagged.select(behind.alias("behind"), F.posexplode(counted).alias("place", "row")).select("behind", "place", "row.*")
    amount = F.col("sign") * F.col("image.amount")
    late = {d: F.coalesce(F.col("behind") >= d * 1_000, F.lit(False)) for d in delays}
    sums = [
        F.struct(
            F.lit(d).cast("long").alias("delay_seconds"),
            # A change with two counted images is one late change.
            F.count_if(late[d] & (F.col("place") == 0)).alias("late_changes"),
            F.coalesce(F.sum(F.when(late[d], amount)), F.lit(0)).cast("decimal(25,2)").alias("missed"),
            F.coalesce(F.sum(F.when(late[d], F.col("sign"))), F.lit(0)).alias("missed_count"),
        )
        for d in delays
    ]
    windows = rows.groupBy(image_window_start(), F.col("image.merchant_id")).agg(F.array(*sums).alias("delays")).select(F.inline("delays"))
    total = lambda money: F.coalesce(F.sum(F.when(money > 0, money)), F.lit(0)).cast("decimal(25,2)")
    found = windows.groupBy("delay_seconds").agg(
        F.sum("late_changes").alias("late_changes"),
        F.count_if((F.col("missed") != 0) | (F.col("missed_count") != 0)).alias("wrong_windows"),
        total(F.col("missed")).alias("missing_revenue"),
        total(-F.col("missed")).alias("excess_revenue"),
    )
    # A log without payments has a row for each delay too.
    every = spark.createDataFrame([(d,) for d in delays], "delay_seconds long")
    return every.join(found, "delay_seconds", "left").na.fill(0)


def closed_on_time_windows(changes: DataFrame, merchants: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """On-time windows that the watermark has closed after the last change."""
    top = change_event_millis(changes).agg(F.max("event_ms").alias("mx")).first()["mx"]
    totals = on_time_totals(changes, merchants)
    if top is None:
        return totals.limit(0)
    closed_before = ntz_from_millis(F.lit(top - delay_ms + 1))
    return totals.where(F.col("window_end") <= closed_before)
