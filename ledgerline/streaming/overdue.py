"""Alerts for payments that stay pending too long.

An alert is raised as soon as the stream's clock, the highest capture time so
far, shows that a payment has waited longer than the limit. It does not need
another change of that payment. When the payment is settled after all, the alert
is sent again with its end.

Each micro-batch looks at two things only: the payments that it changes, and
those that have been waiting for less than the limit. Waits follow from ``seq``,
so changes may arrive in any order. If an earlier change comes late and shows
that a payment was not waiting, its alert is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import semi_join_keys
from ledgerline.operators.versions import latest_per_key
from ledgerline.plans.payments import KEY
from ledgerline.schemas import TRANSACTION_IMAGE
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import stream_table
from ledgerline.streaming.changes_stream import run_available
from ledgerline.streaming.store import BatchTable, VersionedTable

LIMIT_MS = 30 * 60 * 1000

DETAILS = [TRANSACTION_IMAGE[name] for name in ("customer_id", "merchant_id", "amount")]
TURNS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField(KEY, T.StringType()), T.StructField("ts_ms", T.LongType()), T.StructField("pending", T.BooleanType()), T.StructField("status", T.StringType()), *DETAILS]
)
WAITS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField(KEY, T.StringType()), *DETAILS, T.StructField("since_ms", T.LongType()),
     T.StructField("ended", T.BooleanType()), T.StructField("ended_ms", T.LongType()), T.StructField("ended_status", T.StringType())]
)
ALERTS = T.StructType([*WAITS.fields, T.StructField("withdrawn", T.BooleanType())])
CLOCK = T.StructType([T.StructField("ts_ms", T.LongType())])


def status_turns(changes: DataFrame) -> DataFrame:
    """The changes that can start or end a wait: ``pending`` tells which, ``status`` is the new one, NULL after a delete."""
    after = F.col("after")
    deleted = F.col("op").eqNullSafe("d")
    starts = F.col("op").isin(*ch.AFTER_OPS) & after["status"].eqNullSafe("PENDING")
    ends = deleted | (after.isNotNull() & ~after["status"].eqNullSafe("PENDING"))
    turns = changes.select(
        "seq", ch.change_key(KEY).alias(KEY), "ts_ms", F.when(starts, True).when(ends, False).alias("pending"),
        F.when(~deleted, after["status"]).alias("status"), *[after[f.name].alias(f.name) for f in DETAILS],
    )
    return turns.where(F.col("pending").isNotNull() & F.col(KEY).isNotNull())


def payment_waits(turns: DataFrame) -> DataFrame:
    """Every stretch in which a payment was pending, named by the ``seq`` of the change that started it.

    Repeated changes are neighbours of the same kind, so they start and end nothing.
    """
    history = Window.partitionBy(KEY).orderBy("seq")
    turned = turns.withColumn("_was", F.lag("pending").over(history)).where(~F.col("pending").eqNullSafe(F.col("_was")))
    ended = turned.withColumn("_end", F.lead(F.struct("ts_ms", "status")).over(history)).where("pending")
    return ended.select(
        "seq", KEY, *[f.name for f in DETAILS], F.col("ts_ms").alias("since_ms"),
        F.col("_end").isNotNull().alias("ended"), F.col("_end.ts_ms").alias("ended_ms"), F.col("_end.status").alias("ended_status"),
    )


def is_overdue(clock: int | None, limit_ms: int) -> Column:
    """Whether a wait took, or by ``clock`` has taken, more than the limit."""
    until = F.when(F.col("ended"), F.col("ended_ms")).otherwise(F.lit(clock).cast("bigint"))
    return F.coalesce(until - F.col("since_ms") > limit_ms, F.lit(False))


class OverduePayments:
    """Raises, closes and withdraws alerts batch by batch, and keeps their log.

    Everything that a batch writes goes to folders of its own, and it reads only
    what earlier batches wrote. So a batch that runs again writes the same alerts.
    """

    def __init__(self, spark: SparkSession, path: str, limit_ms: int = LIMIT_MS, compact_every: int = 50):
        self.spark = spark
        self.limit_ms = limit_ms
        self.turns = VersionedTable(spark, f"{path}/turns", TURNS, [KEY, "seq"], ["batch_id"], compact_every)
        self.watched = BatchTable(spark, f"{path}/watched", WAITS)
        self.clock = BatchTable(spark, f"{path}/clock", CLOCK)
        self.alerts = BatchTable(spark, f"{path}/alerts", ALERTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.clock.read_batch(batch_id - 1).first().ts_ms if batch_id else None
        now = max((t for t in (before, batch.agg(F.max("ts_ms")).first()[0]) if t is not None), default=None)
        self.turns.write(status_turns(batch), batch_id)
        fresh = self.turns.read_batch(batch_id)
        earlier = semi_join_keys(self.turns.read(batch_id).select(*TURNS.names), fresh, KEY) if batch_id else fresh.where("false")
        others = self.watched.read_batch(batch_id - 1).join(fresh.select(KEY).distinct(), KEY, "left_anti").select(*WAITS.names) if batch_id else self.spark.createDataFrame([], WAITS)
        waits, sent = payment_waits(earlier.unionByName(fresh)).persist(), payment_waits(earlier).where(is_overdue(before, self.limit_ms)).persist()
        try:
            # Payments that this batch doesn't change fall due by the clock alone.
            due = waits.where(is_overdue(now, self.limit_ms))
            raised = due.subtract(sent).unionByName(others.where(is_overdue(now, self.limit_ms)))
            withdrawn = sent.join(due, "seq", "left_anti").select(*WAITS.names)
            self.alerts.write(raised.withColumn("withdrawn", F.lit(False)).unionByName(withdrawn.withColumn("withdrawn", F.lit(True))), batch_id)
            self.watched.write(waits.unionByName(others).where(~F.col("ended") & ~is_overdue(now, self.limit_ms)), batch_id)
        finally:
            waits.unpersist()
            sent.unpersist()
        self.clock.write(self.spark.createDataFrame([(now,)], CLOCK), batch_id)

    def current(self) -> DataFrame:
        """One row per alert as it was last sent, open ones without an end."""
        last = latest_per_key(self.alerts.read(), ["seq"], ["batch_id"], ALERTS.names).where("NOT withdrawn")
        return last.select(
            "seq", KEY, *[f.name for f in DETAILS],
            F.timestamp_millis("since_ms").alias("waiting_since"), F.timestamp_millis(F.col("since_ms") + self.limit_ms).alias("overdue_at"),
            F.timestamp_millis("ended_ms").alias("ended_at"), "ended_status",
        )


def watch_payments(spark: SparkSession, stream: DataFrame, run_dir: str, limit_ms: int = LIMIT_MS, compact_every: int = 50) -> OverduePayments:
    """Process the changes of ``stream`` available now. The same ``run_dir`` resumes where the last run ended."""
    job = OverduePayments(spark, f"{run_dir}/overdue", limit_ms, compact_every)
    run_available(stream, job.process, f"{run_dir}/checkpoint")
    return job


def overdue_payments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that were pending for more than 30 minutes, with the end of the wait where it has ended."""
    return watch_payments(spark, stream_table(spark, tables_dir, "transaction_changes"), new_run_dir(spark, "overdue_payments")).current()
