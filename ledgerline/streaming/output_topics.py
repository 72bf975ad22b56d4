"""Both output topics as one stream over the payment change topic.

Each micro-batch of change records becomes the records that consumers of the
outputs need: enriched payments under their transaction id, and complete minute
revenue under window start and merchant. A later record replaces the earlier
one of its key, and a NULL value withdraws it. A payment that stops being valid
is withdrawn; a late confirmation, refund or correction sends its minute again
with the new total, and a minute that loses its last payment is withdrawn too.

What was sent follows from the latest change of each payment and from the
current total of each minute, both kept as versions by batch. A batch that is
repeated after a failure computes the same records again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import narrow_money
from ledgerline.functions.predicates import is_valid_payment
from ledgerline.functions.time import shift
from ledgerline.operators.lookups import semi_join_keys
from ledgerline.operators.versions import latest_per_key
from ledgerline.plans.messages import ENRICHED_TOPIC, REVENUE_TOPIC, TRANSACTIONS_TOPIC
from ledgerline.plans.outputs import enriched_value, revenue_messages
from ledgerline.plans.payments import KEY, attach_merchants, enrich
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table, stream_table
from ledgerline.streaming.changes_stream import start_stream
from ledgerline.streaming.messages_stream import ChangeRecords
from ledgerline.streaming.store import BatchTable, VersionedTable

RECORDS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
MINUTE_TOTALS = T.StructType(
    [
        T.StructField("minute", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(25, 2)),
        T.StructField("transaction_count", T.LongType()),
    ]
)


class OutputTopics(ChangeRecords):
    """Turns change records into the records of both output topics.

    ``publish`` takes the records of each batch (topic, key, value), such as
    :func:`ledgerline.sources.kafka.write_records`. It is called before the batch
    is committed, so after a failure it may get a batch again, with the same
    records. Every record is also kept in a log under ``run_dir``.
    """

    def __init__(self, spark: SparkSession, run_dir: str, tables_dir: str, publish: Callable[[DataFrame], None] | None = None, compact_every: int = 50):
        super().__init__(spark, run_dir, tables_dir, compact_every)
        self.minutes = VersionedTable(spark, f"{run_dir}/minutes", MINUTE_TOTALS, ["minute"], ["version"], compact_every)
        self.log = BatchTable(spark, f"{run_dir}/records", RECORDS)
        self.publish = publish

    def write_outputs(self, fresh: DataFrame, earlier: DataFrame, deltas: DataFrame, batch_id: int) -> None:
        records = self._payment_records(fresh, earlier).unionByName(self._minute_records(deltas, batch_id))
        self.log.write(records, batch_id)
        if self.publish is not None:
            self.publish(self.log.read_batch(batch_id))

    def _payment_records(self, fresh: DataFrame, earlier: DataFrame) -> DataFrame:
        """A value for each payment that is valid now, a withdrawal for each that no longer is."""
        valid = F.col("live") & is_valid_payment("image")
        # The change's key, not the image's: a delete carries no image.
        now = fresh.where(valid).select(F.col(KEY).alias("_key"), "image.*").withColumn(KEY, F.col("_key")).drop("_key")
        rows = enrich(now, read_table(self.spark, self.tables_dir, "customers"), read_table(self.spark, self.tables_dir, "merchants"))
        gone = fresh.where(~valid).select(KEY).join(earlier.where(valid).select(KEY), KEY, "left_semi")
        values = rows.select(F.col(KEY).cast("binary").alias("key"), enriched_value("transaction_time").alias("value"))
        withdrawn = gone.select(F.col(KEY).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"))
        return values.unionByName(withdrawn).select(F.lit(ENRICHED_TOPIC).alias("topic"), "key", "value")

    def _minute_records(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """The new total of each minute that the batch moves; NULL for a minute left without payments."""
        # A minute is named by text: window start and merchant may both be NULL.
        name = F.to_json(F.struct("window_start", "merchant_id")).alias("minute")
        moved = deltas.where("total_revenue <> 0 OR transaction_count <> 0").select(name, *deltas.columns).persist()
        try:
            totals = moved
            if batch_id:
                known = latest_per_key(semi_join_keys(self.minutes.read(batch_id).drop("batch_id"), moved, "minute"), ["minute"], ["version"])
                totals = moved.unionByName(known.drop("version")).groupBy("minute", "window_start", "merchant_id").agg(
                    F.sum("total_revenue").alias("total_revenue"), F.sum("transaction_count").alias("transaction_count")
                )
            self.minutes.write(totals.withColumn("version", F.lit(batch_id)), batch_id)
        finally:
            moved.unpersist()
        now = self.minutes.read_batch(batch_id).withColumn("window_end", shift("window_start", "1 MINUTE"))
        now = now.withColumn("total_revenue", narrow_money("total_revenue", what="minute revenue"))
        named = attach_merchants(now, read_table(self.spark, self.tables_dir, "merchants"))
        value = F.when(F.col("transaction_count") != 0, F.col("value")).alias("value")
        return revenue_messages(named, "transaction_count").select(F.lit(REVENUE_TOPIC).alias("topic"), "key", value)

    def published(self) -> DataFrame:
        """The last record of every key in both topics, withdrawn keys left out."""
        last = latest_per_key(self.log.read(), ["topic", "key"], ["batch_id"], RECORDS.names)
        return last.where(F.col("value").isNotNull())


def start_output_topics(job: OutputTopics, stream: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run ``job`` on any stream of message records, until the input is used up or, with ``every``, until it is stopped."""
    return start_stream(stream.where(F.col("topic") == TRANSACTIONS_TOPIC), job.process, checkpoint, every)


def output_topics_stream_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """The records of both output topics from all change records available now.

    Calling again with the same ``run_dir`` resumes from its checkpoint.
    """
    run_dir = run_dir or new_run_dir(spark, "output_topics")
    job = OutputTopics(spark, run_dir, tables_dir)
    stream = stream if stream is not None else stream_table(spark, tables_dir, "topic_messages")
    start_output_topics(job, stream, f"{run_dir}/checkpoint").awaitTermination()
    return job.published()
