"""Serving tables that are loaded day by day.

Each UTC day of output-topic records is one load. It appends decoded rows,
delete markers and dead letters to month-partitioned tables, and notes how many
keys it made readable or hid. To know that, it looks up the keys of its own
records only. So a load costs what its day holds, and the number of readable
keys is the running sum over loads. Every load has partitions of its own:
repeating one replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.time import utc_wall, year_month
from ledgerline.operators.lookups import semi_join_keys
from ledgerline.operators.versions import latest_per_key
from ledgerline.plans.messages import ENRICHED_TOPIC, OUTPUT_SOURCES, REVENUE_TOPIC, messages_table, topic
from ledgerline.session import new_run_dir
from ledgerline.sinks import write_partitioned
from ledgerline.sources import messages as msg
from ledgerline.streaming.store import BatchTable, VersionedTable

STORED, DELETE, DEAD = "stored", "delete", "dead_letter"
POSITION = ["offset", "partition"]
KEYS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()), T.StructField("readable", T.BooleanType())]
)
LOADS = T.StructType([T.StructField("load_day", T.DateType()), T.StructField("topic", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("records", "stored", "deletes", "dead_letters", "revealed")])
FIRST_DAY = dt.date(1970, 1, 1)


def classified_outputs(records: DataFrame) -> dict[str, DataFrame]:
    """Distinct records of both output topics with ``kind``, ``name`` (the key as text, NULL if it can't be read), ``problem`` and the decoded ``row``."""
    own = [*records.columns, "kind", "name", "problem", "row"]
    enriched = msg.decode_objects(topic(records, ENRICHED_TOPIC), msg.ENRICHED_VALUE_FIELDS)
    row = F.struct(F.col("key").cast("string").alias("transaction_id"), "decoded.*")
    enriched = enriched.withColumns({"name": F.concat(F.lit("payment "), F.coalesce(F.hex("key"), F.lit("none"))), "problem": F.col("error"), "row": row, "key_outcome": F.lit("decoded")})
    revenue = msg.decode_objects(topic(records, REVENUE_TOPIC), msg.REVENUE_VALUE_FIELDS)
    revenue = msg.decode_objects(revenue, msg.REVENUE_KEY_FIELDS, column="key", prefix="key_")
    revenue = revenue.withColumns(
        {
            "name": F.concat(F.lit("minute "), F.to_json("key_decoded")),
            "problem": F.coalesce("error", F.concat(F.lit("key: "), F.coalesce("key_error", F.lit("missing")))),
            "row": F.struct("key_decoded.*", "decoded.*"),
        }
    )
    # NULL values are withdrawals, whatever their key.
    kind = F.when(F.col("outcome") == "tombstone", DELETE).when((F.col("outcome") == "decoded") & (F.col("key_outcome") == "decoded"), STORED).otherwise(DEAD)
    return {name: df.withColumn("kind", kind).select(own) for name, df in ((ENRICHED_TOPIC, enriched), (REVENUE_TOPIC, revenue))}


class ServingTables:
    """The serving tables under ``folder``, with the log of their loads."""

    TABLES = {ENRICHED_TOPIC: "enriched", REVENUE_TOPIC: "revenue"}
    TIMES = {ENRICHED_TOPIC: "transaction_time", REVENUE_TOPIC: "window_start"}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.keys = VersionedTable(spark, f"{folder}/keys", KEYS, ["name"], POSITION)
        self.loads = BatchTable(spark, f"{folder}/loads", LOADS)

    def load_new_days(self, messages: DataFrame) -> None:
        """Load every day after the last one loaded, in order. A day should be over before it is loaded."""
        ours = topic(messages, *self.TABLES)
        last = self.loads.read().agg(F.max("load_day")).first()[0]
        days = sorted(r[0] for r in ours.select(F.to_date(utc_wall("timestamp"))).distinct().collect())
        for day in days:
            if last is None or day > last:
                self.load(ours, day)

    def load(self, messages: DataFrame, day: dt.date) -> None:
        """Load one day's records; doing it again changes nothing."""
        number = (day - FIRST_DAY).days
        at = lambda days: F.timestamp_seconds(F.lit(days * 86_400))
        today = messages.where((F.col("timestamp") >= at(number)) & (F.col("timestamp") < at(number + 1)))
        parts = {name: df.persist() for name, df in classified_outputs(msg.distinct_records(today)).items()}
        try:
            for name, records in parts.items():
                self._append(records, name, day)
            self._count([df.select("topic", "kind", "name", *POSITION) for df in parts.values()], day, number)
        finally:
            for df in parts.values():
                df.unpersist()

    def _append(self, records: DataFrame, name: str, day: dt.date) -> None:
        load = F.lit(day)
        letters = records.where(F.col("kind") == DEAD).select(
            F.lit(OUTPUT_SOURCES[name]).alias("source_table"), "topic", "partition", "offset", F.col("problem").alias("error"), F.col("value").alias("raw_message"),
            year_month(utc_wall("timestamp")).alias("year_month"), load.alias("load_day"),
        )
        rows = records.where(F.col("kind") != DEAD)
        rows = rows.select(
            "row.*", (F.col("kind") == DELETE).alias("is_deleted"), "partition", "offset",
            year_month(F.coalesce(f"row.{self.TIMES[name]}", utc_wall("timestamp"))).alias("year_month"), load.alias("load_day"),
        )
        write_partitioned(rows, f"{self.folder}/{self.TABLES[name]}", ["load_day", "year_month"])
        write_partitioned(letters.withColumn("source", F.lit(self.TABLES[name])), f"{self.folder}/dead_letters", ["load_day", "source", "year_month"])

    def _count(self, parts: list[DataFrame], day: dt.date, number: int) -> None:
        """Note what the load holds and how many keys it revealed, less those it hid."""
        records = parts[0].unionByName(parts[1])
        kinds = {"stored": STORED, "deletes": DELETE, "dead_letters": DEAD}
        counts = records.groupBy("topic").agg(F.count("*").alias("records"), *[F.count_if(F.col("kind") == kind).alias(c) for c, kind in kinds.items()])
        named = records.where(F.col("name").isNotNull())
        fresh = latest_per_key(named.withColumn("readable", F.col("kind") == STORED), ["name"], POSITION, ["topic", *KEYS.names])
        known = latest_per_key(semi_join_keys(self.keys.read(number), fresh, "name"), ["name"], POSITION, KEYS.names)
        before = known.select("name", F.struct(*POSITION).alias("place"), F.col("readable").alias("was_readable"))
        # A record behind the key's newest one changes nothing.
        newer = F.col("place").isNull() | (F.struct(*POSITION) >= F.col("place"))
        moved = fresh.join(before, "name", "left").where(newer).persist()
        try:
            self.keys.write(moved, number)
            change = F.sum(F.col("readable").cast("long") - F.coalesce(F.col("was_readable"), F.lit(False)).cast("long"))
            revealed = moved.groupBy("topic").agg(change.alias("revealed"))
            self.loads.write(counts.join(revealed, "topic", "left").na.fill(0, ["revealed"]).withColumn("load_day", F.lit(day)), number)
        finally:
            moved.unpersist()

    def history(self) -> DataFrame:
        """What every load added, and the keys that could be read after it."""
        so_far = Window.partitionBy("topic").orderBy("load_day")
        return self.loads.read().select("load_day", "topic", "records", "stored", "deletes", "dead_letters", F.sum("revealed").over(so_far).alias("readable"))


def serving_load_history(spark: SparkSession, tables_dir: str, serving_dir: str | None = None) -> DataFrame:
    """Load both output topics day by day and report every load.

    With the ``serving_dir`` of an earlier run, only days after its last are loaded.
    """
    tables = ServingTables(spark, serving_dir or new_run_dir(spark, "serving_loads"))
    tables.load_new_days(messages_table(spark, tables_dir))
    return tables.history()
