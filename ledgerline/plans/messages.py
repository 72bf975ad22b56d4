"""Jobs over message-bus records: routing, decoding, dead letters, log upkeep.

Input is ``topic_messages``: records as a Kafka source delivers them. Records
read twice share (topic, partition, offset) and count once. Every job is a
per-record projection plus, where versions matter, one partial aggregate per
key; bad records become dead letters instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import now_ntz, utc_wall, year_month
from ledgerline.operators.versions import compact_log as compact_records
from ledgerline.operators.versions import drop_deleted, latest_per_key
from ledgerline.schemas import CUSTOMER_IMAGE, ENRICHED_COLUMNS, MESSAGES
from ledgerline.session import new_run_dir
from ledgerline.sinks import retain_partitions, store_load, write_partitioned
from ledgerline.sources import messages as msg
from ledgerline.sources.tables import read_table

TRANSACTIONS_TOPIC = "streaming.public.transactions"
CUSTOMERS_TOPIC = "streaming.public.customers"
CAPTURED_TOPICS = ("streaming.public.transactions", "streaming.public.customers", "streaming.public.merchants")
ENRICHED_TOPIC = "processed.enriched_transactions"
REVENUE_TOPIC = "processed.merchant_revenue_1min"
# Dead-letter source labels of the two output topics.
OUTPUT_SOURCES = {ENRICHED_TOPIC: "kafka_enriched_transactions", REVENUE_TOPIC: "kafka_merchant_revenue_1min"}
DEFAULT_NOW = "2026-04-03 00:00:00"
DEFAULT_CURRENCY = "VND"


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def topic(messages: DataFrame, *names: str) -> DataFrame:
    return messages.where(F.col("topic").isin(*names))


# ---------------------------------------------------------------- building blocks
def route(messages: DataFrame, allowed: tuple[str, ...] = CAPTURED_TOPICS) -> DataFrame:
    """Records of the allowed change topics, labelled with their table (last dotted part of the topic)."""
    kept = topic(messages, *allowed)
    return kept.select(
        F.substring_index("topic", ".", -1).alias("table_name"), "key", "value", "topic", "partition", "offset", "timestamp"
    )


def decode_payment_changes(messages: DataFrame) -> DataFrame:
    """Distinct payment change records classified and decoded."""
    records = msg.distinct_records(topic(messages, TRANSACTIONS_TOPIC))
    return msg.decode_envelopes(records, msg.TRANSACTION_IMAGE_FIELDS)


def classified_changes(records: DataFrame) -> DataFrame:
    """Payment change records that are already distinct, decoded as far as the newest state needs; row by row, so it also runs on a stream."""
    return msg.decode_envelopes(records, msg.TRANSACTION_IMAGE_FIELDS, timed=False)


def payment_versions(classified: DataFrame, *more: str) -> DataFrame:
    """What each decoded change leaves of its payment: the key, the ``position`` in the topic, whether it is ``live`` and its ``image``."""
    return classified.where(F.col("outcome") == "decoded").select(
        F.coalesce(F.col("after.transaction_id"), F.col("before.transaction_id")).alias("transaction_id"),
        F.col("offset").alias("position"),
        (F.col("op") != "d").alias("live"),
        F.when(F.col("op") != "d", F.col("after")).alias("image"),
        *more,
    )


def output_dead_letters(messages: DataFrame, now: Column, *more: str) -> DataFrame:
    """Dead letters of both output topics, each labelled with its source table; ``more`` names further columns of the records."""
    parts = []
    for name, fields in ((ENRICHED_TOPIC, msg.ENRICHED_VALUE_FIELDS), (REVENUE_TOPIC, msg.REVENUE_VALUE_FIELDS)):
        records = msg.distinct_records(topic(messages, name))
        parts.append(msg.dead_letter_rows(msg.decode_objects(records, fields), OUTPUT_SOURCES[name], now, *more))
    return parts[0].unionByName(parts[1])


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Enriched-topic records as rows: key bytes are the id, the value holds the other columns.

    Returns ``partition``, ``offset``, ``timestamp``, ``outcome`` ('decoded',
    'tombstone', 'error'), ``error``, the twelve enriched columns (NULL unless
    decoded) and ``value``.
    """
    records = msg.distinct_records(topic(messages, ENRICHED_TOPIC))
    dec = msg.decode_objects(records, msg.ENRICHED_VALUE_FIELDS)
    cols = [F.col("key").cast("string").alias("transaction_id")] + [
        F.col(f"decoded.{c}").alias(c) for c in ENRICHED_COLUMNS if c != "transaction_id"
    ]
    return dec.select("topic", "partition", "offset", "timestamp", "outcome", "error", "value", *cols)


def decode_revenue(messages: DataFrame) -> DataFrame:
    """Revenue-topic records: key fields (window_start, merchant_id) combined with value fields."""
    return decode_revenue_records(msg.distinct_records(topic(messages, REVENUE_TOPIC)))


def decode_revenue_records(records: DataFrame) -> DataFrame:
    """Decode revenue records that are already distinct; row by row, so it also runs on a stream."""
    dec = msg.decode_objects(records, msg.REVENUE_VALUE_FIELDS)
    dec = msg.decode_objects(dec, msg.REVENUE_KEY_FIELDS, column="key", prefix="key_")
    decoded = (F.col("outcome") == "decoded") & (F.col("key_outcome") == "decoded")
    return dec.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "outcome",
        "error",
        "key_error",
        "value",
        F.when(decoded, F.col("key_decoded.window_start")).alias("window_start"),
        F.when(decoded, F.col("decoded.window_end")).alias("window_end"),
        F.when(decoded, F.col("key_decoded.merchant_id")).alias("merchant_id"),
        F.when(decoded, F.col("decoded.merchant_name")).alias("merchant_name"),
        F.when(decoded, F.col("decoded.merchant_category")).alias("merchant_category"),
        F.when(decoded, F.col("decoded.total_revenue")).alias("total_revenue"),
        F.when(decoded, F.col("decoded.transaction_count")).alias("transaction_count"),
        decoded.alias("usable"),
    )


# ---------------------------------------------------------------- jobs
def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-topic records of the three captured tables, stored by topic and read back."""
    routed = route(messages_table(spark, tables_dir))
    target = new_run_dir(spark, "route_changes") + "/records"
    write_partitioned(routed, target, ["topic"])
    back = spark.read.parquet(target)
    return back.select("table_name", "key", "value", "topic", "partition", "offset", "timestamp")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment change records decoded into typed changes, each classified without stopping."""
    dec = decode_payment_changes(messages_table(spark, tables_dir))
    return dec.select("topic", "partition", "offset", "outcome", "op", "before", "after", "ts_ms", "error")


def dead_letters(spark: SparkSession, tables_dir: str, now: str | None = DEFAULT_NOW) -> DataFrame:
    """Undecodable payment change records as dead letters with their raw bytes."""
    dec = decode_payment_changes(messages_table(spark, tables_dir))
    return msg.dead_letter_rows(dec, "transactions", now_ntz(now))


def union_dead_letters(spark: SparkSession, tables_dir: str, now: str | None = DEFAULT_NOW) -> DataFrame:
    """Failed records of both output topics in one dead-letter table."""
    return output_dead_letters(messages_table(spark, tables_dir), now_ntz(now))


def apply_defaults(spark: SparkSession, tables_dir: str, now: str | None = DEFAULT_NOW) -> DataFrame:
    """Enriched records with omitted fields filled: currency 'VND', ingest time now.

    A field present as JSON null stays NULL; only an absent currency takes
    the default.
    """
    records = msg.distinct_records(topic(messages_table(spark, tables_dir), ENRICHED_TOPIC))
    v = msg.parse_json_bytes("value")
    parsed = records.withColumn("_v", v)
    vc = F.col("_v")
    has_time = msg.is_object(vc) & msg.json_type(vc, "$.transaction_time").isNotNull()
    fields = {f.name: f for f in msg.ENRICHED_VALUE_FIELDS}

    def strict(name: str) -> Column:
        f = fields[name]
        leaf = F.try_variant_get(vc, f"$.{name}", "variant")
        ok = F.schema_of_variant(leaf) == F.lit({"string": "STRING", "integer": "BIGINT"}.get(f.kind, "STRING"))
        return F.when(ok, msg.typed_value(leaf, f))

    currency_present = msg.json_type(vc, "$.currency").isNotNull()
    cols = []
    for c in ENRICHED_COLUMNS:
        if c == "transaction_id":
            cols.append(F.col("key").cast("string").alias(c))
        elif c == "currency":
            cols.append(F.when(currency_present, strict(c)).otherwise(F.lit(DEFAULT_CURRENCY)).alias(c))
        else:
            cols.append(strict(c).alias(c))
    return parsed.where(has_time).select("partition", "offset", *cols, now_ntz(now).alias("ingested_at"))


def compact_log(spark: SparkSession, tables_dir: str, drop_tombstones: bool = False) -> DataFrame:
    """The last record per (topic, partition, key), as a log cleaner keeps it."""
    return compact_records(msg.distinct_records(messages_table(spark, tables_dir)), drop_tombstones)


def expire_records(spark: SparkSession, table: str, now: str | None, retained_topic: str = REVENUE_TOPIC, days: int = 7) -> DataFrame:
    """Drop records of ``retained_topic`` at least ``days`` old from a catalog table partitioned by topic and UTC day.

    Only the day that the limit falls into is rewritten, and earlier ones are
    dropped; other topics and later days keep their files.
    """
    limit = now_ntz(now) - F.make_dt_interval(F.lit(days))
    last_day = spark.range(1).select(F.to_date(limit).cast("string")).first()[0]

    def age(partition: dict[str, str]) -> int:
        if partition["topic"] != retained_topic:
            return 1
        return (partition["day"] > last_day) - (partition["day"] < last_day)

    return retain_partitions(spark, table, age, utc_wall("timestamp") > limit)


def expire_rows(spark: SparkSession, tables_dir: str, now: str = "2026-04-08 00:00:00") -> DataFrame:
    """Apply the 7-day retention of the revenue topic to the log, stored as a table by topic and UTC day."""
    log = messages_table(spark, tables_dir).withColumn("day", F.to_date(utc_wall("timestamp"))).hint("rebalance", "topic", "day")
    folder = new_run_dir(spark, "expire_rows")
    table = "topic_log_" + folder.rsplit("/", 1)[1]
    log.write.format("parquet").option("path", folder).partitionBy("topic", "day").saveAsTable(table)
    return expire_records(spark, table, now).select(*MESSAGES.names)


def serving_ingest(messages: DataFrame, target: str, now: Column, load: str = "1") -> DataFrame:
    """Append both output topics to month-partitioned serving tables.

    Dead letters go to ``target/dead_letters``, with their key; decoded enriched
    rows and delete markers (NULL values) to ``target/enriched``; decoded revenue
    rows to ``target/revenue``. Each load has partitions of its own: another
    ``load`` adds to the tables, and running the same one again replaces only
    what it wrote. Returns the stored payments whose newest record (highest
    offset, over all loads) is a decoded row, neither a delete nor a dead letter.
    """
    spark = messages.sparkSession

    def append(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
        rows = rows.withColumn("load", F.lit(load))
        write_partitioned(rows, f"{target}/{table}", ["year_month", "load"], keys)
        return spark.read.schema(rows.schema).parquet(f"{target}/{table}")

    letters = append(output_dead_letters(messages, now, "key").withColumn("year_month", year_month("ingested_at")), "dead_letters", [])

    enriched = msg.rows_where(decode_enriched(messages), F.col("outcome") != "error")
    stored = enriched.select(
        *ENRICHED_COLUMNS,
        now.alias("ingested_at"),
        (F.col("outcome") == "tombstone").alias("is_deleted"),
        F.col("partition").cast("bigint").alias("partition"),
        F.col("offset").alias("seq"),
        year_month(F.coalesce(F.col("transaction_time"), utc_wall("timestamp"))).alias("year_month"),
    )
    table = append(stored, "enriched", ["transaction_id"])

    revenue = msg.rows_where(decode_revenue(messages), F.col("usable"))
    stored = revenue.select(
        "window_start", "window_end", "merchant_id", "merchant_name", "merchant_category", "total_revenue", "transaction_count",
        now.alias("ingested_at"), F.col("offset"), year_month("window_start").alias("year_month"),
    )
    append(stored, "revenue", ["window_start", "merchant_id"])

    # A payment whose newest record can't be read is in an unknown state, so its older rows don't stand in.
    unreadable = letters.where(F.col("topic") == ENRICHED_TOPIC).select(
        F.col("key").cast("string").alias("transaction_id"), F.col("offset").alias("seq"), F.lit(True).alias("is_deleted")
    )
    versions = table.unionByName(unreadable, allowMissingColumns=True)
    latest = latest_per_key(versions, ["transaction_id"], ["seq"], ENRICHED_COLUMNS + ["is_deleted", "seq"])
    return drop_deleted(latest).select(*ENRICHED_COLUMNS)


def serving_ingest_job(spark: SparkSession, tables_dir: str, now: str | None = DEFAULT_NOW) -> DataFrame:
    """Load the output topics into serving tables and read enriched payments back deduplicated."""
    target = new_run_dir(spark, "serving_ingest")
    return serving_ingest(messages_table(spark, tables_dir), target, now_ntz(now))


def store_dead_letters(letters: DataFrame, table: str, location: str, load: str) -> DataFrame:
    """Append dead letters to a catalog table partitioned by load, year and month of ``ingested_at``; a repeated load replaces its rows."""
    by_month = letters.withColumn("year", F.year("ingested_at")).withColumn("month", F.month("ingested_at"))
    return store_load(by_month, table, location, load, ["year", "month"])


def dead_letter_retention(spark: SparkSession, table: str, now: str | None, days: int = 30) -> DataFrame:
    """Keep the last ``days`` of the stored dead letters: older months are dropped, the one that the limit falls into is rewritten."""
    limit = now_ntz(now) - F.make_dt_interval(F.lit(days))
    last_month = tuple(spark.range(1).select(F.year(limit), F.month(limit)).first())

    def age(partition: dict[str, str]) -> int:
        month = int(partition["year"]), int(partition["month"])
        return (month > last_month) - (month < last_month)

    return retain_partitions(spark, table, age, F.col("ingested_at") > limit).drop("load", "year", "month")


def dead_letter_retention_job(spark: SparkSession, tables_dir: str, now: str | None = DEFAULT_NOW) -> DataFrame:
    """Append new output-topic dead letters to the stored history and keep 30 days."""
    history = read_table(spark, tables_dir, "dlq_history").select(
        utc_wall("ingested_at").alias("ingested_at"), "source_table", "topic", "partition", "offset", "error", "raw_message"
    )
    folder = new_run_dir(spark, "dead_letter_retention")
    table = "dead_letters_" + folder.rsplit("/", 1)[1]
    store_dead_letters(history, table, folder, "history")
    store_dead_letters(output_dead_letters(messages_table(spark, tables_dir), now_ntz(now)), table, folder, "new")
    return dead_letter_retention(spark, table, now)


def dead_letter_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable records per topic and reason, with their first and last offsets.

    Covers the payment change topic and both output topics, each read once
    and decoded with its own rules; a partial aggregate per (topic, reason).
    """
    records = messages_table(spark, tables_dir)
    changes = decode_payment_changes(records).select("topic", "partition", "offset", "outcome", "error")
    outputs = [
        msg.decode_objects(msg.distinct_records(topic(records, name)), fields).select("topic", "partition", "offset", "outcome", "error")
        for name, fields in ((ENRICHED_TOPIC, msg.ENRICHED_VALUE_FIELDS), (REVENUE_TOPIC, msg.REVENUE_VALUE_FIELDS))
    ]
    decoded = changes.unionByName(outputs[0]).unionByName(outputs[1])
    failed = msg.rows_where(decoded, F.col("outcome") == "error")
    return failed.groupBy("topic", F.col("error").alias("reason")).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def customer_dimension(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """The current customer table: the export, then the customer change topic by offset.

    A record counts when its envelope names an op and carries the image it
    needs with an integer ``customer_id``; other records and NULL values
    change nothing. The export's rows rank below every record.
    """
    records = msg.distinct_records(topic(messages, CUSTOMERS_TOPIC))
    fields = msg.CUSTOMER_IMAGE_FIELDS
    names = [f.name for f in fields]
    text = F.col("value").cast("string")
    env = records.withColumn("_j", msg.leaf_object(F.when(F.is_valid_utf8(text), text), msg.ENVELOPE_KEYS)).select(
        "offset",
        msg.leaf_type(F.col("_j.op")).alias("_t_op"),
        F.try_variant_get(F.col("_j.op"), "$", "string").alias("_op"),
        msg.leaf_struct(F.col("_j.after"), names).alias("_a"),
        msg.leaf_struct(F.col("_j.before"), names).alias("_b"),
    )
    op = F.col("_op")
    image = F.when(op.isin("r", "c", "u"), F.col("_a")).when(op == "d", F.col("_b"))
    keyed = env.withColumn("_img", image)
    counts = (F.col("_t_op") == F.lit("STRING")) & (msg.leaf_type(F.col("_img.customer_id")) == F.lit("BIGINT"))
    changes = msg.rows_where(keyed, F.coalesce(counts, F.lit(False))).select(
        F.lit(1).alias("_src"),
        F.col("offset").alias("_pos"),
        (op == "d").alias("_deleted"),
        *[msg.typed_value(F.col(f"_img.{f.name}"), f).alias(f.name) for f in fields if f.name != "created_at"],
        F.timestamp_micros(msg.typed_value(F.col("_img.created_at"), fields[-1])).alias("created_at"),
    )
    snapshot = customers.select(
        F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_pos"), F.lit(False).alias("_deleted"),
        *[F.col(f.name).cast(f.dataType) for f in CUSTOMER_IMAGE.fields],
    )
    cols = [f.name for f in CUSTOMER_IMAGE.fields]
    latest = latest_per_key(snapshot.unionByName(changes), ["customer_id"], ["_src", "_pos"], cols + ["_deleted"])
    return latest.where(~F.col("_deleted")).select(*cols)


def customer_dimension_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers: the export followed by the customer change topic."""
    return customer_dimension(read_table(spark, tables_dir, "customers"), messages_table(spark, tables_dir))
