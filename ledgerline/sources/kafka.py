"""Kafka topics as sources and sinks.

A Kafka source yields the same columns as ``topic_messages`` (key, value,
topic, partition, offset, timestamp, timestampType), so every decoder and job
here runs unchanged on a live topic. The Kafka connector is a separate Spark
package (``spark-sql-kafka``); without it on the classpath these functions
raise when the query starts, and the file-based readers in
:mod:`ledgerline.sources.tables` stand in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Stream records of ``topics`` from the start (or ``starting``), one task per topic partition."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topics_batch(spark: SparkSession, bootstrap: str, topics: list[str], options: dict | None = None) -> DataFrame:
    """Read everything currently in ``topics`` as a batch DataFrame."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", ",".join(topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_topic(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Write ``key``/``value`` messages (a NULL value is a delete on a compacted topic) to ``topic``."""
    messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()


def write_records(records: DataFrame, bootstrap: str) -> None:
    """Write records that name their own ``topic``, with ``key`` and ``value``."""
    records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()
