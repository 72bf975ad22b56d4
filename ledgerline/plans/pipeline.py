"""The batch pipeline: build every serving table from the change log and the topics.

One run writes, under a target folder:

* ``enriched_transactions``: valid current payments with attributes,
  month-partitioned by event time and sorted by transaction id;
* ``merchant_revenue_1min``: complete minute revenue, month-partitioned by
  window start and sorted by (window_start, merchant_id);
* ``dead_letters``: undecodable records of the change topic and both output
  topics, month-partitioned by ingest time.

Re-running over the same input replaces the months it touches. The result
is one row per table with the number of rows written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import now_ntz, year_month
from ledgerline.operators.windows import table_count
from ledgerline.plans import messages as M
from ledgerline.plans.payments import enriched_transactions, merchant_revenue_1min
from ledgerline.sinks import write_partitioned, write_sorted_partitions
from ledgerline.sources import messages as msg


def all_dead_letters(messages: DataFrame, now: Column) -> DataFrame:
    """Dead letters of the change topic and both output topics, labelled by source."""
    changes = msg.dead_letter_rows(M.decode_payment_changes(messages), "transactions", now)
    return changes.unionByName(M.output_dead_letters(messages, now))


def build_serving_tables(spark: SparkSession, tables_dir: str, target: str, now: str | None = None) -> DataFrame:
    """Write the three serving tables under ``target`` and return their row counts."""
    root = target.rstrip("/")
    enriched = enriched_transactions(spark, tables_dir).withColumn("year_month", year_month("transaction_time"))
    write_sorted_partitions(enriched, f"{root}/enriched_transactions", ["year_month"], ["transaction_id"])
    revenue = merchant_revenue_1min(spark, tables_dir).withColumn("year_month", year_month("window_start"))
    write_sorted_partitions(revenue, f"{root}/merchant_revenue_1min", ["year_month"], ["window_start", "merchant_id"])
    letters = all_dead_letters(M.messages_table(spark, tables_dir), now_ntz(now)).withColumn("year_month", year_month("ingested_at"))
    write_partitioned(letters, f"{root}/dead_letters", ["year_month"])
    counts = [table_count(spark.read.parquet(f"{root}/{name}"), name) for name in ("enriched_transactions", "merchant_revenue_1min", "dead_letters")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
