"""Does the enriched output topic say what the source says, and how soon?"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.predicates import is_valid_payment
from ledgerline.functions.time import event_time, hour_start, ntz_from_micros
from ledgerline.operators.running import running_extreme
from ledgerline.operators.versions import latest_per_key
from ledgerline.plans.messages import TRANSACTIONS_TOPIC, classified_changes, decode_enriched, messages_table, payment_versions, topic
from ledgerline.schemas import ENRICHED_COLUMNS
from ledgerline.session import write_and_reread
from ledgerline.sources import messages as msg

ID = "transaction_id"
# Names, city and category depend on when they were looked up, so they aren't compared.
COMPARED = ["customer_id", "merchant_id", "amount", "currency", "status", "payment_method", "transaction_time"]
# Lags are first counted in steps of about a second, then one by one within a single step.
STEP_BITS = 20


# ---------------------------------------------------------------- what is published
def due_payments(messages: DataFrame) -> DataFrame:
    """Valid current payments by the change topic, event time as UTC wall time."""
    changes = payment_versions(classified_changes(msg.distinct_records(topic(messages, TRANSACTIONS_TOPIC))))
    current = latest_per_key(changes, [ID], ["position"], [ID, "live", "image"]).where(F.col("live") & is_valid_payment("image"))
    return current.select(ID, *[event_time(f"image.{c}").alias(c) if c == "transaction_time" else f"image.{c}" for c in COMPARED])


def published_payments(messages: DataFrame) -> DataFrame:
    """Payments whose newest record in the enriched topic can be read and is no withdrawal."""
    newest = latest_per_key(decode_enriched(messages), [ID], ["offset", "partition"], ["outcome", *ENRICHED_COLUMNS])
    return newest.where("outcome = 'decoded'").drop("outcome")


def differences(due: DataFrame, published: DataFrame) -> DataFrame:
    """Payments that are missing from the topic, stale in it, or different there."""
    sides = due.alias("due").join(published.alias("out"), F.col(f"due.{ID}") == F.col(f"out.{ID}"), "full")
    has_due, has_out = F.col("due.status").isNotNull(), F.col("out.transaction_time").isNotNull()
    same = functools.reduce(operator.and_, [F.col(f"due.{c}").eqNullSafe(F.col(f"out.{c}")) for c in COMPARED])
    issue = F.when(~has_out, "missing").when(~has_due, "stale").when(~same, "different")
    found = sides.select(
        F.coalesce(f"due.{ID}", f"out.{ID}").alias(ID), issue.alias("issue"), F.col("due.amount").alias("due_amount"), F.col("out.amount").alias("published_amount")
    )
    return found.where(F.col("issue").isNotNull())


def output_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments on which the enriched output topic disagrees with the source topic."""
    messages = messages_table(spark, tables_dir)
    return differences(due_payments(messages), published_payments(messages))


# ---------------------------------------------------------------- how soon
def answered_changes(messages: DataFrame) -> DataFrame:
    """(at, lag) in microseconds for each payment change that the enriched topic answers.

    An output record answers the newest change of its payment that is not later
    than itself; of several answers to one change the first counts.
    """
    changes = payment_versions(classified_changes(msg.distinct_records(topic(messages, TRANSACTIONS_TOPIC))), "partition", F.unix_micros("timestamp").alias("at"))
    answers = msg.rows_where(decode_enriched(messages), F.col("outcome") != "error").select(ID, "offset", "partition", F.unix_micros("timestamp").alias("at"))
    events = changes.select(ID, "at", F.lit(0).alias("is_answer"), F.col("position").alias("offset"), "partition", F.struct("at", F.col("position").alias("offset"), "partition").alias("change"))
    both = events.unionByName(answers.withColumn("is_answer", F.lit(1)), allowMissingColumns=True).where(F.col(ID).isNotNull())
    matched = running_extreme(both, ID, ["at", "is_answer", "offset", "partition"], "change", "answered")
    first = matched.where("is_answer = 1 AND answered IS NOT NULL").groupBy(ID, "answered").agg(F.min("at").alias("at"))
    return first.select("at", (F.col("at") - F.col("answered.at")).alias("lag"))


def _reached(counts: DataFrame, value: str, percent: int) -> DataFrame:
    """Per hour, the first ``value`` up to which ``percent`` of the hour's rows lie, with the rows ``below`` it."""
    upto = F.sum("rows").over(Window.partitionBy("hour_start").orderBy(value)) + F.coalesce("skipped", F.lit(0))
    reached = counts.withColumn("upto", upto).where(F.col("upto") * 100 >= F.col("answers") * percent)
    return reached.groupBy("hour_start").agg(F.min(F.struct(value, (F.col("upto") - F.col("rows")).alias("below"))).alias("r")).select("hour_start", f"r.{value}", "r.below")


def hourly_latency(answered: DataFrame, percent: int = 95) -> DataFrame:
    """Number, mean, exact percentile and maximum of the lags of each UTC hour.

    The percentile is found by counting: first the step of lags that holds it,
    then the lag within this step. No task sees an hour's lags one by one.
    """
    lags = answered.select(hour_start(ntz_from_micros("at")).alias("hour_start"), "lag", F.shiftright("lag", STEP_BITS).alias("step"))
    hours = lags.groupBy("hour_start").agg(F.count("*").alias("answers"), F.sum("lag").alias("total"), F.max("lag").alias("longest"))
    size = hours.select("hour_start", "answers")
    steps = lags.groupBy("hour_start", "step").agg(F.count("*").alias("rows")).join(size, "hour_start").withColumn("skipped", F.lit(0))
    step = _reached(steps, "step", percent).withColumnRenamed("below", "skipped")
    single = lags.join(step, ["hour_start", "step"]).groupBy("hour_start", "skipped", "lag").agg(F.count("*").alias("rows")).join(size, "hour_start")
    seconds = lambda micros: micros / F.lit(1e6)
    return hours.join(_reached(single, "lag", percent), "hour_start").select(
        "hour_start", "answers", seconds(F.col("total") / F.col("answers")).alias("mean_seconds"),
        seconds(F.col("lag")).alias(f"p{percent}_seconds"), seconds(F.col("longest")).alias("max_seconds"),
    )


def end_to_end_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long payment changes take from the source topic to the enriched output topic, hour by hour."""
    return hourly_latency(write_and_reread(answered_changes(messages_table(spark, tables_dir)), "answers"))
