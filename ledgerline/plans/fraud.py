"""Fraud scores for payments, learned from the verdicts of analysts.

Analysts review part of the payments. Each value of a trait (the payment's
method, hour and amount, the customer's age, the merchant and its category,
late capture) has a share of fraud among the reviewed payments. The logarithm of
that share over the overall one is the value's evidence; values that few
reviews have stay close to none. A payment's score is the probability that its
evidence adds up to. Shares don't grow with traffic, so neither does the part
of all payments that is flagged.

Evidence is counted by partial aggregates, and its table has one row per value,
so a merchant with a tenth of all payments costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.predicates import is_valid_payment
from ledgerline.functions.time import event_millis, event_time
from ledgerline.operators import changes as ch
from ledgerline.operators.lookups import lookup_join
from ledgerline.plans.payments import KEY, changes_table
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS
TRAITS = ["method", "hour", "amount_size", "customer_age", "merchant", "category", "capture"]
# Reviews at the overall share that each value is given beforehand.
PRIOR_REVIEWS = 50
# A flagged payment is fraud at least one time in five.
FLAG_SCORE = 0.2


def payment_histories(changes: DataFrame) -> DataFrame:
    """Current image and first capture time of every live payment, in one pass over the log."""
    per_payment = changes.groupBy(ch.change_key(KEY).alias(KEY)).agg(
        F.max(F.struct("seq", "op", "after")).alias("last"), F.min("ts_ms").alias("first_ts_ms")
    )
    live = per_payment.where((F.col("last.op") != "d") & F.col("last.after").isNotNull())
    return live.select("last.after.*", "first_ts_ms")


def payment_traits(changes: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every current payment with its traits as text; a missing trait is an empty one."""
    payments = payment_histories(changes).withColumn("event_ms", event_millis("transaction_time"))
    payments = lookup_join(payments, customers.withColumn("known", F.lit(True)), "customer_id", {"known": "known", "created_at": "customer_since"})
    payments = lookup_join(payments, merchants, "merchant_id", {"category": "merchant_category"})
    days = F.greatest((F.col("event_ms") - F.unix_millis("customer_since")) / DAY_MS, F.lit(0))
    backdated = F.coalesce(F.col("first_ts_ms") - F.col("event_ms") > HOUR_MS, F.lit(False))
    traits = {
        "method": F.upper(F.trim("payment_method")),
        "hour": F.floor(F.pmod("event_ms", F.lit(DAY_MS)) / HOUR_MS),
        "amount_size": F.floor(F.log2(F.greatest(F.col("amount").cast("double"), F.lit(1.0)))),
        "customer_age": F.floor(F.log2(days + 1)),
        "merchant": F.col("merchant_id"),
        "category": F.trim("merchant_category"),
        "capture": backdated,
    }
    return payments.select(
        KEY,
        "customer_id",
        "merchant_id",
        "amount",
        event_time("transaction_time").alias("event_time"),
        F.col("known").isNull().alias("unknown_customer"),
        backdated.alias("backdated"),
        F.coalesce(is_valid_payment(), F.lit(False)).alias("valid"),
        *[F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in traits.items()],
    )


def trait_evidence(traits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and frauds per value of each trait: (trait, value, reviewed, frauds)."""
    verdicts = reviews.where(F.col("is_fraud").isNotNull()).select(KEY, "is_fraud")
    values = F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS])).alias("of")
    return traits.join(verdicts, KEY).select("is_fraud", values).groupBy("of.trait", "of.value").agg(
        F.count("*").alias("reviewed"), F.count_if("is_fraud").alias("frauds")
    )


def score_payments(changes: DataFrame, customers: DataFrame, merchants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Valid current payments with ``score``, the probability of fraud, ``flagged``, and the trait that speaks most for fraud.

    Without any reviews, or any fraud among them, every score is close to 0.
    """
    traits = write_and_reread(payment_traits(changes, customers, merchants), "payment_traits")
    evidence = write_and_reread(trait_evidence(traits, reviews), "fraud_evidence")
    total = evidence.where(F.col("trait") == TRAITS[0]).agg(F.sum("frauds").alias("frauds"), F.sum("reviewed").alias("reviewed")).first()
    share = ((total["frauds"] or 0) + 0.5) / ((total["reviewed"] or 0) + 100)
    weight = F.log((F.col("frauds") + PRIOR_REVIEWS * share) / (F.col("reviewed") + PRIOR_REVIEWS) / share)
    evidence = evidence.withColumn("weight", weight)
    scored = traits.where("valid")
    for trait in TRAITS:
        values = evidence.where(F.col("trait") == trait).select(F.col("value").alias(trait), "weight")
        scored = lookup_join(scored, values, trait, {"weight": f"{trait}_weight"})
    weights = {t: F.coalesce(f"{t}_weight", F.lit(0.0)) for t in TRAITS}
    odds = F.lit(share / (1 - share)) * F.exp(sum(weights.values(), F.lit(0.0)))
    reason = F.array_max(F.array(*[F.struct(w.alias("weight"), F.lit(t).alias("trait")) for t, w in weights.items()]))["trait"]
    columns = [KEY, "customer_id", "merchant_id", "amount", "event_time", "unknown_customer", "backdated"]
    return scored.select(*columns, reason.alias("main_reason"), (odds / (1 + odds)).alias("score")).withColumn("flagged", F.col("score") >= FLAG_SCORE)


def suspicious_payment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud score of every current valid payment, learned from the reviewed ones."""
    dims = [read_table(spark, tables_dir, name) for name in ("customers", "merchants", "fraud_reviews")]
    return score_payments(changes_table(spark, tables_dir), *dims)
