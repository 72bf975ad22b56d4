"""What merchants are owed: money earned and given back, booked on the day it happened.

Revenue by event time changes afterwards, when a payment of last week is
refunded. A statement must not. Here each change books the difference it makes
on the day of its capture, so closed days stay as they are and the running
balance is what is owed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.predicates import is_valid_payment
from ledgerline.functions.time import ntz_from_millis
from ledgerline.operators import changes as ch
from ledgerline.plans.payments import changes_table

MONEY = "decimal(25,2)"


def movements(changes: DataFrame) -> DataFrame:
    """What each distinct change moves: (merchant_id, day, moved), zero movements left out.

    An image is worth its amount while the payment is valid. A change that
    moves a payment to another merchant books both sides.
    """
    present = {"after": F.col("op").isin(*ch.AFTER_OPS) & F.col("after").isNotNull(), "before": F.col("op").isin(*ch.BEFORE_OPS) & F.col("before").isNotNull()}

    def side(image: str) -> tuple:
        worth = F.when(F.col(image).isNotNull() & is_valid_payment(image), F.col(f"{image}.amount")).otherwise(F.lit(0))
        return F.when(present[image], F.col(f"{image}.merchant_id")), F.when(present[image], worth).otherwise(F.lit(0)).cast(MONEY)

    (to, gained), (of, lost) = side("after"), side("before")
    entry = lambda merchant, moved: F.struct(merchant.alias("merchant_id"), moved.cast(MONEY).alias("moved"))
    stays = present["after"] & present["before"] & to.eqNullSafe(of)
    entries = F.when(stays, F.array(entry(to, gained - lost))).otherwise(F.array(entry(to, gained), entry(of, -lost)))
    booked = ch.distinct_changes(changes).select(F.to_date(ntz_from_millis("ts_ms")).alias("day"), F.explode(entries).alias("e"))
    return booked.where("e.moved <> 0").select("e.merchant_id", "day", "e.moved")


def settlement_ledger(changes: DataFrame) -> DataFrame:
    """One row per merchant and day with movements: credited, debited and the balance at the end of the day.

    Movements are summed in every task before the shuffle; only a merchant's
    days are put in order.
    """
    total = lambda amount: F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(MONEY)
    daily = movements(changes).groupBy("merchant_id", "day").agg(total(F.col("moved")).alias("credited"), total(-F.col("moved")).alias("debited"))
    so_far = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum(F.col("credited") - F.col("debited")).over(so_far).cast(MONEY))


def merchant_settlement_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily statement of every merchant over the payment change log."""
    return settlement_ledger(changes_table(spark, tables_dir))
