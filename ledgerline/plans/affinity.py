"""Merchants with the same customers, to suggest where else a customer may like to pay.

Most customers pay in a few places, and all merchants of each are paired. Some
customers pay nearly everywhere; pairing their merchants would emit nearly every
pair of merchants. But two merchants that share no other customers are the more
alike the fewer customers they have. So of all merchants that the same busy
customers visit, only the smallest few can be among the most alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.payments import CURRENT_PAYMENTS_CTE, valid_transactions
from ledgerline.session import write_and_reread

MERCHANT_AFFINITY_SQL = f"""{CURRENT_PAYMENTS_CTE},
visits AS (SELECT DISTINCT merchant_id, customer_id FROM valid WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL),
sizes AS (SELECT merchant_id, count(*) AS n FROM visits GROUP BY 1),
shared AS (SELECT a.merchant_id AS a, b.merchant_id AS b, count(*) AS shared
           FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.merchant_id <> b.merchant_id GROUP BY 1, 2),
alike AS (SELECT a, b, shared, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS similarity
          FROM shared JOIN sizes x ON x.merchant_id = a JOIN sizes y ON y.merchant_id = b)
SELECT a AS merchant_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS other_merchant_id, CAST(shared AS BIGINT) AS shared_customers, similarity
FROM alike QUALIFY rank <= 10"""

# Customers with more merchants than MANY are busy, but no more than BUSY of them: merchants fall into up to 2**BUSY kinds.
MANY, BUSY = 100, 8


def _best(alike: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` most similar ``other`` merchants of each, with their ``rank``."""
    best = Window.partitionBy("merchant_id").orderBy(F.desc("similarity"), "other.merchant_id")
    return alike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def _alike(pairs: DataFrame, shared: Column) -> DataFrame:
    """``pairs`` (one, other) as merchant_id, other, shared_customers, similarity."""
    counted = pairs.select("one", "other", shared.cast("bigint").alias("shared_customers"))
    similarity = F.col("shared_customers") / (F.col("one.n") + F.col("other.n") - F.col("shared_customers"))
    return counted.select(F.col("one.merchant_id").alias("merchant_id"), "other", "shared_customers", similarity.alias("similarity"))


def most_alike(visits: DataFrame, wanted: int = 10) -> DataFrame:
    """For each merchant the ``wanted`` others whose customers are most alike, ties to the lower id.

    ``visits`` has merchant_id and customer_id; rows that lack either don't count, and repeated ones count once.
    Similarity is the number of shared customers divided by the number that at least one of the two has.
    Merchants that share no customer with another have no rows.
    """
    visits = write_and_reread(visits.select("merchant_id", "customer_id").dropna().distinct(), "visits")
    busiest = visits.groupBy("customer_id").count().where(F.col("count") > MANY).orderBy(F.desc("count"), "customer_id").limit(BUSY).collect()
    busy = [r["customer_id"] for r in busiest]
    # Which of the busy customers a merchant has, one bit each.
    kind = sum((F.max(F.when(F.col("customer_id") == c, 1 << i).otherwise(0)) for i, c in enumerate(busy)), F.lit(0))
    merchants = write_and_reread(visits.groupBy("merchant_id").agg(F.count("*").alias("n"), kind.alias("kind")), "merchant_sizes")
    merchant = F.struct("merchant_id", "n", "kind")
    both_busy = F.bit_count(F.col("one.kind").bitwiseAND(F.col("other.kind")))

    # Pairs that share other customers too, each counted once.
    rest = visits.where(~F.col("customer_id").isin(busy)) if busy else visits
    met = rest.withColumnRenamed("merchant_id", "a").join(rest.withColumnRenamed("merchant_id", "b"), "customer_id").where("a < b").groupBy("a", "b").count()
    known = merchants.select("merchant_id", merchant.alias("it"))
    met = met.join(known.toDF("a", "one"), "a").join(known.toDF("b", "other"), "b").select("one", "other", "count")
    met = write_and_reread(met, "merchant_pairs")
    found = _best(_alike(met.unionByName(met.select(F.col("other").alias("one"), F.col("one").alias("other"), "count")), F.col("count") + both_busy), wanted)

    # The smallest merchants of each kind; one more than wanted, as none is its own partner.
    # If such a pair shares other customers too, too few are counted here, and the larger count above holds.
    smallest = merchants.where("kind > 0").withColumn("at", F.row_number().over(Window.partitionBy("kind").orderBy("n", "merchant_id"))).where(F.col("at") <= wanted + 1)
    few = smallest.select(merchant.alias("other"))
    pairs = merchants.where("kind > 0").select(merchant.alias("one")).join(F.broadcast(few), (F.col("one.kind").bitwiseAND(F.col("other.kind")) > 0) & (F.col("one.merchant_id") != F.col("other.merchant_id")))
    every = found.drop("rank").unionByName(_alike(pairs, both_busy)).groupBy("merchant_id", "other").agg(F.max("shared_customers").alias("shared_customers"), F.max("similarity").alias("similarity"))
    return _best(every, wanted).select("merchant_id", "rank", F.col("other.merchant_id").alias("other_merchant_id"), "shared_customers", "similarity")


def merchant_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar merchants of each, by the customers of currently valid payments."""
    return most_alike(valid_transactions(spark, tables_dir))
