"""Mixing sources to target weights by Poisson replication.

A source that should fill a larger share of the training text than it has is
repeated, one that should fill less is thinned. The mean number of times that
a document appears is its source's rate: target characters over characters
there are. The actual number is drawn from a Poisson distribution with that
mean, by inverting it at a uniform number hashed from the document. So every
task decides alone, a repeated run gives the same mixture, and no global
bookkeeping is needed. The copies are then shuffled into one random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small, free_name
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# Means above this are drawn as a sum of several Poisson numbers with equal
# parts of the mean, which has the same distribution and keeps exp(-mean) large.
LARGEST_MEAN = 32.0


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, total: float | None = None) -> DataFrame:
    """Mean repetition rate per source: (source, size, rate).

    ``weights`` (source, weight) names the share of characters each source
    should have; sources it lacks get none. Without it a source's share is its
    size to the power ``temperature``, which lifts small sources. ``total`` is
    the wanted number of characters, by default as many as there are. A
    document without text counts as one character. A NULL source is a source.
    """
    size = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double")
    sizes = write_and_reread(docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.sum(size).alias("size")), "source_sizes")
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        wanted = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        shares = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["_source"]), "left").select("source", "size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    sums = shares.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    goal = float(total if total is not None else sums["size"] or 0.0)
    rate = F.col("weight") / F.lit(sums["weight"] or 1.0) * F.lit(goal) / F.col("size")
    return shares.select("source", "size", rate.alias("rate"))


def _poisson_table(rates: DataFrame) -> DataFrame:
    """Per source: the number of draws and the cumulative distribution that each one inverts."""
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    steps = rates.withColumn("draws", draws).withColumn("mean", F.col("rate") / F.col("draws"))
    # Beyond this many terms what is left of the distribution is below 2**-53.
    last = F.ceil(F.col("mean") + 12 * F.sqrt("mean") + 16).cast("int")
    start = F.struct(F.exp(-F.col("mean")).alias("p"), F.exp(-F.col("mean")).alias("sum"), F.array(F.exp(-F.col("mean"))).alias("all"))

    def add(acc, k):
        p = acc["p"] * F.col("mean") / k
        return F.struct(p.alias("p"), (acc["sum"] + p).alias("sum"), F.concat(acc["all"], F.array(acc["sum"] + p)).alias("all"))

    return steps.select("source", "draws", F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["all"]).alias("cdf"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    temperature: float = 0.5,
    total: float | None = None,
    seed: int = 17,
    copy_column: str = "copy_no",
) -> DataFrame:
    """Repeat or thin ``docs`` to the target weights, in random order.

    Returns the columns of ``docs`` and ``copy_column``, which counts a
    document's copies from 1; an input column of that name gives way to it.
    Rows that are equal in ``doc_id`` and ``text`` are drawn alike. An empty
    table gives an empty one.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == copy_column.lower()])
    keep = docs.columns
    table = broadcast_if_small(write_and_reread(_poisson_table(source_rates(docs, weights, temperature, total)), "source_rates"))
    source, draws, cdf, key = (free_name(docs, x) for x in ("_source", "_draws", "_cdf", "_key"))
    table = table.select(F.col("source").alias(source), F.col("draws").alias(draws), F.col("cdf").alias(cdf))
    drawn = docs.withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text")).join(table, docs["source"].cast("string").eqNullSafe(F.col(source)))

    def draw(acc, i):
        uniform = F.shiftrightunsigned(F.xxhash64(F.col(key), i), 11) * F.lit(2.0**-53)
        return acc + F.size(F.filter(F.col(cdf), lambda p: p <= uniform))

    times = F.aggregate(F.sequence(F.lit(1), F.col(draws)), F.lit(0), draw)
    # sequence(1, 0) would count down, so no copies means an empty array here.
    copies = drawn.withColumn(draws, times).where(F.col(draws) > 0).select(*keep, key, F.explode(F.sequence(F.lit(1), F.col(draws))).alias(copy_column))
    place = copies.withColumn(key, F.xxhash64(F.lit(seed + 1), key, copy_column))
    return place.repartition(key).sortWithinPartitions(key).drop(key)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that a source's share grows with the root of its size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
