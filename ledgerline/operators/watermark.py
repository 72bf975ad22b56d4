"""Event-time watermark in arrival order.

The on-time revenue rule needs, for every change, the highest event time of
all changes that arrived before it (lower ``seq``): a running maximum over the
whole log. A single window ordered by ``seq`` would put the whole log in one
task. Instead ``seq`` is cut at approximate quantiles into ranges of about equal
row counts, however its values are spread. Each range learns the maximum of all
before it from one partial aggregate, and a window inside each range does the
rest. The table of ranges has one row for each and is broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per seq range: one range is sorted inside one task.
ROWS_PER_RANGE = 1_000_000


def with_ranges(df: DataFrame, order_col: str, value_col: str, rows_per_range: int | None = None) -> DataFrame:
    """Add ``_range``, a stretch of ``order_col`` that fits one task, and ``_before``, the maximum of ``value_col`` in all lower ranges.

    Only the number of rows and the cuts between ranges reach the driver.
    """
    rows = df.count()
    ranges = math.ceil(rows / (rows_per_range or ROWS_PER_RANGE))
    if ranges <= 1:
        return df.withColumns({"_range": F.lit(0.0), "_before": F.lit(None).cast(df.schema[value_col].dataType)})
    # Neighbours that are one number as doubles share a range, so the order holds.
    placed = df.withColumn("_place", F.col(order_col).cast("double"))
    cuts = placed.approxQuantile("_place", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(placed).drop("_place")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range").agg(F.max(value_col).alias("_top")).select("_range", F.max("_top").over(earlier).alias("_before"))
    return ranged.join(F.broadcast(before), "_range")


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, rows_per_range: int | None = None, distinct: bool = False) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows with a lower ``order_col``.

    Rows with the same ``order_col`` do not see each other. NULL values are
    ignored; the first rows get NULL. ``distinct`` keeps one row of those with
    the same ``order_col``, in the same shuffle.
    """
    ranged = with_ranges(df, order_col, value_col, rows_per_range)
    if distinct:
        ranged = ranged.repartition("_range").dropDuplicates(["_range", order_col])
    inside = Window.partitionBy("_range").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn(out_col, F.greatest("_before", F.max(value_col).over(inside))).drop("_range", "_before")
