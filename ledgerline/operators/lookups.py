"""Dimension lookups.

A payment is enriched with the dimension row current when it is processed:
a left equi-join on the dimension key, never an as-of join. Dimensions are
small next to the payment log, but not bounded: customers grow with the data.
So the join broadcasts a dimension only after measuring it against a limit in
bytes, and otherwise shuffles both sides on the key, where adaptive execution
splits partitions of hot keys (one merchant carries a tenth of all payments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a lookup table only up to this size; larger ones take the shuffled join.
BROADCAST_BYTES = 64 << 20


def fits_broadcast(table: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the texts of ``table``, and 8 bytes for each value, take ``limit`` bytes at most.

    This is one pass with a partial sum, so give it a table as it is stored,
    not one that takes a shuffle to compute.
    """
    texts = [F.coalesce(F.octet_length(F.col(name)), F.lit(0)) for name, kind in table.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * len(table.columns)).cast("long"))
    return (table.agg(F.sum(width)).first()[0] or 0) <= limit


def lookup_table(dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Project a dimension to its key and renamed attributes, one row per key.

    Keys are unique in a well-formed export (``duplicate_keys`` reports the
    ones that are not); the deduplication guards the join against multiplying
    payments when they are not.
    """
    return dim.select(F.col(key), *[F.col(src).alias(dst) for src, dst in columns.items()]).where(F.col(key).isNotNull()).dropDuplicates([key])


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    columns: dict[str, str],
    broadcast_limit: int = BROADCAST_BYTES,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join dimension attributes onto ``facts`` by ``key``.

    ``columns`` maps dimension column names to output names. Facts whose key is
    NULL or unmatched keep their row with NULL attributes. ``broadcast`` says
    whether to broadcast; by default the size of the dimension decides. Where it
    is costly to compute, False leaves the choice to adaptive execution.
    """
    table = lookup_table(dim, key, columns)
    if broadcast is None:
        broadcast = fits_broadcast(dim.select(key, *columns), broadcast_limit)
    if broadcast:
        return facts.join(F.broadcast(table), on=key, how="left")
    # Rows without a key match nothing; a second key deals them out, or they would all meet in one task.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*facts.columns)).otherwise(F.lit(0).cast("long"))
    dealt = facts.withColumn("_spread", spread).join(table.withColumn("_spread", F.lit(0).cast("long")), on=[key, "_spread"], how="left")
    return dealt.drop("_spread")


def semi_join_keys(facts: DataFrame, keys: DataFrame, key: str, broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Rows of ``facts`` whose ``key`` is in ``keys``; each fact row appears once.

    A key set that passes the size check is broadcast, so ``facts`` is
    filtered where it is read instead of being shuffled.
    """
    wanted = keys.select(key)
    if fits_broadcast(wanted, broadcast_limit):
        wanted = F.broadcast(wanted)
    return facts.join(wanted, on=key, how="left_semi")
