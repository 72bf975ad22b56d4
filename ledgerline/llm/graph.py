"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import write_and_reread


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Move each node's neighbours to the smallest node around it.

    ``larger`` moves the neighbours greater than the node, otherwise the others
    and the node itself. The minimum is a partial aggregate, so a node with very
    many neighbours needs no task of its own.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.where(F.col("b") > F.col("a")) if larger else edges
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link: (node, component), component being its smallest node.

    ``edges`` has columns a and b of one orderable type. This is union-find in
    its distributed form: trees are hooked onto smaller roots and flattened in
    turns until nothing changes, which takes a number of turns that grows with
    the logarithm of the longest chain. Every turn is stored.
    """
    now = write_and_reread(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        now = write_and_reread(_hook(_hook(now, larger=True), larger=False), "links")
