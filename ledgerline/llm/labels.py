"""Labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import write_and_reread


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def training_rows(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """Up to ``most`` rows of either label outside the held-out fold, picked by a hash of doc_id.

    Rows with a NULL label or doc_id are left out.
    """
    known = labels.where((fold(folds) != held_out) & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))

    def picked(found: DataFrame) -> DataFrame:
        pick = [found.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
        return pick[0].unionByName(pick[1])

    # Ids alone decide; only then are the rows fetched, and limited again in case they share ids.
    ids = write_and_reread(picked(known.join(rows.select("doc_id"), "doc_id", "left_semi")), "training_ids")
    return picked(rows.join(F.broadcast(ids), "doc_id"))
