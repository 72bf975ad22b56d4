"""Exact duplicates, found by sorting texts.

Texts without their white space are dealt out by range, with splitters that
Spark samples, and sorted on disk where need be. Equal texts then stand next to
each other and are compared in full: no hash decides what is equal. Of each
group the row with the longest original text stays.

A text in very many copies would fill one range. It is dealt into parts of a
bounded size; what the parts found is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small, column
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# Equal texts that are compared in one place, in bytes, with this much for each row beside its text.
PART_BYTES = 16 << 20
ROW_BYTES = 1 << 10
# Characters of a text that splitters hold: Spark gathers a sample of them in the driver.
HEAD = 32


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _crowded(texts: Column, docs: DataFrame) -> DataFrame:
    """Hashes of texts whose copies exceed one part, with the number of parts they need. A chance hit only makes more parts."""
    size = F.sum(F.octet_length("same") + F.lit(ROW_BYTES))
    copies = docs.select(texts.alias("same")).groupBy(F.xxhash64("same").alias("crowd")).agg(F.ceil(size / PART_BYTES).alias("parts"))
    return write_and_reread(copies.where("parts > 1"), "crowded_texts")


def _grouped(docs: DataFrame, carried: Column) -> DataFrame:
    """Each row's ``carried`` column with its group: keep_id, group_size, kept and text_sha256."""
    text, doc_id = column(docs, "text"), column(docs, "doc_id")
    rows = docs.select(carried.alias("carried"), doc_id.alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("n_chars"), normalised(text).alias("same"))
    crowded = broadcast_if_small(_crowded(normalised(text), docs))
    dealt = rows.withColumn("crowd", F.xxhash64("same")).join(crowded, "crowd", "left")
    dealt = dealt.withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id", "carried"), "parts"), F.lit(0)))
    # Texts that begin alike are told apart by their hash, so that no beginning fills a range.
    dealt = dealt.withColumn("head", F.substring("same", 1, HEAD))
    equal = Window.partitionBy("head", "crowd", "same", "part")
    order = equal.orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    # Larger is better: the longest text, then the smallest id, a missing one last.
    best = F.struct("n_chars", F.bitwise_not("doc_id").alias("back"), "doc_id", "part")
    found = dealt.repartitionByRange("head", "crowd", "part").select(
        "carried", "part", F.col("parts").isNotNull().alias("shared"), F.sha2("same", 256).alias("text_sha256"),
        F.row_number().over(order).alias("place"), F.first(best).over(order).alias("best"), F.count("*").over(equal).alias("size"),
    )
    found = write_and_reread(found, "equal_texts")
    parts = found.where("shared AND place = 1").groupBy("text_sha256").agg(F.max("best").alias("best_of_all"), F.sum("size").alias("whole"))
    whole = found.join(broadcast_if_small(write_and_reread(parts, "shared_texts")), "text_sha256", "left")
    best = F.coalesce("best_of_all", "best")
    return whole.select(
        "carried", best["doc_id"].alias("keep_id"), F.coalesce("whole", "size").alias("group_size"),
        ((F.col("place") == 1) & (F.col("part") == best["part"])).alias("kept"), "text_sha256",
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256 (of the text without white space).

    NULL, empty and blank texts are equal to each other. In each group one row is
    kept: that with the most characters, then the smallest doc_id; rows without
    an id come last, and of rows that agree in both any one stays. Other columns
    of ``docs`` play no part.
    """
    return _grouped(docs, column(docs, "doc_id")).withColumnRenamed("carried", "doc_id")


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    names = docs.columns
    row = F.struct(*[column(docs, c).alias(f"c{i}") for i, c in enumerate(names)])
    return _grouped(docs, row).where("kept").select(*[F.col(f"carried.c{i}").alias(c) for i, c in enumerate(names)])


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
