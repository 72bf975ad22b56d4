"""Removing lines that stand on many sites.

Menus, notices and licence lines repeat across sites; prose does not. Each
distinct line gets a HyperLogLog sketch of the sites it stands on. Sketches
merge, so a line on a billion pages costs one small sketch per task. Lines
whose estimate is too close to the threshold for the sketch's error are
counted exactly. Lines on enough sites are removed everywhere but in the
document with the smallest id, so no text is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small, free_name
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# 2**12 registers: a standard error of 1.6%. Estimates within five of them are counted exactly.
SKETCH_BITS = 12
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    """Hash of a line without its surrounding white space."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: (doc_id, site, text_key, line_key)."""
    line = F.explode(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S")))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), F.xxhash64("text").alias("text_key"), line.alias("line"))
    return rows.select("doc_id", "site", "text_key", _line_key(F.col("line")).alias("line_key"))


def widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: (line_key, first_doc).

    Documents without a source count as one site together.
    """
    lines = _lines(docs)
    spread = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("first_doc"),
    )
    likely = write_and_reread(spread.where(F.col("sites") >= min_sites * (1 - MARGIN) - 1), "line_spread")
    sure = F.col("sites") > min_sites * (1 + MARGIN) + 1
    near = likely.where(~sure)
    exact = lines.join(broadcast_if_small(near.select("line_key")), "line_key", "left_semi").groupBy("line_key").agg(F.countDistinct("site").alias("exact"))
    confirmed = near.join(exact.where(F.col("exact") >= min_sites), "line_key", "left_semi")
    return likely.where(sure).unionByName(confirmed).select("line_key", "first_doc")


def remove_widespread_lines(docs: DataFrame, min_sites: int = 10, removed_column: str | None = "n_removed_lines") -> DataFrame:
    """``docs`` without the lines that stand on at least ``min_sites`` sites.

    Every document stays, with its other lines in order; ``n_chars``, where
    there is one, follows the text. A widespread line stays in the document
    with the smallest id that has it. NULL and empty texts stay as they are.
    ``removed_column`` counts the removed lines; an input column of that name
    gives way to it.
    """
    if removed_column:
        docs = docs.drop(*[c for c in docs.columns if c.lower() == removed_column.lower()])
    found = broadcast_if_small(write_and_reread(widespread_lines(docs, min_sites), "widespread_lines"))
    key, lines, kept = (free_name(docs, x) for x in ("_text_key", "_lines", "_kept"))
    # Whether a line goes is a matter of the line alone, so texts are joined by their hash:
    # repeated or missing ids do no harm.
    hits = _lines(docs).select("text_key", "line_key").join(found, "line_key").groupBy(F.col("text_key").alias(key)).agg(F.collect_set(F.struct("line_key", "first_doc")).alias(lines))
    marked = docs.withColumn(key, F.xxhash64("text")).join(hits, key, "left")

    def stays(line: Column) -> Column:
        return ~F.exists(F.col(lines), lambda x: (x["line_key"] == _line_key(line)) & ~x["first_doc"].eqNullSafe(F.col("doc_id")))

    out = marked.withColumn(kept, F.when(F.col(lines).isNotNull(), F.filter(F.split("text", "\n"), stays)))
    result = {"text": F.when(F.col(kept).isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))}
    if removed_column:
        result[removed_column] = F.when(F.col(kept).isNotNull(), F.size(F.split("text", "\n")) - F.size(kept)).otherwise(F.lit(0))
    if "n_chars" in docs.columns:
        result["n_chars"] = F.when(F.col(kept).isNotNull(), F.length(F.array_join(kept, "\n")).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return out.withColumns(result).drop(key, lines, kept)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand on ten or more sites."""
    return remove_widespread_lines(read_table(spark, tables_dir, "documents"))
