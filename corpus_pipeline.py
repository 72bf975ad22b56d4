"""From raw documents to a training mixture, stage by stage.

Toxic documents go, boilerplate lines are removed, one document of each group of
near-duplicates stays, documents that hold benchmark items go, and what is left
is mixed to target shares of its sources. Each stage's result is stored before
the next one reads it, so a failed run loses one stage at most.

    python corpus_pipeline.py /data/tables /data/out
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import boilerplate, decontamination, mixing, near_duplicates, toxicity
from ledgerline.session import build_session, write_and_reread
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels table, finds toxic go."""
    return toxicity.remove_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines on ten or more sites go; every document stays."""
    return boilerplate.remove_widespread_lines(docs, removed_column=None).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group stays; groups share 80% of their five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table go."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or thinned to their source's target share, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, tables_dir), "corpus_" + name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
