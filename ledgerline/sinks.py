"""Writing tables: month partitions in key order, date-partitioned archives, retention.

Writes use dynamic partition overwrite, so re-running a job replaces exactly
the partitions it touches and never duplicates rows. Rows are range-partitioned
on (partition column, sort keys) before writing: each task writes a contiguous
key range into one or two partition folders, files come out sorted by key for
row-group skipping, and no single task receives a whole month.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import write_and_reread


def write_sorted_partitions(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols`` with rows sorted by ``sort_cols`` in each file.

    No number of ranges is given, so adaptive execution joins small ones.
    """
    order = partition_cols + sort_cols
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None) -> None:
    """Write without a shuffle: each task writes its own rows into their partitions."""
    order = partition_cols + (sort_cols or [])
    (
        df.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _partition(values: dict[str, str]) -> str:
    return "PARTITION (" + ", ".join(f"`{name}` = '{value.replace(chr(92), chr(92) * 2).replace(chr(39), chr(92) + chr(39))}'" for name, value in values.items()) + ")"


def store_load(rows: DataFrame, table: str, location: str, load: str, partition_cols: list[str]) -> DataFrame:
    """Store ``rows`` as one load of a catalog table partitioned by load and ``partition_cols``; returns the table.

    The table is created at ``location`` if it is missing. Storing a load again
    replaces what it stored before; other loads stay.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        empty = rows.withColumn("load", F.lit(load)).limit(0)
        empty.write.format("parquet").option("path", location).partitionBy("load", *partition_cols).saveAsTable(table)
    data = [c for c in rows.columns if c not in partition_cols]
    placed = rows.select(*data, *partition_cols).hint("rebalance", *partition_cols)
    spark.sql(f"INSERT OVERWRITE {table} {_partition({'load': load})[:-1]}, {', '.join(partition_cols)}) SELECT * FROM {{placed}}", placed=placed)
    return spark.table(table)


def retain_partitions(spark: SparkSession, table: str, age: Callable[[dict[str, str]], int], fresh: F.Column) -> DataFrame:
    """Apply a retention limit to a partitioned catalog table; returns the table.

    ``age`` compares a partition with the limit by its values. Partitions below
    it have expired as a whole and are dropped: the catalog forgets them, and Spark
    deletes the files if it manages the table. Where it is zero the limit falls
    into the partition, which is rewritten with its ``fresh`` rows. The others keep
    their files. Only partition names are read for this.
    """
    found = [dict(part.split("=", 1) for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    found = [{name: unquote(value) for name, value in values.items()} for values in found]
    expired = [_partition(values) for values in found if age(values) < 0]
    if expired:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(expired)}")
    for values in found:
        if age(values) == 0:
            own = functools.reduce(operator.and_, [F.col(name).cast("string") == value for name, value in values.items()])
            left = write_and_reread(spark.table(table).where(own & fresh).drop(*values), "retained")
            spark.sql(f"INSERT OVERWRITE {table} {_partition(values)} SELECT * FROM {{left}}", left=left)
    return spark.table(table)


def ensure_tables(spark: SparkSession, database: str, tables: dict, location: str) -> list[str]:
    """Create ``database`` and each Parquet table of ``tables`` (name -> schema) if missing.

    Existing tables are left as they are. Returns the database's table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in tables.items():
        if not spark.catalog.tableExists(name, database):
            empty = spark.createDataFrame([], schema)
            empty.write.format("parquet").option("path", f"{location.rstrip('/')}/{name}").saveAsTable(f"`{database}`.`{name}`")
    return sorted(t.name for t in spark.catalog.listTables(database))


def empty_like(df: DataFrame) -> DataFrame:
    """A DataFrame with ``df``'s schema and no rows."""
    return df.limit(0)
