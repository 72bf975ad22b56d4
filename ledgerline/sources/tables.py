"""Reading the stored payment tables, in batch or as a file stream.

Tables live as Parquet under one folder, one ``<name>.parquet`` each. Batch
reads let Catalyst prune columns and push filters into the scan. Stream reads
declare their schema up front, as Structured Streaming requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one stored table as a stream with its declared schema.

    The table may be one Parquet file or a folder of part files; files added to
    the folder later arrive as new micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream wants a folder or a pattern; this pattern matches the table's own path alone.
    return reader.parquet(table_path(tables_dir, f"{name[:-1]}[{name[-1]}]"))


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files that all hold table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_jdbc_dimension(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a dimension table from a database, split into key ranges.

    Each of ``partitions`` tasks reads one range of ``key``, so a large
    dimension loads in parallel instead of through a single connection.
    A JDBC read sees rows added after the DataFrame was defined, which is what
    a refreshing lookup wants.
    """
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )


def read_evolving(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Read Parquet folders written under older and newer layouts of ``schema`` as one table.

    Parquet schema merging unions the layouts (nested struct fields
    included); each column is then conformed to ``schema`` by field name, so
    fields an older writer did not know read as NULL.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    cols = []
    for f in schema.fields:
        if f.name not in merged.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StructType):
            present = {x.name for x in merged.schema[f.name].dataType.fields}
            parts = [
                (F.col(f"{f.name}.{x.name}") if x.name in present else F.lit(None)).cast(x.dataType).alias(x.name)
                for x in f.dataType.fields
            ]
            cols.append(F.when(F.col(f.name).isNotNull(), F.struct(*parts)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return merged.select(*cols)
