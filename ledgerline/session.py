"""Session settings and the shared work folder.

Jobs that write tables (stream checkpoints, archives, compacted stores) put
them under the folder the cluster names in ``spark.checkpoint.dir``: a shared,
fault-tolerant location that survives the loss of any executor. Only where that
setting is missing and Spark runs in local mode does the library pick a private
temporary folder itself, and it then records it in the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job over the change log wants: adaptive execution coalesces the
# many small shuffle partitions of a small batch and splits skewed join
# partitions (one merchant carries a tenth of all payments).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Session key remembering the private folder picked when no shared one is named.
LOCAL_ROOT_KEY = "ledgerline.localWorkDir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs.

    That is ``spark.checkpoint.dir``. It is a startup setting, so when it is
    missing (local mode only) the folder picked here is remembered under a
    session key of this library and given to the context as its checkpoint
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; runs never share or clear folders.

    Spark's writers create the folder, on whatever store the path names.
    """
    return f"{work_root(spark).rstrip('/')}/ledgerline/{job}/{uuid.uuid4().hex}"


def write_and_reread(df: DataFrame, job: str) -> DataFrame:
    """Store ``df`` in the shared folder and read it back.

    The result no longer depends on the steps before it, so a lost executor
    costs nothing that was stored, and several consumers share one computation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
