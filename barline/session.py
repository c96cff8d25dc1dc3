"""Session-level helpers: where jobs write their tables and how lineage is cut."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace(spark: SparkSession) -> str:
    """Shared folder for written tables, from the session's ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees (HDFS, S3, ...). The
    library never invents a machine-local folder; callers that run locally set the
    setting themselves before calling a job.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a shared folder before running jobs"
        )
    return path.rstrip("/")


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the same settings that tells column names apart by their capitals.

    Tables made in it can be written and read although some of their names differ in nothing
    else. The given session stays as it is.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def table_path(spark: SparkSession, *parts: str) -> str:
    """A path below the workspace, e.g. ``table_path(spark, "clean_bars")``."""
    return "/".join([workspace(spark), *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the workspace for one run of a job."""
    return table_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_written: set[str] = set()


def written_here(path: str) -> bool:
    """Whether ``write_table`` has written this table in this process."""
    return path in _written


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def drop_table(spark: SparkSession, path: str) -> None:
    """Remove a table that ``write_table`` has written in this process; others raise ValueError."""
    if path not in _written:
        raise ValueError(f"{path} wasn't written here")
    _written.discard(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                distinct_cols: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    The folder must not exist yet: nothing is ever overwritten or deleted.

    Reading the written files back cuts the lineage, so later stages start from
    storage instead of recomputing the plan, and a lost executor costs only the
    stage that was running. ``distinct_cols`` are columns whose values hardly repeat; they are
    written without a dictionary, which would cost more time than it saves.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for name in distinct_cols:
        writer = writer.option(f"parquet.enable.dictionary#{name}", "false")
    writer.parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
