"""Table readers with explicit schemas, and the shared folder for staged tables.

Readers never infer types: the schema is fixed here, so a malformed file fails
loudly instead of silently changing column types between runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricecast.schema import CSV_LINE_SCHEMA, MESSAGE_SCHEMA, OBSERVATION_SCHEMA

#: Folders that ``new_run_dir`` has named in this process.
_run_dirs: set[str] = set()
#: With this setting Spark deletes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observation export (Parquet) with the fixed observation schema."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Forecast topic dump (Parquet) as a bounded table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as one row per text line (Parquet)."""
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """Root folder for staged tables, stream sinks and stream checkpoints.

    The cluster names a shared folder in ``spark.checkpoint.dir``; staged
    tables live under it so that they survive the loss of any executor.  Only
    a local session without that setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; name a folder shared by all "
                "executors before running jobs that stage tables or streams"
            )
        configured = tempfile.mkdtemp(prefix="pricecast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    folder = f"{shared_dir(spark)}/pricecast/{name}-{uuid.uuid4().hex[:12]}"
    _run_dirs.add(folder)
    return folder


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that this process staged in a folder from ``new_run_dir``, once nothing reads it any more."""
    if os.path.dirname(path) not in _run_dirs:
        raise ValueError(f"{path} is not in a folder of this run")
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs that did not write a staged table.

    It does so once their plans are collected as garbage in the driver, which may take until long after
    the disks are full.
    """
    spark._jvm.System.gc()


def stage(df: DataFrame, path: str, cluster_by: list[str] | None = None, partition_by: tuple[str, ...] = (), codec: str = "snappy") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Used to cut lineage before a table is reused by many jobs (for example
    one model fit per month): later jobs read the written files instead of
    recomputing the cleaning plan, and a lost executor costs nothing already
    written.  With ``cluster_by`` the rows are range-partitioned on those
    columns first, so each file covers a narrow key range and filters on the
    leading columns skip whole files and row groups by their statistics;
    the last column should split large runs of equal leading keys.  With
    ``partition_by`` every value of those columns gets folders of its own, so a
    filter on them never lists the files of other values.  ``codec`` compresses
    the files; zstd takes longer and makes texts smaller.  The shuffle files of
    the write go when it ends, as nothing reads them again.
    """
    spark = df.sparkSession
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").option("compression", codec).partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    release_shuffles(spark)
    return spark.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder, on whatever file system its URI names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to list and file-name filter for a stream over ``path``.

    A file source streams a folder; a single file is streamed through its
    folder with a name filter.
    """
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and not is_folder(spark, stripped):
        folder, name = os.path.split(stripped)
        return folder, name
    return stripped, None
