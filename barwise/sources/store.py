"""Stored tables on a shared file system: work folders, partition replacement.

Plain Parquet has no transactional DELETE or MERGE, so a change to a stored
table is made by rewriting whole partitions with dynamic partition overwrite.
It replaces exactly the partitions present in the new content, once all of it
is written, and leaves every other partition alone.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="barwise-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        log.warning("local session without %s; using %s", CHECKPOINT_DIR_CONF, root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_folders(spark: SparkSession, source: str, target: str) -> None:
    """Move all folders in `source`, which this run wrote, into the existing folder `target`."""
    fs, hsource = _fs_and_path(spark, source)
    _, htarget = _fs_and_path(spark, target)
    for status in fs.listStatus(hsource):
        if status.isDirectory() and not fs.rename(status.getPath(), htarget):
            raise OSError(f"could not move {status.getPath()} to {target}")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a written folder holds at least one data file."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_and_path(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet table at `path` unless one exists."""
    if not path_exists(spark, path):
        write_table(spark.createDataFrame([], schema), path, partition_by)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table with a fixed schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution split a large partition value
    over several tasks and merge small ones, so each task writes few, well
    sized files instead of one small file per partition value.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = for_partitioned_write(df, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_rows(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new work folder and read them back, so that repeated passes don't compute them again."""
    path = fresh_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    spark: SparkSession,
    new_content: DataFrame,
    target: str,
    partition_by: Sequence[str],
    touched: Sequence[str] | None = None,
    placed: bool = False,
) -> None:
    """Replace exactly the partitions present in `new_content` at `target`.

    The content may be computed from `target` itself: a dynamic partition
    overwrite puts new files in place only after all are written.  Partitions not
    in `new_content` are left unchanged, except that values listed in `touched`
    (single partition column only) that end up without rows are overwritten
    with an empty dataset.  Rows that are read partition by partition may be
    marked as `placed`; others are gathered by partition first.
    """
    written = Observation()
    column = partition_by[0]
    rows = new_content.observe(written, F.collect_set(column).alias("present"))
    rows = rows if placed else for_partitioned_write(rows, partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(target)
    if touched and len(partition_by) == 1:
        data_schema = T.StructType([f for f in new_content.schema.fields if f.name != column])
        for value in sorted(set(touched) - set(written.get["present"])):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{target}/{column}={value}")


def month_partition(date_col: str = "date") -> F.Column:
    """Partition value of a bar: its calendar month as text 'YYYY-MM'."""
    return F.date_format(F.col(date_col), "yyyy-MM")
