"""Publishing snapshots, versioned tables and views.

CSV snapshots lie at a fixed location, for other programs. Tables that Spark jobs
update batch by batch keep a folder per version, named so that names sort by
time: a version becomes current when its write has finished and a ``_COMMITTED``
marker has been created in its folder, and readers take the newest committed one.
Either way a reader never sees a mix of two publications, and a stopped run
leaves nothing that anybody reads. Nothing is deleted: earlier publications stay
readable for audit until the storage's own retention removes them.

All file-system calls go through Hadoop's ``FileSystem``, so the same code works
on HDFS, object stores and local disk.
"""

from __future__ import annotations

import datetime as dt
import functools
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.sources.catalog import permanent_view, quoted
from schoolpulse.sources.csv_files import csv_sink, read_csv_text

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "version="
BUCKET_LIST = "_BUCKETS"


def work_root(spark: SparkSession) -> str:
    """Shared folder for the jobs' own outputs and streaming state: the session's ``spark.checkpoint.dir``.

    Where that is unset, a session whose tasks all run on this machine gets a
    new temporary folder; on a cluster, every machine would write to its own
    disk, so the job stops.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if re.fullmatch(r"local(\[.*\])?", master):
        return _own_folder()
    raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="schoolpulse-")


def context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder, where a JVM context is reachable."""
    try:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
    except Exception:
        return None
    return found.get() if found.isDefined() else None


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, path


def committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Committed publication folders under ``location``, oldest first."""
    jvm, fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                out.append(status.getPath().toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, location: str) -> str | None:
    versions = committed_versions(spark, location)
    return versions[-1] if versions else None


def _new_version(location: str, label: str | None) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    name = f"{label}-{stamp}" if label else stamp
    return f"{location.rstrip('/')}/{VERSION_PREFIX}{name}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, target: str) -> None:
    jvm, fs, path = _fs_and_path(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER), False).close()


def snapshot_publish(df: DataFrame, location: str) -> str:
    """Publish ``df`` as headed CSV at ``location``, where any program can read it; returns ``location``.

    The snapshot is written beside the location. When it is complete, the
    earlier one is moved aside, to a name that ends with the time, and the new
    one takes its place. A run that stops before leaves the earlier snapshot, and
    one that stops between the two moves leaves none until the next run; a
    reader never finds a mix.
    """
    base = location.rstrip("/")
    written = _new_version(f"{base}.new", None)
    csv_sink(df, written)
    jvm, fs, path = _fs_and_path(df.sparkSession, base)
    if fs.exists(path):
        _move(fs, path, jvm.org.apache.hadoop.fs.Path(_new_version(f"{base}.old", None)))
    _move(fs, jvm.org.apache.hadoop.fs.Path(written), path)
    return location


def _move(fs, source, target) -> None:
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"could not move {source} to {target}")


def publish_parquet(df: DataFrame, location: str, label: str | None = None, partition_by: Sequence[str] = ()) -> str:
    """Publish ``df`` as a new committed Parquet version under ``location``.

    ``label`` (such as a zero-padded batch number) sorts versions ahead of the
    time stamp, so a later batch is always the current one.
    """
    target = _new_version(location, label)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    _commit(df.sparkSession, target)
    return target


def read_committed_parquet(spark: SparkSession, location: str, schema) -> DataFrame:
    """The current Parquet version under ``location``; empty with ``schema`` if none."""
    version = current_version(spark, location)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version)


def read_parts(spark: SparkSession, location: str, folders: Sequence[str], schema: str) -> DataFrame:
    """Read some version folders, or partitions of them, together; empty with ``schema`` if there are none."""
    if not folders:
        return spark.createDataFrame([], schema)
    columns = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).option("basePath", location).parquet(*folders).select(*columns)


def publish_buckets(df: DataFrame, location: str, label: str) -> str:
    """Replace the buckets that occur in ``df``, by its column ``bucket``, and leave all others.

    A new version holds the replaced buckets, and a list of the folder in which
    each bucket of the table now lies. The change is complete once the version is
    committed, and a run that stops before changes nothing.
    """
    spark = df.sparkSession
    folders = bucket_folders(spark, location)
    target = _new_version(location, label)
    df.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(target)
    _, fs, path = _fs_and_path(spark, target)
    written = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    folders |= {int(name.removeprefix("bucket=")): f"{target}/{name}" for name in written}
    spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(
        f"{target}/{BUCKET_LIST}")
    _commit(spark, target)
    return target


def bucket_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """The folder in which each bucket of the table at ``location`` lies."""
    version = current_version(spark, location)
    return dict(map(tuple, spark.read.parquet(f"{version}/{BUCKET_LIST}").collect())) if version else {}


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the snapshot at ``location`` as text columns."""
    return read_csv_text(spark, location)


def view_definition(spark: SparkSession, name: str, df_or_sql: DataFrame | str) -> None:
    """Create the named view, or replace an earlier definition of it.

    SQL under a name with its database, such as ``warehouse.growth_dashboard``,
    becomes a permanent view that other sessions find. Other views belong to the session.
    """
    if isinstance(df_or_sql, str):
        if "." in name:
            permanent_view(spark, name, df_or_sql)
        else:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS {df_or_sql}")
    elif "." in name:
        raise ValueError(f"a permanent view is stored as text: give {name} its SQL")
    else:
        df_or_sql.createOrReplaceTempView(name)
