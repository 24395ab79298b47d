"""Streaming jobs over arriving files of test results and student exports.

All three run Structured Streaming queries with a checkpoint in shared
storage, so a stopped job resumes where it left off and a replayed
micro-batch changes nothing:

* ``ingest_attempts`` appends the rows of each batch that the table doesn't
  hold yet. The table is partitioned by month of the test, and a batch is
  compared only with its own months, so the stream needs no state of its own.
* ``weekly_volume`` keeps running counts per week, season and discipline. The
  state holds one count per group, bounded by the calendar; there is no
  watermark, so late rows still count.
* ``upsert_current`` merges each batch into a table keyed by student ID,
  keeping the line that comes last in export position. The table is divided
  into buckets by a hash of the ID, and a batch rewrites only those it touches.

Each batch becomes visible in one step, as a new committed version, and merging
it again changes nothing. So a job can stop at any point.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduler runs them; the same queries run continuously with another
trigger.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schoolpulse.config import EXPORT_POSITION, STUDENT_EXTRACT_COLUMNS
from schoolpulse.operators.frames import dedup_keep_last
from schoolpulse.plans.extracts import student_lines
from schoolpulse.sources.publish import (
    bucket_folders,
    committed_versions,
    publish_buckets,
    publish_parquet,
    read_committed_parquet,
    read_parts,
    work_root,
)

#: Buckets of the current-students table; fixed for the life of a table.
BUCKETS = 64


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Shared folder for one streaming job reading one source."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/streams/{job}-{tag}"


def _source(spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int | None) -> DataFrame:
    """Parquet files and folders of part files named like ``pattern`` in ``folder``, oldest first."""
    path = f"{folder}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_attempts(
    spark: SparkSession, folder: str, pattern: str, home: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each distinct attempt arriving in ``folder`` once to the table under ``home``."""
    attempts = _source(spark, folder, pattern, max_files_per_trigger)
    table, columns = f"{home}/table", attempts.columns
    schema = ", ".join(f"`{name}` {kind}" for name, kind in attempts.dtypes)

    def append(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.distinct().withColumn("test_month", F.date_format("test_date", "yyyy-MM"))
        months = [row[0] for row in batch.select(F.date_format("test_date", "yyyy-MM")).distinct().collect()]
        stored = read_parts(batch.sparkSession, table, committed_versions(batch.sparkSession, table),
                            f"{schema}, test_month string")
        stored = stored.where(F.col("test_month").isin([m for m in months if m]) | F.col("test_month").isNull())
        same = [F.col(f"arrived.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in columns]
        new = arrived.alias("arrived").join(stored.alias("stored"), same, "left_anti")
        publish_parquet(new, table, label=f"{batch_id:012d}", partition_by=["test_month"])

    query = (
        attempts.writeStream.option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_parts(spark, table, committed_versions(spark, table), schema)


def weekly_counts(attempts: DataFrame) -> DataFrame:
    """Attempts per (Monday of the test week, season, discipline)."""
    return attempts.groupBy(
        F.to_date(F.date_trunc("week", F.col("test_date"))).alias("week_start"), "term_name", "discipline"
    ).agg(F.count(F.lit(1)).alias("attempts"))


def weekly_volume(
    spark: SparkSession, folder: str, pattern: str, home: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running weekly attempt counts; each batch publishes the full, small count table."""
    counts = weekly_counts(_source(spark, folder, pattern, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_parquet(batch, f"{home}/table", label=f"{batch_id:012d}")

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_committed_parquet(spark, f"{home}/table", counts.schema)


def merge_latest(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge extract-form lines into the keyed table, keeping the latest line per student."""
    cols = list(STUDENT_EXTRACT_COLUMNS) + list(EXPORT_POSITION)
    fresh = lines.where(F.col("student_id").isNotNull()).select(*cols)
    both = fresh if current is None else current.select(*cols).unionByName(fresh)
    return dedup_keep_last(both, ["student_id"], list(EXPORT_POSITION))


def upsert_current(
    spark: SparkSession, folder: str, pattern: str, home: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each student export arriving in ``folder`` into the current-students table under ``home``."""
    exports = _source(spark, folder, pattern, max_files_per_trigger)
    table = f"{home}/table"
    cols = list(STUDENT_EXTRACT_COLUMNS) + list(EXPORT_POSITION)
    position = dict(exports.select(*EXPORT_POSITION).dtypes)
    schema = ", ".join(f"`{c}` {position.get(c, 'string')}" for c in cols)
    bucket = F.pmod(F.xxhash64("student_id"), F.lit(BUCKETS)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = student_lines(batch).where(F.col("student_id").isNotNull()).select(*cols)
        touched = [row[0] for row in lines.select(bucket).distinct().collect()]
        folders = bucket_folders(batch.sparkSession, table)
        current = read_parts(batch.sparkSession, table, [folders[b] for b in touched if b in folders], schema)
        publish_buckets(merge_latest(current, lines).withColumn("bucket", bucket), table, label=f"{batch_id:012d}")

    query = (
        exports.writeStream.option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_parts(spark, table, list(bucket_folders(spark, table).values()), schema).select(*STUDENT_EXTRACT_COLUMNS)


# --- expected-result SQL (DuckDB dialect) of the final tables, used to test the jobs above --------

ASSESSMENT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM assessments"

WEEKLY_TEST_VOLUME_STREAM_SQL = """
SELECT CAST(date_trunc('week', test_date) AS DATE) AS week_start, term_name, discipline, count(*) AS attempts
FROM assessments GROUP BY ALL
"""


def _current_students_sql() -> str:
    from schoolpulse.plans.extracts import _EXTRACT_COLS_SQL, _STUDENT_LINES_SQL

    return f"""
SELECT {_EXTRACT_COLS_SQL}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY exported_at DESC, line_no DESC) AS rn
      FROM ({_STUDENT_LINES_SQL}) x WHERE student_id IS NOT NULL) y
WHERE rn = 1
"""


STUDENT_CURRENT_UPSERT_SQL = _current_students_sql()
