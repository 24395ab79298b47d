"""Streaming jobs: results equal the batch answer whatever the batches, and after restarts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from schoolpulse.sources import publish
from schoolpulse.sources.publish import bucket_folders
from schoolpulse.streaming import jobs as streams
from tests.sql_check import assert_same_rows


def _split(spark, table_path, folder, parts):
    """Write the table as ``parts`` files so the stream sees several batches (repeats included)."""
    df = spark.read.parquet(table_path)
    df.repartition(parts).write.parquet(folder)
    return folder


def test_ingest_is_exactly_once_across_batches_and_restarts(spark, sf001, scratch_dir):
    src = _split(spark, os.path.join(sf001, "assessments.parquet"), os.path.join(scratch_dir, "in"), 4)
    home = os.path.join(scratch_dir, "ingest")
    out = streams.ingest_attempts(spark, src, "*.parquet", home, max_files_per_trigger=1)
    assert_same_rows(out, sf001, streams.ASSESSMENT_STREAM_INGEST_SQL)
    # Simulate a stop after the sink wrote the last batch but before it was committed:
    commits = sorted(glob.glob(os.path.join(home, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    out = streams.ingest_attempts(spark, src, "*.parquet", home, max_files_per_trigger=1)
    assert_same_rows(out, sf001, streams.ASSESSMENT_STREAM_INGEST_SQL)
    assert not os.path.exists(os.path.join(home, "checkpoint", "state"))  # the table itself says what arrived before
    # A rerun with nothing new changes nothing.
    out = streams.ingest_attempts(spark, src, "*.parquet", home)
    assert_same_rows(out, sf001, streams.ASSESSMENT_STREAM_INGEST_SQL)


def test_weekly_volume_counts_every_row_once(spark, sf001, scratch_dir):
    src = _split(spark, os.path.join(sf001, "assessments.parquet"), os.path.join(scratch_dir, "in"), 3)
    home = os.path.join(scratch_dir, "weekly")
    out = streams.weekly_volume(spark, src, "*.parquet", home, max_files_per_trigger=1)
    assert_same_rows(out, sf001, streams.WEEKLY_TEST_VOLUME_STREAM_SQL)
    out = streams.weekly_volume(spark, src, "*.parquet", home, max_files_per_trigger=1)
    assert_same_rows(out, sf001, streams.WEEKLY_TEST_VOLUME_STREAM_SQL)
    monday = out.select(F.dayofweek("week_start").alias("d")).distinct().collect()
    assert [r["d"] for r in monday] == [2]


def test_upsert_keeps_latest_line_per_student(spark, odd_dir, scratch_dir):
    exports = spark.read.parquet(os.path.join(odd_dir, "student_export.parquet"))
    src = os.path.join(scratch_dir, "in")
    for f in (sorted(r["export_file"] for r in exports.select("export_file").distinct().collect())):
        exports.where(F.col("export_file") == f).coalesce(1).write.mode("append").parquet(src)
    home = os.path.join(scratch_dir, "upsert")
    out = streams.upsert_current(spark, src, "*.parquet", home, max_files_per_trigger=1)
    assert_same_rows(out, odd_dir, streams.STUDENT_CURRENT_UPSERT_SQL)
    out = streams.upsert_current(spark, src, "*.parquet", home)
    assert_same_rows(out, odd_dir, streams.STUDENT_CURRENT_UPSERT_SQL)


def test_upsert_rewrites_only_touched_buckets(spark, odd_dir, scratch_dir):
    exports = spark.read.parquet(os.path.join(odd_dir, "student_export.parquet"))
    src, home = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "upsert")
    exports.coalesce(1).write.parquet(src)
    streams.upsert_current(spark, src, "*.parquet", home)
    before = bucket_folders(spark, f"{home}/table")
    one = exports.where("student_id IS NOT NULL AND student_id NOT IN ('', 'NA')").limit(1)
    one.withColumn("line_no", F.lit(10**6)).withColumn("exported_at", F.expr("exported_at + INTERVAL 9 YEARS")).withColumn(
        "last_name", F.lit("Moved")).coalesce(1).write.mode("append").parquet(src)
    # A stop after the batch's files are written and before the change is committed:
    commit = publish._commit
    publish._commit = lambda *args: (_ for _ in ()).throw(RuntimeError("stopped"))
    try:
        with pytest.raises(Exception, match="stopped"):
            streams.upsert_current(spark, src, "*.parquet", home)
    finally:
        publish._commit = commit
    assert bucket_folders(spark, f"{home}/table") == before
    out = streams.upsert_current(spark, src, "*.parquet", home)
    after = bucket_folders(spark, f"{home}/table")
    assert len(before) > 1 and sum(before[b] != after[b] for b in before) == 1
    assert out.where("last = 'Moved'").count() == 1
