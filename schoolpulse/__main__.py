"""Run one job from the command line.

    spark-submit --py-files schoolpulse.zip schoolpulse/__main__.py JOB DATA_DIR OUTPUT [--format parquet|csv]
    python -m schoolpulse growth_dashboard /data/district /warehouse/growth_dashboard

The job reads the district tables in DATA_DIR, a folder or ``catalog:DATABASE``, and its result is published under
OUTPUT as a new committed version (see ``schoolpulse.sources.publish``); readers
take the newest committed version, and earlier versions are left in place.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from schoolpulse import jobs
from schoolpulse.sources.publish import publish_parquet, snapshot_publish


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="schoolpulse", description="Run one school-data job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet files, or catalog:DATABASE")
    parser.add_argument("output", help="folder under which the result is published")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"schoolpulse-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.format == "csv":
        target = snapshot_publish(result, args.output)
    else:
        target = publish_parquet(result, args.output)
    print(target)
    return target


if __name__ == "__main__":
    main()
