"""The command line runs a job and publishes its result: a committed version, or CSV at a fixed place."""

from __future__ import annotations

import os

from schoolpulse.__main__ import job_names, main
from schoolpulse.sources.publish import committed_versions


def test_cli_publishes_job_result(spark, sf0001, scratch_dir):
    assert "growth_dashboard" in job_names() and "student_extract" in job_names()
    out = os.path.join(scratch_dir, "out")
    target = main(["homeroom_conflicts", sf0001, out])
    assert committed_versions(spark, out) == [target if target.startswith("file:") else "file:" + target]
    assert spark.read.parquet(target).count() >= 0
    csv_target = main(["withdrawal_code_summary", sf0001, os.path.join(scratch_dir, "csv"), "--format", "csv"])
    assert csv_target == os.path.join(scratch_dir, "csv")
    assert spark.read.csv(csv_target, header=True).count() > 0
