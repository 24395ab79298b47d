"""Withdrawals and the enrollments they ended."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from schoolpulse import jobs
from schoolpulse.plans.records import WITHDRAWAL_STAY_MATCH_SQL
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_withdrawal_stay_match_equals_sql(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    assert assert_same_rows(jobs.withdrawal_stay_match(spark, folder), folder, WITHDRAWAL_STAY_MATCH_SQL) > 0


def test_withdrawal_stay_match_cases(spark, scratch_dir):
    def day(n):
        return dt.date(2022, 1, 1) + dt.timedelta(n)

    # Made-up enrollments (student, school, first day, last day) and withdrawals, one student per case.
    stays = [("running", "A", day(0), day(9)), ("running", "B", day(1), day(12)), ("running", "C", day(0), None),
             ("open", "A", day(0), day(3)), ("open", "B", day(2), None),
             ("ended", "A", day(0), day(2)), ("ended", "B", day(0), day(4)), ("ended", "C", day(8), None),
             ("tie", "B", day(1), day(9)), ("tie", "A", day(1), day(9)), ("tie", None, day(1), day(9)),
             ("tie", "A", day(0), day(9)), ("same day", "A", day(5), day(5)), ("undated", "A", day(0), None)]
    gone = [(s, "W1", None, day(5)) for s in ("running", "open", "ended", "tie", "same day", "unknown")]
    gone += [("undated", "W1", "x", None), ("tie", "W1", None, day(5))]
    spark.createDataFrame(stays, "student_id string, counselor string, enrollment_start_date date, drop_date date").write.parquet(
        os.path.join(scratch_dir, "student_report.parquet"))
    spark.createDataFrame(gone, "student_id string, wd_category string, detailed_reason string, wd_date date").write.parquet(
        os.path.join(scratch_dir, "withdrawals.parquet"))
    found = {r["student_id"]: (r["school_id"], r["entry_date"], r["exit_date"])
             for r in jobs.withdrawal_stay_match(spark, scratch_dir).collect()}
    assert found == {"running": ("A", day(0), day(9)), "open": ("B", day(2), None), "ended": ("B", day(0), day(4)),
                     "tie": ("A", day(1), day(9)), "same day": ("A", day(5), day(5)),
                     "unknown": (None,) * 3, "undated": (None,) * 3}
