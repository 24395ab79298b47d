"""Report views and enrollment-report summaries against expected-result SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from schoolpulse.plans import reports
from schoolpulse.sources.tables import SchoolTables
from tests.sql_check import assert_same_rows

CASES = [
    ("student_demographics", lambda t: reports.build_student_demographics(t.student_report), reports.STUDENT_DEMOGRAPHICS_SQL),
    ("student_enrollments", lambda t: reports.build_student_enrollments(t.student_report, t.withdrawals), reports.STUDENT_ENROLLMENTS_SQL),
    ("entry_code_summary", reports.build_entry_code_summary, reports.ENTRY_CODE_SUMMARY_SQL),
    ("grade_value_audit", reports.build_grade_value_audit, reports.GRADE_VALUE_AUDIT_SQL),
    ("withdrawal_code_summary", reports.build_withdrawal_code_summary, reports.WITHDRAWAL_CODE_SUMMARY_SQL),
    ("orphan_withdrawals", reports.build_orphan_withdrawals, reports.ORPHAN_WITHDRAWALS_SQL),
    ("withdrawal_fanout", reports.build_withdrawal_fanout, reports.WITHDRAWAL_FANOUT_SQL),
    ("ethnicity_by_school", reports.build_ethnicity_by_school, reports.ETHNICITY_BY_SCHOOL_SQL),
    ("language_fluency_by_school", reports.build_language_fluency_by_school, reports.LANGUAGE_FLUENCY_BY_SCHOOL_SQL),
    ("flag_value_anomalies", reports.build_flag_value_anomalies, reports.FLAG_VALUE_ANOMALIES_SQL),
    ("withdrawals_by_month", reports.build_withdrawals_by_month, reports.WITHDRAWALS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(build(SchoolTables(spark, path)), path, sql)


REPORT_SCHEMA = (
    "student_id string, last_name string, first_name string, counselor string, enrollment_start_date date, "
    "drop_date date, enrollment_code string, grade string, report_year string, gender string, birthdate date, "
    "ethnicity_hispanic_or_latino string, race_american_indian_or_alaska_native string, race_asian string, "
    "race_black_or_african_american string, race_native_hawaiian_or_other_pacific_islander string, "
    "race_white string, english_language_learner string, most_frequently_spoken_language_student string, "
    "primary_ese string"
)


def _report(spark, rows):
    # Made-up report rows for the test: every student is "Jo Doe" at site 2104.
    full = []
    for sid, grade, flags, ell in rows:
        full.append((sid, "Doe", "Jo", "2104", dt.date(2021, 8, 10), None, "[E01] Returning", grade, "2022", "F",
                     dt.date(2014, 1, 1), *flags, ell, "English", None))
    return spark.createDataFrame(full, REPORT_SCHEMA)


def test_demographics_labels_and_grades(spark):
    no = ("No",) * 6
    rows = [
        ("1", "KG", ("Yes", "No", "No", "No", "No", "Yes"), "[LY] LEP in LEP classes"),
        ("2", "07", ("No", "No", "Yes", "Yes", "No", "No"), "[ZZ] Not Applicable"),
        ("3", "  ", no, "[LY]"),
        ("4", None, ("yes", "No", "No", "No", "No", "Y"), None),
        ("5", " 7 ", no, "[LZ] Exited after 2-yr followup/& McKay Schrshp"),
    ]
    out = {r["SystemStudentID"]: r for r in reports.build_student_demographics(_report(spark, rows)).collect()}
    assert out["1"]["PrimaryEthnicity"] == "Hispanic or Latino" and out["1"]["GradeLevel_Numeric"] == 0
    assert out["2"]["PrimaryEthnicity"] == "Asian" and out["2"]["GradeLevel_Numeric"] == 7
    assert out["3"]["PrimaryEthnicity"] is None and out["3"]["GradeLevel_Numeric"] == 0
    assert out["3"]["LanguageFluency"] is None
    assert out["4"]["PrimaryEthnicity"] is None and out["4"]["GradeLevel_Numeric"] is None
    assert out["5"]["GradeLevel_Numeric"] == 7 and out["5"]["LanguageFluency"] == "Former LEP"
    assert len(reports.build_student_demographics(_report(spark, rows)).columns) == 29


@pytest.mark.parametrize("bad", ["PK", "kg", "Grade 3", "7\n"])
def test_demographics_stop_on_unknown_grade(spark, bad):
    df = reports.build_student_demographics(_report(spark, [("1", bad, ("No",) * 6, None)]))
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        df.collect()
    assert repr(bad.strip()) [1:-1] in str(err.value)


def test_enrollments_attach_every_withdrawal(spark):
    report = _report(spark, [("1", "01", ("No",) * 6, None), ("1", "01", ("No",) * 6, None),
                             ("2", "02", ("No",) * 6, None)])
    wd = spark.createDataFrame(
        [("1", "W3 Moved out of state", "note", None), ("1", "W2", None, None)],
        "student_id string, wd_category string, detailed_reason string, wd_date date",
    )
    out = reports.build_student_enrollments(report, wd).collect()
    assert len(out) == 5
    assert sorted(r["ExitCode"] or "" for r in out if r["SystemStudentID"] == "1") == ["W2", "W2", "W3", "W3"]
    two = [r for r in out if r["SystemStudentID"] == "2"]
    assert len(two) == 1 and two[0]["ExitCode"] is None and two[0]["EntryCode"] == "[E01]"


def test_view_refresh_is_repeatable(spark, sf001):
    from schoolpulse import jobs

    first = sorted(map(tuple, jobs.report_views_refresh(spark, sf001).collect()))
    second = sorted(map(tuple, jobs.report_views_refresh(spark, sf001).collect()))
    assert first == second
    assert [r[0] for r in first] == ["growth_dashboard", "student_demographics", "student_enrollments"]
    assert [r[1] for r in first] == [16, 29, 13]
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"growth_dashboard", "student_demographics", "student_enrollments"} <= views
    assert spark.table("student_demographics").count() == first[1][2]


def test_orphan_withdrawals_broadcast_no_report_ids(spark, sf001):
    plan = reports.build_orphan_withdrawals(SchoolTables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
