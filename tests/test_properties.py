"""Properties that hold whatever the data: partition independence, row counts, plan shape."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolpulse import jobs
from schoolpulse.operators.frames import dedup_keep_first, dedup_keep_last, union_exports
from schoolpulse.plans import reports
from schoolpulse.plans.school_years import build_growth_by_school_year
from schoolpulse.sources.tables import SchoolTables

LINES = st.lists(
    st.tuples(st.sampled_from(["1", "01", "2", None, " 2"]), st.integers(0, 3), st.integers(1, 40),
              st.text(max_size=3)),
    min_size=1, max_size=40, unique_by=lambda r: (r[1], r[2]),
)


@settings(max_examples=15, deadline=None)
@given(LINES, st.integers(1, 6))
def test_keep_first_ignores_partitioning_and_is_idempotent(spark, rows, parts):
    df = spark.createDataFrame(rows, "user_id string, file int, line int, v string")
    order = ["file", "line"]
    expect = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        expect.setdefault(r[0], r)
    shuffled = df.repartition(parts, F.rand(seed=parts))
    got = {r["user_id"]: tuple(r) for r in dedup_keep_first(shuffled, ["user_id"], order).collect()}
    assert got == expect
    again = dedup_keep_first(dedup_keep_first(df, ["user_id"], order), ["user_id"], order)
    assert {r["user_id"]: tuple(r) for r in again.collect()} == expect
    last = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        last[r[0]] = r
    assert {r["user_id"]: tuple(r) for r in dedup_keep_last(shuffled, ["user_id"], order).collect()} == last


def test_stacking_keeps_every_row_and_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "id string, p string")
    b = spark.createDataFrame([("y", "2")], "q string, id string")
    out = union_exports([a, b], ordinal_col="o")
    assert out.count() == 3 and set(out.columns) == {"id", "p", "q", "o"}
    assert sorted(r["o"] for r in out.collect()) == [0, 0, 1]


def test_report_views_keep_row_counts(spark, sf001):
    t = SchoolTables(spark, sf001)
    assert reports.build_student_demographics(t.student_report).count() == t.student_report.count()


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    names = ["growth_dashboard", "eligible_attempts", "student_enrollments", "staff_roster", "student_extract_latest",
             "enrollment_spells", "overlapping_stays", "summer_slide", "top_growth_students", "retake_summary"]
    for name in names:
        df = getattr(jobs, name)(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_growth_by_school_year_shuffles_attempts_by_student_only(spark, sf001):
    """Dropping repeated attempts would shuffle all of them by all of their columns."""
    plan = build_growth_by_school_year(SchoolTables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*rit_score", plan)


def test_growth_by_school_year_shuffles_no_rows_by_year_or_term(spark, sf001):
    """Years and terms are a short list, so stays and attempts find theirs before the first shuffle."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    plan = build_growth_by_school_year(SchoolTables(session, sf001))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((year\(|calendar|term_name)", plan)
    attempts = next(line for line in plan.splitlines() if "assessments.parquet" in line)
    assert "rit_score" in attempts and "percentile" not in attempts and "fw_growth" not in attempts


def test_growth_by_school_year_on_ties_nulls_and_repeats(spark):
    # Made-up students: 1 and 2 share a local ID, 3 has none, 4 has two stays.
    t = SchoolTables(spark, "unused")
    day = "DATE'2021-08-10'"
    t.students = spark.sql("SELECT * FROM VALUES (1L, 'A', 'x', 'y'), (2L, 'A', 'x', 'y'), (3L, NULL, 'x', 'y'), (4L, 'D', 'x', 'y') "
                           "AS t(student_id, local_student_id, last_name, first_name)")
    t.site_affiliations = spark.sql(f"SELECT explode(array(1L, 2L, 3L, 4L, 4L)) AS student_id, {day} AS start_date, "
                                    "DATE'2021-12-01' AS end_date")
    t.term_affiliations = t.site_affiliations.selectExpr(
        "student_id", "start_date AS entry_date", "CAST(NULL AS DATE) AS leave_date", "4 AS grade_level_id")
    t.assessments = spark.createDataFrame([
        (1, "Fall 2021-2022", "Mathematics", 200, 3.0), (1, "Fall 2021-2022", "Mathematics", 205, 3.0),  # a tie: highest score
        (2, "Fall 2021-2022", "Mathematics", 230, None), (1, None, "Mathematics", 250, 1.0),  # no error comes last, no term never
        (2, "Winter 2021-2022", "Mathematics", 210, 2.0), (1, "Winter 2021-2022", "Mathematics", None, 2.0),
        (1, "Spring 2021-2022", "Mathematics", None, 1.0), (1, "Spring 2021-2022", "Mathematics", 220, 2.0),
        (3, "Fall 2021-2022", "Mathematics", 200, 3.0), (None, "Fall 2021-2022", "Mathematics", 200, 3.0),
        (4, "Winter 2021-2022", "Mathematics", 190, 3.0), (4, "Winter 2021-2022", "Mathematics", 190, 3.0),
        (4, "Winter 2021-2022", None, 199, 1.0),
    ], "student_id long, term_name string, discipline string, rit_score int, standard_error double").selectExpr(
        "*", "'Growth: Math 2-5 FL 2014' AS test_name", "50 AS percentile", "5 AS fw_growth", "9 AS fs_growth")
    assert sorted(map(tuple, build_growth_by_school_year(t).collect())) == [
        ("2022", "A", "Mathematics", 205, 210, None, 5, None), ("2022", "D", "Mathematics", None, 190, None, None, None)]
