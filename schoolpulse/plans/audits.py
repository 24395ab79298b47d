"""Audits of stays, terms, homerooms and test attempts.

These jobs explain why students or attempts drop out of the dashboard (no
open term, no homeroom, a wrong test, a local ID that disagrees) and profile
the raw tables for data-entry problems before they reach reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import FALL, PRIOR_SPRING, SPRING, WINTER, TestWindows
from schoolpulse.operators.intervals import connected_spells, overlapping_pairs
from schoolpulse.operators.ranking import best_per_group
from schoolpulse.sources.tables import SchoolTables

ASSESSMENT_COLUMNS = (
    "student_id", "test_local_id", "term_name", "discipline", "test_name", "percentile", "rit_score",
    "standard_error", "fw_growth", "fs_growth", "test_date",
)
STAY_COLUMNS = ("student_id", "site_id", "site_name", "start_date", "end_date")


def _valid_stays(t: SchoolTables) -> DataFrame:
    """Distinct stays that do not end before they start (an open end runs forever)."""
    return t.site_affiliations.where(
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    ).distinct()


def build_enrollment_spells(t: SchoolTables) -> DataFrame:
    """Each student's touching or overlapping stays merged into continuous spells."""
    return connected_spells(_valid_stays(t), "student_id", "start_date", "end_date", gap_days=1).groupBy(
        "student_id", "_spell"
    ).agg(
        F.min("start_date").alias("spell_start"),
        F.when(F.count(F.lit(1)) == F.count("end_date"), F.max("end_date")).alias("spell_end"),
        F.count(F.lit(1)).alias("stays"),
        F.countDistinct("site_id").alias("sites"),
    ).drop("_spell")


def build_overlapping_stays(t: SchoolTables) -> DataFrame:
    """Pairs of one student's stays whose date ranges overlap, each pair once."""
    pairs = overlapping_pairs(
        _valid_stays(t), "student_id", "start_date", "end_date",
        order=["start_date", "end_date", "site_id", "site_name"],
    )
    return pairs.select(
        "student_id",
        F.col("a.site_id").alias("first_site_id"), F.col("a.start_date").alias("first_start"),
        F.col("a.end_date").alias("first_end"),
        F.col("b.site_id").alias("second_site_id"), F.col("b.start_date").alias("second_start"),
        F.col("b.end_date").alias("second_end"),
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of each month from the month of ``first`` to that of ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def build_monthly_membership(
    t: SchoolTables, first: dt.date = dt.date(2021, 8, 31), last: dt.date = dt.date(2022, 6, 30)
) -> DataFrame:
    """Distinct students enrolled at each site on each month-end of the school year."""
    dates = F.array(*[F.lit(d) for d in month_ends(first, last)])
    s = t.site_affiliations.where(F.col("site_id").isNotNull())
    covered = F.filter(
        dates, lambda d: (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d))
    )
    return (
        s.select("site_id", "student_id", F.explode(covered).alias("as_of"))
        .groupBy("site_id", "as_of")
        .agg(F.countDistinct("student_id").alias("students"))
    )


def build_multi_site_students(
    t: SchoolTables, first: dt.date = dt.date(2021, 7, 1), last: dt.date = dt.date(2022, 6, 30)
) -> DataFrame:
    """Students with stays at two or more sites starting within the school year."""
    rows = t.site_affiliations.where(
        F.col("site_id").isNotNull() & F.col("start_date").between(F.lit(first), F.lit(last))
    ).distinct()
    return (
        rows.groupBy("student_id")
        .agg(F.array_sort(F.collect_set("site_id")).alias("sites"), F.count(F.lit(1)).alias("stays"))
        .where(F.size("sites") >= 2)
    )


def build_stays_without_open_term(t: SchoolTables) -> DataFrame:
    """Distinct stays that no open term record matches."""
    terms = t.term_affiliations.where(F.col("leave_date").isNull()).select(
        F.col("student_id").alias("t_student_id"), "entry_date"
    )
    stays = t.site_affiliations.distinct()
    return stays.join(
        terms,
        (stays.student_id == terms.t_student_id) & (stays.start_date == terms.entry_date),
        "left_anti",
    )


def build_stay_anomalies(t: SchoolTables) -> DataFrame:
    """Distinct stays that end before they start, have no end, or have no site."""
    problems = F.filter(F.array(
        F.when(F.col("end_date") < F.col("start_date"), F.lit("ends_before_start")),
        F.when(F.col("end_date").isNull(), F.lit("no_end_date")),
        F.when(F.col("site_id").isNull(), F.lit("no_site")),
    ), lambda x: x.isNotNull())
    copies = t.site_affiliations.groupBy(*STAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.select(*STAY_COLUMNS, problems.alias("problems"), "copies").where(F.size("problems") > 0)


def build_orphan_assessments(t: SchoolTables) -> DataFrame:
    """Attempts whose student key is null or unknown to the student table."""
    ids = t.students.select(F.col("student_id").alias("s_student_id"))
    a = t.assessments
    return a.join(ids, a.student_id == ids.s_student_id, "left_anti").select(*ASSESSMENT_COLUMNS)


def build_local_id_mismatches(t: SchoolTables) -> DataFrame:
    """Attempts whose vendor copy of the local ID disagrees with the student's local ID.

    Attempts are counted per (student, vendor ID) before the join, so a student
    with a very large number of attempts joins as a handful of rows.
    """
    counted = t.assessments.groupBy(F.col("student_id").alias("a_student_id"), "test_local_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    s = t.students.select("student_id", "local_student_id")
    joined = counted.join(s, counted.a_student_id == s.student_id, "inner")
    differs = (
        F.col("test_local_id").isNull() | F.col("local_student_id").isNull()
        | (F.col("test_local_id") != F.col("local_student_id"))
    )
    return joined.where(differs).groupBy("student_id", "local_student_id", "test_local_id").agg(
        F.sum("n").alias("attempts")
    )


def _window_bound(windows: TestWindows, which: int) -> Column:
    out = None
    for term, start, end in windows.windows:
        val = F.lit(start if which == 0 else end)
        out = F.when(F.col("term_name") == term, val) if out is None else out.when(F.col("term_name") == term, val)
    return out


def build_late_attempts(t: SchoolTables, windows: TestWindows = TestWindows()) -> DataFrame:
    """Attempts of the three seasons dated outside their testing window.

    ``days_outside`` counts from the nearer window end: positive when late,
    negative when early.
    """
    terms = [w[0] for w in windows.windows]
    lo, hi = _window_bound(windows, 0), _window_bound(windows, 1)
    a = t.assessments.where(F.col("term_name").isin(terms))
    days = (
        F.when(F.col("test_date") > hi, F.datediff(F.col("test_date"), hi))
        .when(F.col("test_date") < lo, F.datediff(F.col("test_date"), lo))
    )
    return a.select(*ASSESSMENT_COLUMNS, days.cast("int").alias("days_outside")).where(
        F.col("days_outside").isNotNull()
    )


def build_repeated_attempts(t: SchoolTables) -> DataFrame:
    """Exact repeats in the attempt table, with how often each occurs.

    Nearly all rows differ, and a piece of the file can hold many millions, so
    rows are dealt to tasks of moderate size before they are counted.
    """
    return (
        t.assessments.hint("rebalance").groupBy(*ASSESSMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def build_retake_summary(t: SchoolTables) -> DataFrame:
    """Students with retakes and the extra attempts they made, per season and discipline."""
    attempts = t.assessments.where(F.col("student_id").isNotNull()).distinct()
    groups = attempts.groupBy("student_id", "term_name", "discipline").agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.where(F.col("n") >= 2)
        .groupBy("term_name", "discipline")
        .agg(F.count(F.lit(1)).alias("students"), F.sum(F.col("n") - 1).alias("extra_attempts"))
    )


def assessment_reasons(assessments: DataFrame, terms=(FALL, WINTER, SPRING)) -> DataFrame:
    """Attempts with the list of reasons each is unfit for scoring (empty when fit)."""
    checks = [
        ("no_student", F.col("student_id").isNull()),
        ("no_local_id", F.col("test_local_id").isNull()),
        ("unknown_term", ~F.coalesce(F.col("term_name").isin(list(terms)), F.lit(False))),
        ("no_discipline", F.col("discipline").isNull()),
        ("bad_percentile", ~F.coalesce(F.col("percentile").between(1, 99), F.lit(False))),
        ("no_score", F.col("rit_score").isNull()),
        ("no_error", F.col("standard_error").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return assessments.select(*ASSESSMENT_COLUMNS, reasons.alias("reasons"))


def build_homeroom_sizes(t: SchoolTables) -> DataFrame:
    """Students per homeroom, and how many of their IDs match no student record."""
    pairs = t.homeroom_roster.where(F.col("homeroom").isNotNull()).select("homeroom", "student_id").distinct()
    known = t.students.where(F.col("local_student_id").isNotNull()).select(
        F.col("local_student_id").alias("known_id"), F.lit(True).alias("known")
    ).distinct()
    flagged = pairs.join(known, pairs.student_id == known.known_id, "left")
    return flagged.groupBy("homeroom").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(F.col("known").isNull(), F.lit(1))).alias("unmatched"),
    )


def build_homeroom_conflicts(t: SchoolTables) -> DataFrame:
    """Local IDs listed in two or more different homerooms."""
    return (
        t.homeroom_roster.groupBy("student_id")
        .agg(F.array_sort(F.collect_set("homeroom")).alias("homerooms"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("homerooms") >= 2)
    )


SUMMER_ORDER = (
    ("standard_error", "asc"), ("rit_score", "desc"), ("percentile", "asc"),
    ("fw_growth", "asc"), ("fs_growth", "asc"), ("test_name", "asc"),
)


def build_summer_slide(t: SchoolTables, prior_spring: str = PRIOR_SPRING, fall: str = FALL) -> DataFrame:
    """Change from the prior spring's best score to the next fall's, per student and subject.

    The best attempt is first picked per surrogate student, then again per
    local ID after the join: the best of the bests is the overall best, and a
    student with very many attempts reaches the join as one row per season.
    """
    cols = ["term_name", "discipline", "test_name", "percentile", "rit_score", "standard_error",
            "fw_growth", "fs_growth"]
    a = t.assessments.where(
        F.col("term_name").isin(prior_spring, fall) & F.col("discipline").isNotNull()
    ).select("student_id", *cols)
    per_key = best_per_group(a, ["student_id", "term_name", "discipline"], SUMMER_ORDER)
    s = t.students.where(F.col("local_student_id").isNotNull()).select(
        F.col("student_id").alias("s_student_id"), "local_student_id"
    )
    joined = per_key.join(s, per_key.student_id == s.s_student_id, "inner").select("local_student_id", *cols)
    best = best_per_group(joined, ["local_student_id", "term_name", "discipline"], SUMMER_ORDER)
    pivot = best.groupBy("local_student_id", "discipline").agg(
        F.max((F.col("term_name") == prior_spring).cast("int")).alias("has_prior"),
        F.max((F.col("term_name") == fall).cast("int")).alias("has_fall"),
        F.max(F.when(F.col("term_name") == prior_spring, F.col("rit_score"))).alias("prior_spring_rit"),
        F.max(F.when(F.col("term_name") == fall, F.col("rit_score"))).alias("fall_rit"),
    )
    return pivot.where((F.col("has_prior") == 1) & (F.col("has_fall") == 1)).select(
        F.col("local_student_id").alias("student_id"),
        F.col("discipline").alias("subject"),
        "prior_spring_rit", "fall_rit",
        (F.col("fall_rit") - F.col("prior_spring_rit")).alias("change"),
    )


# --- expected-result SQL (DuckDB dialect) over the raw tables, used to test the plans above -------

_VALID_STAYS_SQL = "SELECT DISTINCT * FROM site_affiliations WHERE end_date IS NULL OR end_date >= start_date"

ENROLLMENT_SPELLS_SQL = f"""
WITH v AS ({_VALID_STAYS_SQL}),
o AS (SELECT *, max(coalesce(end_date, DATE '9999-12-31')) OVER (PARTITION BY student_id ORDER BY start_date,
        end_date NULLS LAST, site_id NULLS LAST, site_name NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
m AS (SELECT *, CASE WHEN prev_end IS NULL OR start_date > prev_end + 1 THEN 1 ELSE 0 END AS new_spell FROM o),
g AS (SELECT *, sum(new_spell) OVER (PARTITION BY student_id ORDER BY start_date, end_date NULLS LAST,
        site_id NULLS LAST, site_name NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM m)
SELECT student_id, min(start_date) AS spell_start,
  CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS spell_end,
  count(*) AS stays, count(DISTINCT site_id) AS sites
FROM g GROUP BY student_id, spell
"""

OVERLAPPING_STAYS_SQL = f"""
WITH v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY start_date, end_date NULLS LAST,
             site_id NULLS LAST, site_name NULLS LAST) AS rn FROM ({_VALID_STAYS_SQL}) x)
SELECT a.student_id, a.site_id AS first_site_id, a.start_date AS first_start, a.end_date AS first_end,
  b.site_id AS second_site_id, b.start_date AS second_start, b.end_date AS second_end
FROM v a JOIN v b ON a.student_id = b.student_id AND a.rn < b.rn
WHERE a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
  AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
"""

MONTHLY_MEMBERSHIP_SQL = """
WITH d AS (SELECT (DATE '2021-09-01' + INTERVAL (i) MONTH - INTERVAL 1 DAY)::DATE AS as_of FROM range(0, 11) r(i))
SELECT s.site_id, d.as_of, count(DISTINCT s.student_id) AS students
FROM site_affiliations s JOIN d ON s.start_date <= d.as_of AND (s.end_date IS NULL OR s.end_date >= d.as_of)
WHERE s.site_id IS NOT NULL
GROUP BY s.site_id, d.as_of
"""

MULTI_SITE_STUDENTS_SQL = """
SELECT student_id, list_sort(list(DISTINCT site_id)) AS sites, count(*) AS stays
FROM (SELECT DISTINCT * FROM site_affiliations
      WHERE site_id IS NOT NULL AND start_date BETWEEN DATE '2021-07-01' AND DATE '2022-06-30') x
GROUP BY student_id HAVING count(DISTINCT site_id) >= 2
"""

STAYS_WITHOUT_OPEN_TERM_SQL = """
SELECT DISTINCT * FROM site_affiliations s
WHERE NOT EXISTS (SELECT 1 FROM term_affiliations t
                  WHERE t.student_id = s.student_id AND t.entry_date = s.start_date AND t.leave_date IS NULL)
"""

STAY_ANOMALIES_SQL = """
SELECT student_id, site_id, site_name, start_date, end_date,
  list_filter([CASE WHEN end_date < start_date THEN 'ends_before_start' END,
               CASE WHEN end_date IS NULL THEN 'no_end_date' END,
               CASE WHEN site_id IS NULL THEN 'no_site' END], lambda x: x IS NOT NULL) AS problems,
  count(*) AS copies
FROM site_affiliations
GROUP BY ALL
HAVING len(problems) > 0
"""

ORPHAN_ASSESSMENTS_SQL = """
SELECT * FROM assessments a
WHERE a.student_id IS NULL OR NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = a.student_id)
"""

LOCAL_ID_MISMATCHES_SQL = """
SELECT a.student_id, s.local_student_id, a.test_local_id, count(*) AS attempts
FROM assessments a JOIN students s ON s.student_id = a.student_id
WHERE a.test_local_id IS NULL OR s.local_student_id IS NULL OR a.test_local_id <> s.local_student_id
GROUP BY ALL
"""

LATE_ATTEMPTS_SQL = """
WITH w(term_name, lo, hi) AS (VALUES ('Fall 2021-2022', DATE '2021-08-01', DATE '2021-10-15'),
  ('Winter 2021-2022', DATE '2021-11-15', DATE '2022-02-15'), ('Spring 2021-2022', DATE '2022-04-01', DATE '2022-06-10'))
SELECT a.*, CAST(CASE WHEN a.test_date > w.hi THEN a.test_date - w.hi ELSE a.test_date - w.lo END AS INTEGER) AS days_outside
FROM assessments a JOIN w ON w.term_name = a.term_name
WHERE a.test_date > w.hi OR a.test_date < w.lo
"""

REPEATED_ATTEMPTS_SQL = """
SELECT *, count(*) AS copies FROM assessments GROUP BY ALL HAVING count(*) >= 2
"""

RETAKE_SUMMARY_SQL = """
SELECT term_name, discipline, count(*) AS students, sum(n - 1) AS extra_attempts
FROM (SELECT student_id, term_name, discipline, count(*) AS n
      FROM (SELECT DISTINCT * FROM assessments WHERE student_id IS NOT NULL) d
      GROUP BY ALL HAVING count(*) >= 2) g
GROUP BY term_name, discipline
"""

ASSESSMENT_VALIDATION_SQL = """
SELECT * FROM (
  SELECT a.*, list_filter([
    CASE WHEN student_id IS NULL THEN 'no_student' END,
    CASE WHEN test_local_id IS NULL THEN 'no_local_id' END,
    CASE WHEN term_name IS NULL OR term_name NOT IN ('Fall 2021-2022', 'Winter 2021-2022', 'Spring 2021-2022')
         THEN 'unknown_term' END,
    CASE WHEN discipline IS NULL THEN 'no_discipline' END,
    CASE WHEN percentile IS NULL OR percentile NOT BETWEEN 1 AND 99 THEN 'bad_percentile' END,
    CASE WHEN rit_score IS NULL THEN 'no_score' END,
    CASE WHEN standard_error IS NULL THEN 'no_error' END], lambda x: x IS NOT NULL) AS reasons
  FROM assessments a) v
WHERE len(reasons) > 0
"""

HOMEROOM_SIZES_SQL = """
SELECT h.homeroom, count(*) AS students,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.local_student_id = h.student_id)) AS unmatched
FROM (SELECT DISTINCT homeroom, student_id FROM homeroom_roster WHERE homeroom IS NOT NULL) h
GROUP BY h.homeroom
"""

HOMEROOM_CONFLICTS_SQL = """
SELECT student_id, list_sort(list(DISTINCT homeroom) FILTER (WHERE homeroom IS NOT NULL)) AS homerooms,
  count(*) AS rows
FROM homeroom_roster GROUP BY student_id
HAVING count(DISTINCT homeroom) >= 2
"""

SUMMER_SLIDE_SQL = """
WITH j AS (
  SELECT s.local_student_id, a.* FROM assessments a JOIN students s ON s.student_id = a.student_id
  WHERE s.local_student_id IS NOT NULL AND a.discipline IS NOT NULL
    AND a.term_name IN ('Spring 2020-2021', 'Fall 2021-2022')),
b AS (
  SELECT * FROM (SELECT j.*, ROW_NUMBER() OVER (PARTITION BY local_student_id, discipline, term_name
      ORDER BY standard_error ASC NULLS LAST, rit_score DESC NULLS LAST, percentile ASC NULLS LAST,
               fw_growth ASC NULLS LAST, fs_growth ASC NULLS LAST, test_name ASC NULLS LAST) AS rn FROM j) x
  WHERE rn = 1),
p AS (
  SELECT local_student_id, discipline,
    bool_or(term_name = 'Spring 2020-2021') AS has_prior, bool_or(term_name = 'Fall 2021-2022') AS has_fall,
    max(CASE WHEN term_name = 'Spring 2020-2021' THEN rit_score END) AS prior_spring_rit,
    max(CASE WHEN term_name = 'Fall 2021-2022' THEN rit_score END) AS fall_rit
  FROM b GROUP BY ALL)
SELECT local_student_id AS student_id, discipline AS subject, prior_spring_rit, fall_rit,
  fall_rit - prior_spring_rit AS change
FROM p WHERE has_prior AND has_fall
"""
