"""The three report views as SQL text, for permanent views in a catalog.

A permanent view is stored as text and computed when it is read, by any session
and any program that shares the catalog, so it always shows the current rows of
its tables. Dates, test names and rules come from the same configuration as the
DataFrame plans in :mod:`schoolpulse.plans.growth` and
:mod:`schoolpulse.plans.reports`, and give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from schoolpulse.config import (
    DEFAULT_YEAR, ETHNICITY_FLAGS, GRADE_LABELS, LANGUAGE_FLUENCY, SchoolYearConfig)
from schoolpulse.plans.reports import DEMOGRAPHICS_LAYOUT

#: Grade text as a number; a text that is no grade stops the query and is named in its error.
GRADE_SQL = r"""CASE WHEN trim(grade) IN ('KG', '') THEN 0
    WHEN trim(grade) RLIKE r'^[+-]?[0-9]+\z' AND try_cast(trim(grade) AS INT) IS NOT NULL THEN try_cast(trim(grade) AS INT)
    WHEN grade IS NOT NULL THEN CAST(raise_error(concat("grade value not understood: '", grade, "'")) AS INT) END"""


def _text(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _list(values: Iterable) -> str:
    return ", ".join(str(v) if isinstance(v, int) else _text(v) for v in values)


def _case(branches: Iterable[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches) + " END"


def student_demographics_view(database: str) -> str:
    """SQL of the 29-column demographics layout over ``database``'s enrollment report."""
    derived = {
        "*ethnicity": _case((f"{flag} = 'Yes'", _text(label)) for flag, label in ETHNICITY_FLAGS),
        "*fluency": _case((f"english_language_learner = {_text(s)}", _text(label)) for s, label in LANGUAGE_FLUENCY),
        "*grade": GRADE_SQL,
    }
    columns = [f"CAST({derived.get(source, source) if source else 'NULL'} AS {kind}) AS {name}"
               for name, source, kind in DEMOGRAPHICS_LAYOUT]
    return f"SELECT {', '.join(columns)} FROM {database}.student_report"


def student_enrollments_view(database: str) -> str:
    """SQL of the 13-column enrollment layout, with every withdrawal of the same student."""
    return f"""
SELECT r.student_id AS SystemStudentID, last_name AS LastName, first_name AS FirstName, counselor AS SystemSchoolID,
  enrollment_start_date AS EntryDate, drop_date AS ExitDate, left(enrollment_code, 5) AS EntryCode,
  enrollment_code AS EntryDescription, left(wd_category, 2) AS ExitCode, wd_category AS ExitDescription,
  detailed_reason AS ExitComment, {GRADE_SQL} AS GradeLevel, report_year AS SchoolYear4Digit
FROM {database}.student_report r LEFT JOIN {database}.withdrawals w ON w.student_id = r.student_id"""


def growth_dashboard_view(database: str, cfg: SchoolYearConfig = DEFAULT_YEAR) -> str:
    """SQL of the growth dashboard over ``database``'s tables.

    Like the DataFrame plan, it ranks by counts per standard error instead of
    sorting all attempts of a key, and collects each student's seasons by subject
    before it pairs them. Repeated attempts stay until then: ranks count them, and
    merging them earlier would shuffle all attempts once more. Most attempts rank
    first, so only the ranks of the others are joined.
    """
    suits = " OR ".join(f"(grade_level_id IN ({_list(grades)}) AND test_name IN ({_list(tests)}))"
                        for grades, tests in cfg.eligible_tests)
    factor = _case((f"grade_level_id BETWEEN {low} AND {high} AND percentile BETWEEN {least} AND {most}",
                    f"CAST({m} AS DECIMAL(3, 2))") for low, high, least, most, m in cfg.goal_tiers)
    tiered = "CAST(round(CAST({0} AS DECIMAL(8, 2)) * " + factor + " + CAST(rit_score AS DECIMAL(10, 0)), 0) AS INT)"
    score = "struct(percentile, rit_score AS rit, best_test)"
    goals = (f"struct(CAST(rit_score + fw_growth AS DOUBLE) AS fw_typical, {tiered.format('fw_growth')} AS fw_tiered, "
             f"CAST(rit_score + fs_growth AS DOUBLE) AS fs_typical, {tiered.format('fs_growth')} AS fs_tiered, "
             "grade_level_id, best_test)")
    seasons = ", ".join(f"collect_set(CASE WHEN term_name = {_text(term)} THEN {row} END) AS {name}" for name, term, row in (
        ("fall", cfg.fall_term, score), ("winter", cfg.winter_term, score), ("spring", cfg.spring_term, score),
        ("goals", cfg.fall_term, goals)))
    labels = ", ".join(f"{grade}, {_text(label)}" for grade, label in enumerate(GRADE_LABELS, 1))
    return f"""
WITH stays AS (
  SELECT s.student_id AS sis_student_id, local_student_id, last_name, first_name, site_id, site_name, start_date,
    end_date, grade_level_id
  FROM {database}.students s
  JOIN {database}.site_affiliations a ON a.student_id = s.student_id
  JOIN {database}.term_affiliations t
    ON t.student_id = a.student_id AND t.entry_date = a.start_date AND t.leave_date IS NULL),
tested AS (
  SELECT sis_student_id, local_student_id, grade_level_id, count(*) AS stays FROM stays
  WHERE start_date > DATE'{cfg.score_start_after}' AND end_date < DATE'{cfg.score_end_before}' GROUP BY ALL),
attempts AS (
  SELECT student_id, test_local_id, term_name, discipline AS subject, test_name, percentile, rit_score, standard_error,
    fw_growth, fs_growth
  FROM {database}.assessments
  WHERE term_name IN ({_list(cfg.terms)}) AND discipline NOT IN ({_list(cfg.excluded_disciplines)})),
eligible AS (
  SELECT a.*, t.local_student_id, t.grade_level_id, t.stays
  FROM tested t JOIN attempts a ON a.student_id = t.sis_student_id WHERE {suits}),
errors AS (
  SELECT test_local_id, term_name, subject, standard_error, sum(stays) AS n FROM eligible GROUP BY ALL),
ranks AS (
  SELECT *, 1 + coalesce(sum(n) OVER (PARTITION BY test_local_id, term_name, subject ORDER BY standard_error DESC
    NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS best_test FROM errors),
ranked AS (
  SELECT e.*, coalesce(r.best_test, 1) AS best_test
  FROM eligible e LEFT JOIN (SELECT * FROM ranks WHERE best_test > 1) r ON e.test_local_id <=> r.test_local_id
    AND e.term_name = r.term_name AND e.subject = r.subject AND e.standard_error <=> r.standard_error),
seasons AS (
  SELECT local_student_id AS tested_id, subject, {seasons}
  FROM ranked WHERE local_student_id IS NOT NULL GROUP BY local_student_id, subject),
scores AS (
  SELECT tested_id, subject, f, w, s, g FROM seasons LATERAL VIEW explode(fall) AS f
  LATERAL VIEW OUTER explode(winter) AS w LATERAL VIEW OUTER explode(CASE WHEN w IS NOT NULL THEN spring END) AS s
  LATERAL VIEW OUTER explode(goals) AS g),
roster AS (
  SELECT DISTINCT local_student_id, sis_student_id, concat(coalesce(last_name, ''), ', ', coalesce(first_name, '')) AS name,
    site_name, homeroom, start_date, try_element_at(map({labels}), grade_level_id) AS grade
  FROM stays JOIN {database}.homeroom_roster h ON h.student_id = local_student_id
  WHERE start_date > DATE'{cfg.roster_start_after}' AND end_date = DATE'{cfg.roster_end_on}'
    AND site_id NOT IN ({_list(cfg.excluded_sites)}))
SELECT local_student_id AS `Student ID`, name AS `Student`, site_name AS `School`, homeroom AS `Homeroom`,
  grade AS `Grade`, subject AS `Subject`, f.percentile AS `Fall Percentile`, w.percentile AS `Winter Percentile`,
  s.percentile AS `Spring Percentile`, f.rit AS `Fall RIT Score`, w.rit AS `Winter RIT Score`,
  s.rit AS `Spring RIT Score`, g.fw_typical AS `FW Typical Goal`, g.fw_tiered AS `FW Tiered Goal`,
  g.fs_typical AS `FS Typical Goal`, g.fs_tiered AS `FS Tiered Goal`
FROM roster LEFT JOIN scores ON tested_id = local_student_id"""


REPORT_VIEWS = {
    "growth_dashboard": growth_dashboard_view,
    "student_demographics": student_demographics_view,
    "student_enrollments": student_enrollments_view,
}
