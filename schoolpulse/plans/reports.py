"""Enrollment and demographics report views, and reports on the enrollment report.

The student information system's enrollment report holds one row per stay
(enrollment record). Two views conform it to standard layouts: a 29-column
demographics layout and a 13-column enrollment layout that attaches the
withdrawal log. The summaries below audit the values those views depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import ETHNICITY_FLAGS
from schoolpulse.functions.columns import (
    code_prefix,
    grade_is_valid,
    grade_numeric,
    grade_numeric_or_null,
    language_fluency,
    primary_ethnicity,
)
from schoolpulse.sources.tables import SchoolTables

# The demographics layout: (column, source column or None for an empty
# placeholder, type). Placeholders are typed so the view writes to any sink.
DEMOGRAPHICS_LAYOUT: tuple[tuple[str, str | None, str], ...] = (
    ("SystemStudentID", "student_id", "string"),
    ("StateStudentID", None, "string"),
    ("LastName", "last_name", "string"),
    ("MiddleName", None, "string"),
    ("FirstName", "first_name", "string"),
    ("Gender", "gender", "string"),
    ("DateOfBirth", "birthdate", "date"),
    ("BirthplaceCountry", None, "string"),
    ("FirstUSASchoolDate", None, "date"),
    ("IsHispanic", "ethnicity_hispanic_or_latino", "string"),
    ("PrimaryEthnicity", "*ethnicity", "string"),
    ("LanguageFluency", "*fluency", "string"),
    ("PrimaryLanguage", "most_frequently_spoken_language_student", "string"),
    ("ParentEducationLevel", None, "string"),
    ("LunchStatus", None, "string"),
    ("PrimaryDisability", "primary_ese", "string"),
    ("DistrictEntryGradeLevel", None, "int"),
    ("Address", None, "string"),
    ("City", None, "string"),
    ("State", None, "string"),
    ("Zip", None, "string"),
    ("Latitude", None, "double"),
    ("Longitude", None, "double"),
    ("HomeDistrict", None, "string"),
    ("ClassOf", None, "int"),
    ("Cohort", None, "string"),
    ("StudentEmail", None, "string"),
    ("GradeLevel_Numeric", "*grade", "int"),
    ("SchoolYear4Digit", "report_year", "string"),
)


def build_student_demographics(report: DataFrame, strict_grades: bool = True) -> DataFrame:
    """One demographics row per report row, repeats included, in layout order.

    With ``strict_grades`` a grade that is not ``KG``, blank or an integer
    stops the job with an error naming the value.
    """
    derived = {
        "*ethnicity": primary_ethnicity(ETHNICITY_FLAGS),
        "*fluency": language_fluency("english_language_learner"),
        "*grade": grade_numeric("grade", strict=strict_grades),
    }
    cols = []
    for name, source, dtype in DEMOGRAPHICS_LAYOUT:
        if source is None:
            expr = F.lit(None).cast(dtype)
        elif source.startswith("*"):
            expr = derived[source].cast(dtype)
        else:
            expr = F.col(source).cast(dtype)
        cols.append(expr.alias(name))
    return report.select(*cols)


def build_student_enrollments(report: DataFrame, withdrawals: DataFrame, strict_grades: bool = True) -> DataFrame:
    """Enrollment layout: each report row with every withdrawal of the same student.

    The join has no date condition, so every withdrawal attaches to all of the
    student's report rows; a row without withdrawals appears once.
    """
    wd = withdrawals.select(
        F.col("student_id").alias("wd_student_id"), "wd_category", "detailed_reason"
    )
    joined = report.join(wd, report.student_id == wd.wd_student_id, "left")
    return joined.select(
        F.col("student_id").alias("SystemStudentID"),
        F.col("last_name").alias("LastName"),
        F.col("first_name").alias("FirstName"),
        F.col("counselor").alias("SystemSchoolID"),
        F.col("enrollment_start_date").alias("EntryDate"),
        F.col("drop_date").alias("ExitDate"),
        code_prefix("enrollment_code", 5).alias("EntryCode"),
        F.col("enrollment_code").alias("EntryDescription"),
        code_prefix("wd_category", 2).alias("ExitCode"),
        F.col("wd_category").alias("ExitDescription"),
        F.col("detailed_reason").alias("ExitComment"),
        grade_numeric("grade", strict=strict_grades).alias("GradeLevel"),
        F.col("report_year").alias("SchoolYear4Digit"),
    )


def build_entry_code_summary(t: SchoolTables) -> DataFrame:
    """Enrollment rows and students by school, entry code and month of entry."""
    r = t.student_report
    return r.groupBy(
        F.col("counselor").alias("school_id"),
        code_prefix("enrollment_code", 5).alias("entry_code"),
        F.date_format("enrollment_start_date", "yyyy-MM").alias("entry_month"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("student_id").alias("students"))


def build_grade_value_audit(t: SchoolTables) -> DataFrame:
    """Each distinct grade text, its row count, numeric grade and whether the views accept it."""
    counts = t.student_report.groupBy("grade").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "grade", "rows",
        grade_numeric_or_null("grade").alias("grade_numeric"),
        grade_is_valid("grade").alias("valid"),
    )


def build_withdrawal_code_summary(t: SchoolTables) -> DataFrame:
    """Withdrawals and withdrawn students by two-character exit code."""
    return t.withdrawals.groupBy(code_prefix("wd_category", 2).alias("exit_code")).agg(
        F.count(F.lit(1)).alias("withdrawals"), F.countDistinct("student_id").alias("students")
    )


def build_orphan_withdrawals(t: SchoolTables) -> DataFrame:
    """Withdrawal rows whose student appears nowhere in the enrollment report.

    The report's IDs take little space in its file, so they would be broadcast,
    and each task would hold them all; a sort-merge join holds a part of them.
    """
    ids = t.student_report.select(F.col("student_id").alias("r_student_id"))
    return t.withdrawals.join(ids.hint("merge"), t.withdrawals.student_id == ids.r_student_id, "left_anti")


def build_withdrawal_fanout(t: SchoolTables) -> DataFrame:
    """Students whose enrollment rows multiply because several withdrawals attach to them.

    Both sides are counted per student before they meet, so no report row is
    paired with any withdrawal.
    """
    report_rows = t.student_report.groupBy("student_id").agg(F.count(F.lit(1)).alias("report_rows"))
    wd_rows = (
        t.withdrawals.groupBy(F.col("student_id").alias("w_student_id"))
        .agg(F.count(F.lit(1)).alias("withdrawal_rows"))
        .where(F.col("withdrawal_rows") >= 2)
    )
    return report_rows.join(wd_rows, report_rows.student_id == wd_rows.w_student_id, "inner").select(
        "student_id", "report_rows", "withdrawal_rows",
        (F.col("report_rows") * F.col("withdrawal_rows")).alias("enrollment_rows"),
    )


def build_ethnicity_by_school(t: SchoolTables) -> DataFrame:
    """Students and rows by school and primary ethnicity."""
    return t.student_report.groupBy(
        F.col("counselor").alias("school_id"), primary_ethnicity(ETHNICITY_FLAGS).alias("primary_ethnicity")
    ).agg(F.countDistinct("student_id").alias("students"), F.count(F.lit(1)).alias("rows"))


def build_language_fluency_by_school(t: SchoolTables) -> DataFrame:
    """Students by school, language fluency label and primary language."""
    return t.student_report.groupBy(
        F.col("counselor").alias("school_id"),
        language_fluency("english_language_learner").alias("language_fluency"),
        F.col("most_frequently_spoken_language_student").alias("primary_language"),
    ).agg(F.countDistinct("student_id").alias("students"))


def build_flag_value_anomalies(t: SchoolTables) -> DataFrame:
    """Ethnicity and race flag values other than exactly ``Yes`` or ``No``.

    The six flag columns are unpivoted into (flag, value) pairs in one pass.
    """
    flags = [c for c, _ in ETHNICITY_FLAGS]
    stacked = t.student_report.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).alias("value")) for c in flags])).alias("fv")
    ).select("fv.flag", "fv.value")
    odd = stacked.where(~F.coalesce(F.col("value").isin("Yes", "No"), F.lit(False)))
    return odd.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("rows"))


def build_withdrawals_by_month(t: SchoolTables) -> DataFrame:
    """Withdrawals and withdrawn students per month of withdrawal and exit code.

    Shows when in the year students leave and why; rows without a date form
    their own month (null), as do rows without a category.
    """
    return t.withdrawals.groupBy(
        F.date_format("wd_date", "yyyy-MM").alias("wd_month"), code_prefix("wd_category", 2).alias("exit_code")
    ).agg(F.count(F.lit(1)).alias("withdrawals"), F.countDistinct("student_id").alias("students"))


# --- expected-result SQL (DuckDB dialect) over the raw tables, used to test the plans above -------

_GRADE_NUMERIC_SQL = """CASE
  WHEN grade IS NULL THEN NULL
  WHEN trim(grade, ' ') = 'KG' THEN 0
  WHEN regexp_full_match(grade, ' *') THEN 0
  WHEN regexp_full_match(grade, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(grade, ' ') AS INTEGER)
END"""

_ETHNICITY_SQL = """CASE
  WHEN ethnicity_hispanic_or_latino = 'Yes' THEN 'Hispanic or Latino'
  WHEN race_american_indian_or_alaska_native = 'Yes' THEN 'American Indian or Alaskan Native'
  WHEN race_asian = 'Yes' THEN 'Asian'
  WHEN race_black_or_african_american = 'Yes' THEN 'Black or African American'
  WHEN race_native_hawaiian_or_other_pacific_islander = 'Yes' THEN 'Native Hawaiian or Other Pacific Islander'
  WHEN race_white = 'Yes' THEN 'White'
END"""

_FLUENCY_SQL = """CASE english_language_learner
  WHEN '[LY] LEP in LEP classes' THEN 'LEP'
  WHEN '[ZZ] Not Applicable' THEN 'Not LEP'
  WHEN '[LZ] Exited after 2-yr followup/& McKay Schrshp' THEN 'Former LEP'
END"""

STUDENT_DEMOGRAPHICS_SQL = f"""
SELECT student_id AS "SystemStudentID", CAST(NULL AS VARCHAR) AS "StateStudentID", last_name AS "LastName",
  CAST(NULL AS VARCHAR) AS "MiddleName", first_name AS "FirstName", gender AS "Gender", birthdate AS "DateOfBirth",
  CAST(NULL AS VARCHAR) AS "BirthplaceCountry", CAST(NULL AS DATE) AS "FirstUSASchoolDate",
  ethnicity_hispanic_or_latino AS "IsHispanic", {_ETHNICITY_SQL} AS "PrimaryEthnicity",
  {_FLUENCY_SQL} AS "LanguageFluency", most_frequently_spoken_language_student AS "PrimaryLanguage",
  CAST(NULL AS VARCHAR) AS "ParentEducationLevel", CAST(NULL AS VARCHAR) AS "LunchStatus",
  primary_ese AS "PrimaryDisability", CAST(NULL AS INTEGER) AS "DistrictEntryGradeLevel",
  CAST(NULL AS VARCHAR) AS "Address", CAST(NULL AS VARCHAR) AS "City", CAST(NULL AS VARCHAR) AS "State",
  CAST(NULL AS VARCHAR) AS "Zip", CAST(NULL AS DOUBLE) AS "Latitude", CAST(NULL AS DOUBLE) AS "Longitude",
  CAST(NULL AS VARCHAR) AS "HomeDistrict", CAST(NULL AS INTEGER) AS "ClassOf", CAST(NULL AS VARCHAR) AS "Cohort",
  CAST(NULL AS VARCHAR) AS "StudentEmail", {_GRADE_NUMERIC_SQL} AS "GradeLevel_Numeric",
  report_year AS "SchoolYear4Digit"
FROM student_report
"""

STUDENT_ENROLLMENTS_SQL = f"""
SELECT r.student_id AS "SystemStudentID", r.last_name AS "LastName", r.first_name AS "FirstName",
  r.counselor AS "SystemSchoolID", r.enrollment_start_date AS "EntryDate", r.drop_date AS "ExitDate",
  left(r.enrollment_code, 5) AS "EntryCode", r.enrollment_code AS "EntryDescription",
  left(w.wd_category, 2) AS "ExitCode", w.wd_category AS "ExitDescription", w.detailed_reason AS "ExitComment",
  {_GRADE_NUMERIC_SQL.replace('grade', 'r.grade')} AS "GradeLevel", r.report_year AS "SchoolYear4Digit"
FROM student_report r LEFT JOIN withdrawals w ON w.student_id = r.student_id
"""

ENTRY_CODE_SUMMARY_SQL = """
SELECT counselor AS school_id, left(enrollment_code, 5) AS entry_code,
  strftime(enrollment_start_date, '%Y-%m') AS entry_month,
  count(*) AS rows, count(DISTINCT student_id) AS students
FROM student_report GROUP BY ALL
"""

GRADE_VALUE_AUDIT_SQL = f"""
SELECT grade, count(*) AS rows, {_GRADE_NUMERIC_SQL} AS grade_numeric,
  grade IS NULL OR {_GRADE_NUMERIC_SQL} IS NOT NULL AS valid
FROM student_report GROUP BY grade
"""

WITHDRAWAL_CODE_SUMMARY_SQL = """
SELECT left(wd_category, 2) AS exit_code, count(*) AS withdrawals, count(DISTINCT student_id) AS students
FROM withdrawals GROUP BY ALL
"""

ORPHAN_WITHDRAWALS_SQL = """
SELECT * FROM withdrawals w
WHERE NOT EXISTS (SELECT 1 FROM student_report r WHERE r.student_id = w.student_id)
"""

WITHDRAWAL_FANOUT_SQL = """
WITH r AS (SELECT student_id, count(*) AS report_rows FROM student_report GROUP BY student_id),
w AS (SELECT student_id, count(*) AS withdrawal_rows FROM withdrawals GROUP BY student_id)
SELECT r.student_id, r.report_rows, w.withdrawal_rows, r.report_rows * w.withdrawal_rows AS enrollment_rows
FROM r JOIN w ON w.student_id = r.student_id WHERE w.withdrawal_rows >= 2
"""

ETHNICITY_BY_SCHOOL_SQL = f"""
SELECT counselor AS school_id, {_ETHNICITY_SQL} AS primary_ethnicity,
  count(DISTINCT student_id) AS students, count(*) AS rows
FROM student_report GROUP BY ALL
"""

LANGUAGE_FLUENCY_BY_SCHOOL_SQL = f"""
SELECT counselor AS school_id, {_FLUENCY_SQL} AS language_fluency,
  most_frequently_spoken_language_student AS primary_language, count(DISTINCT student_id) AS students
FROM student_report GROUP BY ALL
"""

FLAG_VALUE_ANOMALIES_SQL = """
WITH s AS (
  SELECT 'ethnicity_hispanic_or_latino' AS flag, ethnicity_hispanic_or_latino AS value FROM student_report
  UNION ALL SELECT 'race_american_indian_or_alaska_native', race_american_indian_or_alaska_native FROM student_report
  UNION ALL SELECT 'race_asian', race_asian FROM student_report
  UNION ALL SELECT 'race_black_or_african_american', race_black_or_african_american FROM student_report
  UNION ALL SELECT 'race_native_hawaiian_or_other_pacific_islander', race_native_hawaiian_or_other_pacific_islander FROM student_report
  UNION ALL SELECT 'race_white', race_white FROM student_report)
SELECT flag, value, count(*) AS rows FROM s
WHERE value IS NULL OR value NOT IN ('Yes', 'No')
GROUP BY flag, value
"""

WITHDRAWALS_BY_MONTH_SQL = """
SELECT strftime(wd_date, '%Y-%m') AS wd_month, left(wd_category, 2) AS exit_code,
  count(*) AS withdrawals, count(DISTINCT student_id) AS students
FROM withdrawals GROUP BY ALL
"""
