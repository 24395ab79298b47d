"""Student and staff extracts from the per-school CSV exports, and audits of those exports.

Each school's portal exports a headed CSV. The extracts stack the schools'
files by column name, turn missing-value tokens into nulls, rename headers to
the warehouse's names and publish one snapshot. Lines keep their export
position (``exported_at``, then ``line_no``), which decides "first" and "last".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.config import (
    EXPORT_META,
    EXPORT_POSITION,
    MISSING_TOKENS,
    STAFF_FILTER_COLUMNS,
    STAFF_RENAMES,
    STAFF_ROSTER_COLUMNS,
    STUDENT_EXTRACT_COLUMNS,
    STUDENT_RENAMES,
)
from schoolpulse.functions.columns import (
    digits_only,
    email_well_formed,
    is_missing_token,
    null_if_missing,
    replace_values,
    teacher_name,
)
from schoolpulse.operators.frames import (
    constant_columns,
    dedup_keep_first,
    dedup_keep_last,
    drop_columns,
    q,
    rename_columns,
    union_exports,
)
from schoolpulse.sources.csv_files import csv_report_scan
from schoolpulse.sources.tables import SchoolTables

SCHOOL_YEAR_RECODE = {"2021-2022": "2022"}


def export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each school's export file separately, then stack them by header name.

    Reading the files one by one aligns columns by name even when schools
    order or omit columns differently. ``_export_ordinal`` and ``_position``
    keep each line's place for "first" and "last".
    """
    frames = [csv_report_scan(spark, p, na_values=None, position_col="_position") for p in paths]
    return union_exports(frames, ordinal_col="_export_ordinal")


def normalize_tokens(exports: DataFrame, keep: Sequence[str] = EXPORT_META) -> DataFrame:
    """Null every empty cell and missing-value token of the header columns."""
    return exports.select(
        *[q(c) if c in keep or c.startswith("_") else null_if_missing(q(c), MISSING_TOKENS).alias(c)
          for c in exports.columns]
    )


def student_lines(exports: DataFrame) -> DataFrame:
    """Student export lines in extract form, with their export position kept.

    Columns that no export has are null.
    """
    renamed = rename_columns(normalize_tokens(exports), dict(STUDENT_RENAMES))
    renamed = constant_columns(renamed, {
        c: (None, "string") for c in STUDENT_EXTRACT_COLUMNS if c not in renamed.columns})
    return renamed.withColumn("school_year", replace_values("school_year", SCHOOL_YEAR_RECODE))


def build_student_extract(exports: DataFrame) -> DataFrame:
    """One text row per export line, repeats kept, in the extract's layout."""
    return student_lines(exports).select(*STUDENT_EXTRACT_COLUMNS)


def build_student_extract_latest(exports: DataFrame, position: Sequence[str] = EXPORT_POSITION) -> DataFrame:
    """The extract with school ID reduced to digits and the last-exported row per student."""
    lines = student_lines(exports).withColumn("school_id", digits_only("school_id"))
    cols = list(STUDENT_EXTRACT_COLUMNS)
    latest = dedup_keep_last(lines.select(*cols, *position), ["student_id"], list(position))
    return latest.select(*cols)


def build_staff_roster(exports: DataFrame, position: Sequence[str] = EXPORT_POSITION) -> DataFrame:
    """One row per user ID: the first exported line, with the teacher name built.

    Fails when a filter column (``profile``, ``personnel_type``) is absent,
    since then the export was not the expected report.
    """
    lines = rename_columns(normalize_tokens(exports), dict(STAFF_RENAMES))
    lines = lines.withColumn("teacher_name", teacher_name("staff_last", "staff_first"))
    lines = drop_columns(lines, STAFF_FILTER_COLUMNS, strict=True)
    first = dedup_keep_first(lines.select(*STAFF_ROSTER_COLUMNS, *position), ["user_id"], list(position))
    return first.select(*STAFF_ROSTER_COLUMNS)


def build_teacher_name_collisions(roster: DataFrame) -> DataFrame:
    """Teacher names that two or more staff members share."""
    named = roster.where(F.col("teacher_name").isNotNull() & F.col("user_id").isNotNull())
    return (
        named.groupBy("teacher_name")
        .agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
        .withColumn("staff", F.size("user_ids").cast("long"))
        .where(F.col("staff") >= 2)
    )


STAFF_COMPARED_FIELDS = ("email_address", "last_name", "first_name", "middle_name", "gender", "education")


def build_staff_copy_conflicts(exports: DataFrame) -> DataFrame:
    """Staff whose copies in different exports disagree, with the differing fields.

    A field differs when its copies hold two values, null counting as a value:
    the smallest and largest (is-null, value) pairs then differ. All are plain
    aggregates, combined inside each task before the shuffle.
    """
    lines = normalize_tokens(exports).where(F.col("user_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in STAFF_COMPARED_FIELDS:
        key = F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))
        aggs += [F.min(key).alias(f"lo_{c}"), F.max(key).alias(f"hi_{c}")]
    per_user = lines.groupBy("user_id").agg(*aggs)
    differing = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"lo_{c}") != F.col(f"hi_{c}"), F.lit(c)) for c in STAFF_COMPARED_FIELDS]),
        lambda x: x.isNotNull(),
    ))
    return per_user.select("user_id", "lines", differing.alias("fields")).where(F.size("fields") > 0)


def build_staff_email_audit(roster: DataFrame) -> DataFrame:
    """Roster staff whose e-mail address is missing or malformed."""
    problem = (
        F.when(F.col("email_address").isNull(), F.lit("missing"))
        .when(~email_well_formed("email_address"), F.lit("malformed"))
    )
    return roster.select("user_id", "email_address", problem.alias("problem")).where(F.col("problem").isNotNull())


def build_export_missing_value_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per export column: cells, missing cells (null, empty or token) and token cells.

    Each table is scanned once: all counts are aggregates of one pass, which
    are then unpivoted into one row per column.
    """
    out = None
    for table_name, df in tables:
        headers = [c for c in df.columns if c not in EXPORT_META]
        aggs = [F.count(F.lit(1)).alias("_cells")]
        for i, c in enumerate(headers):
            col = q(c)
            missing = col.isNull() | (col == "") | is_missing_token(col)
            aggs.append(F.count(F.when(missing, F.lit(1))).alias(f"_m{i}"))
            aggs.append(F.count(F.when(is_missing_token(col), F.lit(1))).alias(f"_t{i}"))
        counts = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"), F.col(f"_t{i}").alias("tokens"))
            for i, c in enumerate(headers)
        ])).alias("r")
        part = counts.select(F.lit(table_name).alias("table_name"), F.col("_cells").alias("cells"), rows).select(
            "table_name", "r.column_name", "cells", "r.missing", "r.tokens"
        )
        out = part if out is None else out.unionByName(part)
    return out


_MDY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_calendar_date(c) -> F.Column:
    """True for a real calendar date written MM/DD/YYYY or YYYY-MM-DD."""
    col = q(c) if isinstance(c, str) else c
    mdy = col.rlike(_MDY) & F.try_to_timestamp(col, F.lit("MM/dd/yyyy")).isNotNull()
    ymd = col.rlike(_YMD) & F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).isNotNull()
    return F.coalesce(mdy | ymd, F.lit(False))


def export_line_reasons(exports: DataFrame) -> DataFrame:
    """Token-normalized student export lines with the list of checks each fails."""
    lines = normalize_tokens(exports)
    grade = F.trim(F.col("grade"))
    grade_ok = (grade == "KG") | (grade.rlike(r"^[0-9]{1,2}\z") & (grade.cast("int") <= 12))
    checks = [
        ("missing_student_id", F.col("student_id").isNull()),
        ("bad_start_date", ~is_calendar_date("enrollment_start_date")),
        ("bad_drop_date", F.col("drop_date").isNotNull() & ~is_calendar_date("drop_date")),
        ("bad_grade", ~F.coalesce(grade_ok, F.lit(False))),
        ("bad_school_year", ~F.coalesce(F.col("school_year") == "2021-2022", F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return lines.withColumn("reasons", reasons)


def build_school_year_values(exports: DataFrame) -> DataFrame:
    """Each raw school_year text, its line count and the extract's value for it."""
    counts = exports.groupBy("school_year").agg(F.count(F.lit(1)).alias("rows"))
    recoded = replace_values(null_if_missing("school_year"), SCHOOL_YEAR_RECODE)
    return counts.select("school_year", "rows", recoded.alias("recoded"))


def build_report_export_reconciliation(t: SchoolTables) -> DataFrame:
    """Student IDs found in only one of the enrollment report and the raw export."""
    report = t.student_report.select("student_id", F.lit(1).alias("r"), F.lit(0).alias("e"))
    export = (
        build_student_extract(t.student_export)
        .where(F.col("student_id").isNotNull())
        .select("student_id", F.lit(0).alias("r"), F.lit(1).alias("e"))
    )
    both = report.unionByName(export).groupBy("student_id").agg(
        (F.max("r") == 1).alias("in_report"), (F.max("e") == 1).alias("in_export")
    )
    return both.where(F.col("in_report") != F.col("in_export"))


# --- expected-result SQL (DuckDB dialect) over the raw tables, used to test the plans above -------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _nulled(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN {c} = '' OR {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {alias or c}"


_STUDENT_LINES_SQL = f"""
SELECT {_nulled('student_id')}, {_nulled('last_name', 'last')}, {_nulled('first_name', '"First"')},
  {_nulled('counselor', 'school_id')}, {_nulled('enrollment_start_date')},
  {_nulled('drop_date', 'enrollment_drop_date')}, {_nulled('enrollment_code')}, {_nulled('drop_code')},
  {_nulled('grade')}, {_nulled('gender')}, {_nulled('birthdate')},
  {_nulled('ethnicity_hispanic_or_latino', 'hispanic_latino')},
  {_nulled('race_american_indian_or_alaska_native', 'american_indian_alaska_native')},
  {_nulled('race_asian', 'asian')}, {_nulled('race_black_or_african_american', 'black_african_american')},
  {_nulled('race_native_hawaiian_or_other_pacific_islander', 'native_hawaiian_pacific_islander')},
  {_nulled('race_white', 'white')},
  {_nulled('most_frequently_spoken_language_student', 'most_frequently_spoken_language')},
  {_nulled('english_language_learner')},
  CASE WHEN school_year = '2021-2022' THEN '2022' WHEN school_year = '' OR school_year IN ({_TOKENS_SQL}) THEN NULL
       ELSE school_year END AS school_year,
  {_nulled('florida_education_identifier', 'fleid')}, {_nulled('primary_ese')},
  exported_at, line_no
FROM student_export
"""

_EXTRACT_COLS_SQL = ", ".join(f'"{c}"' for c in STUDENT_EXTRACT_COLUMNS)

STUDENT_EXTRACT_SQL = f"SELECT {_EXTRACT_COLS_SQL} FROM ({_STUDENT_LINES_SQL}) x"

STUDENT_EXTRACT_LATEST_SQL = f"""
SELECT {_EXTRACT_COLS_SQL.replace('"school_id"', "regexp_replace(school_id, '[^0-9]', '', 'g') AS school_id")}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY exported_at DESC, line_no DESC) AS rn
      FROM ({_STUDENT_LINES_SQL}) x) y
WHERE rn = 1
"""

_STAFF_LINES_SQL = f"""
SELECT {_nulled('user_id')}, {_nulled('email_address')}, {_nulled('last_name', 'staff_last')},
  {_nulled('first_name', 'staff_first')}, {_nulled('middle_name', 'staff_middle')}, {_nulled('gender')},
  {_nulled('education')}, exported_at, line_no
FROM staff_export
"""

STAFF_ROSTER_SQL = f"""
SELECT user_id, email_address, staff_last, staff_first, staff_middle, gender, education,
  staff_last || ', ' || staff_first AS teacher_name
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY exported_at, line_no) AS rn
      FROM ({_STAFF_LINES_SQL}) x) y
WHERE rn = 1
"""

TEACHER_NAME_COLLISIONS_SQL = f"""
SELECT teacher_name, list_sort(list(DISTINCT user_id)) AS user_ids, count(DISTINCT user_id) AS staff
FROM ({STAFF_ROSTER_SQL}) r
WHERE teacher_name IS NOT NULL AND user_id IS NOT NULL
GROUP BY teacher_name HAVING count(DISTINCT user_id) >= 2
"""

STAFF_COPY_CONFLICTS_SQL = f"""
WITH s AS (
  SELECT {_nulled('user_id')}, {_nulled('email_address')}, {_nulled('last_name')}, {_nulled('first_name')},
         {_nulled('middle_name')}, {_nulled('gender')}, {_nulled('education')}
  FROM staff_export),
g AS (
  SELECT user_id, count(*) AS lines,
    count(DISTINCT coalesce(email_address, chr(0))) > 1 AS d_email_address,
    count(DISTINCT coalesce(last_name, chr(0))) > 1 AS d_last_name,
    count(DISTINCT coalesce(first_name, chr(0))) > 1 AS d_first_name,
    count(DISTINCT coalesce(middle_name, chr(0))) > 1 AS d_middle_name,
    count(DISTINCT coalesce(gender, chr(0))) > 1 AS d_gender,
    count(DISTINCT coalesce(education, chr(0))) > 1 AS d_education
  FROM s WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, lines, list_sort(list_filter([
    CASE WHEN d_email_address THEN 'email_address' END, CASE WHEN d_last_name THEN 'last_name' END,
    CASE WHEN d_first_name THEN 'first_name' END, CASE WHEN d_middle_name THEN 'middle_name' END,
    CASE WHEN d_gender THEN 'gender' END, CASE WHEN d_education THEN 'education' END], lambda x: x IS NOT NULL)) AS fields
FROM g
WHERE d_email_address OR d_last_name OR d_first_name OR d_middle_name OR d_gender OR d_education
"""

STAFF_EMAIL_AUDIT_SQL = f"""
SELECT user_id, email_address,
  CASE WHEN email_address IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM ({STAFF_ROSTER_SQL}) r
WHERE email_address IS NULL OR NOT regexp_full_match(email_address, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
"""

SCHOOL_YEAR_VALUES_SQL = f"""
SELECT school_year, count(*) AS rows,
  CASE WHEN school_year = '' OR school_year IN ({_TOKENS_SQL}) THEN NULL
       WHEN school_year = '2021-2022' THEN '2022' ELSE school_year END AS recoded
FROM student_export GROUP BY school_year
"""

REPORT_EXPORT_RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT student_id FROM student_report),
e AS (SELECT DISTINCT student_id FROM ({STUDENT_EXTRACT_SQL}) x WHERE student_id IS NOT NULL)
SELECT coalesce(r.student_id, e.student_id) AS student_id, r.student_id IS NOT NULL AS in_report,
       e.student_id IS NOT NULL AS in_export
FROM r FULL OUTER JOIN e ON r.student_id = e.student_id
WHERE r.student_id IS NULL OR e.student_id IS NULL
"""


def _profile_sql(table: str, headers: Sequence[str]) -> str:
    parts = []
    for c in headers:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS cells, "
            f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS_SQL})) AS missing, "
            f"count(*) FILTER (WHERE {c} IN ({_TOKENS_SQL})) AS tokens FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_STUDENT_HEADERS = (
    "student_id", "last_name", "first_name", "counselor", "enrollment_start_date", "drop_date",
    "enrollment_code", "drop_code", "grade", "gender", "birthdate", "ethnicity_hispanic_or_latino",
    "race_american_indian_or_alaska_native", "race_asian", "race_black_or_african_american",
    "race_native_hawaiian_or_other_pacific_islander", "race_white", "most_frequently_spoken_language_student",
    "english_language_learner", "school_year", "florida_education_identifier", "primary_ese",
)
_STAFF_HEADERS = (
    "user_id", "email_address", "last_name", "first_name", "middle_name", "gender", "education", "profile",
    "personnel_type",
)

EXPORT_MISSING_VALUE_PROFILE_SQL = (
    _profile_sql("student_export", _STUDENT_HEADERS) + "\nUNION ALL\n" + _profile_sql("staff_export", _STAFF_HEADERS)
)

_DATE_OK_SQL = """(
  (regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL)
  OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL))"""

STUDENT_EXPORT_VALIDATION_SQL = f"""
WITH s AS (
  SELECT export_file, exported_at, line_no, {_nulled('student_id')}, {_nulled('enrollment_start_date')},
         {_nulled('drop_date')}, {_nulled('grade')}, {_nulled('school_year')}
  FROM student_export),
r AS (
  SELECT export_file, exported_at, line_no, list_filter([
    CASE WHEN student_id IS NULL THEN 'missing_student_id' END,
    CASE WHEN enrollment_start_date IS NULL OR NOT coalesce({_DATE_OK_SQL.format(c='enrollment_start_date')}, false)
         THEN 'bad_start_date' END,
    CASE WHEN drop_date IS NOT NULL AND NOT coalesce({_DATE_OK_SQL.format(c='drop_date')}, false)
         THEN 'bad_drop_date' END,
    CASE WHEN NOT coalesce(trim(grade) = 'KG'
              OR (regexp_full_match(trim(grade), '[0-9]{{1,2}}') AND TRY_CAST(trim(grade) AS INTEGER) <= 12), false)
         THEN 'bad_grade' END,
    CASE WHEN school_year IS DISTINCT FROM '2021-2022' THEN 'bad_school_year' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM s)
SELECT * FROM r WHERE len(reasons) > 0
"""
