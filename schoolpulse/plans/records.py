"""Records of single students across sources: complete transfer records, and stays that sources disagree on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import DEFAULT_YEAR, SchoolYearConfig
from schoolpulse.sources.tables import SchoolTables

ENROLLMENT_FIELDS = (
    "enrollment_start_date", "drop_date", "counselor", "enrollment_code", "grade", "last_name", "first_name")
ATTEMPT_FIELDS = (
    "test_date", "term_name", "discipline", "test_name", "percentile", "rit_score", "standard_error")
WITHDRAWAL_FIELDS = ("wd_date", "wd_category", "detailed_reason")


def build_enrollment_reconciliation(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """Students' stays, by start date, that only one source has or whose sites or ends differ.

    The sources are the stays of the student tables and the enrollment report. An
    end on the last day of the year or later counts as none. ``same_sites`` and
    ``same_ends`` compare the sets of values of both sources, null included, and
    are null if one source lacks the stay.
    """
    named = t.students.where(F.col("local_student_id").isNotNull()).select("student_id", "local_student_id")
    warehouse = t.site_affiliations.join(named, "student_id").select(
        F.col("local_student_id").alias("student_id"), "start_date", F.col("site_id").cast("string").alias("site"),
        "end_date", F.lit(True).alias("in_warehouse"), F.lit(False).alias("in_report"))
    report = t.student_report.select(
        "student_id", F.col("enrollment_start_date").alias("start_date"), F.trim("counselor").alias("site"),
        F.col("drop_date").alias("end_date"), F.lit(False).alias("in_warehouse"), F.lit(True).alias("in_report"))
    stays = warehouse.unionByName(report).where(F.col("start_date").between(cfg.first_day, cfg.last_day))
    end = F.when(F.col("end_date") < F.lit(cfg.last_day), F.col("end_date").cast("string"))
    values = stays.select("student_id", "start_date", "in_warehouse", "in_report", F.explode(F.array(
        F.struct(F.lit("site").alias("kind"), F.col("site").alias("value")),
        F.struct(F.lit("end").alias("kind"), end.alias("value")))).alias("x"))
    present = [F.max(c).alias(c) for c in ("in_warehouse", "in_report")]
    values = values.groupBy("student_id", "start_date", "x").agg(*present)
    shared = F.col("in_warehouse") & F.col("in_report")
    compared = values.groupBy("student_id", "start_date").agg(
        *present, F.min((F.col("x.kind") != "site") | shared).alias("same_sites"),
        F.min((F.col("x.kind") != "end") | shared).alias("same_ends"))
    return compared.where(~(shared & F.col("same_sites") & F.col("same_ends"))).select(
        "student_id", "start_date", "in_warehouse", "in_report",
        *[F.when(shared, F.col(c)).alias(c) for c in ("same_sites", "same_ends")])


def _distinct_records(rows: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
    """Each student's distinct combinations of ``fields`` as one sorted list."""
    return rows.groupBy("student_id").agg(F.sort_array(F.collect_set(F.struct(*fields))).alias(name))


def build_transfer_records(t: SchoolTables) -> DataFrame:
    """One row per withdrawn student with their distinct enrollments, attempts and withdrawals.

    Lists are sorted by their fields in order, nulls first; a list without records is empty.
    """
    withdrawals = _distinct_records(t.withdrawals, WITHDRAWAL_FIELDS, "withdrawals")
    wanted = t.withdrawals.select("student_id").distinct()
    enrollments = _distinct_records(
        t.student_report.join(wanted, "student_id", "left_semi"), ENROLLMENT_FIELDS, "enrollments")
    owners = t.students.select(F.col("local_student_id").alias("owner"), "student_id").distinct().join(
        wanted.withColumnRenamed("student_id", "owner"), "owner", "left_semi")
    attempts = t.assessments.select("student_id", *ATTEMPT_FIELDS).join(owners, "student_id").select(
        F.col("owner").alias("student_id"), *ATTEMPT_FIELDS)
    attempts = _distinct_records(attempts, ATTEMPT_FIELDS, "attempts")
    return withdrawals.join(enrollments, "student_id", "left").join(attempts, "student_id", "left").select(
        "student_id", F.coalesce("enrollments", F.array()).alias("enrollments"),
        F.coalesce("attempts", F.array()).alias("attempts"), "withdrawals")


# --- expected-result SQL (DuckDB dialect) over the raw tables, used to test the plans above -------

ENROLLMENT_RECONCILIATION_SQL = """
WITH stays AS (
  SELECT local_student_id AS student_id, start_date, CAST(site_id AS VARCHAR) AS site, end_date, 'w' AS source
  FROM site_affiliations JOIN students USING (student_id) WHERE local_student_id IS NOT NULL
  UNION ALL
  SELECT student_id, enrollment_start_date, trim(counselor), drop_date, 'r' FROM student_report),
sets AS (
  SELECT student_id, start_date, source,
         list_sort(list(DISTINCT coalesce(site, '(none)'))) AS sites,
         list_sort(list(DISTINCT CASE WHEN end_date < DATE '2022-06-30' THEN end_date ELSE DATE '9999-01-01' END)) AS ends
  FROM stays WHERE start_date BETWEEN DATE '2021-07-01' AND DATE '2022-06-30' GROUP BY ALL)
SELECT coalesce(w.student_id, r.student_id) AS student_id, coalesce(w.start_date, r.start_date) AS start_date,
       w.student_id IS NOT NULL AS in_warehouse, r.student_id IS NOT NULL AS in_report,
       w.sites = r.sites AS same_sites, w.ends = r.ends AS same_ends
FROM (SELECT * FROM sets WHERE source = 'w') w FULL JOIN (SELECT * FROM sets WHERE source = 'r') r
  ON w.student_id = r.student_id AND w.start_date = r.start_date
WHERE (w.sites = r.sites AND w.ends = r.ends) IS NOT TRUE
"""


def _records_sql(source: str, fields: tuple[str, ...]) -> str:
    """Per student, the distinct rows of ``source`` as a sorted list of field lists."""
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    row = ", ".join(f"{f} := {f}" for f in fields)
    return (f"SELECT student_id, list(struct_pack({row}) ORDER BY {order}) AS records "
            f"FROM (SELECT DISTINCT student_id, {', '.join(fields)} FROM {source}) x GROUP BY student_id")


TRANSFER_RECORDS_SQL = f"""
SELECT w.student_id, coalesce(e.records, []) AS enrollments, coalesce(a.records, []) AS attempts,
       w.records AS withdrawals
FROM ({_records_sql('withdrawals', WITHDRAWAL_FIELDS)}) w
LEFT JOIN ({_records_sql('student_report', ENROLLMENT_FIELDS)}) e USING (student_id)
LEFT JOIN ({_records_sql('''(SELECT s.local_student_id AS student_id, a.* EXCLUDE (student_id)
  FROM assessments a JOIN students s USING (student_id))''', ATTEMPT_FIELDS)}) a USING (student_id)
"""


def build_withdrawal_stay_match(t: SchoolTables) -> DataFrame:
    """Each distinct withdrawal with the one enrollment it ended.

    Of the student's enrollments that began by the day of withdrawal, it is the
    one that was running and ends first; an open end comes last. If none was
    running, it is the one that ended last. Ties go to the later start, then to
    the first school. Withdrawals without a date or an enrollment match none.

    Enrollments are looked up once per student and day, so that their number is
    bounded by the calendar, however many withdrawals a student ID has.
    """
    stays = t.student_report.select("student_id", "counselor", "enrollment_start_date", "drop_date").distinct()
    days = t.withdrawals.where(F.col("wd_date").isNotNull()).select("student_id", "wd_date").distinct()
    begun = days.join(stays, "student_id").where(F.col("enrollment_start_date") <= F.col("wd_date"))
    running = F.col("drop_date").isNull() | (F.col("drop_date") >= F.col("wd_date"))
    distance = F.abs(F.datediff("drop_date", "wd_date"))
    preference = F.struct(~running, distance.isNull(), distance, F.datediff("wd_date", "enrollment_start_date"),
                          F.col("counselor").isNull(), "counselor")
    ended = begun.groupBy("student_id", "wd_date").agg(F.min_by(
        F.struct("counselor", "enrollment_start_date", "drop_date"), preference).alias("stay"))
    return t.withdrawals.distinct().join(ended, ["student_id", "wd_date"], "left").select(
        "student_id", "wd_category", "detailed_reason", "wd_date", F.col("stay.counselor").alias("school_id"),
        F.col("stay.enrollment_start_date").alias("entry_date"), F.col("stay.drop_date").alias("exit_date"))


WITHDRAWAL_STAY_MATCH_SQL = """
WITH w AS (SELECT DISTINCT student_id, wd_category, detailed_reason, wd_date FROM withdrawals),
e AS (SELECT DISTINCT student_id, counselor, enrollment_start_date, drop_date FROM student_report)
SELECT w.student_id, w.wd_category, w.detailed_reason, w.wd_date, e.counselor AS school_id,
  e.enrollment_start_date AS entry_date, e.drop_date AS exit_date
FROM w LEFT JOIN e ON e.student_id = w.student_id AND e.enrollment_start_date <= w.wd_date
QUALIFY row_number() OVER (PARTITION BY w.student_id, w.wd_category, w.detailed_reason, w.wd_date ORDER BY
  CASE WHEN e.drop_date IS NULL OR e.drop_date >= w.wd_date THEN 0 ELSE 1 END,
  CASE WHEN e.drop_date >= w.wd_date THEN e.drop_date END ASC NULLS LAST, e.drop_date DESC NULLS LAST,
  e.enrollment_start_date DESC, e.counselor ASC NULLS LAST) = 1
"""
