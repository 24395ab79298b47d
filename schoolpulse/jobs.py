"""Runnable jobs: each takes a Spark session and the place of the district tables.

A job reads ``<data_dir>/<table>.parquet``, or the tables of a catalog database if
``data_dir`` is ``catalog:<database>``, builds its plan and returns the result as a
DataFrame. Jobs that publish (snapshots, views, quarantines,
streaming tables) write under :func:`schoolpulse.sources.publish.work_root`,
the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.config import DEFAULT_YEAR
from schoolpulse.plans import (
    audits, comparisons, extracts, growth, identity, load_checks, models, records, reports, warehouse)
from schoolpulse.sources.catalog import table_location
from schoolpulse.sources.publish import read_snapshot, snapshot_publish, view_definition, work_root
from schoolpulse.sources.tables import CATALOG, SchoolTables
from schoolpulse.streaming import jobs as streams


def _t(spark: SparkSession, data_dir: str) -> SchoolTables:
    return SchoolTables.of(spark, data_dir)


def _arriving(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, for the jobs that read them as they arrive."""
    if not data_dir.startswith(CATALOG):
        return data_dir, f"{table}*.parquet"
    return tuple(table_location(spark, f"{data_dir.removeprefix(CATALOG)}.{table}").rsplit("/", 1))


def _run_folder(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _set_aside(checked: DataFrame, folder: str) -> DataFrame:
    """Write rows with and without ``reasons`` apart; return those with reasons.

    They lie in ``outcome=quarantine`` and ``outcome=passing`` below ``folder``.
    Each is written by itself: one partitioned write would sort all rows of a task.
    """
    unfit = F.size("reasons") > 0
    checked.where(unfit).write.parquet(f"{folder}/outcome=quarantine")
    checked.where(~unfit).write.parquet(f"{folder}/outcome=passing")
    return checked.sparkSession.read.schema(checked.schema).parquet(f"{folder}/outcome=quarantine")


# --- growth dashboard ---------------------------------------------------------------------


def active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students enrolled for the full year outside the high school, with homeroom and grade."""
    return growth.build_active_roster(_t(spark, data_dir))


def eligible_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade-appropriate test attempts of students in a mid-year stay, ranked by error."""
    return growth.build_eligible_attempts(_t(spark, data_dir))


def fall_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fall percentiles and scale scores per student and subject."""
    return growth.season_scores(growth.build_eligible_attempts(_t(spark, data_dir)), DEFAULT_YEAR.fall_term, "fall")


def winter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct winter percentiles and scale scores per student and subject."""
    return growth.season_scores(growth.build_eligible_attempts(_t(spark, data_dir)), DEFAULT_YEAR.winter_term, "winter")


def spring_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spring percentiles and scale scores per student and subject."""
    return growth.season_scores(growth.build_eligible_attempts(_t(spark, data_dir)), DEFAULT_YEAR.spring_term, "spring")


def growth_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and tiered fall-to-winter and fall-to-spring goals of each eligible fall attempt."""
    return growth.growth_goals_of(growth.build_eligible_attempts(_t(spark, data_dir)))


def growth_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-column growth dashboard, row for row as the published view computes it."""
    return growth.build_growth_dashboard(_t(spark, data_dir))


def growth_dashboard_best_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard with one attempt per student, season and subject (no retake fan-out)."""
    return growth.best_dashboard(_t(spark, data_dir))


def growth_dashboard_full_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard with scores from full-year stays too, so single-stay students show scores."""
    return growth.full_year_dashboard(_t(spark, data_dir))


def season_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best fall, winter and spring scores per student and subject, with changes from fall."""
    return growth.build_season_growth(_t(spark, data_dir))


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each roster student's winter and spring scores met the growth goals."""
    return growth.build_goal_attainment(_t(spark, data_dir))


def goal_attainment_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of students meeting fall-to-spring goals by school, grade and subject."""
    return growth.build_goal_attainment_by_school(_t(spark, data_dir))


def missing_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student subjects missing a season, and what the dashboard hides because of it."""
    return growth.build_missing_season_report(_t(spark, data_dir))


def median_growth_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean fall-to-spring change per grade and subject."""
    return growth.build_median_growth_by_grade(_t(spark, data_dir))


def goal_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible fall attempts per grade and goal multiplier tier."""
    return growth.build_goal_tier_distribution(_t(spark, data_dir))


def homeroom_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fall, winter and spring scores per homeroom and subject."""
    return growth.build_homeroom_score_summary(_t(spark, data_dir))


def top_growth_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest fall-to-spring gains per school and subject."""
    return growth.build_top_growth_students(_t(spark, data_dir))


def error_rank_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student seasons whose top error rank is shared by different scores."""
    return growth.build_error_rank_ties(_t(spark, data_dir))


def grade_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster students shown in one grade but scored against another."""
    return growth.build_grade_mismatch_report(_t(spark, data_dir))


def roster_counts_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster headcount and homerooms by school and grade."""
    return growth.build_roster_counts_by_school(_t(spark, data_dir))


def score_coverage_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster students per school with fall scores and with all three seasons."""
    return growth.build_score_coverage_by_school(_t(spark, data_dir))


def roster_without_homeroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled students missing from the dashboard for want of a homeroom row."""
    return growth.build_roster_without_homeroom(_t(spark, data_dir))


def ineligible_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts of enrolled students dropped because the test does not suit the grade."""
    return growth.build_ineligible_attempts(_t(spark, data_dir))


def achievement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per national-percentile quartile by school, grade, subject and season."""
    return growth.build_achievement_quartiles(_t(spark, data_dir))


def school_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's mean spring score beside what its students' fall scores predict."""
    return comparisons.build_school_value_added(_t(spark, data_dir))


def subgroup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and goal attainment by ethnicity, language, disability and gender."""
    return comparisons.build_subgroup_growth(_t(spark, data_dir))


# --- enrollment report views ----------------------------------------------------------------


def student_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29-column demographics layout, published as the view ``student_demographics``."""
    t = _t(spark, data_dir)
    df = reports.build_student_demographics(t.student_report)
    view_definition(spark, "student_demographics", df)
    return df


def student_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column enrollment layout, published as the view ``student_enrollments``."""
    t = _t(spark, data_dir)
    df = reports.build_student_enrollments(t.student_report, t.withdrawals)
    view_definition(spark, "student_enrollments", df)
    return df


def report_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Re)define the dashboard, demographics and enrollment views; report their sizes.

    Each view is read in full once (every column evaluated), so the refresh
    fails exactly when reading a view would, such as on an unknown grade.
    """
    t = _t(spark, data_dir)
    views = [
        ("growth_dashboard", growth.build_growth_dashboard(t)),
        ("student_demographics", reports.build_student_demographics(t.student_report)),
        ("student_enrollments", reports.build_student_enrollments(t.student_report, t.withdrawals)),
    ]
    rows = []
    for name, df in views:
        view_definition(spark, name, df)
        view = spark.table(name)
        checked = view.agg(
            F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*[F.col(f"`{c}`") for c in view.columns])).alias("h")
        ).first()
        rows.append((name, len(view.columns), int(checked["n"])))
    return spark.createDataFrame(rows, "view_name string, column_count int, row_count bigint")


def warehouse_refresh(spark: SparkSession, data_dir: str, database: str = "school_warehouse") -> DataFrame:
    """Load the tables into a catalog database, with the report views over them; report all twelve objects."""
    return warehouse.refresh_warehouse(_t(spark, data_dir), database)


def entry_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments by school, entry code and month of entry."""
    return reports.build_entry_code_summary(_t(spark, data_dir))


def grade_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade text of the report, its numeric value and whether the views accept it."""
    return reports.build_grade_value_audit(_t(spark, data_dir))


def withdrawal_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals and students by two-character exit code."""
    return reports.build_withdrawal_code_summary(_t(spark, data_dir))


def orphan_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals of students absent from the enrollment report."""
    return reports.build_orphan_withdrawals(_t(spark, data_dir))


def withdrawal_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose enrollment rows multiply through several withdrawals."""
    return reports.build_withdrawal_fanout(_t(spark, data_dir))


def withdrawals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals and students per month of withdrawal and exit code."""
    return reports.build_withdrawals_by_month(_t(spark, data_dir))


def ethnicity_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by school and primary ethnicity."""
    return reports.build_ethnicity_by_school(_t(spark, data_dir))


def language_fluency_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by school, language fluency and primary language."""
    return reports.build_language_fluency_by_school(_t(spark, data_dir))


def flag_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ethnicity and race flag values other than exactly Yes or No."""
    return reports.build_flag_value_anomalies(_t(spark, data_dir))


# --- exports and extracts -------------------------------------------------------------------


def student_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked, cleaned and renamed student export lines, published as a CSV snapshot."""
    location = f"{work_root(spark)}/student_extract"
    snapshot_publish(extracts.build_student_extract(_t(spark, data_dir).student_export), location)
    return read_snapshot(spark, location)


def student_extract_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with digits-only school IDs and the last exported row per student."""
    location = f"{work_root(spark)}/student_extract_latest"
    snapshot_publish(extracts.build_student_extract_latest(_t(spark, data_dir).student_export), location)
    return read_snapshot(spark, location)


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staff user ID with the teacher name, published as a CSV snapshot."""
    location = f"{work_root(spark)}/staff_roster"
    snapshot_publish(extracts.build_staff_roster(_t(spark, data_dir).staff_export), location)
    return read_snapshot(spark, location)


def staff_roster_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staff roster over an earlier snapshot and read the current copy back."""
    location = f"{work_root(spark)}/staff_roster"
    snapshot_publish(extracts.build_staff_roster(_t(spark, data_dir).staff_export), location)
    return read_snapshot(spark, location)


def student_extract_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student extract as CSV and read it back as text."""
    location = _run_folder(spark, "student_extract_round_trip")
    snapshot_publish(extracts.build_student_extract(_t(spark, data_dir).student_export), location)
    return read_snapshot(spark, location)


def export_missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """True nulls, empty cells and missing-value tokens per export column."""
    t = _t(spark, data_dir)
    return extracts.build_export_missing_value_profile(
        [("student_export", t.student_export), ("staff_export", t.staff_export)]
    )


def student_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing student export lines with reasons; write clean and quarantined lines apart."""
    checked = extracts.export_line_reasons(_t(spark, data_dir).student_export)
    return _set_aside(checked, _run_folder(spark, "student_export_validation")).select(
        "export_file", "exported_at", "line_no", "reasons")


def teacher_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher names shared by several staff members."""
    return extracts.build_teacher_name_collisions(extracts.build_staff_roster(_t(spark, data_dir).staff_export))


def staff_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose copies in different school exports disagree."""
    return extracts.build_staff_copy_conflicts(_t(spark, data_dir).staff_export)


def staff_email_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster staff with a missing or malformed e-mail address."""
    return extracts.build_staff_email_audit(extracts.build_staff_roster(_t(spark, data_dir).staff_export))


def school_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw school-year texts of the student exports and what the extract makes of them."""
    return extracts.build_school_year_values(_t(spark, data_dir).student_export)


def report_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student IDs in only one of the enrollment report and the raw export."""
    return extracts.build_report_export_reconciliation(_t(spark, data_dir))


def enrollment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays on which the student tables and the enrollment report disagree."""
    return records.build_enrollment_reconciliation(_t(spark, data_dir))


def transfer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments, test attempts and withdrawals of each withdrawn student, for receiving schools."""
    return records.build_transfer_records(_t(spark, data_dir))


def withdrawal_stay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each withdrawal with the one enrollment it ended."""
    return records.build_withdrawal_stay_match(_t(spark, data_dir))


# --- stays, homerooms and attempts -----------------------------------------------------------


def enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touching or overlapping stays merged into continuous enrollment spells."""
    return audits.build_enrollment_spells(_t(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one student's stays that overlap in time."""
    return audits.build_overlapping_stays(_t(spark, data_dir))


def monthly_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students enrolled at each site on each month-end of the school year."""
    return audits.build_monthly_membership(_t(spark, data_dir))


def multi_site_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students at two or more sites during the school year."""
    return audits.build_multi_site_students(_t(spark, data_dir))


def stays_without_open_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays that no open term record matches."""
    return audits.build_stays_without_open_term(_t(spark, data_dir))


def stay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays ending before they start, without an end, or without a site."""
    return audits.build_stay_anomalies(_t(spark, data_dir))


def orphan_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts that no student record owns."""
    return audits.build_orphan_assessments(_t(spark, data_dir))


def local_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts whose vendor local ID differs from the student's."""
    return audits.build_local_id_mismatches(_t(spark, data_dir))


def late_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts dated outside their season's testing window."""
    return audits.build_late_attempts(_t(spark, data_dir))


def repeated_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats in the attempt table."""
    return audits.build_repeated_attempts(_t(spark, data_dir))


def retake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retakes and extra attempts per season and discipline."""
    return audits.build_retake_summary(_t(spark, data_dir))


def assessment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine attempts unfit for scoring with reasons; write fit and quarantined rows apart."""
    checked = audits.assessment_reasons(_t(spark, data_dir).assessments)
    return _set_aside(checked, _run_folder(spark, "assessment_validation"))


def homeroom_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per homeroom and how many match no student record."""
    return audits.build_homeroom_sizes(_t(spark, data_dir))


def homeroom_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local IDs listed in several homerooms."""
    return audits.build_homeroom_conflicts(_t(spark, data_dir))


def summer_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the prior spring's best score to the next fall's."""
    return audits.build_summer_slide(_t(spark, data_dir))


# --- approximate load checks ---------------------------------------------------------------


def approx_rit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile scores per season and discipline."""
    return load_checks.build_approx_rit_quantiles(_t(spark, data_dir))


def approx_distinct_test_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attempts and approximate distinct takers per test."""
    return load_checks.build_approx_distinct_test_takers(_t(spark, data_dir))


def frequent_test_local_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local IDs holding an outsized share of all attempts."""
    return load_checks.build_frequent_test_local_ids(_t(spark, data_dir))


# --- identity resolution --------------------------------------------------------------------


def staff_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff export lines grouped into people through shared user IDs or e-mail addresses."""
    return identity.build_staff_identity(_t(spark, data_dir).staff_export)


def student_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student records of every source linked into one identity per student."""
    return identity.build_student_identity(_t(spark, data_dir))


# --- streaming ------------------------------------------------------------------------------


def assessment_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream test results into a de-duplicated attempts table that survives restarts."""
    folder, pattern = _arriving(spark, data_dir, "assessments")
    home = streams.stream_home(spark, "assessment_ingest", f"{folder}/{pattern}")
    return streams.ingest_attempts(spark, folder, pattern, home)


def weekly_test_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weekly attempt counts by season and discipline, kept up to date as results arrive."""
    folder, pattern = _arriving(spark, data_dir, "assessments")
    home = streams.stream_home(spark, "weekly_test_volume", f"{folder}/{pattern}")
    return streams.weekly_volume(spark, folder, pattern, home)


def student_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving student exports into a current-students table keyed by student ID."""
    folder, pattern = _arriving(spark, data_dir, "student_export")
    home = streams.stream_home(spark, "student_current", f"{folder}/{pattern}")
    return streams.upsert_current(spark, folder, pattern, home)


# --- models ---------------------------------------------------------------------------------


def spring_rit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted spring score per student and subject from the fall attempt."""
    return models.build_spring_rit_forecast(_t(spark, data_dir))


def goal_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each student misses the fall-to-spring tiered goal."""
    return models.build_goal_risk_classifier(_t(spark, data_dir))
