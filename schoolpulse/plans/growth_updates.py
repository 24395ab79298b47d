"""Bring a stored growth dashboard up to date by recomputing only the students whose rows changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import DEFAULT_YEAR, SchoolYearConfig
from schoolpulse.operators.components import cut_lineage
from schoolpulse.plans.growth import build_growth_dashboard
from schoolpulse.sources.tables import SchoolTables

#: The columns that the dashboard reads from each table whose rows belong to a student record.
STUDENT_COLUMNS = {
    "students": ("student_id", "local_student_id", "last_name", "first_name"),
    "site_affiliations": ("student_id", "site_id", "site_name", "start_date", "end_date"),
    "term_affiliations": ("student_id", "entry_date", "leave_date", "grade_level_id"),
    "assessments": ("student_id", "test_local_id", "term_name", "discipline", "test_name", "percentile", "rit_score",
                    "standard_error", "fw_growth", "fs_growth"),
}


def changed_keys(before: DataFrame, after: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The values of the first column whose rows were added, removed or changed, repeats counted.

    Each value's rows are compared by the sums of their 64-bit hashes, so that no
    whole rows are shuffled. A change goes unseen with a chance of 1 in 2^64.
    """
    both = before.select(*columns, F.lit(-1).alias("_change")).union(after.select(*columns, F.lit(1)))
    # Hashes skip nulls, so where those are is hashed too. Sums of halves can't overflow.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    halves = F.shiftrightunsigned(row, 32), row.bitwiseAND(F.lit(0xFFFFFFFF))
    high, low = (F.sum(F.col("_change") * half) for half in halves)
    return both.groupBy(columns[0]).agg(high.alias("_high"), low.alias("_low")).where(
        "_high != 0 OR _low != 0").select(columns[0])


def with_shared_test_ids(students: DataFrame, attempts: DataFrame) -> DataFrame:
    """``student_id`` of the given students and of all who have attempts under the same vendor IDs.

    Attempts are ranked within the vendor's ID, so these students' ranks depend on each other.
    """
    ids = attempts.join(students, "student_id", "left_semi").select(F.col("test_local_id").alias("shared_id")).distinct()
    sharing = attempts.join(ids, F.col("test_local_id").eqNullSafe(F.col("shared_id")), "left_semi")
    return students.union(sharing.select("student_id")).where(F.col("student_id").isNotNull()).distinct()


def changed_local_ids(before: SchoolTables, after: SchoolTables) -> DataFrame:
    """``student_id``, as the dashboard shows it, of all students whose dashboard rows may differ."""
    changed = reduce(DataFrame.union, [
        changed_keys(getattr(before, name), getattr(after, name), columns) for name, columns in STUDENT_COLUMNS.items()])
    attempts, students = (
        getattr(before, name).select(*columns).union(getattr(after, name).select(*columns))
        for name, columns in (("assessments", ("student_id", "test_local_id")), ("students", ("student_id", "local_student_id"))))
    changed = with_shared_test_ids(cut_lineage(changed.distinct(), "changed_students"), attempts)
    local = students.join(changed, "student_id", "left_semi").select(F.col("local_student_id").alias("student_id"))
    homerooms = changed_keys(before.homeroom_roster, after.homeroom_roster, ("student_id", "homeroom"))
    return local.union(homerooms).where(F.col("student_id").isNotNull()).distinct()


def update_growth_dashboard(dashboard: DataFrame, before: SchoolTables, after: SchoolTables,
                            cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """The dashboard of the tables ``after``, from that of the tables ``before``.

    Equals a full run. Rows of students without a change are taken over; the
    joins and ranks run only over the others and those who share a vendor ID
    with them. ``dashboard`` must come from ``before`` with the same ``cfg``.
    """
    stale = cut_lineage(changed_local_ids(before, after), "changed_students")
    own = after.students.join(stale.withColumnRenamed("student_id", "local_student_id"), "local_student_id", "left_semi")
    needed = cut_lineage(with_shared_test_ids(own.select("student_id"), after.assessments.select("student_id", "test_local_id")),
                         "changed_students")
    part = SchoolTables(after.spark, after.folder, after.database)
    for name in STUDENT_COLUMNS:
        setattr(part, name, getattr(after, name).join(needed, "student_id", "left_semi"))
    part.homeroom_roster = after.homeroom_roster.join(stale, "student_id", "left_semi")
    kept = dashboard.join(stale, dashboard["Student ID"] == stale["student_id"], "left_anti")
    return kept.unionByName(build_growth_dashboard(part, cfg))
