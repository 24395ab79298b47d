"""Growth compared between schools and between groups of students.

Both reports start from each student's best fall and spring score in a subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import DEFAULT_YEAR, ETHNICITY_FLAGS, SchoolYearConfig
from schoolpulse.functions.columns import language_fluency, primary_ethnicity, tiered_goal, typical_goal
from schoolpulse.plans.growth import _BEST_SQL, _MULTIPLIER_SQL, season_growth_with_fall_attempt
from schoolpulse.plans.reports import _ETHNICITY_SQL, _FLUENCY_SQL
from schoolpulse.sources.tables import SchoolTables


def build_school_value_added(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """Mean spring score per school and subject, and the mean that fall scores predict.

    The prediction is the least-squares line of spring on fall scores of all
    students of the same grade and subject, or their mean spring score if all
    fall scores are equal. A student of two schools counts in both.
    """
    pairs = season_growth_with_fall_attempt(t, cfg).where(
        F.col("fs_change").isNotNull() & F.col("fall_grade_level_id").isNotNull()
    ).select("student_id", "subject", "fall_grade_level_id", "fall_rit", "spring_rit")
    lines = pairs.groupBy("fall_grade_level_id", "subject").agg(
        F.regr_slope("spring_rit", "fall_rit").alias("slope"),
        F.avg("fall_rit").alias("mean_fall"), F.avg("spring_rit").alias("mean_spring"))
    expected = F.col("mean_spring") + F.coalesce("slope", F.lit(0.0)) * (F.col("fall_rit") - F.col("mean_fall"))
    stays = t.site_affiliations.where((F.col("end_date") == F.lit(cfg.last_day)) & F.col("site_id").isNotNull())
    names = t.students.select(F.col("student_id").alias("sis_student_id"), "local_student_id")
    schools = stays.join(names, stays["student_id"] == names["sis_student_id"]).select(
        F.col("local_student_id").alias("student_id"), "site_id").distinct()
    return pairs.join(lines, ["fall_grade_level_id", "subject"]).join(schools, "student_id").groupBy(
        "site_id", "subject"
    ).agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("spring_rit").alias("mean_spring_rit"),
        F.avg(expected).alias("expected_spring_rit"),
    )


def student_groups(report: DataFrame) -> DataFrame:
    """``student_id, groups``: the (dimension, group_value) pairs of each student's latest enrollment.

    If several rows share the latest start date and disagree, all their groups count.
    """
    groups = F.array(*[
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("group_value"))
        for name, value in (
            ("ethnicity", primary_ethnicity(ETHNICITY_FLAGS)),
            ("language", language_fluency("english_language_learner")),
            ("disability", F.col("primary_ese")),
            ("gender", F.col("gender")),
        )])
    by_start = report.groupBy("student_id", "enrollment_start_date").agg(F.collect_set(groups).alias("found"))
    latest = by_start.groupBy("student_id").agg(F.max_by("found", "enrollment_start_date").alias("found"))
    return latest.select("student_id", F.array_distinct(F.flatten("found")).alias("groups"))


def build_subgroup_growth(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """Students, mean fall-to-spring change and share meeting each goal, per group and subject.

    The dimension ``all`` holds everyone, also students absent from the enrollment report.
    """
    fall, norm = F.col("fall_rit"), F.col("fall_fs_growth")
    goals = {
        "typical_rate": typical_goal(fall, norm),
        "tiered_rate": tiered_goal(F.col("fall_grade_level_id"), F.col("fall_percentile"), fall, norm, cfg.goal_tiers),
    }
    pairs = season_growth_with_fall_attempt(t, cfg).where(F.col("fs_change").isNotNull()).select(
        "student_id", "subject", "fs_change",
        *[(F.col("spring_rit") >= goal).cast("int").alias(name) for name, goal in goals.items()])
    everyone = F.array(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("group_value")))
    grouped = pairs.join(student_groups(t.student_report), "student_id", "left").withColumn(
        "g", F.explode(F.when(F.col("groups").isNull(), everyone).otherwise(F.concat(everyone, "groups"))))
    return grouped.groupBy("g.dimension", "g.group_value", "subject").agg(
        F.count(F.lit(1)).alias("students"), F.avg("fs_change").alias("mean_fs_change"),
        *[F.avg(name).alias(name) for name in goals])


# --- expected-result SQL (DuckDB dialect) over the raw tables, used to test the plans above -------

_PAIRS_SQL = f"""
SELECT f.student_id, f.subject, f.grade_level_id, f.percentile, f.rit_score, f.fs_growth, s.rit_score AS spring_rit
FROM ({_BEST_SQL}) f JOIN ({_BEST_SQL}) s ON f.student_id = s.student_id AND f.subject = s.subject
WHERE f.term_name = 'Fall 2021-2022' AND s.term_name = 'Spring 2021-2022'
  AND f.rit_score IS NOT NULL AND s.rit_score IS NOT NULL
"""

SCHOOL_VALUE_ADDED_SQL = f"""
WITH pairs AS (SELECT * FROM ({_PAIRS_SQL}) p WHERE grade_level_id IS NOT NULL),
lines AS (
  SELECT grade_level_id, subject, avg(spring_rit) AS level, avg(rit_score) AS centre,
         CASE WHEN min(rit_score) = max(rit_score) THEN 0 ELSE regr_slope(spring_rit, rit_score) END AS slope
  FROM pairs GROUP BY ALL),
schools AS (
  SELECT DISTINCT local_student_id, site_id FROM site_affiliations JOIN students USING (student_id)
  WHERE end_date = DATE '2022-06-30' AND site_id IS NOT NULL)
SELECT site_id, subject, count(*) AS students, avg(spring_rit) AS mean_spring_rit,
       avg(level + slope * (rit_score - centre)) AS expected_spring_rit
FROM pairs JOIN lines USING (grade_level_id, subject) JOIN schools ON local_student_id = student_id
GROUP BY ALL
"""

SUBGROUP_GROWTH_SQL = f"""
WITH pairs AS (
  SELECT student_id, subject, spring_rit, spring_rit - rit_score AS change, rit_score + fs_growth AS typical,
         ROUND(rit_score + fs_growth * CAST(({_MULTIPLIER_SQL}) AS DECIMAL(3,2)), 0) AS tiered
  FROM ({_PAIRS_SQL}) p),
latest AS (
  SELECT *, {_ETHNICITY_SQL} AS ethnicity_label, {_FLUENCY_SQL} AS fluency_label FROM student_report
  QUALIFY enrollment_start_date = max(enrollment_start_date) OVER (PARTITION BY student_id)),
groups AS (
  SELECT student_id, 'ethnicity' AS dimension, ethnicity_label AS group_value FROM latest
  UNION SELECT student_id, 'language', fluency_label FROM latest
  UNION SELECT student_id, 'disability', primary_ese FROM latest
  UNION SELECT student_id, 'gender', gender FROM latest),
members AS (
  SELECT dimension, group_value, pairs.* FROM pairs JOIN groups USING (student_id)
  UNION ALL SELECT 'all', NULL, * FROM pairs)
SELECT dimension, group_value, subject, count(*) AS students, avg(change) AS mean_fs_change,
       avg(CAST(spring_rit >= typical AS INT)) AS typical_rate, avg(CAST(spring_rit >= tiered AS INT)) AS tiered_rate
FROM members GROUP BY ALL
"""
