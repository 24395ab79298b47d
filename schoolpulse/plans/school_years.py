"""Season growth for every school year on file, in one run.

Each school year has its own stay dates and test terms, given as rows of a small
table, which is sent to all tasks. Stays find their year by a range join, attempts
by the name of their term, and everything after that runs once for all years.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import DEFAULT_YEAR, SchoolYearConfig
from schoolpulse.operators.ranking import best_per_group_and_class
from schoolpulse.plans.growth import BEST_ATTEMPT_ORDER, discipline_exclusion, stays_with_open_terms, test_suits_grade
from schoolpulse.sources.tables import SchoolTables

SEASONS = ("fall", "winter", "spring")
#: What decides the best attempt's score; the order's later columns only choose between attempts with equal scores.
BEST_SCORE_ORDER = BEST_ATTEMPT_ORDER[: [name for name, _ in BEST_ATTEMPT_ORDER].index("rit_score") + 1]


@dataclass(frozen=True)
class SchoolYear:
    """A school year: which stays count, and what its three test terms are called."""

    school_year: str
    start_after: dt.date
    end_before: dt.date
    fall: str
    winter: str
    spring: str


def _starting(first: int) -> SchoolYear:
    terms = [f"{season.capitalize()} {first}-{first + 1}" for season in SEASONS]
    return SchoolYear(str(first + 1), dt.date(first, 7, 1), dt.date(first + 1, 6, 30), *terms)


SCHOOL_YEARS = (_starting(2021), _starting(2020), _starting(2019))


def stays_by_year(stays: DataFrame, years: Sequence[SchoolYear]) -> DataFrame:
    """``school_year, student_id, start_date`` of the stays that lie within each year's dates.

    The ranges are cut at calendar years, so that stays meet only the school
    years that touch the calendar year in which they start.
    """
    rows = [(y.school_year, y.start_after, y.end_before, calendar) for y in years
            for calendar in range(y.start_after.year, y.end_before.year + 1)]
    dates = stays.sparkSession.createDataFrame(rows, "school_year string, start_after date, end_before date, calendar int")
    return stays.join(F.broadcast(dates), F.year("start_date") == F.col("calendar")).where(
        (F.col("start_date") > F.col("start_after")) & (F.col("end_date") < F.col("end_before"))
    ).select("school_year", "student_id", "start_date")


def build_growth_by_school_year(
    t: SchoolTables, years: Sequence[SchoolYear] = SCHOOL_YEARS, cfg: SchoolYearConfig = DEFAULT_YEAR
) -> DataFrame:
    """Best fall, winter and spring scores per school year, student and subject, with changes from fall.

    ``cfg`` gives the rules that hold in all years: which tests suit a grade and
    which disciplines don't count.
    """
    named = [(y.school_year, season, getattr(y, season)) for y in years for season in SEASONS]
    terms = t.spark.createDataFrame(named, "school_year string, season string, term_name string")
    keys = ["sis_student_id", "school_year"]
    students = stays_with_open_terms(t, stays_by_year(t.site_affiliations, years)).where(
        F.col("local_student_id").isNotNull()).select(
        *keys, F.col("local_student_id").alias("student_id"), "grade_level_id").distinct()
    values = [name for name, _ in BEST_SCORE_ORDER]
    attempts = discipline_exclusion(t.assessments, cfg.excluded_disciplines).join(F.broadcast(terms), "term_name").select(
        F.col("student_id").alias("sis_student_id"), "school_year", "season", F.col("discipline").alias("subject"),
        "test_name", *values
    )  # repeats stay: they can't change which attempt is best, and dropping them would shuffle all attempts once more
    eligible = students.join(attempts, keys).where(test_suits_grade(F.col("grade_level_id"), F.col("test_name"), cfg)).select(
        "school_year", "student_id", "subject", "season", *values)
    best = best_per_group_and_class(eligible, ["school_year", "student_id", "subject"], "season",
                                    {season: season for season in SEASONS}, BEST_SCORE_ORDER)
    scores = [F.col(season)["rit_score"].alias(f"{season}_rit") for season in SEASONS]
    return best.select("school_year", "student_id", "subject", *scores).select(
        "*", (F.col("winter_rit") - F.col("fall_rit")).alias("fw_change"),
        (F.col("spring_rit") - F.col("fall_rit")).alias("fs_change"))
