"""Configuration for the school-year jobs.

The defaults describe the 2021-22 school year. Every date, site, test name and
label that a district edits from year to year lives here, so a new year is a new
``SchoolYearConfig`` rather than an edited query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Seasons of the benchmark test, in the vendor's term-name spelling.
FALL = "Fall 2021-2022"
WINTER = "Winter 2021-2022"
SPRING = "Spring 2021-2022"
PRIOR_SPRING = "Spring 2020-2021"

# Allowed (grade ids, test names) pairs: a test counts for a student only when
# it suits the grade of the student's term record. Grade id = school grade + 1.
ELIGIBLE_TESTS: tuple[tuple[tuple[int, ...], tuple[str, ...]], ...] = (
    ((1, 2), ("Growth: Math K-2 FL 2014", "Growth: Reading K-2 FL 2014")),
    ((3, 4, 5, 6), ("Growth: Math 2-5 FL 2014", "Growth: Reading 2-5 FL 2014 V2")),
    ((7, 8, 9), ("Growth: Math 6+ FL 2014", "Growth: Reading 6+ FL 2014 V2")),
    ((4, 5, 6), ("Growth: Science 3-5 FL 2008",)),
    ((7, 8, 9), ("Growth: Science 6-8 FL 2008",)),
)

# Goal multipliers: (lowest grade id, highest grade id, lowest percentile,
# highest percentile, multiplier). Bounds are inclusive.
GOAL_TIERS: tuple[tuple[int, int, int, int, str], ...] = (
    (1, 4, 1, 50, "1.5"),
    (1, 4, 51, 75, "1.25"),
    (1, 4, 76, 100, "1"),
    (5, 9, 1, 25, "2"),
    (5, 9, 26, 50, "1.75"),
    (5, 9, 51, 75, "1.5"),
    (5, 9, 76, 100, "1"),
)

# Grade labels shown on the dashboard, for grade ids 1 to 9.
GRADE_LABELS: tuple[str, ...] = ("K", "1st", "2nd", "3rd", "4th", "5th", "6th", "7th", "8th")

# Ethnicity and race flags in priority order, with the label the first "Yes" gets.
ETHNICITY_FLAGS: tuple[tuple[str, str], ...] = (
    ("ethnicity_hispanic_or_latino", "Hispanic or Latino"),
    ("race_american_indian_or_alaska_native", "American Indian or Alaskan Native"),
    ("race_asian", "Asian"),
    ("race_black_or_african_american", "Black or African American"),
    ("race_native_hawaiian_or_other_pacific_islander", "Native Hawaiian or Other Pacific Islander"),
    ("race_white", "White"),
)

# English learner statuses (whole text) and their fluency labels.
LANGUAGE_FLUENCY: tuple[tuple[str, str], ...] = (
    ("[LY] LEP in LEP classes", "LEP"),
    ("[ZZ] Not Applicable", "Not LEP"),
    ("[LZ] Exited after 2-yr followup/& McKay Schrshp", "Former LEP"),
)

# Cell texts that the CSV exports use for a missing value (besides the empty cell).
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Student export header -> extract column. Headers not listed keep their names.
# The export spells the first-name header "first_name"; the rename rule names
# "first", so that header is mapped to "First" to keep the published layout.
STUDENT_RENAMES: tuple[tuple[str, str], ...] = (
    ("last_name", "last"),
    ("first_name", "First"),
    ("counselor", "school_id"),
    ("drop_date", "enrollment_drop_date"),
    ("ethnicity_hispanic_or_latino", "hispanic_latino"),
    ("race_american_indian_or_alaska_native", "american_indian_alaska_native"),
    ("race_asian", "asian"),
    ("race_black_or_african_american", "black_african_american"),
    ("race_native_hawaiian_or_other_pacific_islander", "native_hawaiian_pacific_islander"),
    ("race_white", "white"),
    ("most_frequently_spoken_language_student", "most_frequently_spoken_language"),
    ("florida_education_identifier", "fleid"),
)

# Column order of the published student extract.
STUDENT_EXTRACT_COLUMNS: tuple[str, ...] = (
    "student_id", "last", "First", "school_id", "enrollment_start_date",
    "enrollment_drop_date", "enrollment_code", "drop_code", "grade", "gender",
    "birthdate", "hispanic_latino", "american_indian_alaska_native", "asian",
    "black_african_american", "native_hawaiian_pacific_islander", "white",
    "most_frequently_spoken_language", "english_language_learner", "school_year",
    "fleid", "primary_ese",
)

# Staff export header -> roster column.
STAFF_RENAMES: tuple[tuple[str, str], ...] = (
    ("last_name", "staff_last"),
    ("first_name", "staff_first"),
    ("middle_name", "staff_middle"),
)

# Columns the portal uses to filter the staff report; not published.
STAFF_FILTER_COLUMNS: tuple[str, ...] = ("profile", "personnel_type")

STAFF_ROSTER_COLUMNS: tuple[str, ...] = (
    "user_id", "email_address", "staff_last", "staff_first", "staff_middle",
    "gender", "education", "teacher_name",
)

# Columns that say where an export line came from, in export order.
EXPORT_POSITION: tuple[str, ...] = ("exported_at", "line_no")
EXPORT_META: tuple[str, ...] = ("export_file", "exported_at", "line_no")


@dataclass(frozen=True)
class SchoolYearConfig:
    """Dates, sites and rules of one school year's growth dashboard.

    ``score_end_inclusive``, ``best_attempt_only`` and ``spring_anchor`` switch
    on behaviour that differs from the published dashboard; they are off by
    default so the default output matches it row for row.
    """

    school_year: str = "2022"
    first_day: dt.date = dt.date(2021, 7, 1)
    last_day: dt.date = dt.date(2022, 6, 30)
    roster_start_after: dt.date = dt.date(2021, 7, 31)
    roster_end_on: dt.date = dt.date(2022, 6, 30)
    score_start_after: dt.date = dt.date(2021, 7, 1)
    score_end_before: dt.date = dt.date(2022, 6, 30)
    excluded_sites: tuple[int, ...] = (5901,)
    fall_term: str = FALL
    winter_term: str = WINTER
    spring_term: str = SPRING
    excluded_disciplines: tuple[str, ...] = ("Math K-12", "Science K-12")
    eligible_tests: tuple = ELIGIBLE_TESTS
    goal_tiers: tuple = GOAL_TIERS
    score_end_inclusive: bool = False
    best_attempt_only: bool = False
    spring_anchor: str = "winter"

    @property
    def terms(self) -> tuple[str, str, str]:
        return (self.fall_term, self.winter_term, self.spring_term)


@dataclass(frozen=True)
class TestWindows:
    """Testing window (first day, last day, both inclusive) of each season."""

    windows: tuple[tuple[str, dt.date, dt.date], ...] = field(default=(
        (FALL, dt.date(2021, 8, 1), dt.date(2021, 10, 15)),
        (WINTER, dt.date(2021, 11, 15), dt.date(2022, 2, 15)),
        (SPRING, dt.date(2022, 4, 1), dt.date(2022, 6, 10)),
    ))


DEFAULT_YEAR = SchoolYearConfig()
