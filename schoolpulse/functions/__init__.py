"""Column-level rules: names, codes, grades, labels, goals and text checks."""

from schoolpulse.functions.columns import (
    code_prefix,
    digits_only,
    email_well_formed,
    goal_multiplier,
    grade_is_valid,
    grade_label,
    grade_numeric,
    grade_numeric_or_null,
    is_missing_token,
    language_fluency,
    null_if_missing,
    primary_ethnicity,
    replace_values,
    student_name,
    teacher_name,
    tiered_goal,
    typical_goal,
)

__all__ = [
    "code_prefix", "digits_only", "email_well_formed", "goal_multiplier", "grade_is_valid",
    "grade_label", "grade_numeric", "grade_numeric_or_null", "is_missing_token",
    "language_fluency", "null_if_missing", "primary_ethnicity", "replace_values",
    "student_name", "teacher_name", "tiered_goal", "typical_goal",
]
