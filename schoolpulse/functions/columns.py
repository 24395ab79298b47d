"""Column expressions for names, codes, grades, labels and goals.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` only, so
every rule runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolpulse.config import (
    ETHNICITY_FLAGS,
    GOAL_TIERS,
    GRADE_LABELS,
    LANGUAGE_FLUENCY,
    MISSING_TOKENS,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def student_name(last: str | Column, first: str | Column) -> Column:
    """``Last, First`` where a missing part counts as empty; never null."""
    return F.concat(F.coalesce(_col(last), F.lit("")), F.lit(", "), F.coalesce(_col(first), F.lit("")))


def teacher_name(last: str | Column, first: str | Column) -> Column:
    """``Last, First``; null when either part is missing (a matching key)."""
    return F.concat(_col(last), F.lit(", "), _col(first))


def code_prefix(c: str | Column, n: int) -> Column:
    """First ``n`` characters (code points) of a coded description; null stays null."""
    return F.substring(_col(c), 1, n)


def replace_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace whole cells found in ``mapping``; other values pass through."""
    col = _col(c)
    out = None
    for old, new in mapping.items():
        out = F.when(col == old, F.lit(new)) if out is None else out.when(col == old, F.lit(new))
    return col if out is None else out.otherwise(col)


def digits_only(c: str | Column) -> Column:
    """Keep only the characters 0-9, in order; null stays null."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def grade_label(grade_id: str | Column, labels: Sequence[str] = GRADE_LABELS) -> Column:
    """Dashboard label of a grade id (1 = K, 2 = 1st, ...); other ids give null."""
    g = _col(grade_id)
    out = None
    for i, label in enumerate(labels, start=1):
        out = F.when(g == i, F.lit(label)) if out is None else out.when(g == i, F.lit(label))
    return out


# An integer with optional surrounding spaces (spaces only, to the very end).
_INT_TEXT = r"^ *[+-]?[0-9]+ *\z"


def grade_numeric_or_null(grade: str | Column) -> Column:
    """Numeric grade, surrounding spaces ignored: ``KG`` 0, blank 0, an integer its value.

    Any other text gives null; use :func:`grade_numeric` to fail on it instead.
    """
    g = _col(grade)
    return (
        F.when(g.isNull(), F.lit(None).cast("int"))
        .when(F.trim(g) == "KG", F.lit(0))
        .when(g.rlike(r"^ *\z"), F.lit(0))
        .when(g.rlike(_INT_TEXT), F.trim(g).try_cast("int"))
    )


def grade_is_valid(grade: str | Column) -> Column:
    """True when :func:`grade_numeric_or_null` understands the text (null is valid)."""
    g = _col(grade)
    return g.isNull() | (F.trim(g) == "KG") | g.rlike(r"^ *\z") | (g.rlike(_INT_TEXT) & F.trim(g).try_cast("int").isNotNull())


def grade_numeric(grade: str | Column, strict: bool = True) -> Column:
    """Numeric grade of report text; with ``strict`` an unknown grade fails the job.

    The error message names the offending value, so a bad report row can be
    found without rerunning anything.
    """
    value = grade_numeric_or_null(grade)
    if not strict:
        return value
    g = _col(grade)
    return F.when(
        grade_is_valid(g), value
    ).otherwise(
        F.raise_error(F.concat(F.lit("grade value not understood: '"), g, F.lit("'"))).cast("int")
    )


def primary_ethnicity(flags: Iterable[tuple[str, str]] = ETHNICITY_FLAGS) -> Column:
    """Label of the first flag that is exactly ``Yes``; null when none is."""
    out = None
    for column, label in flags:
        cond = F.col(column) == "Yes"
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def language_fluency(status: str | Column, mapping: Iterable[tuple[str, str]] = LANGUAGE_FLUENCY) -> Column:
    """Fluency label of a whole learner-status text; other text gives null."""
    s = _col(status)
    out = None
    for text, label in mapping:
        out = F.when(s == text, F.lit(label)) if out is None else out.when(s == text, F.lit(label))
    return out


def typical_goal(rit: str | Column, growth: str | Column) -> Column:
    """Fall scale score plus typical growth, not rounded, as a double."""
    return (_col(rit) + _col(growth)).cast("double")


def goal_multiplier(grade_id: str | Column, percentile: str | Column, tiers=GOAL_TIERS) -> Column:
    """Multiplier of the goal tier (decimal(3,2)); null when no tier applies."""
    g, p = _col(grade_id), _col(percentile)
    out = None
    for g_lo, g_hi, p_lo, p_hi, m in tiers:
        cond = g.between(g_lo, g_hi) & p.between(p_lo, p_hi)
        val = F.lit(Decimal(m)).cast("decimal(3,2)")
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def tiered_goal(grade_id, percentile, rit, growth, tiers=GOAL_TIERS) -> Column:
    """Fall score plus growth times the tier multiplier, rounded half away from zero.

    The arithmetic stays in decimal so that halves round as written (212.5 gives
    213); the result is an integer, null when any operand or the tier is null.
    """
    m = goal_multiplier(grade_id, percentile, tiers)
    exact = _col(growth).cast("decimal(8,2)") * m + _col(rit).cast("decimal(10,0)")
    return F.round(exact, 0).cast("int")


def is_missing_token(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the cell is exactly one of the missing-value tokens."""
    return _col(c).isin(list(tokens))


def null_if_missing(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Null for a null cell, an empty cell or a missing-value token; else the text."""
    col = _col(c)
    return F.when((col == "") | col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def email_well_formed(c: str | Column) -> Column:
    """A run without '@' or white space, '@', then a domain with an inner '.'.

    The domain is a run of the same characters holding at least one '.' that is
    neither its first nor its last character. ``\\z`` anchors at the very end,
    so a trailing line break is not forgiven.
    """
    return _col(c).rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+\z")
