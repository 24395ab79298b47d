"""Column rules on hand-worked values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from schoolpulse import functions as fx
from schoolpulse.config import ETHNICITY_FLAGS


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "grade,pct,fw,fs",
    [(1, 50, 208, 215), (4, 51, 206, 213), (4, 76, 205, 210), (5, 25, 210, 220), (5, 26, 209, 218),
     (9, 75, 208, 215), (9, 100, 205, 210), (5, 0, None, None), (5, None, None, None), (10, 50, None, None)],
)
def test_tiered_goals(spark, grade, pct, fw, fs):
    schema = "g int, p int, r int, fw decimal(6,2), fs decimal(6,2)"
    row = (grade, pct, 200, Decimal(5), Decimal(10))
    assert _one(spark, fx.tiered_goal("g", "p", "r", "fw"), schema, row) == fw
    assert _one(spark, fx.tiered_goal("g", "p", "r", "fs"), schema, row) == fs
    assert _one(spark, fx.typical_goal("r", "fw"), schema, row) == 205.0
    assert _one(spark, fx.typical_goal("r", "fs"), schema, row) == 210.0


def test_half_rounds_away_from_zero(spark):
    # 200 + 1.5 * 1.25 = 201.875 -> 202; 200 + 2.5 * 1.5 = 203.75 -> 204; 200 + 1 * 1.5 = 201.5 -> 202
    schema = "g int, p int, r int, x decimal(6,2)"
    assert _one(spark, fx.tiered_goal("g", "p", "r", "x"), schema, (4, 60, 200, Decimal("1.5"))) == 202
    assert _one(spark, fx.tiered_goal("g", "p", "r", "x"), schema, (1, 10, 200, Decimal(1))) == 202


@pytest.mark.parametrize("gid,label", [(1, "K"), (4, "3rd"), (9, "8th"), (10, None), (0, None), (None, None)])
def test_grade_label(spark, gid, label):
    assert _one(spark, fx.grade_label("g"), "g int", (gid,)) == label


@pytest.mark.parametrize("text,value,valid", [
    ("KG", 0, True), ("07", 7, True), ("", 0, True), ("   ", 0, True), (None, None, True), (" 7 ", 7, True),
    ("PK", None, False), (" KG", 0, True), ("Grade 3", None, False), ("7\n", None, False), ("\t7", None, False),
])
def test_grade_numeric(spark, text, value, valid):
    assert _one(spark, fx.grade_numeric_or_null("g"), "g string", (text,)) == value
    assert _one(spark, fx.grade_is_valid("g"), "g string", (text,)) is valid


def test_names_codes_and_recodes(spark):
    schema = "a string, b string"
    assert _one(spark, fx.student_name("a", "b"), schema, ("Doe", None)) == "Doe, "
    assert _one(spark, fx.student_name("a", "b"), schema, (None, None)) == ", "
    assert _one(spark, fx.teacher_name("a", "b"), schema, ("Doe", None)) is None
    assert _one(spark, fx.teacher_name("a", "b"), schema, ("Doe", "Jo")) == "Doe, Jo"
    assert _one(spark, fx.code_prefix("a", 5), schema, ("[E01] Returning", None)) == "[E01]"
    assert _one(spark, fx.code_prefix("a", 2), schema, ("W", None)) == "W"
    assert _one(spark, fx.code_prefix("a", 2), schema, (None, None)) is None
    assert _one(spark, fx.code_prefix("a", 2), schema, ("Ñá rest", None)) == "Ñá"
    recode = {"2021-2022": "2022"}
    assert _one(spark, fx.replace_values("a", recode), schema, ("2021-2022", None)) == "2022"
    assert _one(spark, fx.replace_values("a", recode), schema, ("SY 2021-2022", None)) == "SY 2021-2022"
    assert _one(spark, fx.digits_only("a"), schema, ("2104 Magnolia Park", None)) == "2104"
    assert _one(spark, fx.digits_only("a"), schema, ("Sch #", None)) == ""


@pytest.mark.parametrize("cell,out", [("NA", None), ("", None), ("n/a", None), ("Na", "Na"), (" NA", " NA"),
                                      ("#N/A N/A", None), ("x", "x"), (None, None)])
def test_missing_tokens(spark, cell, out):
    assert _one(spark, fx.null_if_missing("a"), "a string", (cell,)) == out


@pytest.mark.parametrize("mail,ok", [
    ("a.b@school.org", True), ("A@B.CO", True), ("a@b.", False), ("a@.b", False), ("a@b", False),
    ("a b@c.org", False), ("a@@c.org", False), ("@c.org", False), ("a@c.org\n", False), ("a@c..org", True),
    ("a@c.org.", True),
])
def test_email_check(spark, mail, ok):
    assert _one(spark, fx.email_well_formed("a"), "a string", (mail,)) is ok


def test_ethnicity_and_fluency(spark):
    cols = [c for c, _ in ETHNICITY_FLAGS]
    schema = ", ".join(f"{c} string" for c in cols) + ", ell string"
    df = spark.createDataFrame([
        ("Yes", "No", "No", "No", "No", "Yes", "[LY] LEP in LEP classes"),
        ("No", "No", "Yes", "Yes", "No", "No", "[ZZ] Not Applicable"),
        ("yes", "No", "No", "No", "No", "No", "[LY]"),
    ], schema)
    out = df.select(fx.primary_ethnicity().alias("e"), fx.language_fluency("ell").alias("f")).collect()
    assert [(r["e"], r["f"]) for r in out] == [("Hispanic or Latino", "LEP"), ("Asian", "Not LEP"), (None, None)]
