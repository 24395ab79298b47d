"""Generic frame operators on small built inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from schoolpulse.operators.frames import (
    constant_columns,
    distinct_rows,
    drop_columns,
    project_alias,
    rename_columns,
)
from schoolpulse.operators.sketches import approx_quantiles
from schoolpulse.sources.csv_files import csv_sink, read_csv_text


def test_project_alias_keeps_order_and_allows_reuse(spark):
    df = spark.createDataFrame([("1", "Doe")], "`Student ID` string, `Race: Asian` string")
    out = project_alias(df, [("A", "Race: Asian"), ("SystemStudentID", "Student ID"), ("Again", "Student ID")])
    assert out.columns == ["A", "SystemStudentID", "Again"] and tuple(out.first()) == ("Doe", "1", "1")


def test_rename_is_exact_and_does_not_chain(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, First int")
    out = rename_columns(df, {"a": "b", "b": "c", "first": "x"})
    assert out.columns == ["b", "c", "First"]


def test_strict_drop_fails_on_absent_column(spark):
    df = spark.createDataFrame([(1, 2)], "profile int, keep int")
    assert drop_columns(df, ["profile"]).columns == ["keep"]
    with pytest.raises(KeyError):
        drop_columns(df, ["profile", "Personnel_Type"])
    assert drop_columns(df, ["profile", "missing"], strict=False).columns == ["keep"]


def test_typed_placeholders(spark):
    df = constant_columns(spark.createDataFrame([(1,)], "a int"), {"Zip": (None, "string"), "Year": ("2022", "string"),
                                                                   "Lat": (None, "double")})
    assert dict(df.dtypes) == {"a": "int", "Zip": "string", "Year": "string", "Lat": "double"}
    assert tuple(df.first()) == (1, None, "2022", None)


def test_distinct_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "y"), (2, "a", "z")], "a int, b string, c string")
    assert sorted(map(tuple, distinct_rows(df, ["a", "b"]).collect()), key=repr) == [(1, None), (2, "a")]


def test_csv_sink_round_trip(spark, scratch_dir):
    # Made-up values with quotes, commas and a line break.
    rows = [("1", 'He said "hi", then left'), ("2", "two\nlines"), ("3", None)]
    path = os.path.join(scratch_dir, "out")
    csv_sink(spark.createDataFrame(rows, "id string, note string"), path)
    assert sorted(map(tuple, read_csv_text(spark, path).collect())) == rows


def test_greenwald_khanna_quantiles_are_group_values(spark):
    df = spark.range(1, 1001).select((F.col("id") % 2).alias("g"), F.col("id").cast("int").alias("v"))
    out = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert out[0]["n"] == 500 and abs(out[0]["_p0"] - 500) <= 20 and out[1]["_p0"] % 2 == 1
