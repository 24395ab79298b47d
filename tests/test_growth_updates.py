"""A dashboard brought up to date equals one computed anew."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from schoolpulse.plans.growth_updates import changed_keys
from schoolpulse.sources.tables import SchoolTables


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def after(request, spark, data_root):
    return SchoolTables(spark, f"{data_root}/{request.param}")


def earlier(t: SchoolTables, **changes) -> SchoolTables:
    """The tables with some of them replaced by made-up earlier versions."""
    before = SchoolTables(t.spark, t.folder)
    for name, df in changes.items():
        setattr(before, name, df)
    return before


def some(column: str, remainder: int):
    return F.pmod(F.xxhash64(column), F.lit(40)) == remainder


def test_changed_keys_without_shuffling_rows(spark):
    """Rows that move, repeat, swap values or differ in where a null is; only keys are dealt to tasks."""
    same = [(1, "a", None), (1, "b", "c"), (2, None, None), (None, "a", "a")]
    old = [*same, (3, "a", None), (4, "a", "b"), (5, "a", "a"), (6, "x", "y"), (8, "a", "b"), (8, "c", "d")]
    new = [*reversed(same), (3, None, "a"), (4, "b", "a"), (5, "a", "a"), (5, "a", "a"), (7, "x", "y"), (8, "a", "d"), (8, "c", "b")]
    before, after = (spark.createDataFrame(r, "student_id long, first string, second string") for r in (old, new))
    changed = changed_keys(before, after, ("student_id", "first", "second"))
    assert sorted(r["student_id"] for r in changed.collect()) == [3, 4, 5, 6, 7, 8]
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", changed._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("first" in keys for keys in dealt)
