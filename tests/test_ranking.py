"""Skew-safe ranking and best-row selection agree with their plain definitions."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from schoolpulse.operators.ranking import best_per_group, best_per_group_and_class, rank_by_count

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["Fall", "Winter"]),
        st.one_of(st.none(), st.sampled_from([Decimal("2.50"), Decimal("3.10"), Decimal("3.40")])),
        st.one_of(st.none(), st.integers(150, 155)),
        st.integers(0, 1000),
    ),
    min_size=1, max_size=40,
)
SCHEMA = "k string, term string, se decimal(6,2), rit int, id int"


@settings(max_examples=20, deadline=None)
@given(ROWS)
def test_rank_by_count_equals_sql_rank(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    mine = rank_by_count(df, ["k", "term"], "se", descending=True, rank_col="r")
    w = Window.partitionBy("k", "term").orderBy(F.col("se").desc_nulls_last())
    plain = df.withColumn("r", F.rank().over(w).cast("int"))
    key = ["k", "term", "se", "rit", "id", "r"]
    assert sorted(map(tuple, mine.select(*key).collect()), key=repr) == sorted(
        map(tuple, plain.select(*key).collect()), key=repr
    )


@settings(max_examples=20, deadline=None)
@given(ROWS)
def test_best_rows_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    order = [("se", "asc"), ("rit", "desc")]

    def rank_key(r):
        k, term, se, rit, i = r
        return (se is None, se if se is not None else 0, rit is None, -(rit or 0), i)

    expect = {}
    for r in sorted(rows, key=rank_key):
        expect.setdefault((r[0], r[1]), r)
    got = {(r["k"], r["term"]): tuple(r) for r in best_per_group(df, ["k", "term"], order).collect()}
    assert got == expect
    by_class = best_per_group_and_class(df, ["k"], "term", {"fall": "Fall", "winter": "Winter"}, order).collect()
    for r in by_class:
        for name, term in (("fall", "Fall"), ("winter", "Winter")):
            want = expect.get((r["k"], term))
            assert (tuple(r[name]) if r[name] is not None else None) == want
