"""Approximate load checks against exact answers computed in DuckDB."""

from __future__ import annotations

from schoolpulse.plans import load_checks
from schoolpulse.sources.tables import SchoolTables
from tests.sql_check import duckdb_rows


def test_quantiles_within_rank_error(spark, sf001):
    got = {(r["term_name"], r["discipline"]): r for r in
           load_checks.build_approx_rit_quantiles(SchoolTables(spark, sf001)).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT term_name, discipline, list_sort(list(rit_score)) FROM assessments
        WHERE term_name IN ('Fall 2021-2022','Winter 2021-2022','Spring 2021-2022') AND rit_score IS NOT NULL
        GROUP BY ALL""")
    assert len(rows) == len(got)
    for term, disc, values in rows:
        r = got[(term, disc)]
        n = len(values)
        assert r["n"] == n
        for qv, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = r[col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and any(abs(p - qv * n) <= 0.01 * n + 1e-9 for p in positions), (term, disc, col)


def test_distinct_takers_within_five_percent(spark, sf001):
    got = {r["test_name"]: r for r in load_checks.build_approx_distinct_test_takers(SchoolTables(spark, sf001)).collect()}
    _, rows = duckdb_rows(sf001, "SELECT test_name, count(*), count(DISTINCT student_id) FROM assessments GROUP BY 1")
    for name, attempts, takers in rows:
        assert got[name]["attempts"] == attempts
        assert abs(got[name]["takers"] - takers) <= 0.05 * takers


def test_frequent_local_ids_bounds(spark, sf001):
    got = {r["test_local_id"]: r["share"] for r in
           load_checks.build_frequent_test_local_ids(SchoolTables(spark, sf001)).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT test_local_id, count(*) / (SELECT count(*) FROM assessments) FROM assessments
        WHERE test_local_id IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    for k, share in exact.items():
        if share > 0.01:
            assert k in got
    for k, share in got.items():
        assert exact[k] >= 0.005 and abs(share - exact[k]) <= 0.001
    assert "000000000" in got
