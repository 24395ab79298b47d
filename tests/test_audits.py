"""Stay, homeroom and attempt audits against expected-result SQL, plus small built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from schoolpulse.operators.intervals import connected_spells, overlapping_pairs
from schoolpulse.plans import audits
from schoolpulse.sources.tables import SchoolTables
from tests.sql_check import assert_same_rows

CASES = [
    ("enrollment_spells", audits.build_enrollment_spells, audits.ENROLLMENT_SPELLS_SQL),
    ("overlapping_stays", audits.build_overlapping_stays, audits.OVERLAPPING_STAYS_SQL),
    ("monthly_membership", audits.build_monthly_membership, audits.MONTHLY_MEMBERSHIP_SQL),
    ("multi_site_students", audits.build_multi_site_students, audits.MULTI_SITE_STUDENTS_SQL),
    ("stays_without_open_term", audits.build_stays_without_open_term, audits.STAYS_WITHOUT_OPEN_TERM_SQL),
    ("stay_anomalies", audits.build_stay_anomalies, audits.STAY_ANOMALIES_SQL),
    ("orphan_assessments", audits.build_orphan_assessments, audits.ORPHAN_ASSESSMENTS_SQL),
    ("local_id_mismatches", audits.build_local_id_mismatches, audits.LOCAL_ID_MISMATCHES_SQL),
    ("late_attempts", audits.build_late_attempts, audits.LATE_ATTEMPTS_SQL),
    ("repeated_attempts", audits.build_repeated_attempts, audits.REPEATED_ATTEMPTS_SQL),
    ("retake_summary", audits.build_retake_summary, audits.RETAKE_SUMMARY_SQL),
    ("assessment_validation",
     lambda t: audits.assessment_reasons(t.assessments).where("size(reasons) > 0"), audits.ASSESSMENT_VALIDATION_SQL),
    ("homeroom_sizes", audits.build_homeroom_sizes, audits.HOMEROOM_SIZES_SQL),
    ("homeroom_conflicts", audits.build_homeroom_conflicts, audits.HOMEROOM_CONFLICTS_SQL),
    ("summer_slide", audits.build_summer_slide, audits.SUMMER_SLIDE_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(build(SchoolTables(spark, path)), path, sql)


def _stays(spark, rows):
    return spark.createDataFrame(rows, "student_id long, site_id int, start_date date, end_date date")


D = dt.date


def test_spells_merge_touching_and_open_stays(spark):
    rows = [
        (1, 10, D(2021, 8, 1), D(2021, 9, 30)),
        (1, 11, D(2021, 10, 1), D(2021, 12, 1)),   # starts the day after: same spell
        (1, 10, D(2022, 1, 10), None),               # open
        (1, 12, D(2022, 3, 1), D(2022, 4, 1)),      # inside the open stay
        (2, 10, D(2021, 8, 1), D(2021, 8, 31)),
        (2, 10, D(2021, 9, 2), D(2021, 9, 30)),     # one-day gap: new spell
    ]
    out = connected_spells(_stays(spark, rows), "student_id", "start_date", "end_date", gap_days=1)
    spells = {(r["student_id"], r["start_date"]): r["_spell"] for r in out.collect()}
    assert spells[(1, D(2021, 8, 1))] == spells[(1, D(2021, 10, 1))] == D(2021, 8, 1)
    assert spells[(1, D(2022, 1, 10))] == spells[(1, D(2022, 3, 1))] == D(2022, 1, 10)
    assert spells[(2, D(2021, 8, 1))] != spells[(2, D(2021, 9, 2))]


def test_spells_of_a_hot_key_match_brute_force(spark):
    import random

    rng = random.Random(3)
    # One key holds most rows, many sharing a start date; the others are small.
    rows = []
    for i in range(3000):
        k = 1 if i % 10 else 2 + i % 7
        s = D(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 2500))
        e = None if rng.random() < 0.002 else s + dt.timedelta(days=rng.randint(0, 20))
        rows.append((k, 1, s, e))
    out = connected_spells(_stays(spark, rows), "student_id", "start_date", "end_date", gap_days=1).collect()
    got = {(r["student_id"], r["start_date"], r["end_date"]): r["_spell"] for r in out}
    far = D(9999, 12, 31)
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[2])
        run_end, label = None, None
        for _, _, s, e in mine:
            if run_end is None or (run_end < far and s > run_end + dt.timedelta(days=1)):
                label = s
            run_end = max(run_end or D(1, 1, 1), e or far)
            assert got[(k, s, e)] == label


def test_overlapping_pairs_match_brute_force(spark):
    import itertools
    import random

    rng = random.Random(7)
    rows = []
    for sid in range(1, 30):
        for _ in range(rng.randint(1, 6)):
            s = D(2021, 8, 1) + dt.timedelta(days=rng.randint(0, 200))
            e = None if rng.random() < 0.15 else s + dt.timedelta(days=rng.randint(0, 60))
            rows.append((sid, rng.randint(1, 3), s, e))
    rows = sorted(set(rows), key=lambda r: (r[0], r[2], r[3] or D(9999, 12, 31), r[1]))
    far = D(9999, 12, 31)
    expected = set()
    for sid, grp in itertools.groupby(rows, key=lambda r: r[0]):
        g = list(grp)
        for i, j in itertools.combinations(range(len(g)), 2):
            a, b = g[i], g[j]
            if a[2] <= (b[3] or far) and b[2] <= (a[3] or far):
                expected.add((sid, a[1], a[2], a[3], b[1], b[2], b[3]))
    got = overlapping_pairs(_stays(spark, rows), "student_id", "start_date", "end_date",
                            order=["start_date", "end_date", "site_id"]).collect()
    got = {(r["student_id"], r["a"]["site_id"], r["a"]["start_date"], r["a"]["end_date"],
            r["b"]["site_id"], r["b"]["start_date"], r["b"]["end_date"]) for r in got}
    assert got == expected and len(expected) > 10


def test_overlapping_pairs_on_a_long_chain_of_one_key(spark):
    # One key with 2000 stays, each overlapping only the next one, plus a few same-day starts.
    base = D(2000, 1, 1)
    rows = [(1, i % 3, base + dt.timedelta(days=10 * i), base + dt.timedelta(days=10 * i + 12)) for i in range(2000)]
    rows += [(1, 9, base + dt.timedelta(days=10 * 5), base + dt.timedelta(days=10 * 5 + 1))]
    got = overlapping_pairs(_stays(spark, rows), "student_id", "start_date", "end_date",
                            order=["start_date", "end_date", "site_id"]).collect()
    got = {(r["a"]["site_id"], r["a"]["start_date"], r["b"]["site_id"], r["b"]["start_date"]) for r in got}
    srt = sorted(rows, key=lambda r: (r[2], r[3], r[1]))
    expected = set()
    for i, a in enumerate(srt):
        for b in srt[i + 1:]:
            if b[2] > a[3]:
                break
            expected.add((a[1], a[2], b[1], b[2]))
    assert got == expected and len(expected) < 2100


def test_attempts_are_dealt_to_tasks_before_repeats_are_counted(spark, sf001):
    plan = audits.build_repeated_attempts(SchoolTables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("REBALANCE_PARTITIONS")
    assert dealt > plan.rindex("HashAggregate")


def test_fit_and_unfit_rows_are_written_apart(spark, tmp_path):
    """Both outputs are there, even if no row is fit."""
    from schoolpulse.jobs import _set_aside

    checked = spark.createDataFrame([(1, ["no_score"]), (1, ["no_score"]), (2, ["no_error"])], "id int, reasons array<string>")
    assert sorted(r["id"] for r in _set_aside(checked, str(tmp_path / "out")).collect()) == [1, 1, 2]
    assert spark.read.schema(checked.schema).parquet(str(tmp_path / "out" / "outcome=passing")).count() == 0
