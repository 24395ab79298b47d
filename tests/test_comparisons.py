"""School and group comparisons, reconciled stays and transfer records against expected-result SQL."""

from __future__ import annotations

import pytest

from schoolpulse.plans import comparisons, records
from schoolpulse.sources.tables import SchoolTables
from tests.sql_check import assert_same_rows

CASES = [
    ("school_value_added", comparisons.build_school_value_added, comparisons.SCHOOL_VALUE_ADDED_SQL),
    ("subgroup_growth", comparisons.build_subgroup_growth, comparisons.SUBGROUP_GROWTH_SQL),
    ("enrollment_reconciliation", records.build_enrollment_reconciliation, records.ENROLLMENT_RECONCILIATION_SQL),
    ("transfer_records", records.build_transfer_records, records.TRANSFER_RECORDS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(build(SchoolTables(spark, path)), path, sql) > 0
