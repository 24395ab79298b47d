"""Export extracts and export audits against expected-result SQL, and CSV round trips."""

from __future__ import annotations

import os

import pytest

from schoolpulse.plans import extracts
from schoolpulse.sources.publish import read_snapshot, snapshot_publish
from schoolpulse.sources.tables import SchoolTables
from tests.sql_check import assert_same_rows

CASES = [
    ("student_extract", lambda t: extracts.build_student_extract(t.student_export), extracts.STUDENT_EXTRACT_SQL),
    ("student_extract_latest", lambda t: extracts.build_student_extract_latest(t.student_export),
     extracts.STUDENT_EXTRACT_LATEST_SQL),
    ("staff_roster", lambda t: extracts.build_staff_roster(t.staff_export), extracts.STAFF_ROSTER_SQL),
    ("teacher_name_collisions",
     lambda t: extracts.build_teacher_name_collisions(extracts.build_staff_roster(t.staff_export)),
     extracts.TEACHER_NAME_COLLISIONS_SQL),
    ("staff_copy_conflicts", lambda t: extracts.build_staff_copy_conflicts(t.staff_export),
     extracts.STAFF_COPY_CONFLICTS_SQL),
    ("staff_email_audit", lambda t: extracts.build_staff_email_audit(extracts.build_staff_roster(t.staff_export)),
     extracts.STAFF_EMAIL_AUDIT_SQL),
    ("school_year_values", lambda t: extracts.build_school_year_values(t.student_export),
     extracts.SCHOOL_YEAR_VALUES_SQL),
    ("report_export_reconciliation", extracts.build_report_export_reconciliation,
     extracts.REPORT_EXPORT_RECONCILIATION_SQL),
    ("export_missing_value_profile",
     lambda t: extracts.build_export_missing_value_profile(
         [("student_export", t.student_export), ("staff_export", t.staff_export)]),
     extracts.EXPORT_MISSING_VALUE_PROFILE_SQL),
    ("student_export_validation",
     lambda t: extracts.export_line_reasons(t.student_export).where("size(reasons) > 0")
     .select("export_file", "exported_at", "line_no", "reasons"),
     extracts.STUDENT_EXPORT_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(build(SchoolTables(spark, path)), path, sql)


def test_published_extract_reads_back_unchanged(spark, sf001, scratch_dir):
    extract = extracts.build_student_extract(SchoolTables(spark, sf001).student_export)
    location = os.path.join(scratch_dir, "extract")
    snapshot_publish(extract, location)
    back = read_snapshot(spark, location)
    assert back.columns == extract.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, extract.collect()), key=repr)


def test_round_trip_of_awkward_values(spark, scratch_dir):
    # Made-up values for the test: quotes, commas, line breaks, spaces, accents.
    rows = [
        ('1', 'O"Neil, "Jr."', ' lead', 'trail ', 'line\nbreak', 'Jörñez', None),
        ('2', '', None, '""', 'a\r\nb', '\\"', 'x,y'),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    location = os.path.join(scratch_dir, "awkward")
    snapshot_publish(df, location)
    back = sorted(map(tuple, read_snapshot(spark, location).collect()))
    assert back == sorted(rows, key=lambda r: r[0])


def test_republish_leaves_one_current_copy(spark, scratch_dir):
    location = os.path.join(scratch_dir, "roster")
    old = spark.createDataFrame([("9", "old")], "user_id string, v string")
    new = spark.createDataFrame([("1", "new"), ("2", "new")], "user_id string, v string")
    snapshot_publish(old, location)
    # A stopped run leaves a folder with part files beside the location.
    partial = f"{location}.new/v-99999999T999999999999-stopped"
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.csv"), "w") as fh:
        fh.write("user_id,v\n7,partial\n")
    for _ in range(2):
        snapshot_publish(new, location)
        assert sorted(map(tuple, read_snapshot(spark, location).collect())) == [("1", "new"), ("2", "new")]
        assert spark.read.csv(location, header=True).count() == 2


def test_staff_roster_keeps_first_copy_and_fails_without_filter_columns(spark):
    cols = ("user_id string, email_address string, last_name string, first_name string, middle_name string, "
            "gender string, education string, profile string, personnel_type string, export_file string, "
            "exported_at timestamp, line_no int")
    import datetime as dt

    t0, t1 = dt.datetime(2022, 1, 1, 8), dt.datetime(2022, 1, 2, 8)
    rows = [
        ("12", "a@x.org", "Doe", "Jo", None, "F", "BA", "Teacher", "I", "f1", t1, 2),
        ("12", "b@x.org", "Doe", "Jo", None, "F", "BA", "Teacher", "I", "f0", t0, 5),
        ("0012", "c@x.org", "Roe", "NA", None, "M", "MA", "Teacher", "I", "f0", t0, 3),
        (None, "d@x.org", "Poe", "Al", None, "M", "MA", "Teacher", "I", "f0", t0, 4),
        ("NULL", "e@x.org", "Moe", "Bo", None, "M", "MA", "Teacher", "I", "f1", t1, 3),
    ]
    exports = spark.createDataFrame(rows, cols)
    out = {r["user_id"]: r for r in extracts.build_staff_roster(exports).collect()}
    assert out["12"]["email_address"] == "b@x.org"
    assert out["0012"]["teacher_name"] is None
    assert out[None]["email_address"] == "d@x.org"
    assert len(out) == 3
    with pytest.raises(KeyError):
        extracts.build_staff_roster(exports.drop("personnel_type"))


def test_staff_roster_from_school_csv_files(spark, scratch_dir):
    # Made-up staff exports of two schools; the second orders its columns differently.
    first = os.path.join(scratch_dir, "user_roster_2104.csv")
    second = os.path.join(scratch_dir, "user_roster_5901.csv")
    with open(first, "w", encoding="utf-8") as fh:
        fh.write("user_id,email_address,last_name,first_name,middle_name,gender,education,profile,personnel_type\n")
        fh.write('0012,jo@school.org,"Doe, Jr.",Jo,,F,BA,Teacher,Instructional\n')
        fh.write('77,NA,Núñez,"Ana ""A""",M,F,MA,Teacher,Instructional\n')
    with open(second, "w", encoding="utf-8") as fh:
        fh.write("profile,personnel_type,user_id,email_address,last_name,first_name,middle_name,gender,education\n")
        fh.write("Teacher,Instructional,0012,JO@SCHOOL.ORG,Doe,Jo,,F,BA\n")
        fh.write('Admin,Administrative,88,x@y.org,Lee,"line\nbreak",,M,PhD\n')
    exports = extracts.export_files(spark, [first, second])
    roster = extracts.build_staff_roster(exports, position=["_export_ordinal", "_position"])
    out = {r["user_id"]: r for r in roster.collect()}
    assert set(out) == {"0012", "77", "88"}
    assert out["0012"]["email_address"] == "jo@school.org" and out["0012"]["staff_last"] == "Doe, Jr."
    assert out["77"]["email_address"] is None and out["77"]["staff_first"] == 'Ana "A"'
    assert out["88"]["staff_first"] == "line\nbreak" and out["88"]["teacher_name"] == "Lee, line\nbreak"


def test_view_definition_replaces_earlier_definitions(spark):
    from schoolpulse.sources.publish import view_definition

    view_definition(spark, "sp_probe_view", "SELECT 1 AS x")
    view_definition(spark, "sp_probe_view", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in spark.table("sp_probe_view").collect()) == [2, 3]
    view_definition(spark, "sp_probe_view", "SELECT 4 AS x")
    assert [r["x"] for r in spark.table("sp_probe_view").collect()] == [4]


def test_student_extract_from_school_csv_files(spark, scratch_dir):
    # Made-up exports of two schools; the second has no primary_ese column and other column order.
    header = ("student_id,last_name,first_name,counselor,enrollment_start_date,drop_date,enrollment_code,drop_code,"
              "grade,gender,birthdate,ethnicity_hispanic_or_latino,race_american_indian_or_alaska_native,race_asian,"
              "race_black_or_african_american,race_native_hawaiian_or_other_pacific_islander,race_white,"
              "most_frequently_spoken_language_student,english_language_learner,school_year,"
              "florida_education_identifier")
    one = os.path.join(scratch_dir, "student_export_2104.csv")
    two = os.path.join(scratch_dir, "student_export_5901.csv")
    with open(one, "w", encoding="utf-8") as fh:
        fh.write(header + ",primary_ese\n")
        fh.write('101,"O\'Neil, Jr.",Ana,2104 Magnolia Park,08/11/2021,NA,[E01],,KG,F,,Yes,No,No,No,No,No,English,'
                 '[ZZ] Not Applicable,2021-2022,FL1,[Z] Not Applicable\n')
    cols = header.split(",")
    with open(two, "w", encoding="utf-8") as fh:
        fh.write(",".join(reversed(cols)) + "\n")
        values = dict(zip(cols, ["102", "Núñez", "Bo", "Sch #5901", "2021-08-12", "", "[E02]", "", "09", "M", "",
                                 "No", "No", "No", "No", "No", "Yes", "Spanish", "[LY] LEP in LEP classes",
                                 "SY 2021-2022", "FL2"]))
        fh.write(",".join(values[c] for c in reversed(cols)) + "\n")
    extract = extracts.build_student_extract(extracts.export_files(spark, [one, two]))
    from schoolpulse.config import STUDENT_EXTRACT_COLUMNS

    assert extract.columns == list(STUDENT_EXTRACT_COLUMNS)
    out = {r["student_id"]: r for r in extract.collect()}
    assert out["101"]["last"] == "O'Neil, Jr." and out["101"]["school_year"] == "2022"
    assert out["101"]["enrollment_drop_date"] is None and out["101"]["primary_ese"] == "[Z] Not Applicable"
    assert out["102"]["primary_ese"] is None and out["102"]["school_year"] == "SY 2021-2022"
    assert out["102"]["First"] == "Bo" and out["102"]["school_id"] == "Sch #5901"
