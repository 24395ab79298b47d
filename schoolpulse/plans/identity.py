"""Identity resolution: which export lines and records belong to one person.

Staff appear once per school export, with copies that may differ in spacing,
leading zeros or e-mail spelling; students appear in the student table, the
enrollment report, the raw exports and the vendor's test results under
surrogate keys, local IDs with stray zeros or spaces, and state identifiers.
Records are linked through normalized keys and grouped transitively with
:func:`schoolpulse.operators.components.connected_components`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import MISSING_TOKENS
from schoolpulse.functions.columns import email_well_formed
from schoolpulse.operators.components import connected_components, cut_lineage
from schoolpulse.sources.tables import SchoolTables


def normalized_id(c: str | Column) -> Column:
    """ID text without surrounding spaces or leading zeros (all zeros give '0').

    Null, empty, all-space and missing-value-token cells give null.
    """
    raw = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(raw)
    stripped = F.regexp_replace(trimmed, r"^0+", "")
    return (
        F.when(raw.isNull() | raw.isin(list(MISSING_TOKENS)) | (trimmed == ""), F.lit(None).cast("string"))
        .when(stripped == "", F.lit("0"))
        .otherwise(stripped)
    )


def mail_key(c: str | Column) -> Column:
    """Trimmed, lower-cased e-mail address when well formed, else null."""
    raw = F.col(c) if isinstance(c, str) else c
    cleaned = F.lower(F.trim(raw))
    return F.when(email_well_formed(cleaned), cleaned)


def build_staff_identity(staff_export: DataFrame) -> DataFrame:
    """For each export line, the first line (export order) of the person it belongs to."""
    lines = staff_export.select(
        F.struct("exported_at", "line_no").alias("node"),
        normalized_id("user_id").alias("user_key"),
        mail_key("email_address").alias("mail_key"),
    )
    edges = lines.select("node", F.concat(F.lit("u:"), F.col("user_key")).alias("key")).unionByName(
        lines.select("node", F.concat(F.lit("m:"), F.col("mail_key")).alias("key"))
    )
    comp = connected_components(edges)
    return comp.select(
        F.col("node.exported_at").alias("exported_at"),
        F.col("node.line_no").alias("line_no"),
        F.col("component.exported_at").alias("person_exported_at"),
        F.col("component.line_no").alias("person_line_no"),
    )


def build_student_identity(t: SchoolTables) -> DataFrame:
    """One row per student record of any source, with the identity it resolves to.

    Records: each student row (surrogate key), each distinct report local ID,
    each export line, and each distinct (surrogate key, vendor local ID) pair
    of the test results. Keys: the surrogate key, the normalized local ID and
    the state education identifier. A surrogate key that the student table
    doesn't have links nothing, as test results of different students share it. ``identity`` is the smallest record ID of
    the group; ``sis_student_ids`` lists the surrogate keys the group holds.
    """
    s = t.students.select(
        F.concat(F.lit("students|"), F.col("student_id").cast("string")).alias("node"),
        F.col("student_id").cast("string").alias("sis"), normalized_id("local_student_id").alias("lid"),
        F.lit(None).cast("string").alias("fleid"),
    )
    r = t.student_report.select(normalized_id("student_id").alias("lid")).distinct().select(
        F.concat(F.lit("report|"), F.col("lid")).alias("node"), F.lit(None).cast("string").alias("sis"),
        "lid", F.lit(None).cast("string").alias("fleid"),
    ).where(F.col("lid").isNotNull())
    e = t.student_export.select(
        F.concat(F.lit("export|"), F.col("export_file"), F.lit("|"), F.col("exported_at").cast("string"), F.lit("|"),
                 F.col("line_no").cast("string")).alias("node"),
        F.lit(None).cast("string").alias("sis"), normalized_id("student_id").alias("lid"),
        normalized_id("florida_education_identifier").alias("fleid"),
    ).distinct()
    known = t.students.select(F.col("student_id").alias("known_id")).distinct()
    taken = t.assessments.select("student_id", "test_local_id").distinct()
    a = taken.join(known, taken["student_id"] == known["known_id"], "left").select(
        F.concat(F.lit("tests|"), F.coalesce(F.col("student_id").cast("string"), F.lit("")), F.lit("|"),
                 F.coalesce(F.col("test_local_id"), F.lit(""))).alias("node"),
        F.col("known_id").cast("string").alias("sis"), normalized_id("test_local_id").alias("lid"),
        F.lit(None).cast("string").alias("fleid"),
    )
    records = s.unionByName(r).unionByName(e).unionByName(a)
    edges = (
        records.select("node", F.concat(F.lit("sis:"), F.col("sis")).alias("key"))
        .unionByName(records.select("node", F.concat(F.lit("lid:"), F.col("lid")).alias("key")))
        .unionByName(records.select("node", F.concat(F.lit("fleid:"), F.col("fleid")).alias("key")))
    )
    comp = cut_lineage(connected_components(edges.where("key IS NOT NULL").unionByName(
        records.where(F.coalesce("sis", "lid", "fleid").isNull()).select("node", F.lit(None).cast("string").alias("key")))),
        "identities")
    # Every surrogate key that links anything has a row of the student table in its group.
    sis_of = comp.where(F.col("node").startswith("students|")).groupBy("component").agg(
        F.array_sort(F.collect_set(F.substring_index("node", "|", -1).cast("long"))).alias("sis_student_ids")
    )
    return comp.join(sis_of, "component", "left").select(
        F.split(F.col("node"), r"\|", 2)[0].alias("source"),
        F.split(F.col("node"), r"\|", 2)[1].alias("record_id"),
        F.col("component").alias("identity"),
        F.coalesce(F.col("sis_student_ids"), F.array().cast("array<bigint>")).alias("sis_student_ids"),
    )
