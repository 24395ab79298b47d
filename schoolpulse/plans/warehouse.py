"""Load the district's tables into a catalog database and keep the report views there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.plans.views import REPORT_VIEWS
from schoolpulse.sources.catalog import create_database, permanent_view, publish_table, quoted
from schoolpulse.sources.tables import SCHOOL_TABLES, SchoolTables


def refresh_warehouse(t: SchoolTables, database: str) -> DataFrame:
    """Store the nine tables in ``database`` and define the three report views over them.

    Returns ``object_name, object_type, column_count, row_count`` for each of the
    twelve objects, as another session finds them. A rerun replaces the rows and
    leaves the same objects.
    """
    create_database(t.spark, database)
    for name in SCHOOL_TABLES:
        publish_table(getattr(t, name), f"{database}.{name}")
    for name, sql in REPORT_VIEWS.items():
        permanent_view(t.spark, f"{database}.{name}", sql(quoted(database)))
    reader, found = t.spark.newSession(), []
    for name in (*SCHOOL_TABLES, *REPORT_VIEWS):
        rows = reader.table(quoted(f"{database}.{name}"))
        kind = "view" if reader.catalog.getTable(quoted(f"{database}.{name}")).tableType == "VIEW" else "table"
        found.append((name, kind, len(rows.columns), rows.agg(F.count(F.lit(1))).first()[0]))
    return t.spark.createDataFrame(found, "object_name string, object_type string, column_count int, row_count bigint")
