"""Access to the district's tables.

Tables are Parquet files ``<name>.parquet`` under one folder, or catalog tables.
Reads are lazy: nothing is scanned until a job acts, and Catalyst pushes each
job's filters and column choice down into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.sources.catalog import quoted

SCHOOL_TABLES = (
    "students", "site_affiliations", "term_affiliations", "homeroom_roster", "assessments",
    "student_report", "withdrawals", "student_export", "staff_export",
)


#: Starts a source that is a catalog database and not a folder, such as ``catalog:warehouse``.
CATALOG = "catalog:"


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read the current rows of a catalog table or view such as ``warehouse.students``."""
    if "." in name:
        spark.catalog.refreshTable(quoted(name))  # the session may remember an earlier location
    return spark.table(quoted(name))


def parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SchoolTables:
    """The nine district tables of one folder (or catalog database), each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str | None = None, database: str | None = None):
        if (folder is None) == (database is None):
            raise ValueError("give exactly one of folder and database")
        self.spark = spark
        self.folder = folder
        self.database = database

    @classmethod
    def of(cls, spark: SparkSession, source: str) -> SchoolTables:
        """The tables of a folder, or of a catalog database given as ``catalog:<name>``."""
        if source.startswith(CATALOG):
            return cls(spark, database=source.removeprefix(CATALOG))
        return cls(spark, source)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> SchoolTables:
        """Tables ``<database>.<name>`` of the catalog; an empty database name reads bare names (temporary views)."""
        return cls(spark, database=database)

    def _read(self, name: str) -> DataFrame:
        if self.database is not None:
            return table_scan(self.spark, f"{self.database}.{name}" if self.database else name)
        return parquet_table(self.spark, self.folder, name)

    @cached_property
    def students(self) -> DataFrame:
        return self._read("students")

    @cached_property
    def site_affiliations(self) -> DataFrame:
        return self._read("site_affiliations")

    @cached_property
    def term_affiliations(self) -> DataFrame:
        return self._read("term_affiliations")

    @cached_property
    def homeroom_roster(self) -> DataFrame:
        return self._read("homeroom_roster")

    @cached_property
    def assessments(self) -> DataFrame:
        return self._read("assessments")

    @cached_property
    def student_report(self) -> DataFrame:
        return self._read("student_report")

    @cached_property
    def withdrawals(self) -> DataFrame:
        return self._read("withdrawals")

    @cached_property
    def student_export(self) -> DataFrame:
        return self._read("student_export")

    @cached_property
    def staff_export(self) -> DataFrame:
        return self._read("staff_export")
