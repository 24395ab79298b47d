"""Tables and views in a catalog database, for other sessions and programs.

A table is published by writing its rows to a new folder and then pointing the
catalog at that folder, in one change. Readers therefore get all of the old rows
or all of the new ones, on any storage, and a run that stops before changes
nothing. Earlier folders stay until the storage's own retention removes them, so
queries that are still reading them finish undisturbed.

Which programs share the catalog depends on the session's metastore. Without one,
it is shared by the sessions of one application.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str) -> str:
    """A name such as ``database.table`` with each part quoted for SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")


def _stamp() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def _free_name(spark: SparkSession, name: str) -> None:
    """Remove an object's entry from the catalog, and none of its files."""
    kind = spark.catalog.getTable(quoted(name)).tableType
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {quoted(name)}")
    elif kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {quoted(name)}")
    else:  # dropping a table that owns its files would delete them
        spark.sql(f"ALTER TABLE {quoted(name)} RENAME TO {quoted(f'{name}_replaced_{_stamp()}')}")


def publish_table(df: DataFrame, name: str) -> str:
    """Replace the catalog table ``database.table`` by ``df``; returns the folder that holds the rows.

    The switch is one change of the table's location. If the columns changed, or
    the name belonged to a view, the entry is made anew, and readers that look it
    up just then fail; they never find part of the rows.
    """
    spark = df.sparkSession
    database, table = name.split(".")
    folder = f"{spark.catalog.getDatabase(quoted(database)).locationUri.rstrip('/')}/{table}-{_stamp()}"
    df.write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(quoted(name)):
        known = spark.catalog.getTable(quoted(name))
        if known.tableType != "VIEW" and spark.table(quoted(name)).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{folder}'")
            return folder
        _free_name(spark, name)
    spark.catalog.createTable(quoted(name), path=folder, source="parquet", schema=df.schema)
    return folder



def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the current rows of a table."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}")
    return about.where("col_name = 'Location'").first()["data_type"]


def permanent_view(spark: SparkSession, name: str, sql: str) -> None:
    """Store ``sql`` as the view ``database.view``, or replace what has that name.

    A permanent view can't read temporary ones, so ``sql`` has to name its tables
    with their database.
    """
    if spark.catalog.tableExists(quoted(name)) and spark.catalog.getTable(quoted(name)).tableType != "VIEW":
        _free_name(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {sql}")
