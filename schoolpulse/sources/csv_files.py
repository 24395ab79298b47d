"""Headed CSV exports: reading them as text and writing them back losslessly.

The options here are the ones that make a CSV round trip exact: a doubled quote
escapes a quote, quoted values may span lines, and leading or trailing spaces
are kept on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.config import MISSING_TOKENS
from schoolpulse.functions.columns import null_if_missing

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",  # a file whose header differs from the others' fails
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}


def csv_report_scan(
    spark: SparkSession,
    path: str,
    na_values: Sequence[str] | None = MISSING_TOKENS,
    multi_line: bool = True,
    position_col: str | None = None,
) -> DataFrame:
    """Read one headed CSV export with every column as text.

    Empty cells and the ``na_values`` tokens become null. ``multi_line`` allows
    quoted line breaks; it reads each file in one task, so turn it off for large
    files known to have none. ``position_col`` keeps each line's position in the
    file (file offset of its split, then order inside the split), so "first"
    and "last" keep their file meaning after a shuffle.
    """
    df = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    if position_col is not None:
        df = df.withColumn(
            position_col,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ),
        )
    if na_values is not None:
        df = df.select(
            *[null_if_missing(F.col(f"`{c}`"), na_values).alias(c) if c != position_col else F.col(c)
              for c in df.columns]
        )
    return df


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write headed CSV (no index column) that :func:`read_csv_text` reads back exactly.

    The values of the ``partition_by`` columns become subfolders.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


# Stand-in for a quoted empty cell while reading, so that it stays apart from an empty
# (null) cell; it is turned back into the empty string right after the read.
_EMPTY_MARK = "\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV written by :func:`csv_sink`, all columns as text.

    An empty cell reads as null and a quoted empty cell (``""``) as the empty
    string, so nulls and empty strings both survive a round trip.
    """
    df = spark.read.options(**READ_OPTIONS).option("multiLine", "true").option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(*[
        F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns
    ])
