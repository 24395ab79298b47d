"""Approximate checks on a fresh load of test results.

They answer "does this load look like last year's?" without a full sort or an
exact distinct count: scale-score quantiles per season and discipline,
distinct test takers per test, and local IDs holding an outsized share of
attempts (shared practice accounts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import FALL, SPRING, WINTER
from schoolpulse.operators.sketches import approx_distinct, nearest_rank_quantiles
from schoolpulse.sources.tables import SchoolTables


def build_approx_rit_quantiles(t: SchoolTables, terms=(FALL, WINTER, SPRING)) -> DataFrame:
    """10th, 50th and 90th percentile scale scores per season and discipline.

    Each is the score at the position nearest to q * n, which every rank
    tolerance of a quantile sketch accepts; see ``nearest_rank_quantiles``.
    """
    a = t.assessments.where(F.col("term_name").isin(list(terms)) & F.col("rit_score").isNotNull())
    out = nearest_rank_quantiles(a, ["term_name", "discipline"], "rit_score", [0.1, 0.5, 0.9])
    return out.select(
        "term_name", "discipline", "n",
        F.col("_p0").cast("int").alias("p10"), F.col("_p1").cast("int").alias("p50"),
        F.col("_p2").cast("int").alias("p90"),
    )


def build_approx_distinct_test_takers(t: SchoolTables) -> DataFrame:
    """Exact attempts and approximate distinct students per test."""
    return t.assessments.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("attempts"), approx_distinct("student_id").alias("takers")
    )


def build_frequent_test_local_ids(t: SchoolTables, min_share: float = 0.0075) -> DataFrame:
    """Local IDs that hold at least ``min_share`` of all attempts, with their share."""
    total = t.assessments.count()
    counts = t.assessments.where(F.col("test_local_id").isNotNull()).groupBy("test_local_id").count()
    return counts.select("test_local_id", (F.col("count") / F.lit(total)).alias("share")).where(
        F.col("share") >= min_share)
