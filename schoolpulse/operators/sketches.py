"""Approximate summaries for quick checks on large loads.

Quantiles come from per-value counts (scale scores have few distinct values)
or Spark's Greenwald-Khanna summaries; distinct counts from HyperLogLog++.
All merge inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators.frames import q


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Per group: row count ``n`` and, per probability q, the value at position round(q * n).

    The position nearest to q * n (clamped to 1..n) is the best any quantile
    summary can return. It is found from counts per (group, value): a partial
    aggregate that shrinks every task to one row per distinct value, then a
    running sum over those distinct values only. Memory and the shuffle grow
    with the number of distinct values per group (a few hundred scale scores),
    not with the rows. Columns ``_p0``, ``_p1``... follow ``probabilities``.
    """
    from pyspark.sql import Window

    counts = df.groupBy(*[q(k) for k in keys], q(value)).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(q(value))
    cum = counts.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("_n", F.sum("_c").over(Window.partitionBy(*[q(k) for k in keys])))
    cum = cum.withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    picks = []
    for i, p in enumerate(probabilities):
        target = F.greatest(F.lit(1), F.least(F.col("_n"), F.round(F.col("_n") * F.lit(p), 0).cast("long")))
        hit = (F.col("_lo") <= target) & (target <= F.col("_hi"))
        picks.append(F.max(F.when(hit, q(value))).alias(f"_p{i}"))
    return cum.groupBy(*[q(k) for k in keys]).agg(F.max("_n").alias("n"), *picks)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group: exact row count ``n`` and Greenwald-Khanna quantiles (position about ceil(q * n)).

    Rank error is at most ``n / accuracy``; each returned value occurs in the
    group. Suits values with very many distinct values, where
    :func:`nearest_rank_quantiles` would carry too many counts.
    """
    qs = F.percentile_approx(q(value), list(probabilities), accuracy)
    out = df.groupBy(*[q(k) for k in keys]).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(f"_p{i}") for i in range(len(probabilities))])


def approx_distinct(col: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(q(col) if isinstance(col, str) else col, rsd)
