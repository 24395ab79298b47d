"""Ranking and best-row selection that stay distributed under key skew.

A window over a key that holds a third of all rows would put that third into
one task. Both operators here are built from aggregates instead, which combine
rows inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.operators.frames import q


def sort_key(order: Sequence[tuple[str, str]]) -> Column:
    """Struct that sorts like ``order`` with nulls last at every step.

    ``order`` holds ``(column, "asc" | "desc")``; a descending column must be
    numeric (it is negated).
    """
    parts = []
    for i, (c, direction) in enumerate(order):
        col = q(c)
        parts.append(col.isNull().alias(f"n{i}"))
        parts.append((-col if direction == "desc" else col).alias(f"v{i}"))
    return F.struct(*parts)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One whole row per key: the first under ``order`` (nulls last at every step).

    When rows tie on every ordering column, the one with the smallest remaining
    columns is taken, so the result does not depend on partitioning.
    """
    cols = df.columns
    named = {o for o, _ in order}
    rest = [(c, "asc") for c in cols if c not in named and c not in keys]
    payload = F.struct(*[q(c) for c in cols])
    return (
        df.groupBy(*[q(k) for k in keys])
        .agg(F.min_by(payload, sort_key(list(order) + rest)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def best_per_group_and_class(
    df: DataFrame,
    keys: Sequence[str],
    class_col: str,
    classes: dict[str, object],
    order: Sequence[tuple[str, str]],
) -> DataFrame:
    """Per key, the best whole row of each class as a struct column named after the class.

    ``classes`` maps an output name to a value of ``class_col`` (such as a
    season). One aggregate serves all classes: each ``min_by`` only sees the
    rows of its class (others have a null ordering, which ``min_by`` skips),
    so "best per (key, class)" and the pivot to one row per key take a single
    shuffle. A class without rows gives null.
    """
    cols = df.columns
    named = {o for o, _ in order}
    rest = [(c, "asc") for c in cols if c not in named and c not in keys]
    payload = F.struct(*[q(c) for c in cols])
    ordering = sort_key(list(order) + rest)
    return df.groupBy(*[q(k) for k in keys]).agg(
        *[F.min_by(payload, F.when(q(class_col) == F.lit(v), ordering)).alias(name) for name, v in classes.items()]
    )


def rank_by_count(
    df: DataFrame,
    partition: Sequence[str],
    order_col: str,
    descending: bool = True,
    rank_col: str = "rank",
    weight_col: str | None = None,
) -> DataFrame:
    """Add SQL ``RANK()`` over ``partition`` ordered by ``order_col``, nulls last.

    Rows that tie share a rank and leave a gap after them. The rank of a value
    is one plus the number of rows in its partition that sort before it, so it
    is computed from counts per (partition, value): a partial aggregate that
    shrinks each task's rows to one per distinct value before the shuffle. The
    only window runs over those distinct values, whose number is bounded by the
    value domain (a few dozen standard errors), not by the rows. The counts are
    joined back on (partition, value) with null-safe equality.

    ``weight_col`` names a column holding how many rows each row stands for,
    for input that was collapsed to distinct rows with a count beforehand.
    """
    weight = F.sum(q(weight_col)) if weight_col else F.count(F.lit(1))
    counts = df.groupBy(*[q(c) for c in partition], q(order_col)).agg(weight.alias("_n"))
    ordering = q(order_col).desc_nulls_last() if descending else q(order_col).asc_nulls_last()
    w = Window.partitionBy(*[q(c) for c in partition]).orderBy(ordering).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *[q(c).alias(f"_k{i}") for i, c in enumerate(partition)],
        q(order_col).alias("_v"),
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    cond = [q(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(partition)]
    cond.append(q(order_col).eqNullSafe(F.col("_v")))
    joined = df.join(ranks, on=cond, how="inner")
    return joined.drop(*[f"_k{i}" for i in range(len(partition))], "_v")
