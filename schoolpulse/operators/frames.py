"""Frame-shaping operators: projection, renaming, padding, stacking, de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by exact name, even with spaces, dots or colons in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_alias(df: DataFrame, columns: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Select ``(alias, column)`` pairs in order; a source column may be used twice."""
    return df.select(*[(q(c) if isinstance(c, str) else c).alias(a) for a, c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by exact, case-sensitive header; absent names are ignored.

    One ``toDF`` renames all columns at once, so ``a -> b`` and ``b -> c`` do not
    chain into ``a -> c``.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop columns by exact name; with ``strict``, fail when one is absent."""
    names = list(names)
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise KeyError(f"columns to drop are absent: {missing}; present: {df.columns}")
    keep = [c for c in df.columns if c not in names]
    return df.select(*[q(c) for c in keep])


def constant_columns(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add typed literal columns, such as null placeholders of a target layout."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in values.items()})


def union_exports(frames: Sequence[DataFrame], ordinal_col: str | None = None) -> DataFrame:
    """Stack exports by column name, keeping every row and filling absent columns.

    ``ordinal_col`` tags each row with the position of its frame in ``frames``,
    so a later "first" or "last" follows the stacking order.
    """
    out = None
    for i, frame in enumerate(frames):
        if ordinal_col is not None:
            frame = frame.withColumn(ordinal_col, F.lit(i))
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to stack")
    return out


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the chosen columns; nulls count as equal."""
    return (df if columns is None else df.select(*[q(c) for c in columns])).distinct()


def _order_key(order: Sequence[Column | str]) -> Column:
    """Struct that sorts like ``order`` ascending with nulls last at each step."""
    parts = []
    for i, c in enumerate(order):
        col = q(c) if isinstance(c, str) else c
        parts.append(col.isNull().alias(f"n{i}"))
        parts.append(col.alias(f"v{i}"))
    return F.struct(*parts)


def _keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], last: bool) -> DataFrame:
    cols = df.columns
    payload = F.struct(*[q(c) for c in cols])
    ordering = _order_key(order)
    pick = F.max_by(payload, ordering) if last else F.min_by(payload, ordering)
    return (
        df.groupBy(*[q(k) for k in keys])
        .agg(pick.alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the whole row that comes first in ``order`` for each key.

    Rows with null keys form one group. It is an aggregate, not a window: each
    task keeps one row per key before the shuffle, so a key that holds a large
    share of all rows still moves only one row per task. ``order`` must be
    unique per row for the choice to be deterministic.
    """
    return _keep_one(df, keys, order, last=False)


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the whole row that comes last in ``order`` for each key."""
    return _keep_one(df, keys, order, last=True)
