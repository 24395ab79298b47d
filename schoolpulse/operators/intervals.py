"""Date-interval operators: merging stays into spells and finding overlapping pairs.

A key's intervals chain when one starts no later than the largest end seen
before it (plus an allowed gap); an open end counts as the far future. Rows
that share a key and a start date behave alike, since only the first of them
can start a new chain, so the ordered scan runs over one row per (key, start
date): a partial aggregate shrinks every task's rows to those before the
shuffle, and the scan's length is bounded by the calendar, not by the rows. A
key holding a very large share of the stays therefore never lands whole in
one task, and the spell labels join back to the rows on (key, start date).
Overlapping pairs are generated from row positions, so their cost follows the
number of pairs found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.operators.frames import q

FAR_FUTURE = dt.date(9999, 12, 31)


def connected_spells(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_days: int = 0,
    spell_col: str = "_spell",
) -> DataFrame:
    """Add ``spell_col``: the start date of the spell each interval belongs to.

    Two intervals of a key are chained when they overlap or, with
    ``gap_days=1``, when one starts the day after the other ends; a spell is a
    maximal chain. Rows with a null key or start get a null spell.
    """
    starts = df.groupBy(q(key).alias("_k"), q(start).alias("_s")).agg(
        F.max(F.coalesce(q(end), F.lit(FAR_FUTURE))).alias("_e")
    )
    scan = Window.partitionBy("_k").orderBy("_s")
    prev_end = F.max("_e").over(scan.rowsBetween(Window.unboundedPreceding, -1))
    opens = prev_end.isNull() | (F.col("_s") > F.date_add(prev_end, gap_days))
    labelled = starts.withColumn("_open", F.when(opens, F.col("_s"))).withColumn(
        "_label", F.last("_open", ignorenulls=True).over(scan.rowsBetween(Window.unboundedPreceding, 0))
    ).select("_k", "_s", "_label")
    joined = df.join(labelled, (q(key) == F.col("_k")) & (q(start) == F.col("_s")), "left")
    return joined.withColumn(spell_col, F.col("_label")).drop("_k", "_s", "_label")


def overlapping_pairs(df: DataFrame, key: str, start: str, end: str, order: Sequence[str]) -> DataFrame:
    """Each pair of one key's intervals that overlap, once, as structs ``a`` and ``b``.

    ``a`` is the interval that sorts first under ``order``, whose first column
    must be ``start`` (nulls last after it). Rows must be distinct, with
    non-null keys and starts, and none may end before it starts.

    The work follows the number of pairs, not the square of a key's rows.
    Every row gets its position in its key's order: the number of rows with an
    earlier start (from counts per (key, start date)) plus its rank among rows
    sharing its start. For every distinct end date, the number of the key's
    rows starting on or before it is looked up with a scan over distinct dates
    only. A row's partners are exactly the positions after its own, up to that
    number; they are generated with ``sequence`` and matched by an equi-join on
    (key, position).
    """
    cols = df.columns
    rest = [c for c in list(order)[1:] + [c for c in cols if c not in order] if c not in (key, start)]
    rows = df.withColumn("_e", F.coalesce(q(end), F.lit(FAR_FUTURE)))

    per_start = rows.groupBy(q(key).alias("_k"), q(start).alias("_s")).agg(F.count(F.lit(1)).alias("_c"))
    by_start = Window.partitionBy("_k").orderBy("_s")
    per_start = per_start.withColumn(
        "_before", F.coalesce(F.sum("_c").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_upto", F.col("_before") + F.col("_c"))

    # How many of the key's rows start on or before each distinct end date.
    ends = rows.select(q(key).alias("_k"), F.col("_e").alias("_t")).distinct()
    events = per_start.select("_k", F.col("_s").alias("_t"), F.lit(0).alias("_kind"), "_upto").unionByName(
        ends.select("_k", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_upto"))
    )
    scan = Window.partitionBy("_k").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = events.withColumn("_last", F.last("_upto", ignorenulls=True).over(scan)).where(F.col("_kind") == 1).select(
        F.col("_k").alias("_rk"), F.col("_t").alias("_rt"), F.col("_last").alias("_reach")
    )

    placed = (
        rows.join(per_start.select("_k", "_s", "_before"), (q(key) == F.col("_k")) & (q(start) == F.col("_s")))
        .join(reach, (q(key) == F.col("_rk")) & (F.col("_e") == F.col("_rt")))
    )
    same_start = Window.partitionBy(q(key), q(start)).orderBy(*[q(c).asc_nulls_last() for c in rest])
    placed = placed.withColumn("_pos", F.col("_before") + F.row_number().over(same_start)).select(
        q(key).alias("_key"), "_pos", "_reach", F.struct(*[q(c) for c in cols]).alias("row")
    )
    firsts = placed.where(F.col("_reach") > F.col("_pos")).select(
        "_key", F.col("row").alias("a"), F.explode(F.sequence(F.col("_pos") + 1, F.col("_reach"))).alias("_pb")
    )
    seconds = placed.select(F.col("_key").alias("_kb"), F.col("_pos").alias("_pb2"), F.col("row").alias("b"))
    pairs = firsts.join(seconds, (F.col("_key") == F.col("_kb")) & (F.col("_pb") == F.col("_pb2")))
    return pairs.select(F.col("_key").alias(key), "a", "b")
