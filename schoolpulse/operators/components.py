"""Connected components over record links, for identity resolution.

Records are linked through shared keys (a normalized user ID, an e-mail
address, a local student ID). Records get numbers, and the records of a key are
linked to one of them. Then the graph is contracted: every record joins the first
of its neighbours in a random order, links are moved to the records that were
joined, and links within one record go. Each round leaves a fraction of the
records, so all rounds together cost little more than the first, and long chains
take few of them. The rounds end by themselves, when no link is left.

All joins are sort-merge joins: records and links can be many while their files
are small, and a broadcast would hold them whole in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.sources.publish import work_root


def cut_lineage(df: DataFrame, tag: str = "lineage") -> DataFrame:
    """Write ``df`` to a new table in shared storage and return a frame that reads it back.

    The table survives the loss of executors, and ``df`` is computed once.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_root(spark)}/_{tag}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each record with the smallest record ID of its component.

    ``edges`` has columns ``node`` (record ID, comparable) and ``key`` (a link
    value; null keys link nothing). Returns ``node, component`` for every node
    that appears in ``edges``.
    """
    edges = cut_lineage(edges.select("node", "key").distinct(), "components")
    nodes = cut_lineage(edges.select("node").distinct().withColumn("id", F.monotonically_increasing_id()), "components")
    keyed = cut_lineage(edges.where(F.col("key").isNotNull()).join(nodes.hint("merge"), "node").select("id", "key"), "components")
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"))
    links = keyed.join(hubs.hint("merge"), "key").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    links = cut_lineage(links.distinct(), "components")
    rounds = []
    while not links.isEmpty():
        rounds.append(cut_lineage(_first_neighbours(links, len(rounds)), "components"))
        links = cut_lineage(_contracted(links, rounds[-1]), "components")
    labelled = nodes.withColumn("group", F.col("id"))
    if rounds:
        found = rounds.pop()
        while rounds:
            found = _followed(rounds.pop(), "head", found)
        labelled = _followed(labelled, "group", found)
    labelled = cut_lineage(labelled.select("node", "group"), "components")
    smallest = labelled.groupBy("group").agg(F.min("node").alias("component"))
    return labelled.join(smallest.hint("merge"), "group").select("node", "component")


def _first_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """``id, head``: of each linked record and its neighbours, the first in an order that ``seed`` shuffles."""
    def place(record: str) -> Column:
        return F.xxhash64(record, F.lit(seed))

    both = links.union(links.select("b", "a")).toDF("id", "other")
    first = both.groupBy("id").agg(F.min_by("other", place("other")).alias("head"))
    return first.withColumn("head", F.when(place("id") < place("head"), F.col("id")).otherwise(F.col("head")))


def _contracted(links: DataFrame, heads: DataFrame) -> DataFrame:
    """The links between different heads."""
    for end in ("a", "b"):
        links = links.join(heads.withColumnRenamed("id", end).hint("merge"), end).drop(end).withColumnRenamed("head", f"{end}_head")
    return links.where("a_head != b_head").select(
        F.least("a_head", "b_head").alias("a"), F.greatest("a_head", "b_head").alias("b")).distinct()


def _followed(labels: DataFrame, column: str, heads: DataFrame) -> DataFrame:
    """``labels`` with the head of each value of ``column`` in its place, where it has one."""
    heads = heads.select(F.col("id").alias("from"), F.col("head").alias("to"))
    return labels.join(heads.hint("merge"), F.col(column) == F.col("from"), "left").withColumn(
        column, F.coalesce("to", column)).drop("from", "to")
