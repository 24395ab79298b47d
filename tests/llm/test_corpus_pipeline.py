"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.frames import documents, prose

EXTRA = ("score", "lang_pred", "n_words", "n_removed")


def with_extra_columns(docs):
    """Columns named as the stages' own results, with a value that shows whose row it is."""
    return docs.select("*", *((F.col("doc_id") + i).alias(name) for i, name in enumerate(EXTRA)))


def check_columns(docs, out):
    assert out.columns == docs.columns
    rows = out.collect()
    assert all([r[name] for name in EXTRA] == [r["doc_id"] + i for i in range(len(EXTRA))] for r in rows)
    return {r["doc_id"]: r for r in rows}


def test_languages(spark):
    docs = with_extra_columns(documents(spark, [prose(i, 60) for i in range(20)] + [None, "", "12 -- 3"]))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") != 3, F.col("lang")))
    out = check_columns(docs, corpus_pipeline.identify_languages(spark, docs, ""))
    assert sorted(out) == list(range(20)) and out[3]["lang"] == "en"


def test_repeated_passages(spark):
    passage = prose(1, 40)
    docs = with_extra_columns(documents(spark, [f"{prose(2, 30)} {passage}", f"{passage} {prose(3, 30)}", passage, "", None]))
    out = check_columns(docs, corpus_pipeline.cut_repeated_passages(spark, docs, ""))
    assert sorted(out) == [0, 1, 3, 4]
    assert out[1]["text"].strip() == prose(3, 30) and out[1]["n_chars"] == len(out[1]["text"])


def test_near_duplicates(spark):
    docs = with_extra_columns(documents(spark, [prose(1, 80), prose(1, 80), prose(2, 80)]))
    assert sorted(check_columns(docs, corpus_pipeline.drop_near_duplicates(spark, docs, ""))) == [0, 2]

