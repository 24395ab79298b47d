"""Benchmark items in documents, against a version that compares every item with every document."""

from __future__ import annotations

import re

import pytest

from schoolpulse.llm.decontamination import find_benchmark_items, remove_contaminated
from tests.llm.frames import documents, prose


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.sub(r"[!-/:-@\[-`{-~]", " ", text or "").lower().split()
    return set(zip(*(words[k:] for k in range(5))))


ITEMS = [(i, prose(100 + i, 8 + 7 * i)) for i in range(12)] + [
    (50, prose(103, 29)), (51, None), (52, ""), (53, "only four words here"), (54, "just these five words, again")]


@pytest.fixture()
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_matches_brute_force(spark, benchmark):
    texts = [None, "", "Only four words here", "so: JUST these -- five words\nagain!", prose(1, 3000)]
    for i, item in ITEMS[:12]:
        words = item.split()
        texts.append(f"{prose(200 + i, 900)} {item.upper()}. {prose(300 + i, 900)}")
        texts.append(" ".join(words[: len(words) * 9 // 10] + ["other"] + words[len(words) * 9 // 10 + 1 :]))
        texts.append(" ".join(words[: len(words) // 2]) + " " + prose(400 + i, 50))
    texts.append(" ".join(t for _, t in ITEMS if t))
    want = set()
    for item in sorted({t for _, t in ITEMS if shingles(t)}):
        item_id = min(i for i, t in ITEMS if t == item)
        for doc, text in enumerate(texts):
            share = len(shingles(item) & shingles(text)) / len(shingles(item))
            want |= {(doc, item_id, round(share, 9))} if share >= 0.8 else set()
    for part_bytes in (400, 1 << 24):
        found = find_benchmark_items(documents(spark, texts), benchmark, part_bytes=part_bytes).collect()
        assert {(r[0], r[1], round(r[2], 9)) for r in found} == want and len(found) == len(want) > 20
        clean = remove_contaminated(documents(spark, texts), benchmark, part_bytes=part_bytes)
        assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _, _ in want}


def test_odd_rows(spark, benchmark):
    item = ITEMS[5][1]
    docs = documents(spark, [(None, item), (1, item), (1, item), (2, "clean")]).selectExpr("*", "3 AS item_id")
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in find_benchmark_items(docs, benchmark).collect()) == [
        (0, 5), (1, 5), (1, 5)]
    assert remove_contaminated(docs, benchmark).collect() == docs.where("doc_id = 2").collect()
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert find_benchmark_items(documents(spark, []), benchmark).count() == 0
