"""SimHash fingerprints and groups, against versions that look at every bit and every pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from schoolpulse.llm.simhash_dedup import (
    fingerprints, keep_one_of_each, linked_fingerprints, near_duplicates, simhash)
from tests.llm.frames import documents, prose


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and component[a] < component[b]:
                    component[b], changed = component[a], True
    return component


TEXTS = [None, "", "One", "one ", "ONE two", "É é\xa0a", prose(1, 400), prose(1, 400).upper(), prose(1, 399),
         prose(1, 400) + "\nx", "from " * 300, prose(2, 70000), " a  b\tc\nd "]


def test_fingerprints(spark):
    out = {r["doc_id"]: r["fingerprint"] % 2**64 for r in fingerprints(documents(spark, TEXTS), 3).collect()}
    assert out == {i: plain_simhash(t) for i, t in enumerate(TEXTS)}
    assert simhash(b"", 3) == 0


def test_links_match_all_pairs(spark):
    rng = random.Random(4)
    prints = [0, 1, 2**63, 2**64 - 1] + [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for p in prints for _ in range(6)]
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    out = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2).collect()
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert len(want) > 100 and {tuple(r) for r in out} == want and len(out) == len(want)


def test_groups_match_all_pairs(spark):
    out = {r["doc_id"]: r for r in near_duplicates(documents(spark, TEXTS)).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(TEXTS)}
    assert {i: r["fingerprint"] for i, r in out.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in out.items()} == groups(prints, 2)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [(9, "a b c d"), (4, "A b c d"), (None, "a b c d"), (None, "x y z"), (5, "q"), (7, "q")])
    docs = docs.withColumn("fingerprint", F.lit("own column"))
    out = keep_one_of_each(docs)
    assert out.columns == docs.columns
    assert Counter(r["text"] for r in out.collect()) == Counter(["A b c d", "a b c d", "x y z", "q"])
    assert near_duplicates(documents(spark, [])).count() == 0


def test_stored_fingerprints_are_never_broadcast(spark, tmp_path):
    """Their file is small, but the cells that they are listed in are dozens of times as many rows."""
    spark.range(2000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    links = linked_fingerprints(spark.read.parquet(str(tmp_path / "prints")), max_bits=2)
    assert links.count() == 0
    assert "SortMergeJoin" in plan_of(links) and "Broadcast" not in plan_of(links)


def test_documents_to_drop_are_never_broadcast(spark):
    kept = keep_one_of_each(documents(spark, [(1, "a b c d"), (2, "a b c d"), (3, "e f g h")]))
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}
    assert "Broadcast" not in plan_of(kept)
