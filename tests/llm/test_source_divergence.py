"""Differences between sources, against a version with Python's exact integers."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from schoolpulse.llm import source_divergence
from schoolpulse.llm.source_divergence import divergence, term_digests
from tests.llm.frames import documents, prose

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WHOLE = 10**9


def ranked(lang, source, part, values, limit=None):
    order = sorted((-value, item.encode()) for item, value in values.items())[:limit]
    return [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(order, 1)]


def expected(rows, per_source: int = 200) -> list[tuple]:
    counts, in_docs, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    for lang, names in sources.items():
        kept = [term for term, n in in_docs[lang].items() if n >= 3]
        everywhere = {term: sum(counts[lang, s][term] for s in names) for term in kept}

        def shares(n):
            total = sum(n[term] for term in kept)
            return {term: 1 + WHOLE * (n[term] + 1) // (total + len(kept)) for term in kept}

        usual, by_source = shares(everywhere), {s: shares(counts[lang, s]) for s in names}
        for source, p in by_source.items():
            out += ranked(lang, source, "pair", {other: sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
                                                 for other, q in by_source.items() if other != source})
            out += ranked(lang, source, "term", {t: (p[t] - usual[t]) ** 2 // usual[t] for t in kept
                                                 if counts[lang, source][t] and p[t] > usual[t]}, per_source)
    return sorted(out)


def rows_of(docs) -> list[tuple]:
    return [tuple(row) for row in docs.select("lang", "source", "text").collect()]


@pytest.mark.parametrize("digest_bits", [64, 5])  # with 5 bits most terms share their digest at first
def test_matches_exact_integers(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 40)
    texts = [None, "", "123 ... _", "Éa éa éa", "single"]
    texts += [re.sub(r"\d+", lambda m: "xyz"[int(m[0]) % 3] * (int(m[0]) % 17), prose(i, 30, 90)) for i in range(60)]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "text", "CASE WHEN doc_id % 11 = 0 THEN NULL WHEN doc_id = 2 THEN 'xx' ELSE 'en' END AS lang",
        "IF(doc_id % 7 = 0, NULL, concat('s', doc_id % 4)) AS source", "1 AS term", "2 AS digest")
    docs = docs.union(docs.where("doc_id < 9"))
    out = divergence(docs, per_source=9, digest_bits=digest_bits)
    assert sorted(map(tuple, out.collect())) == expected(rows_of(docs), 9)


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert sorted(map(tuple, divergence(docs).collect())) == expected(rows_of(docs))


def test_shared_digests_are_split():
    terms = [b"a", b"b", b"c"]
    first = term_digests(terms, frozenset(), 1)
    assert len(set(first.tolist())) < 3
    again = term_digests(terms, frozenset(first.tolist()), 1)
    assert len(set(again.tolist())) == 3 and not np.isin(again, first).any()


def test_empty_table(spark):
    assert divergence(documents(spark, [])).count() == 0
