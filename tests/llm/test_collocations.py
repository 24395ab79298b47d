"""Collocations, against a version that counts every phrase."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from schoolpulse.llm import collocations as module
from schoolpulse.llm.collocations import collocations, frequent_phrases
from tests.llm.frames import documents, prose

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def phrase_counts(rows) -> Counter:
    """Occurrences of every phrase of up to four words by language; () stands for all words."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts


def expected(rows, min_count: int, per_language: int = 2000) -> list[tuple]:
    counts = phrase_counts(rows)
    longest, found = defaultdict(int), defaultdict(list)
    for (lang, words), n in counts.items():
        for size in range(2, len(words) if n >= min_count else 0):
            for i in range(len(words) - size + 1):
                longest[lang, words[i : i + size]] = max(longest[lang, words[i : i + size]], n)
    for (lang, words), a in counts.items():
        if a >= min_count and len(words) > 1 and 100 * longest[lang, words] < 80 * a:
            score, k = min((2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, counts[lang, ()], -score) for lang, phrases in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:per_language], 1))


def rows_of(docs) -> list[tuple]:
    return [(row["lang"], row["text"]) for row in docs.select("lang", "text").collect()]


@pytest.mark.parametrize("sample_part", [1, 3, 1000])  # the sample proposes everything, some phrases, nothing
def test_sample_does_not_matter(spark, sample_part):
    texts = [None, "", " \t\n", "One", "a b. c d, a b\tc  d", "é ü\xa0ß é ü\xa0ß", "x " * 300, prose(1, 4000, 12)]
    texts += [f"{prose(i, 9, 30)} In The beginning of time; {prose(i + 50, 9, 30)}" for i in range(40)]
    docs = documents(spark, texts).selectExpr("* EXCEPT (lang)", "IF(doc_id % 5 = 0, NULL, 'en') AS lang", "1 AS n", "2 AS phrase")
    docs = docs.union(docs.where("doc_id < 12"))  # repeated rows count again
    out = sorted(map(tuple, collocations(docs, min_count=6, sample_part=sample_part).collect()))
    assert out == expected(rows_of(docs), 6) and len(out) > 50


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert sorted(map(tuple, collocations(docs).collect())) == expected(rows_of(docs), 30)


def test_ranks_stop_at_the_limit(spark):
    docs = documents(spark, [prose(3, 3000, 15)])
    out = sorted(map(tuple, collocations(docs, min_count=5, per_language=7).collect()))
    assert out == expected(rows_of(docs), 5, 7) and len(out) == 7


def test_counts_of_frequent_phrases(spark):
    docs = documents(spark, ["a b c d e"] * 4 + ["a b x"] * 2)
    out = {row["phrase"]: row["n"] for row in frequent_phrases(docs, 3, 3, 2).collect()}
    assert out == {"": 26, "a": 6, "b": 6, "c": 4, "d": 4, "e": 4, "a b": 6, "b c": 4, "c d": 4, "d e": 4,
                   "a b c": 4, "b c d": 4, "c d e": 4}


def test_short_hashes(spark, monkeypatch):
    """Five bytes of a hash are shuffled; the result is the same if they are no more than the table's bits."""
    assert int(module.COUNTED_BITS).bit_count() == 40
    monkeypatch.setattr(module, "COUNTED_BITS", np.uint64(2**64 - (1 << module.HASH_SHIFT)))
    docs = documents(spark, [prose(i, 3000, 200) for i in range(4)])
    assert sorted(map(tuple, collocations(docs, min_count=5).collect())) == expected(rows_of(docs), 5)


def test_empty_table(spark):
    assert collocations(documents(spark, [])).count() == 0
