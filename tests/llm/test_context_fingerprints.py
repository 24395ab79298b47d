"""Context-triggered fingerprints and their likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from schoolpulse.llm.context_fingerprints import _alike, fingerprint, fingerprint_likeness, fingerprint_texts, likeness
from tests.llm.frames import documents, prose


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("ffff" + "".join(rng.choices("abcf", k=rng.randrange(60))) for _ in range(2))
        assert abs(_alike(a, b) - (1 - edit_distance(a, b) / (len(a) + len(b)))) < 1e-9


def test_edits_keep_most_of_a_fingerprint():
    for seed, n in enumerate((30, 300, 3000, 90000)):
        text = prose(seed, n).encode()
        middle = len(text) // 2
        assert likeness(fingerprint(text), fingerprint(text)) == 1
        assert likeness(fingerprint(text), fingerprint(text[:middle] + b"some new words " + text[middle:])) > 0.8
        assert likeness(fingerprint(text), fingerprint(text[:middle])) > 0.5
        assert likeness(fingerprint(text), fingerprint(prose(seed + 50, n).encode())) == 0
    assert likeness(None, fingerprint(b"")) == 0 and likeness(fingerprint(b""), fingerprint(b"x")) == 0


def test_long_texts_are_read_whole():
    """Boundaries don't depend on how a long text is cut for hashing."""
    text = prose(9, 120000).encode()
    whole, tail = fingerprint(text), fingerprint(text[:-1] + b"!")
    assert whole != tail and likeness(whole, tail) > 0.95
    assert len(fingerprint(b"from " * 100000)) < 300


def test_repeated_lines():
    """A small edit leaves a text of repeated lines alike; another second half doesn't."""
    for seed, lines in enumerate((1, 3, 40)):
        line = "".join(prose(100 * seed + i, 12) + "\n" for i in range(lines)).encode()
        text = line * (20000 // lines)
        for place in (0, len(text) // 3, len(text)):
            edited = text[:place] + b"a new remark\n" + text[place:]
            assert likeness(fingerprint(text), fingerprint(edited)) > 0.8
        other = text[: len(text) // 2] + prose(seed + 60, len(text) // 12).encode()
        assert likeness(fingerprint(text), fingerprint(other)) < 0.5


def test_table(spark):
    docs = documents(spark, [None, "", "same text", "same text", prose(3, 500)]).withColumn("other", F.reverse("text"))
    out = fingerprint_texts(docs, {"text": "a", "other": "b"})
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "a", "b"]
    rows = {r["doc_id"]: r for r in out.withColumn("near", fingerprint_likeness(F.col("a"), F.col("b"))).collect()}
    assert rows[0]["a"] == rows[1]["a"] and rows[2]["a"] == rows[3]["a"] and rows[0]["near"] == 1
    assert rows[4]["a"] == fingerprint(prose(3, 500).encode()) and rows[4]["near"] == 0
    assert fingerprint_texts(docs.limit(0), {"text": "a", "other": "b"}).count() == 0
