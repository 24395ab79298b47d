"""Repeated passages, against a version that compares all runs of words."""

from __future__ import annotations

import re

import pytest

from schoolpulse.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages
from tests.llm.frames import documents, prose

LENGTH = 20


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int, list[str]]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen, out = set(), {}
    for i in sorted(words):
        covered = set()
        for start in range(len(words[i]) - LENGTH + 1):
            run = tuple(words[i][start : start + LENGTH])
            if run in seen:
                covered.update(range(start, start + LENGTH))
            seen.add(run)
        out[i] = (len(words[i]), len(covered), [w for k, w in enumerate(words[i]) if k not in covered])
    return out


def test_cover_has_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("block_bytes", [300, 1 << 22])
def test_matches_brute_force(spark, block_bytes):
    passage, long = prose(1, 60), prose(2, 700)
    texts = [long, None, "", "  \n", "one two", prose(3, 20), prose(3, 20), prose(3, 19), passage]
    texts += [f"{prose(10 + i, 3 + i)}\n\t{passage} {prose(40 + i, i)}" for i in range(30)]  # every alignment
    texts += ["from " * 90, " from\xa0x " * 40, long, long[200:900] + "\n", "é ü\x1cß " * 30, f"{passage}. {passage}"]
    out = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts), LENGTH, block_bytes).collect()}
    for i, (n, removed, kept) in expected(dict(enumerate(texts))).items():
        assert (out[i]["n_words"], out[i]["n_removed"]) == (n, removed), i
        assert re.findall(r"[^\x20\x09-\x0D]+", out[i]["text"] or "") == kept
        if not removed:
            assert out[i]["text"] == texts[i]


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = prose(5, 50)
    rows = documents(spark, [(7, text), (7, text), (None, text), (3, prose(6, 30))])
    rows = rows.selectExpr("*", "'x' AS n_words", "1 AS keys", "2 AS block")
    out = remove_repeated_passages(rows, LENGTH)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "keys", "block", "n_words", "n_removed"]
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in out.collect()) == [
        ("3", 0), ("7", 0), ("7", 50), ("None", 50)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, []), LENGTH).count() == 0
