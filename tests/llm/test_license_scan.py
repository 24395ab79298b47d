"""Licence notices and texts, against a plain computation of the coefficient."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from schoolpulse.llm.license_scan import licence_templates, scan_licenses
from tests.llm.frames import documents, prose

TEMPLATES = licence_templates()


def grams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [" ".join(x) for x in zip(words, words[1:])]


def likeness(text: str, notice: str) -> float:
    a, b = grams(text), grams(notice)
    return 2 * (Counter(a) & Counter(b)).total() / (len(a) + len(b))


def test_matches_plain_coefficients(spark):
    """Every line that resembles a notice is found, and each row has the coefficient of its words."""
    lines = [n for notices in TEMPLATES.values() for n in notices if "\n" not in n]
    lines += ["LICENSED under the apache license -- version 2.0", "Licensed under the Apache License", "from " * 12,
              "This work is licensed under the GNU Public License, version 3.", "Released", "", "MIT License", "é ü"]
    texts = [None, "", prose(1, 50), "\n".join(lines), "Licensed under\nCC BY-NC\n\n4.0."] + lines
    want = {}
    for doc, text in enumerate(texts):
        for no, line in enumerate((text or "").split("\n"), 1):
            score, name = max((likeness(line, n), name) for name, notices in TEMPLATES.items() for n in notices)
            want |= {(doc, no): (name, score)} if score >= 0.8 else {}
    want[4, 1] = "CC-BY-NC-4.0", 1.0
    out = {(r["doc_id"], r["line_no"]): r for r in scan_licenses(documents(spark, texts)).collect()}
    assert out.keys() == want.keys() and len(out) > 20
    for place, row in out.items():
        assert row["license"] == want[place][0] and row["likeness"] >= want[place][1] - 1e-9
        assert any(abs(row["likeness"] - likeness(row["notice"], n)) < 1e-9 for n in TEMPLATES[row["license"]])


def test_notices_and_licences_inside_longer_texts(spark):
    """The surrounding words are made up for the test."""
    whole = {name: notices[-1] for name, notices in TEMPLATES.items() if len(notices[-1]) > 600}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "Apache-2.0"} <= whole.keys()
    texts = [f"{prose(i, 300)}\n\n{text}\n{prose(i + 50, 300)}" for i, text in enumerate(whole.values())]
    out = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [(out[i]["license"], out[i]["line_no"], out[i]["likeness"]) for i in range(len(texts))] == [
        (name, 3 + len(re.match(r"\s*", text)[0].split("\n")) - 1, 1.0) for name, text in whole.items()]

    header = "\n".join(" * " + line.strip() for line in TEMPLATES["Apache-2.0"][1].split("\n"))
    mit = whole["MIT"]
    texts = ["This project is released under the MIT License.", f"/*\n * Copyright 2020 A. Person\n{header}\n */\nint x;",
             f"{mit}\n{mit}", mit.replace("\n", " ").replace("Software", "Program", 3)]
    out = scan_licenses(documents(spark, texts)).orderBy("doc_id", "line_no").collect()
    assert [(r["doc_id"], r["line_no"], r["license"]) for r in out] == [
        (0, 1, "MIT"), (1, 3, "Apache-2.0"), (2, 1, "MIT"), (2, 2 + mit.count("\n"), "MIT"), (3, 1, "MIT")]


def test_odd_rows_and_templates(spark):
    docs = documents(spark, [(None, "Released under the MIT License."), (1, "x"), (1, "x")]).selectExpr("*", "1 AS pos")
    assert [(r["doc_id"], r["license"]) for r in scan_licenses(docs).collect()] == [(None, "MIT")]
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(docs, {"none": ["word"]}).collect()
