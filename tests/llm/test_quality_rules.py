"""Quality rules, against a version that compares all lines of each host."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from schoolpulse.llm.quality_rules import Limits, clean_documents, judge_documents
from tests.llm.frames import documents, prose

WORD = r"[^\x20\x09-\x0D]+"
NORMAL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)} | {str(i): "0" for i in range(10)})


def normal(line: str) -> str:
    return " ".join(re.findall(WORD, line.translate(NORMAL)))


def expected(rows, limits: Limits) -> dict[tuple, tuple]:
    """The judgement of each (doc_id, source, text), and its cleaned text."""
    holders, hosts, out = defaultdict(set), defaultdict(set), {}
    for row in rows:
        hosts[row[1] or ""].add(row)
        for line in (row[2] or "").split("\n"):
            holders[row[1] or "", normal(line)].add(row)
    for row in rows:
        text, host = row[2] or "", row[1] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if normal(x)]
        limit = max(limits.max_documents, limits.max_document_share * len(hosts[host]))
        common = [x for x in lines if len(holders[host, normal(x)]) > limit]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again, n_common = Counter(runs), sum(len(re.findall(WORD, x)) for x in common)
        repeated = {i + k for i, run in enumerate(runs) if again[run] > 1 for k in range(3)}
        failed = len(words) < limits.min_words or 100 * len(repeated) > limits.max_repeat_percent * len(words)
        kept = not failed and 100 * n_common <= limits.max_removed_percent * len(words)
        judged = (row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                  len(lines) - len(set(lines)), len(repeated), failed, kept, n_common)
        out[row] = judged, "\n".join(x for x in text.split("\n") if x not in common)
    return out


def check(docs, limits: Limits) -> int:
    """Compare all results; return the number of documents that lose a line and are kept."""
    rows = [tuple(row) for row in docs.select("doc_id", "source", "text").collect()]
    want = expected(rows, limits)
    assert Counter(map(tuple, judge_documents(docs, limits).collect())) == Counter(want[row][0] for row in rows)
    cleaned = clean_documents(docs, limits)
    assert cleaned.columns == docs.columns
    kept = [row for row in rows if want[row][0][-2]]
    assert Counter((r["doc_id"], r["source"], r["text"]) for r in cleaned.collect()) == Counter(
        (*row[:2], want[row][1]) for row in kept)
    return sum(want[row][0][-1] > 0 for row in kept)


def test_matches_brute_force(spark):
    menu, notice = "Home | About\t us\r", "Page 17 of 230, all words of this notice are the same everywhere"
    texts = [None, "", " \n\t\n", "one", "a b c " * 40, "# $5 & <b> é\xa0ü " + prose(1, 60), f"{menu}\n" * 3 + prose(2, 70)]
    texts += [f"{menu}\n{prose(10 + i, 50 + i)}\n{notice.replace('17', str(i))}" for i in range(12)]
    texts += [f"{notice}\n{notice.upper()}\n\n{prose(40 + i, 20)}" for i in range(5)]
    docs = documents(spark, texts).selectExpr(
        "* EXCEPT (source)", "IF(doc_id % 6 = 0, NULL, IF(doc_id % 2 = 0, 'a', 'b')) AS source", "0 AS kept", "1 AS lines")
    docs = docs.union(docs.where("doc_id IN (0, 8, 9)"))  # repeated rows are one document of their host
    assert check(docs, Limits(min_words=40, max_documents=3)) > 5
    assert check(docs, Limits(min_words=40, max_documents=1, max_document_share=0.6)) > 0


def test_rows_without_id(spark):
    docs = documents(spark, [(None, prose(1, 60)), (None, prose(2, 60)), (7, prose(3, 60)), (7, "short")])
    check(docs, Limits())


def test_whole_table(spark, odd_dir):
    check(spark.read.parquet(os.path.join(odd_dir, "documents.parquet")), Limits())


def test_empty_table(spark):
    assert judge_documents(documents(spark, [])).count() == clean_documents(documents(spark, [])).count() == 0
