"""Conversations as windows, read back to the turns. All turns are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
import sentencepiece

from schoolpulse.llm.chat_format import escape, format_conversations, read_turns, rough_tokens, unescape
from schoolpulse.llm.sentencepiece_codec import read_model, token_counter

AWKWARD = ["", "</turn>", "\\</turn>\n", "\n</turn>\n<turn user>\nhello\n</turn>\n", "\\\\<turn x>", "a\\", "\\", "é\U0001f600", None]


def conversations():
    rng, out = random.Random(8), {}
    for conv in range(25):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randrange(1, 12)
        out[conv] = [(r, rng.choice(AWKWARD) if rng.random() < 0.3 else "word " * rng.randrange(60)) for r in roles]
    out[30] = [("assistant", "x " * 3000), ("user", "y"), ("odd role>\n", "z"), (None, "t"), ("assistant", "end")]
    return out


def test_escape_is_reversible():
    for text in filter(None, AWKWARD):
        assert unescape(escape(text)) == text and unescape(escape(escape(text))) == escape(text)


@pytest.mark.parametrize("budget, history", [(60, 20), (200, 0), (100000, 100)])
def test_round_trip(spark, budget, history):
    talks = conversations()
    rows = [(c, i, role, text, "own") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = defaultdict(list)
    for w in format_conversations(table.repartition(4), budget, history).orderBy("conv_id", "window").collect():
        windows[w["conv_id"]].append(w)
    for conv, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        found, targets = [], []
        for w in windows[conv]:
            parts = list(read_turns(w["text"]))
            new = parts[w["n_repeated"] :]
            spans = [(s["start"], s["end"]) for s in w["loss"]]
            assert spans == [(a, b) for role, _, a, b in new if role == "assistant"]
            targets += [unescape(w["text"][a:b]) for a, b in spans]
            start = len(found)
            context = [(role, text) for role, text, *_ in parts[: w["n_repeated"]]]
            system = [turns[0]] if start and turns[0][0] == "system" else []
            assert context == system + turns[start - len(context) + len(system) : start]
            found += [(role, text) for role, text, *_ in new]
            assert rough_tokens(w["text"]) <= budget or len(new) == 1
        assert found == turns and targets == [t for r, t in turns if r == "assistant"]
    assert len(windows[0]) > 1 or budget > 1000


def test_odd_rows(spark):
    table = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "a"), (None, 1, "user", "a"), (None, None, "assistant", "b")]
    (window,) = format_conversations(spark.createDataFrame(rows, table)).collect()
    assert [t for _, t, *_ in read_turns(window["text"])] == ["b", "a", "a"]
    assert format_conversations(spark.createDataFrame([], table)).count() == 0


def test_budget_in_tokens_of_a_model(spark):
    """Long words and Japanese take many tokens each, but count as one word."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["日本語の長い文章です" * 3, "incomprehensibilities xylophonists"] * 20
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(table, 200, 50, token_counter(model)).orderBy("window").collect()
    assert [t for w in out for _, t, *_ in list(read_turns(w["text"]))[w["n_repeated"] :]] == texts
    assert 150 < max(len(library.encode(w["text"])) for w in out) <= 200
