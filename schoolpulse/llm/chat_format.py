"""Format conversations as training windows with a token budget and a loss mask.

A conversation becomes one or more windows of whole turns. Running sums of the
turns' tokens tell how many turns fit. Each window starts with the
conversation's system turn and some turns that the window before it had, as
context, then goes on with new turns. The loss mask covers the texts of the
assistant's new turns, so every one is a target exactly once.

A turn reads ``<turn ROLE>``, its text and ``</turn>``, on lines of their own. In
texts, each ``<turn`` or ``</turn`` gets one more backslash in front, so a mark
without a backslash is always the template's, and texts can be read back.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = re.compile(r"<turn ([^ >]*)>\n(.*?)\n</turn>\n", re.DOTALL)
WINDOWS = "conv_id long, window int, text string, n_repeated int, loss array<struct<start:int,end:int>>"
SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
                    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
#: Windows that a task hands on at once.
BATCH = 256


class Turn(NamedTuple):
    """A formatted turn; ``before`` and ``after`` are the conversation's tokens up to its start and end."""

    role: str
    text: str
    before: int
    after: int


def escape(text: str) -> str:
    return re.sub(r"(\\*</?turn)", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"<turn {quote(role)}>\n{escape(text)}\n</turn>\n"


def read_turns(window: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of each turn of a formatted window, and where its escaped text starts and ends."""
    for found in TURN.finditer(window):
        yield unquote(found[1]), unescape(found[2]), found.start(2), found.end(2)


def rough_tokens(text: str) -> int:
    """Words and marks; a rough stand-in where no tokenizer is at hand."""
    return len(re.findall(r"\w+|[^\w\s]", text))


def _window(number: int, repeated: list[Turn], new: list[Turn]) -> tuple:
    texts, loss, at = [], [], 0
    for i, turn in enumerate([*repeated, *new]):
        if i >= len(repeated) and turn.role == "assistant":
            start = at + turn.text.index("\n") + 1
            loss.append({"start": start, "end": at + len(turn.text) - len("\n</turn>\n")})
        texts.append(turn.text)
        at += len(turn.text)
    return number, "".join(texts), len(repeated), loss


def conversation_windows(turns: Iterator[tuple[str | None, str | None]], max_tokens: int, history_tokens: int,
                         count_tokens: Callable[[str], int]) -> Iterator[tuple]:
    """Windows of one conversation, as (number, text, repeated turns, loss spans).

    Holds the turns of one window, however long the conversation.
    """
    number, total = 0, 0
    system: list[Turn] = []
    history: deque[Turn] = deque()
    new: list[Turn] = []
    for role, text in turns:
        formatted = format_turn(role or "", text or "")
        turn = Turn(role or "", formatted, total, total + count_tokens(formatted))
        total = turn.after
        kept = sum(t.after - t.before for t in system)
        if new and kept + turn.after - (history or new)[0].before > max_tokens:
            yield _window(number, [*system, *history], new)
            if number == 0 and new[0].role == "system":
                system = [new.pop(0)]
                kept = system[0].after
            number += 1
            history.extend(new)
            new = []
            while history and (turn.before - history[0].before > history_tokens
                               or kept + turn.after - history[0].before > max_tokens):
                history.popleft()
        new.append(turn)
    if new:
        yield _window(number, [*system, *history], new)


def format_conversations(conversations: DataFrame, max_tokens: int = 2048, history_tokens: int = 512,
                         count_tokens: Callable[[str], int] = rough_tokens) -> DataFrame:
    """Format all conversations, given as one row per turn with ``conv_id, turn, role, text``.

    Returns ``conv_id, window, text, n_repeated, loss``: the first ``n_repeated``
    turns of a window repeat earlier ones (the system turn, then up to
    ``history_tokens`` of the turns before the new ones), and ``loss`` lists the
    character ranges of the window's targets. A window keeps to ``max_tokens``
    unless the system turn and one new turn alone take more. An assistant turn
    without text has an empty range.

    Pass the count of the tokenizer that will encode the windows as
    ``count_tokens``, such as ``sentencepiece_codec.token_counter(model)``. The
    default only counts words and marks, of which a tokenizer makes more tokens.

    Turns are ordered by ``turn``, null first, and those of the same number by
    role and text; repeated rows are turns of their own. Null roles and texts
    are empty ones, and turns with a null ``conv_id`` form one conversation. A
    task reads a conversation in order and holds one window of it.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *window) for conv_id, turns in groupby(rows(batches), key=lambda r: r[0])
                 for window in conversation_windows(((r[1], r[2]) for r in turns), max_tokens, history_tokens,
                                                    count_tokens))
        for some in batched(found, BATCH):
            yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row)) for row in some], SCHEMA)

    ordered = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(write, WINDOWS)
