"""Remove passages that repeat an earlier passage, within a document or across documents.

A passage is a run of ``passage_words`` consecutive words. Hashing every run of
the corpus would shuffle a row per word, so anchors come first. A difference
cover is a set ``C`` of remainders modulo a period such that every shift between
two positions is a difference of two members of ``C``. Windows are hashed only
at positions whose remainder is in ``C``. Two copies of a passage then hold a
pair of equal anchor windows at the same place, however the copies are aligned,
provided that window and period fit into the passage. Anchors that occur twice
mark the places where a copy can be; only there the match is extended to whole
passages, and those decide.

Documents are dealt into blocks of bounded size. A block sends each of its
hashes once, sorted and packed by hash range, so a passage that a third of all
documents share costs one entry per block. The answer to a block says which of
its hashes other blocks have, or have earlier. The block then finds the copies
in its own documents.
"""

from __future__ import annotations

import math
import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.texts import contains, utf8, window_hashes, word_hashes

#: Every difference modulo 13 is one of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: A word with the white space after it.
TOKEN = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
#: The place of documents without doc_id in the order of documents: after all others.
LAST = np.iinfo(np.int64).max
#: Names that the columns of documents don't have.
BLOCK = "_block_of_passages"


class Block:
    """The texts of one block, in the order of their documents."""

    def __init__(self, table: pa.Table, passage_words: int):
        ids = table.column("doc_id").cast(pa.int64()).fill_null(LAST).to_pylist()
        texts = utf8(table.column("text"))
        self.length = passage_words
        self.rows = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in self.rows], np.int64)
        self.texts = [texts[i] for i in self.rows]
        self.hashes = [word_hashes(text.split()) for text in self.texts]

    def anchors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the positions and hashes of its anchor windows; none if it has no passage."""
        covered, found = np.isin(np.arange(PERIOD), COVER), []
        for hashes in self.hashes:
            windows = window_hashes(hashes, self.length - PERIOD + 1)
            at = np.flatnonzero(covered[np.arange(len(windows)) % PERIOD]) if len(hashes) >= self.length else []
            found.append((np.array(at, np.int64), windows[at] if len(at) else windows[:0]))
        return found

    def passages(self, shared: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text and start of every passage, or of those that hold an anchor in ``shared``."""
        keys, texts, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        anchors = self.anchors() if shared is not None else [None] * len(self.hashes)
        for text, (hashes, anchor) in enumerate(zip(self.hashes, anchors)):
            start = np.arange(max(0, len(hashes) - self.length + 1))
            if anchor is not None:
                hit = anchor[0][contains(shared, anchor[1])]
                start = start[_covered(np.maximum(hit - PERIOD + 1, 0), hit + 1, len(start))]
            if len(start):
                keys.append(window_hashes(hashes, self.length)[start])
                texts.append(np.full(len(start), text))
                starts.append(start)
        return np.concatenate(keys), np.concatenate(texts), np.concatenate(starts)

    def repeated_words(self, earlier: np.ndarray) -> dict[int, np.ndarray]:
        """Which words a repeated passage covers, for each text that has one.

        ``earlier`` holds the passages that an earlier document of another block has.
        """
        keys, texts, starts = self.passages()
        _, first = np.unique(keys, return_index=True)
        again = np.ones(len(keys), bool)
        again[first] = contains(earlier, keys[first])
        texts, starts, out = texts[again], starts[again], {}
        for text in np.unique(texts).tolist():
            start = starts[slice(*np.searchsorted(texts, [text, text + 1]))]
            out[text] = _covered(start, start + self.length, len(self.hashes[text]))
        return out


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in some range from a start to before its end."""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(ends, n), minlength=n + 1)[: n + 1]
    return np.cumsum(edges)[:n] > 0


def _packed(block: int, keys: np.ndarray, firsts: np.ndarray, buckets: int) -> pa.Table:
    """Sorted hashes, with the first document of each, as one row for each range of hashes that has any."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    used, start = np.unique(bucket, return_index=True)
    parts = list(zip(start, [*start[1:], len(keys)]))
    return pa.table({
        "bucket": pa.array(used.astype(np.int32)), "block": pa.array([block] * len(used), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
        "firsts": pa.array([firsts[a:b].tobytes() for a, b in parts], pa.binary())})


def _told(table: pa.Table) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(table.column("told").to_pylist()), np.uint64))


def _answers(table: pa.Table) -> pa.Table:
    """Tell each block which of its hashes, all of one range, concern it.

    If first documents are given, these are the hashes that another block has in
    an earlier document, else those that another block has at all.
    """
    table = table.sort_by("block")
    keys = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    owner, merged = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.concatenate(keys)
    firsts = np.frombuffer(b"".join(table.column("firsts").to_pylist()), np.int64)
    order = np.lexsort((firsts, merged)) if len(firsts) else np.argsort(merged, kind="stable")
    same = np.diff(merged[order]) == 0
    told = np.append(False, same)
    if not len(firsts):
        told |= np.append(same, False)
    order = np.sort(order[told])  # by block again
    used, start = np.unique(owner[order], return_index=True)
    parts = [merged[order[a:b]].tobytes() for a, b in zip(start, [*start[1:], len(order)])]
    return pa.table({"block": table.column("block").take(pa.array(used)), "told": pa.array(parts, pa.binary())})


def remove_repeated_passages(docs: DataFrame, passage_words: int = 20, block_bytes: int = 1 << 22) -> DataFrame:
    """Cut every word that is covered by a repeated passage; the first copy stays.

    Words are separated by ASCII white space. A run of ``passage_words`` words
    is repeated if the same words also start earlier: in a document with a
    smaller ``doc_id``, or further ahead in the same document. All runs are
    judged on the input. Returns the columns of ``docs`` with ``text`` cut, and
    ``n_words`` and ``n_removed``, which replace columns of these names. What
    stays of a text keeps its white space.

    A null text stays null and has no words. Documents without ``doc_id`` come
    after all others. Rows that share a ``doc_id`` have a fixed order of their
    own, so all but one of several equal rows lose their passages.
    """
    if passage_words < PERIOD:
        raise ValueError(f"a passage needs {PERIOD} words at least")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    buckets = blocks // 4 + 1
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    dealt = docs.select(*kept, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias(BLOCK))

    def send_anchors(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([k for _, k in Block(table, passage_words).anchors()]))
        return _packed(table.column(BLOCK)[0].as_py(), keys, np.empty(0, np.int64), buckets)

    def send_passages(table: pa.Table, shared: pa.Table) -> pa.Table:
        block = Block(table, passage_words)
        keys, texts, _ = block.passages(_told(shared))
        keys, first = np.unique(keys, return_index=True)
        return _packed(table.column(BLOCK)[0].as_py() if len(keys) else 0, keys, block.ids[texts[first]], buckets)

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        block = Block(table, passage_words)
        n_words, n_removed = np.zeros((2, table.num_rows), np.int64)
        n_words[block.rows] = [len(h) for h in block.hashes]
        texts = table.column("text").to_pylist()
        for i, covered in block.repeated_words(_told(earlier)).items():
            row, text = block.rows[i], block.texts[i]
            words = text.lstrip()
            texts[row] = text[: len(text) - len(words)] + b"".join(compress(TOKEN.findall(words), ~covered))
            n_removed[row] = covered.sum()
        at = table.column_names.index("text")
        texts = pa.array([x.encode() if isinstance(x, str) else x for x in texts], pa.binary())
        table = table.set_column(at, "text", texts.cast(table.schema.field(at).type))
        return table.drop([BLOCK]).append_column("n_words", pa.array(n_words)).append_column(
            "n_removed", pa.array(n_removed))

    packed, told = "bucket int, block int, keys binary, firsts binary", "block int, told binary"
    by_block = dealt.groupBy(BLOCK)
    shared = by_block.applyInArrow(send_anchors, packed).groupBy("bucket").applyInArrow(_answers, told)
    passages = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_passages, packed)
    earlier = passages.groupBy("bucket").applyInArrow(_answers, told)
    schema = docs.select(*kept).schema.add("n_words", "long").add("n_removed", "long")
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(cut, schema)
