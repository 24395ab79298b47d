"""Quality rules: what a text looks like, and how much of it other pages of its host repeat.

Menus, notices and templates are lines that many documents of one host share.
Lines are normalised and hashed, and each host counts the documents that hold
each line. Lines that occur in more documents than the limits allow are removed.
A document that loses most of its words that way had little text of its own and
is rejected, as are documents that are too short or repeat themselves.

Documents are read once, for their measures and the hashes of their lines. These
are stored, so that counting lines and looking up the common ones moves a few
bytes per line and no texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.texts import WHITE_SPACE, Runs, byte_set, joined, runs, slices, utf8
from schoolpulse.operators.components import cut_lineage

SYMBOLS = b"#*$%&|<>"
#: Bytes that start a character of a word; those from 0x80 to 0xBF continue one.
CHARACTERS = bytes(b for b in range(256) if b not in WHITE_SPACE and not 0x80 <= b < 0xC0)
#: Translates A-Z to lower case and all digits to 0, so that dates and page numbers don't matter.
NORMAL = bytes(48 if chr(b).isdigit() and b < 128 else b for b in bytes(range(256)).lower())
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Columns that tell documents apart: the id, and a hash of the whole row.
DOCUMENT = ["_id", "_row_hash"]


@dataclass(frozen=True)
class Limits:
    """When a line is too common, and when a document is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50  #: of words in repeated runs of three words
    max_documents: int = 10  #: of a host that may hold the same line, or, if that is more:
    max_document_share: float = 0.001
    max_removed_percent: int = 50  #: of words in lines that are too common


def line_hash(line: bytes) -> int:
    """The hash of a line without regard to A-Z or a-z, digits and white space, as a signed 64-bit integer."""
    return int.from_bytes(xxhash.xxh3_64_digest(b" ".join(line.translate(NORMAL).split())), "big", signed=True)


def _repeated_words(words: Runs, n_texts: int) -> np.ndarray:
    """For each text, the words in runs of three words that the text holds twice or more."""
    word, size = words.values.indices.to_numpy().astype(np.int64), len(words.values.dictionary)
    at = np.flatnonzero(words.texts[:-2] == words.texts[2:])
    run = words.texts[at]
    for i in range(3):
        _, run, counts = np.unique(run * size + word[at + i], return_inverse=True, return_counts=True)
    again, covered = at[counts[run] > 1] if len(at) else at, np.zeros(len(word), bool)
    for i in range(3):
        covered[again + i] = True
    return np.bincount(words.texts[covered], minlength=n_texts)


def _measure(texts: list[bytes]) -> list[pa.Array]:
    """The measures of each text, and its normalised lines with their words."""
    data, starts = joined(texts)
    words, lines, n = runs(data, starts, WHITE_SPACE), runs(data, starts, b"\n"), len(texts)
    word_chars, n_symbols = (np.add.reduceat(np.frombuffer(data.translate(byte_set(members)), np.uint8), starts,
                                             dtype=np.int64) for members in (CHARACTERS, SYMBOLS))
    in_line = np.bincount(np.searchsorted(lines.starts, words.starts, side="right") - 1, minlength=len(lines.starts))
    full = in_line > 0
    text, line, in_line = lines.texts[full], lines.values.indices.to_numpy()[full], in_line[full]
    size = len(lines.values.dictionary)
    n_dup_lines = np.bincount(text, minlength=n) - np.bincount(np.unique(text * size + line) // max(size, 1), minlength=n)
    hashes = np.fromiter(map(line_hash, lines.values.dictionary.to_pylist()), np.int64, size)
    hashes, same = np.unique(hashes, return_inverse=True)
    keys, at = np.unique(text * size + same[line], return_inverse=True)
    text, line = np.divmod(keys, max(size, 1))
    found = pa.StructArray.from_arrays(
        [pa.array(hashes[line]), pa.array(np.bincount(at, in_line, len(keys)).astype(np.int64))], ["line", "words"])
    ends = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
    measures = np.bincount(words.texts, minlength=n), word_chars, n_symbols, n_dup_lines, _repeated_words(words, n)
    return [*map(pa.array, measures), pa.ListArray.from_arrays(ends, found)]


def _measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept = [batch.column(c) for c in ("doc_id", "source", *DOCUMENT)]
            yield pa.record_batch([*kept, *_measure(utf8(batch.column("text")))],
                                  names=["doc_id", "source", *DOCUMENT, *MEASURES, "lines"])

    schema = f"doc_id long, source string, {DOCUMENT[0]} long, {DOCUMENT[1]} long, "
    schema += ", ".join(f"{m} long" for m in MEASURES) + ", lines array<struct<line: long, words: long>>"
    return docs.select("doc_id", "source", *DOCUMENT, "text").mapInArrow(measure, schema)


def _identified(docs: DataFrame) -> DataFrame:
    """Add the columns that tell documents apart."""
    doc_id, source = F.col("doc_id").cast("long"), F.coalesce("source", F.lit(""))
    return docs.select("*", F.coalesce(doc_id, F.lit(0)).alias(DOCUMENT[0]),
                       F.xxhash64(doc_id, source, "text").alias(DOCUMENT[1]))


def _judged(docs: DataFrame, limits: Limits) -> DataFrame:
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"),
                        *DOCUMENT, "text")
    measured = cut_lineage(_measured(named), "lines")
    distinct = measured.select(*DOCUMENT, "source", "lines").dropDuplicates(DOCUMENT)
    lines = distinct.select(*DOCUMENT, "source", F.inline("lines"))
    hosts = distinct.groupBy("source").agg(F.count(F.lit(1)).alias("host_documents"))
    common = lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("documents"))
    common = common.where(F.col("documents") > limits.max_documents).join(hosts, "source").where(
        F.col("documents") > limits.max_document_share * F.col("host_documents"))
    common = cut_lineage(common.select("source", "line"), "lines")
    removed = lines.join(common, ["source", "line"]).groupBy(*DOCUMENT).agg(
        F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common_lines"))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    depleted = 100 * F.col("n_common_words") > limits.max_removed_percent * F.col("n_words")
    return measured.drop("lines").join(removed, DOCUMENT, "left").na.fill(0, ["n_common_words"]).withColumn(
        "base_failed", failed).withColumn("kept", ~failed & ~depleted)


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The measures of every document and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_common_words`` for each row of ``docs``.
    Words are separated by ASCII white space; ``n_dup_lines`` counts lines that
    equal an earlier line of the text and have a word. ``base_failed`` tells that a
    text is too short or repeats itself, whatever other documents hold, and
    ``n_common_words`` counts the words in lines that are too common in the
    document's ``source``.

    A null text has no words and fails. Rows that are equal in ``doc_id``,
    ``source`` and ``text`` are one document when lines are counted. Documents
    without ``source`` share a host.
    """
    return _judged(_identified(docs), limits).select("doc_id", *MEASURES, "base_failed", "kept", "n_common_words")


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that are kept, without the lines that are too common; all columns of ``docs`` stay."""
    named = _identified(docs)
    kept = _judged(named, limits).where("kept").select(*DOCUMENT, F.col("common_lines").alias("_common_lines"))
    kept = named.join(kept.dropDuplicates(DOCUMENT), DOCUMENT).drop(*DOCUMENT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = batch.schema.get_field_index("text"), batch.column("text").to_pylist()
            for i, common in enumerate(batch.column("_common_lines").to_pylist()):
                if common:
                    common = set(common)
                    texts[i] = "\n".join(x for x in texts[i].split("\n") if line_hash(x.encode()) not in common)
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type)).drop_columns("_common_lines")

    return kept.mapInArrow(cut, docs.schema)
