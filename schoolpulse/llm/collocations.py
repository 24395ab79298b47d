"""Phrases whose words occur together more often than their parts do apart.

Every phrase of a corpus is far too many to count, but a phrase can only be
frequent if the phrases without its first and without its last word are. So a
sample of the documents proposes phrases first. A pass over all documents then
counts the proposed phrases, and with them their negative border: all phrases
that aren't proposed although both shorter ones are. This pass counts hashes of
fixed width. If phrases share a hash, their sum is too high and never too low, so
no frequent phrase is lost.

The last pass counts by their text all phrases whose hash is frequent. If a
phrase of the border turned out to be frequent, longer phrases were missed; the
pass also counts everything that is built on those, up to the full length. So the
result is exact, and the sample only decides how much there is to count.

Tasks know phrases by a table of bits, one for each range of hashes. Its size is
fixed, so it can be sent to every task however large the corpus is. Phrases that
share a bit with another are counted as well, which costs time and changes
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.texts import LOWER, WINDOW_FACTOR, byte_set, joined, runs, slices, utf8
from schoolpulse.operators.components import cut_lineage

#: Characters that end a piece of text; no phrase goes across them.
BREAKS = b".,;:!?\n\v\f\r"
#: The language of documents that state none.
UNKNOWN = "und"
#: Bits of the table of expected phrases (4 MB).
TABLE_BITS = 1 << 25
#: Cuts a hash to the number of its bit.
HASH_SHIFT = 65 - TABLE_BITS.bit_length()
#: The part of a hash that is counted. The other bits are zero, so that compressed shuffle files are smaller.
COUNTED_BITS = np.uint64((1 << 40) - 1 << 24)
#: Phrases that a task writes out at once.
BATCH = 1 << 16


class Words:
    """The words of some texts in one language, in order."""

    def __init__(self, texts: list[bytes], lang: str):
        data, starts = joined(texts)
        data = data.translate(LOWER)
        found = runs(data, starts, b" \t" + BREAKS)
        breaks = np.flatnonzero(np.frombuffer(data.translate(byte_set(BREAKS)), bool))
        self.piece = np.searchsorted(breaks, found.starts)
        self.vocabulary = found.values.dictionary.to_pylist()
        self.codes = found.values.indices.to_numpy().astype(np.int64)
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary, repeat(seed))
        self.hashes = np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.codes]

    def longer(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``length`` words at each place, from those one shorter, and which are in one piece."""
        return (hashes[:-1] * WINDOW_FACTOR + self.hashes[length - 1 :],
                self.piece[: 1 - length] == self.piece[length - 1 :])

    def phrases(self, at: np.ndarray, length: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """The different phrases of ``length`` words that start at the given places, and how often each does."""
        phrase = self.codes[at]
        for i in range(1, length):
            phrase = phrase * len(self.vocabulary) + self.codes[at + i]
            phrase = np.unique(phrase, return_inverse=True)[1]
        counts = np.bincount(phrase)
        place = np.zeros(len(counts), np.int64)
        place[phrase] = at
        place, counts = place[counts > 0], counts[counts > 0]
        for i in range(0, len(place), BATCH):
            words = [map(self.vocabulary.__getitem__, self.codes[place[i : i + BATCH] + k].tolist()) for k in range(length)]
            yield list(map(b" ".join, zip(*words))), counts[i : i + BATCH]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in slices(batches, "text", 1 << 21):
        langs, texts = batch.column("lang").to_pylist(), utf8(batch.column("text"))
        for lang in sorted(set(langs)):
            yield lang, Words([text for text, other in zip(texts, langs) if other == lang], lang)


def _is_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set in the table."""
    bits = hashes >> np.uint64(HASH_SHIFT)
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) != 0


def _frequent_hashes(docs: DataFrame, min_count: int, lengths: range, proposed: np.ndarray) -> np.ndarray:
    """The table of the phrases of some lengths whose hash occurs ``min_count`` times.

    All words are counted, and longer phrases if both shorter ones are ``proposed``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _words(batches):
            hashes, counted = words.hashes, np.ones(len(words.hashes), bool)
            for length in range(1, lengths.stop):
                if length > 1:
                    known = counted & _is_in(proposed, hashes)
                    hashes, whole = words.longer(hashes, length)
                    counted = known[:-1] & known[1:] & whole
                if length in lengths:
                    found, n = np.unique(hashes[counted] & COUNTED_BITS, return_counts=True)
                    yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "n"])

    frequent = docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count).select(F.shiftrightunsigned("hash", HASH_SHIFT).alias("bit"))
    cells = frequent.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def frequent_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, sample_part: int = 8) -> DataFrame:
    """How often each frequent phrase occurs in its language, as ``lang, phrase, n``.

    Phrases are runs of up to ``max_words`` words within a piece of text. The
    empty phrase stands for all words of a language. One document of
    ``sample_part`` is in the sample, where a phrase needs half of the
    occurrences that would be in proportion, and two at least.
    """
    # No phrase goes across lines, so tasks get lines, which take less memory at once than whole texts.
    docs = docs.select("doc_id", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
                       F.explode(F.split("text", "\n")).alias("text"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_part)) == 0)
    proposed = np.zeros(TABLE_BITS // 64, np.uint64)
    for length in range(1, max_words):
        proposed |= _frequent_hashes(
            sample, max(2, min_count // (2 * sample_part)), range(length, length + 1), proposed)
    frequent = _frequent_hashes(docs, min_count, range(1, max_words + 1), proposed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _words(batches):
            hashes, chosen, known = words.hashes, _is_in(frequent, words.hashes), _is_in(proposed, words.hashes)
            found = [([b""], np.array([len(hashes)])), *words.phrases(np.flatnonzero(chosen), 1)]
            for length in range(2, max_words + 1):
                hashes, whole = words.longer(hashes, length)
                counted = known[:-1] & known[1:]  # by the pass before; others were missed
                chosen = chosen[:-1] & chosen[1:] & whole & (_is_in(frequent, hashes) | ~counted)
                known = counted & _is_in(proposed, hashes)
                found += words.phrases(np.flatnonzero(chosen), length)
            for phrases, n in found:
                yield pa.record_batch([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.binary()),
                                       pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    counts = docs.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).withColumn("phrase", F.col("phrase").cast("string"))
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, contained_percent: int = 80,
                 per_language: int = 2000, sample_part: int = 8) -> DataFrame:
    """The phrases of each language that hold together best.

    A-Z count as lower case. Texts are cut into pieces at punctuation and line
    breaks, and pieces into words at spaces and tabs. A phrase has two words or
    more and occurs ``min_count`` times. It can be cut in two after any of its
    words; its score is 2,000,000 times its occurrences, divided by those of both
    parts together, at the cut where that is lowest (the first such cut). A
    phrase that mostly occurs inside one longer phrase, in ``contained_percent``
    of all cases or more, is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's occurrences,
    those of its first and second part, and all words of the language. Ranks go
    by score, then occurrences, then the phrase's bytes. Documents without
    language count as ``und``, null texts as empty, and repeated rows as often
    as they occur. An empty table gives no rows.
    """
    counted = cut_lineage(frequent_phrases(docs, min_count, max_words, sample_part), "phrases")
    words = F.split("phrase", " ")
    phrases = counted.where(F.col("phrase") != "").withColumn("words", words).withColumn("size", F.size("words"))
    longer = phrases.where(F.col("size") > 2).select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
        "i -> array_join(slice(words, i, k), ' '))))")).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    kept = phrases.where(F.col("size") > 1).join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < contained_percent * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(
        F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("first"),
                       _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) div (l + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order).cast("long"))
    total = counted.where(F.col("phrase") == "").select("lang", F.col("n").alias("n"))
    return best.where(F.col("rank") <= per_language).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
