"""Find and remove documents that contain items of a benchmark.

A benchmark item is short and a document may be long, so the question is not how
alike the two are but how much of the item the document contains: the share of
the item's distinct five-word shingles that also occur in the document.

Shingles are hashed, and an item's sketch is its smallest hashes (a bottom-k
MinHash). If a document contains a share ``t`` of an item's ``n`` shingles, it
lacks at most ``n - ceil(t n)`` of them, so it must hold one of any
``n - ceil(t n) + 1``. Items are therefore partitioned by size, and each
partition gets the sketch length that its largest item needs: no contained item
is missed, and most documents match no sketch and are done. Candidates are then
verified with their exact shingles, word by word.

Documents are read once and never shuffled. The benchmark is sent to the tasks
in parts of bounded size; a larger benchmark takes more passes over the
documents, not more memory.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.texts import contains, slices, utf8, window_hashes, word_hashes

#: Lower-cases A-Z and turns ASCII punctuation into spaces, so that neither hides a copy.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def shingle_set(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[k:] for k in range(length))))


class Sketches:
    """The sketches of a bounded number of benchmark items, ready for lookups."""

    def __init__(self, items: pd.DataFrame, shingle_words: int, min_containment: float):
        self.length, self.least = shingle_words, min_containment
        self.ids, self.shingles = [], []
        keys, owners = [], []
        for item_id, text in zip(items["item_id"], items["text"]):
            words = plain_words(text.encode())
            hashes = np.unique(window_hashes(word_hashes(words), shingle_words))
            if not len(hashes):
                continue
            largest = 2 ** math.ceil(math.log2(len(hashes)))  # of the item's size partition
            kept = hashes[: largest - math.ceil(min_containment * largest) + 1]
            keys.append(kept)
            owners.append(np.full(len(kept), len(self.ids)))
            self.ids.append(item_id)
            self.shingles.append(shingle_set(words, shingle_words))
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.concatenate(owners)[order] if owners else keys

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Yield (row, item_id, containment) for each item that a text contains."""
        for row, text in enumerate(texts):
            words = plain_words(text)
            hashes = window_hashes(word_hashes(words), self.length)
            hits = np.unique(hashes[contains(self.keys, hashes)])
            if not len(hits):
                continue
            left, right = (np.searchsorted(self.keys, hits, side) for side in ("left", "right"))
            found = shingle_set(words, self.length)
            for owner in sorted({int(x) for a, b in zip(left, right) for x in self.owners[a:b]}):
                containment = len(self.shingles[owner] & found) / len(self.shingles[owner])
                if containment >= self.least:
                    yield row, self.ids[owner], containment


def _sketches(benchmark: DataFrame, shingle_words: int, min_containment: float,
              part_bytes: int) -> Iterator[Sketches]:
    """The benchmark's sketches in parts of about ``part_bytes`` of text; one for each distinct text."""
    items = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    parts = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield Sketches(own.toPandas(), shingle_words, min_containment)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                         min_containment: float = 0.8, part_bytes: int = 1 << 24) -> DataFrame:
    """The benchmark items that each whole text contains.

    Returns ``doc_id, item_id, containment``, one row per document and distinct
    item text; items with the same text are reported under their smallest
    ``item_id``. Case and ASCII punctuation don't matter. Null and empty texts
    contain nothing, and items of fewer than ``shingle_words`` words, null items
    and an empty benchmark are found nowhere. Repeated rows of ``docs`` are
    reported separately.
    """

    def searcher(sketches: Sketches) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = list(sketches.search(utf8(batch.column("text"))))
                rows, items, shares = zip(*found) if found else ((), (), ())
                yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                       pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                                      names=["doc_id", "item_id", "containment"])

        return search

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, containment double"
    found = [texts.mapInArrow(searcher(x), schema)
             for x in _sketches(benchmark, shingle_words, min_containment, part_bytes)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                        min_containment: float = 0.8, part_bytes: int = 1 << 24) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns and other rows stay.

    The same rules hold as in :func:`find_benchmark_items`.
    """

    def cleaner(sketches: Sketches) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = {row for row, _, _ in sketches.search(utf8(batch.column("text")))}
                yield batch.filter(pa.array([row not in found for row in range(batch.num_rows)], pa.bool_()))

        return clean

    for sketches in _sketches(benchmark, shingle_words, min_containment, part_bytes):
        docs = docs.mapInArrow(cleaner(sketches), docs.schema)
    return docs
