"""Toxicity by compression distance.

A text compresses better with a dictionary of text of its own kind. Two
zstandard dictionaries are made from labelled documents: one of the words and
stems that mark toxic documents, one of the words of ordinary documents. Every word of a
text is a window that is compressed with both; the difference of the two lengths
tells which kind it belongs to.

Toxic words are a small part of a toxic document, so their dictionary takes only
what is significantly more frequent in toxic than in ordinary documents. Windows are written in UTF-16, which doubles what a match saves and
makes short words count. A logistic regression on documents that the
dictionaries haven't seen turns a text's largest differences into a score.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.sampling import sample_per_class
from schoolpulse.llm.texts import slices

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the stems of a word.
STEMS = range(4, 9)
#: Both dictionaries end with this and all windows start with it, so that every
#: window has a match, and a word's own match isn't hidden by the cost of the first.
OPENING = "<window>"
#: Words of ordinary documents in their dictionary, and stems of toxic ones at most.
DICTIONARY_WORDS = 600
#: Differences in bytes up to this happen by chance.
CHANCE = 4
#: Words whose difference a task remembers at most; then it starts anew.
REMEMBERED_WORDS = 1_000_000


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def stems(word: str) -> set[str]:
    """The starts of a word, and the word with its end."""
    return {word[:k] for k in STEMS if k < len(word)} | {word + " "}


def toxic_stems(toxic: list[set[str]], ordinary: list[set[str]], min_deviations: float) -> list[str]:
    """The stems that mark toxic documents, most telling last.

    The share of toxic documents with such a stem is over eight times that of
    ordinary ones, and above it by ``min_deviations`` standard deviations. Of
    the stems of one word, the most telling is taken, or the longest of these.
    """
    counts = [Counter(s for words in docs for s in {s for w in words for s in stems(w)}) for docs in (toxic, ordinary)]
    n, m, marks = len(toxic), len(ordinary), {}
    for stem, count in counts[0].items():
        other = counts[1][stem]
        pooled = (count + other) / (n + m)
        excess = (count / n - other / m) / (pooled * (1 - pooled) * (1 / n + 1 / m) + 1e-12) ** 0.5
        if count / n > 8 * other / m and excess > min_deviations:
            marks[stem] = round(excess, 6), len(stem), stem
    best = {max(own) for words in toxic for w in words if (own := [marks[s] for s in stems(w) if s in marks])}
    return [stem for *_, stem in sorted(best)[-DICTIONARY_WORDS:]]


def without_copies(docs: list[set[str]]) -> list[set[str]]:
    """One of each group of near copies, whose rare words would else pass for frequent ones.

    Near copies agree in the smallest hashes of their words, for one of a few seeds.
    """
    seen, kept = set(), []
    for words in docs:
        keys = {(seed, *sorted(xxhash.xxh3_64_intdigest(w, seed) for w in words)[:3]) for seed in range(4)}
        if seen.isdisjoint(keys):
            kept.append(words)
        seen |= keys
    return kept


def common_words(docs: list[set[str]]) -> list[str]:
    """The most frequent words, least frequent first."""
    found = Counter(w for words in docs for w in words)
    return [w for w, _ in sorted(found.items(), key=lambda x: (x[1], x[0]))[-DICTIONARY_WORDS:]]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=7,
        strategy=zstandard.STRATEGY_DFAST, write_content_size=False, write_checksum=False, write_dict_id=False))


@functools.lru_cache(maxsize=2)
def _differences(toxic: bytes, ordinary: bytes) -> dict[str, int]:
    """What a task remembers for a pair of dictionaries."""
    return {}


class ToxicityModel:
    """Two dictionaries, and the weights that turn differences into a score."""

    def __init__(self, toxic: list[set[str]], ordinary: list[set[str]], min_deviations: float):
        learn, calibrate = (slice(0, None, 3), slice(1, None, 3)), slice(2, None, 3)
        toxic, ordinary = without_copies(toxic), without_copies(ordinary)
        seen = [[words for part in learn for words in docs[part]] for docs in (toxic, ordinary)]
        marks = toxic_stems(*seen, min_deviations) if all(seen) else []
        self.dictionaries = [" ".join(["", *words, OPENING]).encode("utf-16-le")
                             for words in (marks, common_words(seen[1]))]
        rest = toxic[calibrate] + ordinary[calibrate]
        is_toxic = np.arange(len(rest)) < len(toxic[calibrate])
        trained = marks and 0 < is_toxic.sum() < len(rest)
        self.weights = logistic_regression(np.array(list(map(self.features, rest))), is_toxic) if trained else None

    def difference(self, word: str) -> int:
        """By how many bytes the toxic dictionary compresses a word better."""
        window = f"{OPENING} {word} ".encode("utf-16-le")
        toxic, ordinary = (len(_compressor(d).compress(window)) for d in self.dictionaries)
        return ordinary - toxic

    def features(self, words: set[str]) -> list[float]:
        known = _differences(*self.dictionaries)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.difference(word)
        top = sorted((x for x in map(known.__getitem__, words) if x > CHANCE), reverse=True)
        return [1.0, *(x - CHANCE for x in (*top, CHANCE, CHANCE)[:2]),
                10 * sum(x - CHANCE for x in top) / (len(words) + 20)]

    def score(self, words: set[str]) -> float:
        if self.weights is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights @ self.features(words), -30, 30))))


def logistic_regression(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Weights by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - likely) - ridge * weights
        curve = (features * (likely * (1 - likely))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def train_toxicity_model(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1000, ordinary_docs: int = 3000,
                         min_deviations: float = 6.0) -> ToxicityModel:
    """Train on about ``toxic_docs`` documents with ``toxic`` 1 and ``ordinary_docs`` with 0.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. The sample is drawn from the labels, so few texts are moved. Rows
    with a null text or label teach nothing. Without documents of both kinds all
    scores are 0.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [sorted(distinct_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                  names=["doc_id", "toxic", "words"])

    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample_per_class(labels.where("toxic = 1"), "toxic", toxic_docs).union(
        sample_per_class(labels.where("toxic = 0"), "toxic", ordinary_docs))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    words = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text").mapInArrow(
        split, "doc_id long, toxic int, words array<string>")
    rows = words.orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return ToxicityModel(*([set(r["words"]) for r in rows if r["toxic"] == kind] for kind in (1, 0)), min_deviations)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text: from 0 to 1, higher if it is likelier toxic.

    Null texts count as empty, and texts without letters get the score of a text
    without any toxic word.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = [model.score(distinct_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, score double")
