"""Language identification with a string kernel.

Two texts are alike if they hold the same character n-grams: the kernel counts
the n-grams of length 1 to 3 that occur in both, whatever their number, in
proportion to those of each. A few labelled texts per language serve as
landmarks (the Nyström method): a text is described by its kernel values with
them, and one ridge regression per language separates it from the rest.

Texts are scored in batches: one matrix product gives the kernel values of all
texts of a batch with all landmarks, another the scores of all languages.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.sampling import sample_per_class
from schoolpulse.llm.texts import slices, utf8

UNKNOWN = "und"
#: A-Z and a-z are 26 symbols, bytes of other letters share 37, and everything else is a gap.
SYMBOLS = np.zeros(256, np.int32)
for _letters in (string.ascii_lowercase, string.ascii_uppercase):
    SYMBOLS[list(_letters.encode())] = np.arange(1, 27)
SYMBOLS[128:] = 27 + np.arange(128) % 37
N_SYMBOLS = 64
#: Numbers of all n-grams of up to three symbols.
N_GRAMS = N_SYMBOLS + N_SYMBOLS**2 + N_SYMBOLS**3
#: Bytes that are looked at together.
SEGMENT = 1 << 18


def present_ngrams(text: bytes) -> np.ndarray:
    """Which n-grams a text holds, as a boolean for each."""
    found = np.zeros(N_GRAMS, bool)
    for start in range(0, len(text), SEGMENT):
        one = SYMBOLS[np.frombuffer(text[start : start + SEGMENT + 2], np.uint8)]
        two = one[:-1] * N_SYMBOLS + one[1:]
        found[one] = True
        found[two + N_SYMBOLS] = True
        found[two[:-1] * N_SYMBOLS + one[2:] + (N_SYMBOLS + N_SYMBOLS**2)] = True
    found[0] = False
    return found


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Landmarks and regression weights."""

    def __init__(self, texts: list[bytes], languages: list[str], landmarks: int, ridge: float):
        self.languages = sorted(set(languages))
        chosen = [i for name in self.languages for i in [k for k, x in enumerate(languages) if x == name][:landmarks]]
        marks = np.array([present_ngrams(texts[i]) for i in chosen]).reshape(len(chosen), N_GRAMS)
        self.ngrams = np.flatnonzero(marks.any(axis=0))
        sizes = np.sqrt(np.maximum(marks.sum(axis=1), 1))
        self.marks = (marks[:, self.ngrams] / sizes[:, None]).astype(np.float32).T
        if chosen:
            known = self.kernel(texts).astype(np.float64)
            between = known[chosen]
            targets = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
            inner = known.T @ known + ridge * len(texts) * (between + 1e-6 * np.eye(len(chosen)))
            self.weights = np.linalg.solve(inner, known.T @ targets).astype(np.float32)

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Kernel values of texts with all landmarks."""
        held, sizes = np.empty((len(texts), len(self.ngrams)), np.float32), np.ones(len(texts), np.float32)
        for i, text in enumerate(texts):
            present = present_ngrams(text)
            held[i], sizes[i] = present[self.ngrams], max(1, np.count_nonzero(present))
        return held @ self.marks / np.sqrt(sizes)[:, None]

    def predict(self, texts: list[bytes], judged: list[bool]) -> tuple[list[str], list[float]]:
        """The likeliest language and its score; unknown, with score 0, for texts not to be judged."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        scores = self.kernel(texts) @ self.weights
        best = scores.argmax(axis=1)
        top = np.clip((scores[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        return ([self.languages[b] if j else UNKNOWN for b, j in zip(best, judged)],
                [float(s) if j else 0.0 for s, j in zip(top, judged)])


def train_language_model(labelled: DataFrame, per_language: int = 400, landmarks: int = 60,
                         ridge: float = 1e-5) -> LanguageModel:
    """Train on about ``per_language`` texts of each ``lang``, with up to ``landmarks`` of them as landmarks.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or
    language teach nothing. Without any, every text is of unknown language.
    """
    rows = sample_per_class(labelled.where(F.col("text").isNotNull()), "lang", per_language).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    return LanguageModel([t.encode() for t in rows["text"]], list(rows["lang"]), landmarks, ridge)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) of every whole text to the columns of ``docs``.

    They replace columns of these names. A text that is null or has no letter
    gets ``und`` and score 0. Languages with equal scores go to the first by name.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            judged = [has_letter(text) for text in batch.column("text").to_pylist()]
            languages, scores = model.predict(utf8(batch.column("text")), judged)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(predict, schema)
