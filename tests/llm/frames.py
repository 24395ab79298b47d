"""Small tables that the tests of the text operators build."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id: int = 0, partitions: int = 3):
    """Documents with ids in order; an item of ``texts`` may also be a pair (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Made-up words in random order."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))
