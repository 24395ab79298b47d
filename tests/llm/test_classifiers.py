"""Language and toxicity models, by their accuracy on texts they haven't seen. All texts are made up."""

from __future__ import annotations

import random

import pytest

from schoolpulse.llm.language_id import has_letter, predict_languages, train_language_model
from schoolpulse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.frames import documents

SYLLABLES = {"aa": "ba do ki lu mer san tol", "bb": "gra vich ost ñé üb kraj", "cc": "the ing shw orn eld ough"}
BAD = ["grumblefuss", "snotwit", "blargh", "ninkum"]


def text(rng: random.Random, language: str, words: int) -> list[str]:
    parts = SYLLABLES[language].split()
    return ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        language, toxic = sorted(SYLLABLES)[i % 3], int(i % 4 == 0)
        words = text(rng, language, rng.randrange(20, 120))
        for bad in rng.sample(BAD, 3) if toxic else []:
            words.insert(rng.randrange(len(words)), bad)
        rows.append((i, " ".join(words), language, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3)


ODD = [(900, None), (901, ""), (902, "12 -- !"), (903, "ba do ki " * 30000), (903, "ba do ki " * 30000), (None, "ba do ki")]


def test_languages(spark, labelled):
    model = train_language_model(labelled.where("doc_id % 3 != 1 OR doc_id < 300"), per_language=100, landmarks=20)
    out = predict_languages(labelled.where("doc_id >= 300"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in out) >= 0.98 * len(out) and all(0 <= r["score"] <= 1 for r in out)
    odd = predict_languages(documents(spark, ODD).selectExpr("*", "1 AS score"), model)
    assert odd.columns == ["doc_id", "text", "lang", "source", "n_chars", "lang_pred", "score"]
    assert sorted((r["doc_id"] or 0, r["lang_pred"], r["score"] > 0) for r in odd.collect()) == [
        (0, "aa", True), (900, "und", False), (901, "und", False), (902, "und", False), (903, "aa", True), (903, "aa", True)]
    assert has_letter("1é") and not has_letter("1²_")


def test_toxicity(spark, labelled):
    model = train_toxicity_model(labelled.select("doc_id", "text"), labelled.where("doc_id < 400"))
    out = score_toxicity(labelled.where("doc_id >= 400"), model).join(labelled, "doc_id").collect()
    assert sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in out) >= 0.97 * len(out)
    odd = {(r["doc_id"], r["score"]) for r in score_toxicity(documents(spark, ODD), model).collect()}
    assert len(odd) == 5 and all(0 <= s < 0.5 for _, s in odd)


def test_without_labels(spark, labelled):
    nothing = labelled.limit(0)
    assert {r["lang_pred"] for r in predict_languages(labelled, train_language_model(nothing)).collect()} == {"und"}
    assert {r["score"] for r in score_toxicity(labelled, train_toxicity_model(labelled, nothing)).collect()} == {0.0}
    model = train_language_model(labelled)
    assert predict_languages(documents(spark, []), model).count() == 0
