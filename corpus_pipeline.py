"""Turn raw documents into token sequences for training a language model.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; all but the last keep the columns of ``documents``. The
result of each stage is written as Parquet and read again by the next, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm import decontamination, jobs, language_id, sentencepiece_codec, simhash_dedup, substring_dedup
from schoolpulse.operators.components import cut_lineage


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename all columns but those used, so that an operator's results can't replace them; also how to undo it."""
    names = {f"kept {c}": c for c in docs.columns if c not in used}
    return docs.withColumnsRenamed({c: new for new, c in names.items()}), names


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, which are null or have no letter; fill in languages that aren't stated."""
    texts, names = set_aside(docs, "doc_id", "text", "lang")
    found = language_id.predict_languages(texts, jobs.language_model(docs))
    found = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score").withColumnsRenamed(names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words that an earlier document has; documents of which nothing is left go."""
    texts, names = set_aside(docs, "doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(texts, passage_words=20)
    cut = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return cut.drop("n_words", "n_removed").withColumnsRenamed(names).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, jobs.read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, with the place in the text where each token starts."""
    return sentencepiece_codec.encode_documents(docs, jobs.tokenizer_model())


STAGES = [
    ("language identification", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), "corpus")
    return docs
