"""The text operators applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The folder
holds ``documents``, ``pages``, ``labels``, ``benchmark`` and ``conversations``
as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm import (
    collocations, decontamination, language_id, license_scan, quality_rules, sentencepiece_codec, simhash_dedup,
    source_divergence, substring_dedup, toxicity, url_filter)

#: Host and path rules for pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by host rules or by rules mined from labelled pages.

    The labels of a page are those of the document with the page's number; toxic
    and low-quality ones are unwanted.
    """
    labels = read(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    return url_filter.filter_urls(read(spark, data_dir, "pages"), labels, URL_RULES)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document, how many of them repeat an earlier passage of 20 words, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in documents."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    return simhash_dedup.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def tokenizer_model() -> bytes:
    """The tokenizer of the text jobs: ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and digests of the token ids and of the text decoded from them."""
    model = tokenizer_model()
    encoded = sentencepiece_codec.encode_documents(read(spark, data_dir, "documents"), model)
    ids = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"))
    return sentencepiece_codec.decode_documents(ids, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the classifiers' training: a third of all, by checksum."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """A language model trained on the documents that aren't held out."""
    return language_id.train_language_model(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read(spark, data_dir, "documents")
    found = language_id.predict_languages(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str, min_score: float = 0.7) -> DataFrame:
    """How likely each document is toxic, and whether it counts as such."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(read(spark, data_dir, "documents"), min_count=30, max_words=4, per_language=2000)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the 200 terms that set each source apart."""
    return source_divergence.divergence(read(spark, data_dir, "documents"), min_docs=3, per_source=200)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether enough text of its own is left to keep it."""
    return quality_rules.judge_documents(read(spark, data_dir, "documents"))
