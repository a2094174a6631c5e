"""Ready-made jobs over a data folder that holds ``documents`` and the tables beside it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import (
    exact_dedup,
    fingerprints,
    language_model,
    mixing,
    near_dedup,
    ngram_join,
    packing,
    personal_data,
    quality,
    ranked_search,
    sharding,
    spelling,
)

#: Documents that score below this count as bad.
QUALITY_FLOOR = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    return exact_dedup.exact_copies(documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(documents(spark, data_dir), shards=40)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in a random global order."""
    return mixing.mix_sources(documents(spark, data_dir))


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprints.edit_sensitivity(documents(spark, data_dir))


def fold(doc_id: str = "doc_id", folds: int = 5):
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Learn quality from the labelled documents outside fold 0."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold() != 0)
    return quality.fit_quality(documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; fold 0 is held out from learning."""
    docs = documents(spark, data_dir)
    score = quality.quality_score(docs, quality_model(spark, data_dir))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= QUALITY_FLOOR).cast("int"))


def tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names, read once on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_definition(), with_ids=False)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their five-word shingles."""
    return near_dedup.near_copies(documents(spark, data_dir))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents, among them planted misspellings, with the forms they stand for."""
    return spelling.spelling_variants(documents(spark, data_dir), slips=True)


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word n-grams, none missed."""
    return ngram_join.ngram_join(documents(spark, data_dir))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans as text."""
    docs = documents(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))
    base = F.filter("spans", lambda s: ~s["added"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document under models of bytes and of words; fold 1 is held out from learning."""
    scores = language_model.score_texts(documents(spark, data_dir), fold() != 1)
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
