"""From raw documents to packed token sequences for training.

Every stage takes all rows that the stage before it kept, and its result is written as
Parquet, so a failed run loses at most one stage. All stages but the last return the columns
of ``documents``, with their values, whatever other columns there are and how they are named.
A null text counts as empty and a null source is a source of its own. Repeated rows are copies
of each other, of which one stays. Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality
from barwise.llm.rows import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours vote them bad."""
    score = quality.quality_score(docs, jobs.quality_model(spark, data_dir))
    return docs.where(score >= jobs.QUALITY_FLOOR)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.without_near_copies(docs)


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, and shuffle them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 1,024."""
    return packing.pack_documents(docs, jobs.tokenizer_definition())


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("source mixture", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
