"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.rows import saved, text_of
from barwise.session import ship_library

#: Rates above this are drawn as a sum of equal parts, whose exp(-rate) does not vanish.
MAX_PART_RATE = 200.0


def poisson_steps(rate: float) -> list[float]:
    """The distribution function of a Poisson variable at 0, 1, 2, ... until it reaches 1."""
    chance = total = math.exp(-rate)
    steps, k = [total], 0
    while total < 1 - 1e-15 and (k < rate or chance > 1e-18):
        k += 1
        chance *= rate / k
        total += chance
        steps.append(total)
    return steps


def source_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.7) -> DataFrame:
    """Per source, the mean number of copies that brings it to its target share of the bytes.

    ``weights`` has source and weight (any positive scale; sources it leaves out get none).
    Without it, a source's weight is its size to the power ``smoothing``, which lifts small
    sources. A null source is a source of its own. The mixture keeps the input's total size.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.octet_length(text_of()) + 1).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    return weighted.join(F.broadcast(totals)).select("source", F.coalesce(share * F.col("all_size") / F.col("size"), F.lit(0.0)).alias("rate"))


def _drawn_copies(docs: DataFrame, columns: list[str], weights: DataFrame | None, smoothing: float, seed: int) -> DataFrame:
    """Every drawn copy in random global order: _row (the named columns), _rate, _copy, _key."""
    ship_library(docs.sparkSession)
    steps = F.udf(poisson_steps, T.ArrayType(T.DoubleType()), useArrow=False)
    parts = F.ceil(F.col("rate") / MAX_PART_RATE)
    # Saved first, so that Spark sees how small the rates are and leaves the texts where they lie.
    rates = saved(source_rates(docs, weights, smoothing).select(
        F.col("source").alias("_source"), F.col("rate").alias("_rate"), parts.alias("_parts"),
        steps(F.col("rate") / F.greatest(parts, F.lit(1))).alias("_steps"),
    ), "source-rates")
    part = F.explode(F.sequence(F.lit(1), F.greatest("_parts", F.lit(1)).cast("int")))

    def uniform(*keys):
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))

    drawn = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), "doc_id", F.coalesce("source", F.lit("")).alias("_source"))
        .join(rates, "_source")
        .select("_row", "doc_id", "_rate", "_steps", part.alias("_part"))
        .withColumn("_count", F.size(F.filter("_steps", lambda step: step < uniform(F.col("doc_id"), F.col("_part")))))
        .where("_count > 0")
    )
    copies = drawn.select("_row", "doc_id", "_rate", "_part", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)).alias("_copy"))
    copy = ((F.col("_part") - 1) * F.lit(1 << 20) + F.col("_copy")).cast("bigint")
    return copies.select("_row", "_rate", copy.alias("_copy"), F.xxhash64(F.lit(seed + 1), "doc_id", "_part", "_copy").alias("_key")).orderBy("_key")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.7, seed: int = 17) -> DataFrame:
    """Documents repeated so that sources meet their target weights, in a random global order.

    A document's number of copies inverts a Poisson distribution, whose mean is its source's
    rate, at a uniform number hashed from the seed and its doc_id: runs repeat exactly, and
    repeated rows get equal numbers. Returns the columns of ``docs`` plus rate, copy (from 0)
    and shuffle_key, by which the rows are sorted over all partitions; input columns of these
    names are replaced. Texts may be null or empty; an empty table gives an empty result.
    """
    names = [c for c in docs.columns if c not in ("rate", "copy", "shuffle_key")]
    drawn = _drawn_copies(docs, names, weights, smoothing, seed)
    return drawn.select("_row.*", F.col("_rate").alias("rate"), F.col("_copy").alias("copy"), F.col("_key").alias("shuffle_key"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.7, seed: int = 17) -> DataFrame:
    """The rows of :func:`mix_sources` with the columns of ``docs`` alone, whatever their names."""
    return _drawn_copies(docs, docs.columns, weights, smoothing, seed).select("_row.*")
