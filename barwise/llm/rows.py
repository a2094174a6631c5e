"""Small building blocks the document operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the session's shared folder and read it back.

    The plan behind it then runs once, however many branches read it, and a lost executor
    re-reads the files.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def digest_of(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as binary."""
    return F.unhex(F.sha2(text, 256))


def number_within(df: DataFrame, groups: list[str], order: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each group, for groups of any size.

    A group is dealt into about sqrt(``rows``) chunks by a hash of ``order``; rows are
    numbered inside a chunk and shifted by the rows of the chunks before it, so no task
    holds a whole group. Group columns must not be null; rows that tie on ``order`` get
    different numbers.
    """
    chunks = max(1, math.isqrt(max(0, rows)))
    keys = [*groups, "_chunk"]
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(order), F.lit(chunks)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(order)
    return (
        dealt.join(starts, keys)
        .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_chunk", "_start")
    )
