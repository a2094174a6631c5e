"""Shards of nearly equal size by longest-processing-time scheduling of groups."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.rows import digest_of, number_within, saved, text_of

ROW_BYTES = 16
BUNDLES_PER_SHARD = 256


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: items go, largest first, to the shard with the least load."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + sizes[item], shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Equal texts stay in one shard (null counts as empty). A size is the text's UTF-8 bytes
    plus 16. Groups larger than 1/256 of a shard are scheduled one by one; the others are
    first dealt by hash into 256 bundles a shard and scheduled as bundles, so the scheduler
    handles at most 512 items a shard at any input size, and two shards differ by about one
    bundle unless one group alone exceeds a shard. ``slot`` numbers a shard's rows from 0
    without gaps. ``grown_shard`` is null: loads, not keys, decide here. Repeated rows are
    placed like any copies; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = text_of()
    sized = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            digest_of(text).alias("digest"),
        ),
        "sized",
    )
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("digest"), F.lit(bundles))
    large = F.col("size") > total / bundles
    items = (
        sized.groupBy("digest").agg(F.sum("size").alias("size"))
        .groupBy(F.when(large, F.col("digest")).alias("digest"), F.when(~large, bundle).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .orderBy("bundle", "digest").toArrow().to_pandas()
    )
    items["shard"] = least_loaded(items["size"].tolist(), shards)
    alone = items["digest"].notna()
    groups = spark.createDataFrame(
        pd.DataFrame({"digest": items.loc[alone, "digest"].map(bytes), "group_shard": items.loc[alone, "shard"]}).to_dict("records"),
        "digest binary, group_shard int",
    )
    dealt = spark.createDataFrame(
        [(int(b), int(s)) for b, s in items.loc[~alone, ["bundle", "shard"]].itertuples(index=False)], "bundle bigint, bundle_shard int"
    )
    placed = (
        sized.withColumn("bundle", bundle)
        .join(F.broadcast(groups), "digest", "left")
        .join(F.broadcast(dealt), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.coalesce("group_shard", "bundle_shard").alias("shard"))
    )
    return number_within(placed, ["shard"], "doc_id", "slot", rows).withColumn("grown_shard", F.lit(None).cast("int"))
