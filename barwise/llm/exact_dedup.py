"""Exact duplicates through a cuckoo-filter index of text digests.

The index is a table with one row per bucket of digests: a cuckoo filter over the bucket's
live digests beside the digests themselves. A digest that the filter does not know is new
and is inserted without looking at the stored ones; a hit is verified against them, since
a filter can be wrong. Digests can be retired again, and a filter that overflows is rebuilt
at twice the size from the stored digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.rows import digest_of, saved, text_of
from barwise.session import ship_library

SLOTS = 4
MAX_MOVES = 200
DIGESTS_PER_BUCKET = 20_000
PARTS = 8
INDEX_SCHEMA = "bucket int, filter binary, digests array<binary>, keep_ids array<bigint>, sizes array<bigint>"


class CuckooFilter:
    """Approximate set of digests that supports deletion.

    A digest is kept as a 16-bit tag in one of two cells of four slots. The second cell
    follows from the first and the tag, so a tag can move without its digest.
    """

    def __init__(self, cells: int = 64, table: bytes | None = None):
        self.table = np.zeros(cells * SLOTS, np.uint16) if table is None else np.frombuffer(table, np.uint16).copy()
        self.mask = len(self.table) // SLOTS - 1

    @staticmethod
    def _tag(digest: bytes) -> int:
        return int.from_bytes(digest[8:10], "little") or 1

    def _cells(self, digest: bytes) -> tuple[int, int, int]:
        tag = self._tag(digest)
        first = int.from_bytes(digest[:8], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, cell: int, tag: int) -> int:
        return (cell ^ (tag * 0x5BD1E995)) & self.mask

    def _find(self, cell: int, tag: int) -> int:
        at = cell * SLOTS
        for slot in range(at, at + SLOTS):
            if self.table[slot] == tag:
                return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        tag, first, second = self._cells(digest)
        return self._find(first, tag) >= 0 or self._find(second, tag) >= 0

    def add(self, digest: bytes) -> bool:
        """Insert; False when no slot could be freed, after which the filter must be rebuilt."""
        tag, first, second = self._cells(digest)
        for cell in (first, second):
            slot = self._find(cell, 0)
            if slot >= 0:
                self.table[slot] = tag
                return True
        cell = second
        for move in range(MAX_MOVES):
            slot = cell * SLOTS + (tag + move) % SLOTS
            tag, self.table[slot] = int(self.table[slot]), tag
            cell = self._other(cell, tag)
            free = self._find(cell, 0)
            if free >= 0:
                self.table[free] = tag
                return True
        return False

    def remove(self, digest: bytes) -> None:
        tag, first, second = self._cells(digest)
        slot = max(self._find(first, tag), self._find(second, tag))
        if slot >= 0:
            self.table[slot] = 0


def _rebuilt(digests: Iterable[bytes], cells: int) -> CuckooFilter:
    digests = list(digests)
    while True:
        filter_ = CuckooFilter(cells)
        if all(filter_.add(d) for d in digests):
            return filter_
        cells *= 2


def _update_bucket(key: tuple, state: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    live: dict[bytes, tuple[int, int]] = {}
    filter_ = CuckooFilter()
    if len(state):
        row = state.iloc[0]
        filter_ = CuckooFilter(table=row["filter"])
        live = dict(zip(map(bytes, row["digests"]), zip(row["keep_ids"], row["sizes"])))
    retired = changes["keep_id"].isna()
    for digest in map(bytes, changes.loc[retired, "digest"]):
        if digest in filter_ and live.pop(digest, None) is not None:
            filter_.remove(digest)
    arrived = changes[~retired]
    for digest, keep_id, size in zip(map(bytes, arrived["digest"]), arrived["keep_id"], arrived["size"]):
        known = live.get(digest) if digest in filter_ else None
        if known is not None:
            live[digest] = (max(known[0], int(keep_id)), known[1] + int(size))
            continue
        live[digest] = (int(keep_id), int(size))
        if not filter_.add(digest):
            filter_ = _rebuilt(live, 2 * (filter_.mask + 1))
    return pd.DataFrame(
        {
            "bucket": [key[0]],
            "filter": [filter_.table.tobytes()],
            "digests": [list(live)],
            "keep_ids": [[v[0] for v in live.values()]],
            "sizes": [[v[1] for v in live.values()]],
        }
    )


def update_index(arrivals: DataFrame, buckets: int, index: DataFrame | None = None, retired: DataFrame | None = None) -> DataFrame:
    """The index after retiring digests and adding arrivals.

    ``arrivals``: digest, keep_id (largest document id seen with it), size (documents), with
    any number of rows per digest. ``retired``: digests to take out with all their documents,
    before the arrivals are added; unknown ones are ignored. ``buckets`` must be the same for
    every update of one index.
    """
    spark = arrivals.sparkSession
    ship_library(spark)
    changes = arrivals.select("digest", F.col("keep_id").cast("bigint"), F.col("size").cast("bigint"))
    if retired is not None:
        gone = F.lit(None).cast("bigint")
        changes = changes.unionByName(retired.select("digest", gone.alias("keep_id"), gone.alias("size")).distinct())
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))
    if index is None:
        index = spark.createDataFrame([], INDEX_SCHEMA)
    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(_update_bucket, INDEX_SCHEMA)


def index_groups(index: DataFrame) -> DataFrame:
    """One row per live digest: digest, keep_id, group_size."""
    entry = F.explode(F.arrays_zip("digests", "keep_ids", "sizes")).alias("entry")
    return index.select(entry).select(
        F.col("entry.digests").alias("digest"), F.col("entry.keep_ids").alias("keep_id"), F.col("entry.sizes").alias("group_size")
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when every character is; a null text counts as empty. Of equal texts the
    largest doc_id stays. A repeated row counts as one more copy and shows the same decision.
    An empty table gives an empty result, and other columns are ignored. Copies are folded
    before they reach a bucket, so a text that fills a third of the table adds at most
    ``PARTS`` rows to it.
    """
    digests = saved(docs.select("doc_id", digest_of(text_of()).alias("digest")), "digests")
    arrivals = digests.groupBy("digest", F.pmod("doc_id", F.lit(PARTS)).alias("part")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    buckets = max(256, math.ceil(digests.count() / DIGESTS_PER_BUCKET))
    groups = index_groups(update_index(arrivals, buckets))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, its columns unchanged."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), digest_of(text_of()).alias("_digest"))
    return rows.join(kept, ["_id", "_digest"]).dropDuplicates(["_id", "_digest"]).select("_row.*")
