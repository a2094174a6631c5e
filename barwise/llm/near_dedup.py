"""Near duplicates by a chosen-path set similarity join.

Documents are sets of word shingles. A tree sends each set down a path of its minwise tokens:
every node larger than a limit is split by one more token, and the sets of a small node are
compared with each other. Similar sets share most minwise tokens, so each tree brings a
similar pair together with a fair chance, and independent trees raise it to the target
recall. Sets that share much of their content with many others, such as pages of one
template, part too often on long paths; among themselves they are also joined exactly, by an
index in which no linked pair can miss each other. Sketches propose groups, full sets confirm
every link, and a group reports only the links that join its parts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.rows import saved
from barwise.session import ship_library

WORDS = 5
TREES = 12
SKETCH = 128
NODE_ROWS = 300
TASK_ROWS = 3000
MAX_DEPTH = 24
FILTER_BITS = 27
#: Sketches of this estimated similarity go on to the exact check: three deviations under 0.85.
PROPOSE = 0.75
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words of a text, A-Z in lower case.

    Words are what ASCII white space separates. Fewer words make one run; a text
    without words, or null, makes none.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * _MIX + hashes[i : len(words) - width + 1 + i]
    return np.unique(_mixed(runs))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The minwise token of each of ``SKETCH`` random orders of a set."""
    seeds = _mixed(np.arange(1, SKETCH + 1, dtype=np.uint64) * _MIX)
    lowest = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        ranks = _mixed(shingles[at : at + 4096, None] ^ seeds)
        np.minimum(lowest, ranks.min(axis=0), out=lowest)
    return lowest


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text)
            tokens = _sketch(shingles)
            key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
            rows.append((doc_id, len(shingles), key, (tokens & np.uint64(255)).astype(np.uint8).tobytes(), tokens[:TREES].view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "sketch", "tokens"])


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of hashed ids, of a fixed 16 MB at most: ids it lacks are surely not in ``ids``."""
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    word = F.expr("bit_or(shiftleft(1L, cast(cell & 63 AS int)))").alias("bits")
    words = ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word")).agg(word).toArrow().to_pandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole shingle sets (doc_id, shingles) of the documents in ``ids`` and of a few others.

    The texts stay where they are read: a bitmap of the ids goes to them, and only the sets of
    matching documents move on. At any size it errs towards passing more documents.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = batch["cell"].to_numpy(np.int64)
            batch = batch[(bitmap.value[cells >> 6] >> (cells & 63)) & 1 == 1]
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(text).tobytes() for text in batch["text"]]})

    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS).alias("cell")
    return docs.select("doc_id", "text", cell).mapInPandas(build, "doc_id bigint, shingles binary")


class Parts:
    """Disjoint parts of ``range(size)`` that can be joined."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def top(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.top(i), self.top(j)
        self.above[max(i, j)] = min(i, j)
        return i != j


def _leaves(rows: np.ndarray, sketches: np.ndarray, tree: int, depth: int) -> Iterator[np.ndarray]:
    """The small nodes below a node. Sets that share every token on the longest path are
    nearly equal; they are dealt into small nodes that all hold the first of them."""
    if len(rows) <= NODE_ROWS:
        yield rows
    elif depth >= MAX_DEPTH:
        for at in range(1, len(rows), NODE_ROWS):
            yield np.concatenate([rows[:1], rows[at : at + NODE_ROWS]])
    else:
        tokens = sketches[rows, (TREES + tree * 29 + depth * 7) % SKETCH]
        for token in np.unique(tokens):
            yield from _leaves(rows[tokens == token], sketches, tree, depth + 1)


def _propose(batch: pd.DataFrame) -> pd.DataFrame:
    """Groups of sets whose sketches agree well enough, from the nodes of one bucket."""
    batch = batch.sort_values(["tree", "node", "doc_id"], ignore_index=True)
    sketches = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(-1, SKETCH)
    ids = batch["doc_id"].to_numpy()
    borders = np.flatnonzero(np.r_[True, (np.diff(batch["node"]) != 0) | (np.diff(batch["tree"]) != 0), True])
    groups, members = [], []
    for start, stop in zip(borders, borders[1:]):
        for rows in _leaves(np.arange(start, stop), sketches, int(batch["tree"][start]), int(batch["depth"][start])):
            parts, own = Parts(len(rows)), sketches[rows]
            for i in range(1, len(rows)):
                for j in np.flatnonzero((own[:i] == own[i]).mean(axis=1) >= PROPOSE):
                    parts.join(i, int(j))
            tops = np.array([parts.top(i) for i in range(len(rows))])
            for top in np.flatnonzero(np.bincount(tops) > 1):
                found = np.sort(ids[rows[tops == top]])
                name = int(_mixed(found.astype(np.uint64) * _MIX + np.arange(len(found), dtype=np.uint64)).sum().view(np.int64))
                groups += [name] * len(found)
                members.append(found)
    return pd.DataFrame({"group": np.array(groups, np.int64), "doc_id": np.concatenate(members) if members else np.zeros(0, np.int64)})


def _confirm(share: int, of: int):
    """Links of one bucket's groups: of each group, those that join its parts, checked on full sets."""

    def confirm(batch: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in batch.sort_values("doc_id").groupby("group"):
            ids, sets = group["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            sizes, parts = np.array([len(s) for s in sets]), Parts(len(ids))
            _, codes = np.unique(np.concatenate(sets), return_inverse=True)
            owners = np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(codes, kind="stable")
            holders, first = owners[order], np.r_[0, np.cumsum(np.bincount(codes))]
            ends = np.cumsum(sizes)
            for i in range(1, len(ids)):
                own = codes[ends[i] - sizes[i] : ends[i]]
                shared = np.bincount(np.concatenate([holders[first[c] : first[c + 1]] for c in own]), minlength=len(ids))[:i]
                alike = of * shared >= share * (sizes[:i] + sizes[i] - shared)
                links += [(ids[i], ids[j]) for j in np.flatnonzero(alike) if parts.join(i, int(j))]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return confirm


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b): doc_id and component_id, the smallest id it reaches.

    Each round takes the smallest label among an id's neighbours and then the label of that
    label, so long chains shrink fast.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least("a", F.min("b")).alias("component_id")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["doc_id"]).groupBy("a").agg(F.min("component_id").alias("near"))
        lower = labels.join(near, F.col("doc_id") == F.col("a")).select("doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("via"))
        jump = labels.select(F.col("doc_id").alias("via"), F.col("component_id").alias("next"))
        moved = saved(lower.join(jump, "via", "left").select("doc_id", "old", F.least("via", "next").alias("component_id")), "labels")
        labels = moved.select("doc_id", "component_id")
        if moved.where("component_id <> old").isEmpty():
            return labels


def near_copies(docs: DataFrame, share: int = 85, of: int = 100) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``of`` times the size of the intersection of their shingle sets
    is at least ``share`` times that of the union; a component holds all that links reach and
    bears its smallest doc_id, whose document is kept. Equal sets are folded first, however
    many there are. Null, empty and blank texts are linked with nothing. Repeated rows show
    the same result; an empty table gives an empty one, and other columns are ignored.
    """
    from barwise.llm.ngram_join import ngram_join, rows_of  # that module builds on this one

    ship_library(docs.sparkSession)
    schema = "doc_id bigint, n_shingles bigint, set_key binary, sketch binary, tokens array<bigint>"
    sets = saved(docs.select("doc_id", "text").mapInPandas(_sketches, schema), "sketches")
    found = sets.where("set_key is not null")
    first = saved(
        found.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(found.drop("set_key").dropDuplicates(["doc_id"]), "doc_id"), "distinct-sets"
    )

    waiting = first.select("doc_id", F.posexplode("tokens").alias("tree", "node"))
    nodes, crowded, depth = None, None, 0
    while True:
        sizes = waiting.groupBy("tree", "node").agg(F.count("*").alias("size"), F.min("doc_id").alias("lowest")).where("size > 1")
        placed = saved(waiting.join(sizes, ["tree", "node"]).withColumn("depth", F.lit(depth)), "nodes")
        small = placed if depth >= MAX_DEPTH else placed.where(F.col("size") <= TASK_ROWS)
        nodes = small if nodes is None else nodes.unionByName(small)
        if crowded is None:
            crowded = saved(placed.where(F.col("size") > NODE_ROWS).select("doc_id").distinct(), "crowded")
        large = placed.where(F.col("size") > TASK_ROWS)
        if depth >= MAX_DEPTH or large.isEmpty():
            break
        at = (F.lit(TREES) + F.col("tree") * 29 + depth * 7) % SKETCH + 1
        token = F.hex(F.expr("substring(sketch, _at, 1)"))
        waiting = large.join(first.select("doc_id", "sketch"), "doc_id").withColumn("_at", at).select(
            "doc_id", "tree", F.xxhash64("node", token).alias("node")
        )
        depth += 1
    # a node that no token splits is dealt out anew in each tree; its parts keep its depth and all hold its smallest id
    parts = F.ceil(F.col("size") / TASK_ROWS)
    dealt = F.array(F.pmod(F.xxhash64("doc_id", "tree"), parts))
    part = F.when(F.col("doc_id") == F.col("lowest"), F.sequence(F.lit(0).cast("bigint"), parts - 1)).otherwise(dealt)
    nodes = nodes.withColumn("part", F.explode(part))
    nodes = nodes.select("doc_id", "tree", F.when(F.col("part") > 0, F.xxhash64("node", "part")).otherwise(F.col("node")).alias("node"), "depth")
    buckets = max(64, nodes.count() // TASK_ROWS)
    bucket = F.pmod(F.xxhash64("tree", "node"), F.lit(buckets))
    rows = nodes.join(first.select("doc_id", "sketch"), "doc_id").withColumn("bucket", bucket)
    groups = saved(rows.groupBy("bucket").applyInPandas(_propose, "group bigint, doc_id bigint").distinct(), "groups")

    full = _full_sets(docs, groups)
    buckets = max(64, groups.count() // 1000)
    compared = groups.join(full, "doc_id").groupBy(F.pmod(F.xxhash64("group"), F.lit(buckets)))
    links = compared.applyInPandas(_confirm(share, of), "a bigint, b bigint")
    if not crowded.isEmpty():
        exact = ngram_join(rows_of(docs.select("doc_id", "text"), crowded), WORDS, share, of)
        links = links.unionByName(exact.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")))
    labels = components(links)

    classes = first.select("doc_id").join(labels, "doc_id", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    keys = found.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(classes, "doc_id").select("set_key", "component_id")
    return sets.select("doc_id", "n_shingles", "set_key").join(keys, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, its columns unchanged."""
    kept = near_copies(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    return rows.join(kept, "_id").select("_row.*")
