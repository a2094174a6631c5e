"""An exact Jaccard join of word n-grams by partitioning their universe.

Two sets that share most of their n-grams differ in few, and how few follows from their sizes.
Sets are therefore grouped in bands of size, and a band's plan cuts the universe of hashed
n-grams into so many segments that two similar sets must agree in one: wholly, or up to one
n-gram in the segments that also index their one-deletion neighbourhoods. The plan of a band is
the cheapest by a cost model. Of the sets that meet, short bit sketches, which never overstate a
difference, rule out most that are too far apart; the others form clusters, and full sets decide
inside them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.near_dedup import _MIX, FILTER_BITS, _confirm, _id_filter, _mixed, components, shingle_set
from barwise.llm.rows import saved
from barwise.session import ship_library

WORDS = 4
SHARE, OF = 85, 100
GROUP_ROWS = 300
PARITY_BITS = 1024
#: What one needless meeting of two sets costs, in index entries.
MEETING_COST = 8.0
#: The same for a set with more weak segments than the slack allows.
THIN_COST = 10_000.0


@lru_cache(maxsize=None)
def band_starts(share: int, of: int) -> tuple[int, ...]:
    """First sizes of the bands: sets of one band can link with those of the next, not of the one after."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * of // share + 1)
    return tuple(starts)


def _chance_above(mean: float, limit: int) -> float:
    """The chance that a Poisson variable exceeds ``limit``."""
    term = total = math.exp(-mean)
    for k in range(1, limit + 1):
        term *= mean / k
        total += term
    return max(0.0, 1 - total)


@lru_cache(maxsize=None)
def allocate(smallest: int, largest: int, share: int, of: int) -> tuple[int, int, int]:
    """A plan for sets of these sizes: segments, how many of them index deletions, and the slack.

    Similar sets of at most ``largest`` n-grams differ in at most ``apart``. A segment that is
    compared whole rules out one difference, one with deletions two, so the plan needs
    ``apart + 1`` in all. What it has beyond that is slack, by which each set may leave out its
    most frequent segments: those of one n-gram, or of a passage that many texts share. The cost is the number of index entries, plus meetings of sets that share only half
    of their n-grams, plus those of sets with more weak segments than the slack allows.
    """
    apart = 2 * largest * (of - share) // (of + share)
    best, plan = math.inf, (1, 1, 0)
    for deletions in sorted({0, 1, 2, 3, 4, *(apart * part // 16 for part in range(1, 9)), (apart + 2) // 2}):
        for slack in sorted({0, 1, 2, 3, 4, 6, 8, 12, 16, *(apart * part // 32 for part in range(1, 13))}):
            segments = apart + 1 + slack - deletions
            if segments < max(deletions, 1):
                continue
            mean = smallest / segments
            plain = segments - deletions
            entries = plain + deletions * (1 + mean)
            meetings = (plain + deletions * (1 + mean) * 2) * 0.5**mean
            weak = math.exp(-mean) * (1 + mean) * (plain + 2 * deletions) if segments > 1 else 0.0
            cost = entries + MEETING_COST * meetings + THIN_COST * _chance_above(weak, slack)
            if cost < best:
                best, plan = cost, (segments, deletions, slack)
    return plan


def signatures(grams: np.ndarray, share: int = SHARE, of: int = OF) -> tuple[np.ndarray, list[int]]:
    """The index entries of a set, and how many it may leave out of each of two kinds.

    ``grams`` are sorted distinct hashes. A segment is a range of the hashes, and its entry a
    hash of their sum, from which one n-gram is quickly taken off. The lowest two bits of an
    entry tell its kind: 0 and 1 for whole segments of a band of even or odd number, 2 for
    segments with deletions. Two sets that link share an entry even when each leaves out its
    most frequent ones, as many of kinds 0 and 1 as allowed: they agree in more segments than
    either may leave out, and the rarest of these stays in both.
    """
    n, found, spare = len(grams), [], [0, 0]
    if not n:
        return np.zeros(0, np.int64), spare
    starts = band_starts(share, of)
    own = int(np.searchsorted(starts, n, side="right")) - 1
    values = _mixed(grams * _MIX)
    for band in (own, own + 1):
        if band > own and n * of // share < starts[band]:
            continue
        first, last = starts[band], starts[band] * of // share
        segments, deletions, slack = allocate(-(-first * share // of), last, share, of)
        segment = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        borders = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        sums, sizes = np.zeros(segments, np.uint64), np.zeros(segments, np.int64)
        filled = segment[borders].astype(np.int64)
        sums[filled] = np.add.reduceat(values, borders)
        sizes[filled] = np.diff(np.r_[borders, n])
        numbers = np.arange(segments, dtype=np.uint64)
        salt = _mixed((numbers + np.uint64(band << 32) + np.uint64(1)) * _MIX)
        entries = _mixed(sums * _MIX + salt) & ~np.uint64(3)
        places = segment[segment < deletions].astype(np.int64)
        shorter = _mixed((sums[places] - values[: len(places)]) * _MIX + salt[places]) & ~np.uint64(3)
        # nothing tells less than an empty segment or remainder; a set with too many is indexed by those as well
        weak = 2 * int((sizes[:deletions] < 2).sum())
        whole = sizes[:deletions] > 0 if weak <= slack else np.ones(deletions, bool)
        rest = sizes[places] > 1 if weak <= slack else np.ones(len(places), bool)
        spare[band % 2] = max(0, slack - weak)
        found += [entries[deletions:] | np.uint64(band % 2), entries[:deletions][whole] | np.uint64(2), shorter[rest] | np.uint64(2)]
    return np.unique(np.concatenate(found)).view(np.int64), spare


def parities(grams: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` cells, whether an odd number of the hashes falls there.

    An n-gram that only one of two sets holds flips one bit, so they differ in at least as many
    n-grams as their sketches in bits.
    """
    cells = (grams & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=PARITY_BITS) & 1).astype(np.uint8)).tobytes()


def _index(docs: DataFrame, words: int, share: int, of: int) -> DataFrame:
    import hashlib

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = shingle_set(text, words)
                key = hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None
                rows.append((doc_id, len(grams), key, *signatures(grams, share, of), parities(grams)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "signatures", "spare", "parities"])

    schema = "doc_id bigint, n_shingles bigint, set_key binary, signatures array<bigint>, spare array<int>, parities binary"
    return docs.select("doc_id", "text").mapInPandas(index, schema)


def _near(share: int, of: int):
    """Pairs (a, b) that join, in each group of one task, all sets whose sketches allow a link."""

    def near(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["entry", "doc_id"], ignore_index=True)
        ids, sizes = batch["doc_id"].to_numpy(), batch["n_shingles"].to_numpy()
        bits = np.frombuffer(b"".join(batch["parities"]), np.uint64).reshape(len(batch), -1)
        borders = np.flatnonzero(np.r_[True, np.diff(batch["entry"]) != 0, True])
        pairs = [np.zeros((0, 2), np.int64)]
        for start, stop in zip(borders, borders[1:]):
            left, waiting = np.arange(start + 1, stop), [start]
            while len(left):
                i = waiting.pop() if waiting else left[0]
                left = left[left != i]
                differ = np.bitwise_count(bits[left] ^ bits[i]).sum(axis=1, dtype=np.int64)
                close = differ * (of + share) <= (sizes[left] + sizes[i]) * (of - share)
                pairs.append(np.column_stack([np.full(close.sum(), ids[i]), ids[left[close]]]))
                waiting += left[close].tolist()
                left = left[~close]
        return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"])

    return near


def _candidates(kept: DataFrame, first: DataFrame, share: int, of: int) -> DataFrame:
    """Pairs (a, b) that connect all sets with a common entry (doc_id, entry) that may link."""
    # Copies share many entries; of entries with the same holders one is enough.
    marks = [F.sum(F.shiftright(F.xxhash64("doc_id", F.lit(seed)), 24)).alias(f"mark{seed}") for seed in (1, 2)]
    holders = kept.groupBy("entry").agg(F.count("*").alias("sets"), *marks).where("sets > 1")
    chosen = holders.groupBy("sets", "mark1", "mark2").agg(F.min("entry").alias("entry")).select("entry")
    rows = saved(kept.join(chosen, "entry"), "met-sets")
    buckets = max(64, rows.count() // 10_000)
    met = rows.join(first.select("doc_id", "n_shingles", "parities"), "doc_id").groupBy(F.pmod(F.xxhash64("entry"), F.lit(buckets)))
    return met.applyInPandas(_near(share, of), "a bigint, b bigint").where("a <> b").distinct()


def _compared(groups: DataFrame, docs: DataFrame, words: int, share: int, of: int) -> DataFrame:
    """Links (a, b) that join the parts of each group (group, doc_id), found on full sets."""

    # A bitmap of the wanted ids goes to the texts, so that these stay where they are read.
    bitmap = docs.sparkSession.sparkContext.broadcast(_id_filter(groups))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = batch["cell"].to_numpy(np.int64)
            batch = batch[(bitmap.value[cells >> 6] >> (cells & 63)) & 1 == 1]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(text, words).tobytes() for text in batch["text"]]})

    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS).alias("cell")
    full = docs.select("doc_id", "text", cell).mapInPandas(build, "doc_id bigint, shingles binary")
    buckets = max(64, groups.count() // 1000)
    dealt = groups.join(full, "doc_id").groupBy(F.pmod(F.xxhash64("group"), F.lit(buckets)))
    return dealt.applyInPandas(_confirm(share, of), "a bigint, b bigint")


def rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with a doc_id in ``ids``, and perhaps a few others.

    A bitmap of the ids goes to the rows, so that these stay where they are read. With more ids
    than it can tell apart, a join decides.
    """
    if ids.count() > 1 << (FILTER_BITS - 3):
        return rows.join(ids.select("doc_id"), "doc_id", "left_semi")
    bitmap = rows.sparkSession.sparkContext.broadcast(_id_filter(ids))

    @F.pandas_udf("boolean")
    def known(cells: pd.Series) -> pd.Series:
        places = cells.to_numpy(np.int64)
        return pd.Series((bitmap.value[places >> 6] >> (places & 63)) & 1 == 1)

    return rows.where(known(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)))


def _labelled(clusters: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).select("doc_id", "component_id")
    return clusters.join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def ngram_join(docs: DataFrame, words: int = WORDS, share: int = SHARE, of: int = OF) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when ``of`` times the intersection of their sets of ``words``-grams is at least
    ``share`` times the union; no link is missed. A component is what links reach, named by its
    smallest doc_id. Equal sets are folded first. A cluster of sets that met is compared in groups
    of bounded size: first each part of it beside one common set, which joins a family of copies,
    then whatever stayed apart from the largest component with everything else. Null, empty and
    blank texts link with nothing, repeated rows show the same result, an empty table gives an
    empty one, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    sets = saved(_index(docs, words, share, of), "ngram-sets")
    found = sets.where("set_key is not null")
    lowest = found.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "parities")).alias("lowest"))
    first = saved(lowest.select("set_key", "lowest.*"), "distinct-ngram-sets")
    distinct = rows_of(found.select("doc_id", "signatures", "spare"), first)
    kind = F.col("entry").bitwiseAND(3).cast("int")
    spare = F.coalesce(F.get("spare", kind), F.lit(0)).alias("spare")
    # One shuffle of the entries serves their count and the join with it: both need the same rows and columns.
    exploded = distinct.select("doc_id", "spare", F.explode("signatures").alias("entry")).where("entry is not null and doc_id is not null")
    entries = exploded.select("doc_id", "entry", spare).repartition("entry")
    often = entries.groupBy("entry").agg(F.expr("count(doc_id, spare)").alias("sets")).where("sets > 1")
    rank = F.row_number().over(Window.partitionBy("doc_id", "kind").orderBy(F.desc("sets"), "entry"))
    shared = entries.join(often, "entry").withColumn("kind", kind).withColumn("rank", rank)
    kept = saved(shared.where("rank > spare").select("doc_id", "entry"), "shared-entries")
    clusters = saved(components(_candidates(kept, first, share, of)).select("doc_id", F.col("component_id").alias("cluster")), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    clusters = saved(clusters.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))), "clusters")

    parts = F.when(F.col("doc_id") == F.col("cluster"), F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(F.array("part"))
    groups = clusters.select("doc_id", "cluster", F.explode(parts).alias("part")).select("doc_id", F.xxhash64("cluster", "part").alias("group"))
    links = saved(_compared(groups, docs, words, share, of), "ngram-links")
    split = clusters.where("parts > 1")
    if not split.isEmpty():
        labelled = saved(_labelled(split, links), "labelled")
        amounts = labelled.groupBy("cluster", "component_id").count()
        main = amounts.groupBy("cluster").agg(F.max_by("component_id", F.struct("count", "component_id")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
        apart = main.where("all > most").select("cluster", "main", F.ceil((F.col("all") - F.col("most")) / GROUP_ROWS).alias("blocks"))
        open_ = labelled.join(apart, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")))
        every = open_.select("doc_id", "cluster", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
        loose = open_.where("component_id <> main").select(
            "doc_id", "cluster", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "block"
        )
        again = every.unionByName(loose).distinct().select("doc_id", F.xxhash64("cluster", "part", "block").alias("group"))
        links = links.unionByName(saved(_compared(again, docs, words, share, of), "ngram-links"))

    classes = _labelled(first.select("doc_id", "set_key"), links).select("set_key", "component_id")
    return sets.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
