"""Text scores from a context tree over bytes, and from word counts.

The tree predicts each byte of a text, A-Z in lower case, from the ``DEPTH`` bytes before it.
A byte is eight binary choices, and every context of every depth has a Krichevsky-Trofimov
estimate for each of them. Context-tree weighting mixes the estimates along a path by how
well each depth explains the training texts. A byte that never followed a context shares the
chance the context leaves to unseen bytes in proportion to the next shorter context.

Counts and mixing run in Spark; the finished table goes to the scoring tasks in blocks of a
fixed size, one pass over the texts for each block, so the model may outgrow any memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.rows import saved
from barwise.session import ship_library

DEPTH = 4
#: Never part of UTF-8, so it can stand for the end of a text and for what comes before it.
EDGE = 255
END_TOKEN = 1
BLOCK_ROWS = 4_000_000
#: Texts are counted in large runs, which shuffles fewer rows, and scored in small ones: a score
#: needs about a hundred times its bytes in arrays.
COUNT_BYTES, SCORE_BYTES = 4_000_000, 500_000


def _context(code: np.ndarray, depth: int) -> np.ndarray:
    """The key of a context of ``depth`` bytes, latest byte first, from one of ``DEPTH`` bytes."""
    return (code >> (8 * (DEPTH - depth))) | (1 << (8 * depth))


def _chunks(texts: list[str | None], limit: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``limit`` bytes, each with the place of its first text."""
    at, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append((text or "").encode("utf-8", "replace").lower())
        size += len(run[-1])
        if size >= limit:
            yield at, run
            at, run, size = i + 1, [], 0
    if run:
        yield at, run


def _steps(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends: the context's code, the byte, and the text's place."""
    edge = bytes([EDGE])
    stream = np.frombuffer(edge * DEPTH + b"".join(text + edge * DEPTH for text in texts), np.uint8).astype(np.int64)
    lengths = np.array([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    place = np.arange(len(owner)) + owner * (DEPTH - 1) + DEPTH
    code = np.zeros(len(owner), np.int64)
    for back in range(1, DEPTH + 1):
        code = code << 8 | stream[place - back]
    return code, stream[place], owner


def _words(text: bytes) -> np.ndarray:
    import xxhash

    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, texts in _chunks(batch["text"].tolist(), COUNT_BYTES):
            code, byte, _ = _steps(texts)
            words = np.concatenate([np.full(len(texts), END_TOKEN), *map(_words, texts)])
            for part, keys in (("byte", code << 8 | byte), ("word", words)):
                key, n = np.unique(keys, return_counts=True)
                yield pd.DataFrame({"part": part, "key": key, "n": n})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by eight, exact to about twelve digits for positive numbers."""
    shift, y = reduce(np.multiply, [x + i for i in range(8)]), x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


class Level:
    """The contexts of one depth: keys, byte counts and the binary choices inside them."""

    def __init__(self, context: np.ndarray, byte: np.ndarray, n: np.ndarray):
        joint, self.rows = np.unique(context << 8 | byte, return_inverse=True)
        self.context, self.byte = joint >> 8, joint & 255
        counts = np.bincount(self.rows, n)
        bit = np.arange(8)
        prefix = (1 << bit) | (self.byte[:, None] >> (8 - bit))
        self.bits = (self.byte[:, None] >> (7 - bit)) & 1
        self.nodes, node = np.unique((self.context[:, None] << 8) | prefix, return_inverse=True)
        self.node = node.reshape(prefix.shape)
        ones = np.bincount(self.node.ravel(), (counts[:, None] * self.bits).ravel(), len(self.nodes))
        total = np.bincount(self.node.ravel(), np.repeat(counts, 8), len(self.nodes))
        self.one = (ones + 0.5) / (total + 1)
        self.estimate = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1) - math.log(math.pi)

    def weigh(self, below: np.ndarray | None) -> None:
        """Mix the own estimate with ``below``, the summed log chances of the longer contexts."""
        half = math.log(0.5)
        self.chance = self.estimate if below is None else np.logaddexp(self.estimate, below) + half
        self.stop = np.ones(len(self.nodes)) if below is None else np.exp(np.minimum(self.estimate + half - self.chance, 0))

    def mix(self, mixed: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given each node's mixture of shorter contexts and the weight they leave: the same with this
        depth. Sets ``log``, the log10 chance of every byte when a path ends here."""
        last = mixed + rest * self.one
        bits = np.where(self.bits == 1, last[self.node], 1 - last[self.node])
        self.log = np.log10(np.clip(bits, 1e-12, 1)).sum(axis=1)
        return mixed + rest * self.stop * self.one, rest * (1 - self.stop)

    def table(self, shorter: np.ndarray) -> pd.DataFrame:
        """Log chances by key, and under byte 256 the factor for bytes unseen in the context;
        ``shorter`` has the log chance of each row one depth up."""
        contexts, at = np.unique(self.context, return_inverse=True)
        left = np.clip(1 - np.bincount(at, 10**self.log), 1e-9, 1)
        other = np.clip(1 - np.bincount(at, 10**shorter), 1e-9, 1)
        keys = np.r_[self.context << 9 | self.byte, contexts << 9 | 256]
        return pd.DataFrame({"key": keys, "value": np.r_[self.log, np.log10(left / other)]})


def _parent_nodes(level: Level, above: np.ndarray) -> np.ndarray:
    """The place of each node among the sorted nodes of the next shorter context."""
    context = level.nodes >> 8
    return np.searchsorted(above, _shorter(context) << 8 | level.nodes & 255)


def _shorter(context: np.ndarray) -> np.ndarray:
    """The key of a context without its oldest byte."""
    return context >> 8


def _levels(code: np.ndarray, byte: np.ndarray, n: np.ndarray, first: int) -> list[Level]:
    """Levels from depth ``first`` down, weighed from the longest contexts up."""
    levels = [Level(_context(code, depth), byte, n) for depth in range(first, DEPTH + 1)]
    levels[-1].weigh(None)
    for above, level in zip(levels[-2::-1], levels[:0:-1]):
        above.weigh(np.bincount(_parent_nodes(level, above.nodes), level.chance, len(above.nodes)))
    return levels


def _branch_chances(group: pd.DataFrame) -> pd.DataFrame:
    """The log chances at the top of one branch: the contexts that share their latest two bytes."""
    code = group["key"].to_numpy()
    top = _levels(code >> 8, code & 255, group["n"].to_numpy(float), 2)[0]
    return pd.DataFrame({"node": top.nodes, "chance": top.chance})


def context_tree(counts: DataFrame) -> DataFrame:
    """The scoring table (key, value) from counts of (context and byte) keys.

    Branches of contexts that share their latest two bytes are mixed in parallel; only the
    levels above them, at most 257 contexts, are mixed on the driver.
    """
    branch = F.shiftright("key", 8 * (DEPTH - 1))
    chances = counts.groupBy(branch).applyInPandas(_branch_chances, "node bigint, chance double").toArrow().to_pandas().sort_values("node")
    short = counts.groupBy(F.shiftright("key", 8 * DEPTH).alias("latest"), F.col("key").bitwiseAND(F.lit(255)).alias("byte")).agg(F.sum("n").alias("n")).toArrow().to_pandas()
    latest, byte, n = short["latest"].to_numpy(np.int64), short["byte"].to_numpy(np.int64), short["n"].to_numpy(float)
    one, root = Level(latest | 256, byte, n), Level(np.ones_like(latest), byte, n)
    nodes = chances["node"].to_numpy(np.int64)
    one.weigh(np.bincount(np.searchsorted(one.nodes, (nodes >> 16) << 8 | nodes & 255), chances["chance"].to_numpy(float), len(one.nodes)))
    root.weigh(np.bincount(_parent_nodes(one, root.nodes), one.chance, len(root.nodes)))
    mixed, rest = root.mix(np.zeros(len(root.nodes)), np.ones(len(root.nodes)))
    up = _parent_nodes(one, root.nodes)
    mixed, rest = one.mix(mixed[up], rest[up])
    unseen = math.log10(1 / 256)
    tables = [
        root.table(np.full(len(root.byte), unseen)),
        one.table(root.log[np.searchsorted(root.byte, one.byte)]),
    ]
    above = (one.nodes, mixed, rest, one.context << 8 | one.byte, one.log)

    def branch_table(group: pd.DataFrame) -> pd.DataFrame:
        code, rows = group["key"].to_numpy(), []
        nodes, mixed, rest, keys, log = above
        for level in _levels(code >> 8, code & 255, group["n"].to_numpy(float), 2):
            up = _parent_nodes(level, nodes)
            mixed, rest = level.mix(mixed[up], rest[up])
            rows.append(level.table(log[np.searchsorted(keys, _shorter(level.context) << 8 | level.byte)]))
            nodes, keys, log = level.nodes, level.context << 8 | level.byte, level.log
        return pd.concat(rows)

    spark = counts.sparkSession
    top = spark.createDataFrame(pd.concat(tables), "key bigint, value double")
    return counts.groupBy(branch).applyInPandas(branch_table, "key bigint, value double").unionByName(top)


def _found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


def byte_scores(code: np.ndarray, byte: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The log10 chance of each byte after its context, from the longest context that saw it."""
    score, open_ = np.zeros(len(code)), np.arange(len(code))
    for depth in range(DEPTH, -1, -1):
        context = _context(code[open_], depth) << 9
        at, there = _found(context | byte[open_], keys)
        score[open_[there]] += values[at[there]]
        open_, context = open_[~there], context[~there]
        at, known = _found(context | 256, keys)
        score[open_[known]] += values[at[known]]
    score[open_] += math.log10(1 / 256)
    return score


def _block_of(code: np.ndarray | Column, blocks: int):
    """The block of a context: by a hash of its latest two bytes, which all its longer forms share."""
    return (code * 40503 % 65521) % blocks


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by models learned from the rows where ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. Tokens are the
    words between ASCII white space and one end for each text. base_score sums log10 of the
    add-half word frequencies; score is the context tree's log10 chance of the text's bytes
    and its end, from which bits per byte follow. Null texts count as empty and still end.
    Rows with equal ids are read as one document; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    counted = docs.where(training).select("text").mapInPandas(_count, "part string, key bigint, n bigint")
    counts = saved(counted.groupBy("part", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("part = 'word'").select("key", F.col("n").cast("double").alias("value"))
    tree = saved(context_tree(counts.where("part = 'byte'").select("key", "n")), "context-tree")
    distinct, train_tokens = words.agg(F.count("*"), F.coalesce(F.sum("value"), F.lit(0.0))).first()
    blocks = max(1, math.ceil(max(distinct, tree.count()) / BLOCK_ROWS))

    # a tree key is a marker bit, the context's bytes, and nine bits for the byte
    depth = F.floor((F.length(F.bin("key")) - 10) / 8).cast("int")
    latest = F.expr("shiftright(key, 9 + 8 * (_depth - 2)) & 65535")
    tree = tree.withColumn("_depth", depth).withColumn("block", F.when(F.col("_depth") >= 2, _block_of(latest, blocks)))
    scored = None
    for block in range(blocks):
        own = words.where(F.pmod("key", F.lit(blocks)) == block), tree.where((F.col("block") == block) | F.col("block").isNull())
        arrays = []
        for rows in own:
            table = rows.select("key", F.col("value").cast("float").alias("value")).toArrow().to_pandas()
            order = np.argsort(table["key"].to_numpy(np.int64))
            arrays += [table["key"].to_numpy(np.int64)[order], table["value"].to_numpy(np.float32)[order]]
        part = docs.select("doc_id", "text").mapInPandas(
            _scorer(spark.sparkContext.broadcast(arrays), block, blocks),
            "doc_id bigint, n_tokens bigint, n_known bigint, known_score double, score double",
        )
        scored = part if scored is None else scored.unionByName(part)
    sums = scored.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "known_score", "score")])
    base = F.col("known_score") + (F.col("n_tokens") - F.col("n_known")) * math.log10(0.5) - F.col("n_tokens") * math.log10(train_tokens + 0.5 * (distinct + 1))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(int(train_tokens)).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")


def _scorer(model, block: int, blocks: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts, keys, values = model.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, texts in _chunks(batch["text"].tolist(), SCORE_BYTES):
                code, byte, owner = _steps(texts)
                if blocks > 1:
                    mine = _block_of(code >> (8 * (DEPTH - 2)), blocks) == block
                    code, byte, owner = code[mine], byte[mine], owner[mine]
                steps, place = np.unique(code << 8 | byte, return_inverse=True)  # most repeat, and sorted keys are found faster
                total = np.bincount(owner, byte_scores(steps >> 8, steps & 255, keys, values)[place], len(texts))
                rows = []
                for text in texts:
                    tokens = np.append(_words(text), END_TOKEN)
                    at, known = _found(tokens, words)
                    rows.append((len(tokens) if block == 0 else 0, int(known.sum()), float(np.log10(counts[at[known]] + 0.5, dtype=float).sum())))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "known_score"])
                yield out.assign(doc_id=ids[first : first + len(texts)], score=total)[["doc_id", "n_tokens", "n_known", "known_score", "score"]]

    return score
