"""Token sequences of fixed length with no padding, by cutting-stock column generation.

Documents are cut at every full sequence. What remains of each is shorter than a sequence,
and a linear program over the histogram of these lengths chooses patterns of lengths that
fill a sequence exactly. Each pattern is priced by a knapsack over the program's dual values.
Patterns are rounded to whole numbers and given to the remainders by their rank within their
length. Remainders that no pattern takes are laid end to end and cut at sequence borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.rows import number_within, saved
from barwise.session import ship_library

PIECES = "piece bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary"
FLUSH_TOKENS = 2_000_000


def best_fills(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each total up to ``capacity``, the highest value of lengths that sum to it (minus
    infinity if none do), and the index of one length in that sum."""
    best, last = np.full(capacity + 1, -np.inf), np.zeros(capacity + 1, np.int64)
    best[0], fits = 0.0, np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        totals = best[room - lengths[: fits[room]]] + values[: fits[room]]
        last[room] = at = totals.argmax()
        best[room] = totals[at]
    return best, last


def new_patterns(lengths: np.ndarray, duals: np.ndarray, capacity: int) -> list[np.ndarray]:
    """The best pattern around each length, most valuable first, where its value is positive.

    A hundredth of a token is taken off each item, so that few long remainders win ties.
    """
    values = duals - 0.01
    best, last = best_fills(lengths, values, capacity)
    totals = values + best[capacity - lengths]
    found: dict[bytes, np.ndarray] = {}
    for first in np.argsort(-totals, kind="stable"):
        if not totals[first] > 1e-6:
            break
        pattern, room = np.zeros(len(lengths), np.int64), capacity - lengths[first]
        pattern[first] = 1
        while room:
            pattern[last[room]] += 1
            room -= lengths[last[room]]
        found.setdefault(pattern.tobytes(), pattern)
    return list(found.values())


def choose_patterns(demand: dict[int, int], capacity: int, tolerance: float = 0.002, refresh: int = 100) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths that sum to ``capacity``, and how many sequences each one makes.

    The program minimises the tokens outside patterns, starting from none inside. Columns are
    generated until none helps, a whole round of them moves less than a thousandth of the
    tokens inside, or at most ``tolerance`` of the tokens stay outside: many histograms have
    too few short lengths to fill every sequence exactly. After every ``refresh``
    pivots a step of Newton's method mends the inverse of the basis, so that rounding errors do
    not build up, and a column that no row of the basis limits, which only such errors can
    cause, is passed over.
    """
    lengths = np.array(sorted(k for k in demand if 0 < k < capacity), np.int64)
    if not len(lengths):
        return []
    whole_amount = np.array([demand[k] for k in lengths.tolist()], np.int64)
    # a little more of each length breaks the ties on which the program would stand still
    amount = whole_amount + 0.2 * np.random.default_rng(0).random(len(lengths))
    basis, inverse = np.eye(len(lengths)), np.eye(len(lengths))
    level, cost, duals = amount.copy(), lengths.astype(float), lengths.astype(float)
    columns: list[np.ndarray | None] = [None] * len(lengths)
    total = outside = float(lengths @ amount)
    pivots, before = 0, np.inf
    while outside > tolerance * total and before - outside > 0.001 * total:
        before = outside
        for pattern in new_patterns(lengths, duals, capacity):
            gain = duals @ pattern
            if gain <= 0.05:
                continue
            step = inverse @ pattern
            ratios = np.full(len(lengths), np.inf)
            np.divide(level, step, out=ratios, where=step > 1e-7)
            leaves = int(ratios.argmin())
            if not np.isfinite(ratios[leaves]):
                continue
            level = np.maximum(level - ratios[leaves] * step, 0.0)
            level[leaves], cost[leaves], columns[leaves], basis[:, leaves] = ratios[leaves], 0.0, pattern, pattern
            row = inverse[leaves] / step[leaves]
            rows, across = np.flatnonzero(np.abs(step) > 1e-12), np.flatnonzero(np.abs(row) > 1e-12)
            inverse[np.ix_(rows, across)] -= np.outer(step[rows], row[across])
            inverse[leaves] = row
            duals -= gain * row
            pivots += 1
            if pivots % refresh == 0:
                inverse = 2 * inverse - inverse @ (basis @ inverse)
                level, duals = np.maximum(inverse @ amount, 0.0), cost @ inverse
        outside = float(cost @ level)
    left, chosen = whole_amount.copy(), []
    found = [(level[i] % 1, level[i], p) for i, p in enumerate(columns) if p is not None]
    for _, times, pattern in sorted(found, key=lambda x: -x[0]):
        used = pattern > 0
        whole = min(int(np.ceil(times - 1e-6)), int((left[used] // pattern[used]).min()))
        if whole > 0:
            left -= whole * pattern
            chosen.append(({int(n): int(k) for n, k in zip(lengths[used], pattern[used])}, whole))
    return chosen


def fitting_patterns(counts: DataFrame, capacity: int) -> list[tuple[dict[int, int], int]]:
    """:func:`choose_patterns` for a table of length and count, worked out in one Spark task.

    The table has at most ``capacity`` rows, whatever the corpus.
    """

    def choose(histogram: pd.DataFrame) -> pd.DataFrame:
        demand = dict(zip(histogram["length"].tolist(), histogram["count"].tolist()))
        rows = [(list(pattern), list(pattern.values()), times) for pattern, times in choose_patterns(demand, capacity)]
        return pd.DataFrame(rows, columns=["lengths", "copies", "times"])

    ship_library(counts.sparkSession)
    rows = counts.groupBy().applyInPandas(choose, "lengths array<bigint>, copies array<bigint>, times bigint").collect()
    return [(dict(zip(row["lengths"], row["copies"])), row["times"]) for row in rows]


def tokenize(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, ``end_id`` last, in pieces of at most ``capacity``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Ids are little-endian
    unsigned 32-bit numbers; ``piece`` numbers the pieces of this run.
    """
    ship_library(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zlib

        from pyspark import TaskContext

        from barwise.llm.tokens import encoder

        encode, names = encoder(definition.value), [c.split()[0] for c in PIECES.split(", ")]
        piece, rows, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity].tobytes()
                    rows.append((piece, doc_id, start, len(part) // 4, len(ids), zlib.crc32(part), part))
                    piece += 1
                held += len(ids)
                if held > FLUSH_TOKENS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def _tail(tokens: int) -> list[int]:
    """Powers of two that sum to ``tokens``, largest first."""
    return [1 << bit for bit in reversed(range(tokens.bit_length())) if tokens >> bit & 1]


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``capacity`` tokens.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens,
    sequence_id, offset (place in the sequence), and with ``with_ids`` the ids themselves.
    A document ends with ``end_id``; a null text counts as empty and has only that. Every
    sequence is full, except at most ten at the end whose lengths are powers of two.
    Repeated rows are packed like different documents; an empty table gives an empty result,
    and other columns are ignored. The scheduler on the driver sees only the number of
    remainders of each length.
    """
    spark = docs.sparkSession
    pieces = saved(tokenize(docs, tokenizer, capacity, end_id), "pieces")
    small = pieces.select("piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens")
    counts = saved(pieces.groupBy("length").count(), "piece-lengths")
    demand = {row["length"]: row["count"] for row in counts.collect()}

    patterns = [({capacity: 1}, demand.get(capacity, 0)), *fitting_patterns(counts, capacity)]
    slots, taken, sequence = [], dict.fromkeys(demand, 0), 0
    for pattern, times in patterns:
        offset = 0
        for length, copies in pattern.items():
            for _ in range(copies if times else 0):
                slots.append((length, taken[length], taken[length] + times, sequence, offset))
                taken[length] += times
                offset += length
        sequence += times
    loose, position = [], 0
    for length, count in sorted(demand.items()):
        loose.append((length, taken[length], position))
        position += (count - taken[length]) * length
    tail = _tail(position % capacity)
    borders = np.cumsum([position - position % capacity, *tail]).tolist()

    numbered = saved(number_within(small, ["length"], "piece", "rank", sum(demand.values())), "ranked-pieces")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    slot = _table(spark, slots, "slot_length bigint, first bigint, end bigint, first_sequence bigint, offset bigint")
    whole = numbered.join(slot, (F.col("length") == F.col("slot_length")) & inside).select(
        "piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset", F.lit(0).alias("skip"),
    )

    at = F.col("position") + (F.col("rank") - F.col("taken")) * F.col("length")
    laid = numbered.join(_table(spark, loose, "length bigint, taken bigint, position bigint"), "length").where("rank >= taken").withColumn("at", at)
    stop, full = F.col("at") + F.col("length"), F.lit(borders[0])
    multiple = (F.floor(F.col("at") / capacity) + 1) * capacity
    ends = F.array_distinct(F.concat(F.array(F.least(multiple, full)), F.array(*[F.lit(b) for b in borders]), F.array(stop)))
    ends = F.array_sort(F.filter(ends, lambda b: (b > F.col("at")) & (b <= stop)))
    parts = laid.withColumn("ends", ends).select("*", F.posexplode("ends").alias("i", "until"))
    begin = F.when(F.col("i") == 0, F.col("at")).otherwise(F.get("ends", F.col("i") - 1))
    late = F.size(F.filter(F.array(*[F.lit(b) for b in borders]), lambda b: b <= F.col("begin")))
    number = F.when(F.col("begin") < full, F.floor(F.col("begin") / capacity)).otherwise(F.lit(borders[0] // capacity) + late - 1)
    border = F.when(F.col("begin") < full, F.col("begin") % capacity).otherwise(
        F.col("begin") - F.get(F.array(*[F.lit(b) for b in borders]), F.greatest(late - 1, F.lit(0)))
    )
    cut = parts.withColumn("begin", begin).select(
        "piece", "doc_id", "start", (F.col("until") - F.col("begin")).alias("length"), "doc_tokens",
        (number + sequence).alias("sequence_id"), border.alias("offset"), (F.col("begin") - F.col("at")).cast("int").alias("skip"),
    )
    ids = F.substring("ids", F.col("skip") * 4 + 1, (F.col("length") * 4).cast("int"))
    stored = pieces.select("piece", "ids")
    cut = cut.join(pieces.where(F.col("length") < capacity).select("piece", "ids"), "piece").withColumn("ids", ids).withColumn("ids_crc32", F.crc32("ids"))
    if with_ids:
        whole = whole.join(stored, "piece")
    names = ["doc_id", (F.col("start") + F.col("skip")).alias("start"), "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return whole.select(*names).unionByName(cut.select(*names))
