"""Text quality by nearest-neighbour voting in a latent-semantic space.

Labelled texts become counts of character-shape sequences and of words, the words weighted
by how few texts hold them. A truncated singular value decomposition of each turns these into
short vectors, in which form and wording weigh the same, and a new text takes the similarity-weighted
vote of the labelled vectors closest to it. A bounded number of vectors is kept; every other
labelled text adds its vote to the one closest to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from barwise.llm.ngram_join import rows_of
from barwise.session import ship_library

SHAPE_CELLS = 1024
WORD_CELLS = 2048
FEATURES = SHAPE_CELLS + WORD_CELLS
BLOCK_BYTES = 2_000_000
BLOCK_ROWS = 256


def _shapes() -> np.ndarray:
    """A code for each byte: letters, digits and bytes beyond ASCII share one each, signs keep their own."""
    codes = np.arange(256)
    for code, members in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256))):
        codes[list(members)] = code
    return codes.astype(np.uint64)


SHAPES = _shapes()
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def text_counts(texts: list[str]) -> np.ndarray:
    """Log counts, one row for each text: a unit vector of hashed runs of four byte shapes and
    of the words that repeat the word before them, and beside it one of hashed words, A-Z in
    lower case. A text under four bytes is padded with blanks; an empty one gives zeros."""
    import xxhash

    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        if not data:
            continue
        codes = SHAPES[np.frombuffer(data.ljust(4), np.uint8)]
        runs = codes[:-3] << np.uint64(24) | codes[1:-2] << np.uint64(16) | codes[2:-1] << np.uint64(8) | codes[3:]
        cells = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 10)
        out[row, :SHAPE_CELLS] = np.bincount(cells.astype(np.int64), minlength=SHAPE_CELLS)
        words = text.split()
        out[row, 0] += 4 * sum(map(str.__eq__, words, words[1:]))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, _WORD.findall(data.lower())), np.uint64)
        out[row, SHAPE_CELLS:] = np.bincount((hashes % np.uint64(WORD_CELLS)).astype(np.int64), minlength=WORD_CELLS)
    np.log1p(out, out=out)
    for part in (out[:, :SHAPE_CELLS], out[:, SHAPE_CELLS:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return out


def latent_axes(products: np.ndarray, axes: int) -> np.ndarray:
    """The directions in which centred rows differ most, as columns, from the products of their features."""
    _, vectors = np.linalg.eigh(products)
    return vectors[:, -axes:].astype(np.float32)


def latent_space(counts: np.ndarray, axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and axes (half for shapes, half for words) of half-precision rows of :func:`text_counts`.

    The rows are read in blocks, so that no second copy of them is ever held.
    """
    total, holders = np.zeros(FEATURES), np.zeros(FEATURES)
    parts = slice(0, SHAPE_CELLS), slice(SHAPE_CELLS, FEATURES)
    products = [np.zeros((part.stop - part.start,) * 2) for part in parts]
    for at in range(0, len(counts), BLOCK_ROWS):
        block = counts[at : at + BLOCK_ROWS].astype(np.float32)
        total += block.sum(axis=0)
        holders += (block > 0).sum(axis=0)
        for part, product in zip(parts, products):
            product += block[:, part].T @ block[:, part]
    rows = max(len(counts), 1)
    mean = total / rows
    rarity = np.log((len(counts) + 1) / (holders[parts[1]] + 1))
    both = np.zeros((FEATURES, 2 * axes), np.float32)
    for part, product in zip(parts, products):
        product -= rows * np.outer(mean[part], mean[part])
    products[1] *= np.outer(rarity, rarity)
    both[parts[0], :axes] = latent_axes(products[0], axes)
    both[parts[1], axes:] = rarity[:, None] * latent_axes(products[1], axes)
    return mean.astype(np.float32), both


@dataclass(frozen=True)
class QualityModel:
    """Mean and axes of the latent space (half for shapes, half for words), the kept vectors in it,
    and for each the mean label and the number of the labelled texts that vote there."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = ((counts - self.mean) @ self.axes).reshape(len(counts), 2, self.axes.shape[1] // 2)
        latent /= np.maximum(np.linalg.norm(latent, axis=2, keepdims=True), 1e-9) * np.sqrt(2)
        return latent.reshape(len(counts), self.axes.shape[1])

    def closest(self, texts: list[str]) -> np.ndarray:
        """The number of the kept vector closest to each text."""
        blocks = [texts[at : at + BLOCK_ROWS] for at in range(0, len(texts), BLOCK_ROWS)]
        return np.concatenate([(self.project(text_counts(block)) @ self.vectors.T).argmax(axis=1) for block in blocks])

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance of label 1 for each text, by the votes of its nearest labelled texts."""
        scores = np.full(len(texts), np.average(self.labels, weights=self.votes) if len(self.labels) else 0.5)
        if len(self.labels) == 0:
            return scores
        near = min(self.neighbours, len(self.labels))
        for at in range(0, len(texts), BLOCK_ROWS):
            block = texts[at : at + BLOCK_ROWS]
            cosines = self.project(text_counts(block)) @ self.vectors.T
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, best, axis=1), 0) ** 4 * self.votes[best].astype(np.float32) + 1e-9
            votes = (weights * self.labels[best]).sum(axis=1) / weights.sum(axis=1)
            written = np.array([bool(text) for text in block])
            scores[at : at + len(block)][written] = votes[written]
        return np.clip(scores, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000, axes: int = 48, neighbours: int = 25) -> QualityModel:
    """Fit on all labelled documents.

    The latent space is that of at most ``max_labelled`` of them, drawn by a hash of their
    ids, whose vectors are kept. Each of the others adds its label to the closest vector.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in either are left
    out, and an id labelled twice takes its higher label; a document that occurs twice is
    learned twice. Without labelled documents every score is 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = text_counts(batch["text"].fillna("").tolist()).astype(np.float16)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "counts": [row.tobytes() for row in counts]})

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("doc_id")
        counts = np.frombuffer(b"".join(sample["counts"]), np.float16).reshape(-1, FEATURES)
        labels = sample["quality"].to_numpy(np.float64)
        del sample["counts"]
        mean, both = latent_space(counts, axes)
        blank = QualityModel(mean, both, np.zeros((0, 2 * axes), np.float32), labels, np.ones(len(labels)), neighbours)
        blocks = [blank.project(counts[at : at + BLOCK_ROWS].astype(np.float32)) for at in range(0, len(counts), BLOCK_ROWS)]
        return pd.DataFrame({"mean": [mean.tobytes()], "axes": [both.tobytes()], "vectors": [np.concatenate(blocks).tobytes()], "labels": [labels.tobytes()]})

    # One task fits the model on the bounded sample, and only the latent vectors come to the driver.
    counted = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").mapInPandas(count, "doc_id bigint, quality double, counts binary")
    fitted = counted.groupBy().applyInPandas(fit, "mean binary, axes binary, vectors binary, labels binary").first()
    if fitted is None:
        nothing = np.zeros((0, 2 * axes), np.float32)
        return QualityModel(np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 2 * axes), np.float32), nothing, np.zeros(0), np.zeros(0), neighbours)
    mean, both, vectors = (np.frombuffer(fitted[name], np.float32) for name in ("mean", "axes", "vectors"))
    labelled = np.frombuffer(fitted["labels"], np.float64)
    model = QualityModel(mean, both.reshape(FEATURES, -1), vectors.reshape(-1, 2 * axes), labelled, np.ones(len(labelled)), neighbours)
    others = known.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_anti")
    return model if others.isEmpty() else _with_votes(model, docs, others)


def _with_votes(model: QualityModel, docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model with the labels (doc_id, quality) of further documents added to their closest vectors."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "place": shared.value.closest(batch["text"].fillna("").tolist())})

    # The texts stay where they are read; only their places meet the labels.
    placed = rows_of(docs.select("doc_id", "text"), labels).mapInPandas(place, "doc_id bigint, place bigint").join(labels, "doc_id")
    added = placed.groupBy("place").agg(F.sum("quality").alias("good"), F.count("*").alias("texts")).toPandas()
    good, votes = model.labels * model.votes, model.votes.copy()
    good[added["place"]] += added["good"]
    votes[added["place"]] += added["texts"]
    return replace(model, labels=good / votes, votes=votes)


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """The score of column ``text`` of ``docs``, from 0 to 1; null counts as empty, and an
    empty text gets the share of good labels."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.fillna("").tolist()))

    return score(F.col("text"))
