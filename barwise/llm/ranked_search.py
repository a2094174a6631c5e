"""Ranked lexical search by the Best Position Algorithm.

Documents are dealt into blocks. A block has an impact list for each query term: its documents
by falling contribution to the score. A query reads its lists from the top and looks every new
document up in all of them at once, which also tells where in each list that document stands.
The best position of a list is the end of its unbroken run of seen places, and no unseen
document can score more than the sum of the contributions just behind it. Reading stops once this sum
lies strictly below the k-th best score, so that ties are settled too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.rows import saved
from barwise.session import ship_library

BLOCK_DOCS = 20_000
#: Queries are searched together as long as they have no more terms than this.
BLOCK_TERMS = 200_000
STEP = 32
#: Digits, letters (A-Z in lower case) and everything beyond ASCII make terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


class ImpactLists:
    """The impact lists of a block of documents."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """One entry for each document (a number from 0) and term it holds."""
        self.documents = int(owners.max()) + 1 if len(owners) else 0
        ranked = np.lexsort((owners, -impacts, terms))
        self.owners, self.impacts, terms = owners[ranked], impacts[ranked], terms[ranked]
        self.names, self.starts = np.unique(terms, return_index=True)
        self.stops = np.append(self.starts[1:], len(terms))
        # the same entries by term and document: where to look a document up
        self.by_document = np.lexsort((self.owners, terms))
        self.in_order = self.owners[self.by_document]

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best for distinct terms, and their scores."""
        at = np.searchsorted(self.names, query)
        at = at[(at < len(self.names)) & (self.names[np.minimum(at, len(self.names) - 1)] == query)] if len(self.names) else at[:0]
        lists = [(int(self.starts[i]), int(self.stops[i])) for i in at]
        seen = [np.zeros(stop - start + 1, bool) for start, stop in lists]
        positions, known = [0] * len(lists), np.zeros(self.documents, bool)
        found, scores, depth, step = [], [], 0, STEP
        while lists:
            read = np.concatenate([self.owners[start + depth : min(start + depth + step, stop)] for start, stop in lists])
            new = np.unique(read[~known[read]])
            known[new] = True
            total = np.zeros(len(new), np.int64)
            for i, (start, stop) in enumerate(lists):
                place = self.by_document[start + np.minimum(np.searchsorted(self.in_order[start:stop], new), stop - start - 1)]
                held = self.owners[place] == new
                total += np.where(held, self.impacts[place], 0)
                seen[i][place[held] - start] = True
                positions[i] += int(np.argmin(seen[i][positions[i] :]))
            found.append(new)
            scores.append(total)
            depth, step = depth + step, step * 2
            beyond = [int(self.impacts[start + at]) if start + at < stop else 0 for at, (start, stop) in zip(positions, lists)]
            reached = np.concatenate(scores)
            if not any(beyond) or len(reached) >= k and np.partition(reached, -k)[-k] > sum(beyond):
                break
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found), np.concatenate(scores)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Queries with their distinct terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block: list[tuple[int | None, set[bytes]]] = []
    held = 0
    for row in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        terms = set(terms_of(row["text"]))
        if block and block[-1][0] == row["item_id"]:
            block[-1][1].update(terms)
        else:
            if held > BLOCK_TERMS:
                yield block
                block, held = [], 0
            block.append((row["item_id"], terms))
        held += len(terms)
    if block:
        yield block


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with any term: doc_id, length (its terms), and number and count of each query term."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                if words:
                    held = [(known[word], n) for word, n in Counter(words).items() if word in known]
                    rows.append((doc_id, len(words), [number for number, _ in held], [n for _, n in held]))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*[terms for _, terms in queries])))}
    counted = saved(_term_counts(docs, numbers), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    asked = [(item, np.array(sorted(numbers[term] for term in terms), np.int64)) for item, terms in queries]
    shared = spark.sparkContext.broadcast((weights, asked))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, asked = shared.value

        def results(block: pd.DataFrame) -> pd.DataFrame:
            sizes = block["terms"].map(len).to_numpy(np.int64)
            owners = np.repeat(np.arange(len(block)), sizes)
            terms, tf = (np.concatenate([*block[name], np.zeros(0, np.int64)]).astype(np.int64) for name in ("terms", "counts"))
            norm = 10 + 90 * block["length"].to_numpy(np.int64) * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[owners]))
            lists, ids, rows = ImpactLists(owners, terms, impacts), block["doc_id"].to_numpy(), []
            for item, query in asked:
                found, scores = lists.best(query, k)
                for i in np.lexsort((ids[found], -scores))[:k]:
                    if scores[i] > 0:
                        rows.append((item, ids[found[i]], scores[i]))
            out = pd.DataFrame(rows, columns=["item_id", "doc_id", "score"])
            return out.astype({"item_id": "Int64", "doc_id": "int64", "score": "int64"})

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK_DOCS:
                yield results(pd.concat(held, ignore_index=True))
                held, size = [], 0
        if size:
            yield results(pd.concat(held, ignore_index=True))

    return counted.mapInPandas(search, "item_id bigint, doc_id bigint, score bigint")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query: item_id, rank (from 1), doc_id, score.

    ``queries`` has item_id and text; rows with an equal item_id, null too, are one query. A term
    counts once in a query. Rare terms weigh more, repeats in a document add less and less, and
    long documents need more of them; all scores are whole numbers. Equal scores go by doc_id, and
    only scores above 0 count. Null and empty texts hold nothing, repeated rows are documents of
    their own, empty tables give an empty result, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in _query_blocks(queries):
        found = found.unionByName(saved(_search_block(docs, block, k), "block-results"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
