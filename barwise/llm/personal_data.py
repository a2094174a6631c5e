"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The field then labels
the other tokens that hold a digit or an at sign, and those that repeat the part of a found
address before its at sign (a plain word there, as in support@, links nothing): neighbouring tokens share a potential, and
so do distant tokens that repeat each other or a part of each other. Loopy message passing
carries a found label to the document's other mentions of the same data, such as an address
without its domain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import ship_library

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
ROUNDS = 8
MIN_KEY = 6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_SIGNAL = re.compile(r"[0-9@]")
_TOKEN_END = re.compile(r"\S*")
_CORE = re.compile(r"[^\W_](?:\S*[^\W_])?")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address by address from its at sign, so that long runs of letters cost no more than their length."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _octets(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(kind, start, end) in code points: what the patterns find, and what fails its check."""
    found: list[Span] = [(0, *span) for span in _emails(text)]
    failed: list[Span] = []
    if _DIGITS.search(text):
        for match in _IP.finditer(text):
            (found if _octets(match[0]) else failed).append((1, *match.span()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if len(digits) >= 16:
                (found if len(digits) <= 19 and luhn(digits) else failed).append((2, *match.span()))
        for match in _PHONE.finditer(text):
            digits = len(_DIGITS.findall(match[0]))
            (found if 8 <= digits <= 15 else failed).append((3, *match.span()))
    return found, failed


def signal_tokens(text: str) -> list[tuple[int, int]]:
    """The tokens between white space that hold a digit or an at sign, without the signs around them."""
    tokens, last = [], 0
    match = _SIGNAL.search(text)
    while match:
        start = match.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = end = _TOKEN_END.match(text, match.end()).end()
        while not text[start].isalnum() and start < match.start():
            start += 1
        while end > match.end() and not text[end - 1].isalnum():
            end -= 1
        tokens.append((start, end))
        match = _SIGNAL.search(text, last)
    return tokens


def _shape(token: str) -> str:
    """Letters as a, digits as their number up to 20, signs as they are; at most 40 characters of them."""
    runs = re.findall(r"[0-9]+|[^\W0-9_]+|.", token[:200], re.S)
    return "".join(str(min(len(r), 20)) if r[0] in "0123456789" else "a" if r[0].isalpha() else r for r in runs)[:40]


def _keys(token: str) -> set[str]:
    """What links a token to its other mentions: itself and the part before an at sign, unless a plain word."""
    token = token.lower()
    return {key for key in (token, token.partition("@")[0]) if len(key) >= MIN_KEY and not key.isalpha()}


def repeated_names(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """The tokens without digits that repeat the part of a found address before its at sign."""
    names = {key for kind, start, end in found if kind == 0 for key in _keys(text[start:end]) if not _SIGNAL.search(key)}
    return [match.span() for match in _CORE.finditer(text) if match[0].lower() in names] if names else []


@dataclass
class Graph:
    """Tokens of many documents as nodes: document, place, observed label (-1: none), shape; and linked pairs."""

    owner: list[int]
    spans: list[tuple[int, int]]
    seen: list[int]
    shapes: list[str]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]

    def unlabelled_repeats(self) -> list[bool]:
        """Which nodes no pattern labels though they repeat found data."""
        found = [0 <= label < OTHER for label in self.seen]
        for a, b in self.skip + self.skip[::-1]:
            found[a] = found[b] = found[a] or found[b]
        return [label < 0 and repeat for label, repeat in zip(self.seen, found)]


def build_graph(texts: list[str], found: list[tuple[list[Span], list[Span]]]) -> Graph:
    """The tokens of all texts and their links.

    A repeated token is linked to the mention before it, so links grow with the tokens, not
    with their square. Tokens under six characters outside all patterns count as no data.
    """
    graph = Graph([], [], [], [], [], [])
    for owner, (text, (good, bad)) in enumerate(zip(texts, found)):
        tokens = sorted(signal_tokens(text) + repeated_names(text, good))
        observed = sorted([(start, end, kind) for kind, start, end in good] + [(start, end, OTHER) for _, start, end in bad])
        latest: dict[str, int] = {}
        ahead, first = 0, len(graph.owner)
        touching: list[tuple[int, int, int]] = []
        for start, end in tokens:
            while ahead < len(observed) and observed[ahead][0] < end:
                touching.append(observed[ahead])
                ahead += 1
            touching = [span for span in touching if span[1] > start]
            over = [kind for _, _, kind in touching]
            node = len(graph.owner)
            graph.owner.append(owner)
            graph.spans.append((start, end))
            graph.seen.append(min(over, default=OTHER if end - start < MIN_KEY else -1))
            graph.shapes.append(_shape(text[start:end]))
            if node > first and start - graph.spans[node - 1][1] <= 3:
                graph.chain.append((node - 1, node))
            addresses = [text[begin:stop] for begin, stop, kind in touching if kind == 0]
            for key in set().union(*map(_keys, [text[start:end], *addresses])):
                if key in latest and latest[key] != node:
                    graph.skip.append((latest[key], node))
                latest[key] = node
    return graph


@dataclass(frozen=True)
class FieldModel:
    """Log potentials: of a shape's labels, of neighbours' labels and of repeated tokens' labels."""

    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def labels(self, graph: Graph) -> np.ndarray:
        """The likeliest label of every node after ``ROUNDS`` rounds of message passing."""
        nodes = np.array([self.shapes.get(shape, self.unseen) for shape in graph.shapes]).reshape(-1, OTHER + 1)
        # patterns label whole data only, so a shape they never label says nothing against a repeat
        repeats = np.flatnonzero(graph.unlabelled_repeats())
        nodes[repeats] = np.maximum(nodes[repeats], self.unseen)
        seen = np.array(graph.seen, np.int64)
        nodes[seen >= 0] = -1e9  # out of reach of any number of linked tokens
        nodes[seen >= 0, seen[seen >= 0]] = 0.0
        pairs = np.array(graph.chain + graph.skip, np.int64).reshape(-1, 2)
        tables = np.concatenate([np.repeat(self.chain[None], len(graph.chain), 0), np.repeat(self.skip[None], len(graph.skip), 0)])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.r_[len(pairs) : 2 * len(pairs), : len(pairs)]
        messages, beliefs = np.zeros((len(source), OTHER + 1)), nodes
        for _ in range(ROUNDS if len(pairs) else 0):
            sent = (beliefs[source] - messages[back])[:, :, None] + tables
            top = sent.max(axis=1)
            fresh = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
            beliefs = nodes.copy()
            np.add.at(beliefs, target, messages)
        return beliefs.argmax(axis=1)


def fit_field(docs: DataFrame, max_docs: int = 20_000) -> FieldModel:
    """Learn the potentials from the pattern labels of at most ``max_docs`` documents, drawn by a hash of their ids.

    Potentials are log ratios of smoothed counts: labels by shape, and label pairs of
    neighbouring and of repeated tokens against what independent labels would give. Repeats of
    found data that no pattern labels are left out, as their labels are not known.
    """
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            graph = build_graph(texts, [pattern_spans(text) for text in texts])
            label = [seen if seen >= 0 else OTHER for seen in graph.seen]
            unknown = graph.unlabelled_repeats()
            counts = Counter(("shape", shape, k, 0) for shape, k, u in zip(graph.shapes, label, unknown) if not u)
            for part, pairs in (("chain", graph.chain), ("skip", graph.skip)):
                counts.update((part, "", label[a], label[b]) for a, b in pairs if not (unknown[a] or unknown[b]))
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["part", "shape", "one", "two", "n"])

    drawn = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").mapInPandas(count, "part string, shape string, one int, two int, n bigint")
    shapes: dict[str, np.ndarray] = {}
    pairs = {"chain": np.ones((OTHER + 1, OTHER + 1)), "skip": 0.01 + 10 * np.eye(OTHER + 1)}
    for part, shape, one, two, n in rows.groupBy("part", "shape", "one", "two").agg(F.sum("n")).collect():
        if part == "shape":
            shapes.setdefault(shape, np.zeros(OTHER + 1))[one] += n
        else:
            pairs[part][one, two] += n
            pairs[part][two, one] += n
    prior = np.array([0.05] * OTHER + [0.8])
    logs = {part: np.log(table / np.sqrt(np.outer(table.sum(1), table.sum(0)))) for part, table in pairs.items()}
    learned = {shape: np.log((counts + prior) / (counts.sum() + 1)) for shape, counts in shapes.items()}
    return FieldModel(learned, np.log(prior), np.clip(logs["chain"], -1, 1), np.clip(logs["skip"], -8, 0))


def find_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end, added).

    Places count code points, ends exclusive; ``added`` marks what the field found beyond the
    patterns, never over a span of theirs. Null and empty texts have no spans; repeated rows
    each get a row; an empty table gives an empty result and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            found = [pattern_spans(text) for text in texts]
            graph = build_graph(texts, found)
            spans = [[(kind, start, end, False) for kind, start, end in good] for good, _ in found]
            for node, label in enumerate(shared.value.labels(graph)):
                if label != OTHER and graph.seen[node] < 0:
                    spans[graph.owner[node]].append((int(label), *graph.spans[node], True))
            named = [[{"kind": KINDS[k], "start": s, "end": e, "added": a} for k, s, e, a in sorted(row)] for row in spans]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": named})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id bigint, spans array<struct<kind:string,start:int,end:int,added:boolean>>")
