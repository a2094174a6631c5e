"""Spelling variants by a variable-length gram index.

Every word is cut into one gram for each of its letters. A gram starts at two letters and
grows while it is too frequent to tell words apart, so that common endings get long grams and
rare letter pairs stay short. One changed letter spoils only the grams that cover it, and the
largest such number, counted for each word, says how many of its rarest grams must be looked
up to be sure of meeting every near word. Words that meet are verified letter by letter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.rows import saved
from barwise.session import ship_library

MIN_LETTERS = 6
MIN_COUNT = 5
#: A letter lies in at most this many grams, fewer than the grams of the shortest word.
MAX_GRAM = MIN_LETTERS - 1
#: Grams in more words than this grow by a letter; the dictionary keeps at most ``MAX_GRAM`` * 2**16 frequent ones.
FREQUENT, DICTIONARY = 16, 1 << 16
END = "$"
SLIPS = 199
#: Latin letters of one byte keep their code, A-Z in lower case; everything else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case, one Latin-1 byte a letter."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def with_slip(doc_id: int, run: bytes) -> bytes:
    """The run, or in one of ``SLIPS`` cases the run without one letter, drawn by a checksum.

    This plants known misspellings at a steady rate, by which the grouping can be judged.
    """
    draw = zlib.crc32(b"%d:" % doc_id + (run if run.isascii() else run.decode("latin-1").encode()))
    if draw % SLIPS:
        return run
    at = draw % len(run)
    return run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, slips: bool = False) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences: word, n."""
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for run, n in Counter(letter_runs(text or "")).items():
                    word = with_slip(doc_id, run) if slips else run
                    if len(word) >= MIN_LETTERS:
                        seen[word] += n
            if len(seen) > 500_000:
                yield pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())})
                seen.clear()
        if seen:  # a task without rows: an empty text column cannot be passed on
            yield pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())})

    counted = docs.select("doc_id", "text").mapInPandas(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of two to ``MAX_GRAM`` letters that are in more words than the limit, with their number.

    The limit rises with the number of grams, so that the dictionary stays small enough to share.
    """
    marked = F.concat("word", F.lit(END))
    start = F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("at")
    grams = words.select(marked.alias("word"), start).select(
        F.explode(F.array_distinct(F.array(*[F.substring("word", F.col("at"), F.lit(size)) for size in range(2, MAX_GRAM + 1)]))).alias("gram")
    )
    total = words.agg(F.coalesce(F.sum(F.char_length("word")), F.lit(0))).first()[0]
    counted = grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > max(FREQUENT, total // DICTIONARY))
    return {row["gram"]: row["n"] for row in counted.toLocalIterator()}


def variable_grams(word: str, frequent: dict[str, int]) -> tuple[list[str], int]:
    """One gram for each letter, and the most grams that a single edit can spoil."""
    text, grams, covers = word + END, [], [0] * (len(word) + 1)
    for at in range(len(word)):
        stop = at + 2
        while stop < len(text) and stop - at < MAX_GRAM and text[at:stop] in frequent:
            stop += 1
        grams.append(text[at:stop])
        for letter in range(at, stop):
            covers[letter] += 1
    return grams, max(covers)


def _lookups(words: DataFrame) -> DataFrame:
    """The grams by which a word surely meets its near words: gram, word, n."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = frequent.value
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                grams, spoiled = variable_grams(word, known)
                numbered, seen = [], Counter()
                for gram in grams:
                    numbered.append((known.get(gram, 0), gram, seen[gram]))
                    seen[gram] += 1
                rows += [(f"{gram}{again or ''}", word, n) for _, gram, again in sorted(numbered)[: spoiled + 1]]
            yield pd.DataFrame(rows, columns=["gram", "word", "n"])

    return words.mapInPandas(look, "gram string, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words, both ways round, that one inserted, deleted or replaced letter parts: word, near, near_n."""
    looked = saved(_lookups(words), "gram-lists")
    one, other = looked.select("gram", "word"), looked.select("gram", F.col("word").alias("near"), F.col("n").alias("near_n"))
    alike = (F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    return one.join(other, (one["gram"] == other["gram"]) & alike).select("word", "near", "near_n").distinct()


def spelling_variants(docs: DataFrame, ratio: int = 5, slips: bool = False) -> DataFrame:
    """Every frequent word with the form it is probably a misspelling of.

    A word's form is its near word with the most occurrences (of equal ones the first in code
    point order), if these are at least ``ratio`` times the word's own. Returns word, form, root
    (the last form that forms lead to; the word itself if it has none), n, n_near and form_n.
    ``slips`` first plants misspellings, see :func:`with_slip`. Null and empty texts have no
    words, repeated rows count again, an empty table gives an empty result, and other columns
    are ignored.
    """
    words = saved(count_words(docs, slips), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    formed = saved(
        words.join(near, "word", "left").select(
            "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(enough, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # A form is at least ``ratio`` times as frequent, so chains are short; each round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
