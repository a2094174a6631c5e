"""Spelling variants, the n-gram join and ranked search against brute force on made-up rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from barwise.llm import near_dedup, ngram_join, ranked_search, spelling

SCHEMA = "doc_id bigint, text string, word string, n int, part int, cluster int"


def table(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", i, i, i) for i, text in enumerate(texts)], SCHEMA)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    """Made-up words over few letters, so that many are near each other and grams must grow."""
    monkeypatch.setattr(spelling, "FREQUENT", 3)
    draw = np.random.default_rng(4)
    letters = list("abñ")
    stems = ["".join(draw.choice(letters, draw.integers(6, 8))) for _ in range(150)]
    texts = [" ".join(draw.choice(stems, 60, p=np.arange(1, 151) / 11325)).title() for _ in range(200)] + [None, "", "§§ 1234"]
    seen = Counter()
    for i, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{i}:{word}".encode())
            word = word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]
            seen[word] += len(word) >= 6
    words = {w: n for w, n in seen.items() if n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    expected = {(w, forms[w], root(w), words[w], len(near[w]), words.get(forms[w])) for w in words}
    rows = spelling.spelling_variants(table(spark, texts), slips=True).collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)
    assert any(forms.values()) and max(map(len, near.values())) > 3


def test_words_are_counted_when_some_tasks_have_no_rows(spark):
    """Three of the four partitions are empty, as when a file has fewer row groups than splits."""
    docs = spark.range(0, 1, 1, 4).selectExpr("id doc_id", "repeat('letter ', 5) text")
    assert [tuple(row) for row in spelling.count_words(docs).collect()] == [("letter", 5)]


def test_gram_bound_covers_every_edit():
    frequent = {"ab": 9, "ba": 9, "aba": 5, "bab": 5, "abab": 4}
    for word in ("ababab", "bababaab", "aabbabab"):
        grams, spoiled = spelling.variable_grams(word, frequent)
        assert len(grams) == len(word) and spoiled < len(word)
        edits = [word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in ("", "a", "b", "x") if j <= len(word)]
        for edit in edits:
            kept = Counter(grams) & Counter(spelling.variable_grams(edit, frequent)[0])
            assert sum(kept.values()) >= len(grams) - spoiled


def grams_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.integers(len(words))] = f"new{draw.integers(10**9)}"
    return " ".join(words)


def made_up_texts():
    """Texts of 1 to 900 words, each with versions around the threshold, beside pages of one template."""
    draw = np.random.default_rng(9)
    texts = [None, "", " \n", "one", "One", "two words", "two  WORDS"]
    for size in (3, 7, 9, 12, 17, 25, 40, 41, 80, 150, 300, 900):
        words = [f"w{draw.integers(10**6)}" for _ in range(size)]
        texts += [edited(draw, words, edits) for edits in (0, 0, 1, 1, 2, max(1, size // 60), max(1, size // 50), size // 40, size // 30)]
        texts += [" ".join(words[cut:]) for cut in (1, size // 8, size // 6)]
    frame = [f"t{i}" for i in range(120)]
    return texts + [" ".join([*frame, *(f"own{i}x{k}" for k in range(25))]) for i in range(60)]


@pytest.mark.parametrize("group_rows", [300, 8])
def test_ngram_join_equals_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", group_rows)
    texts = made_up_texts()
    sets = [grams_of(text, 4) for text in texts]
    label = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    rows = ngram_join.ngram_join(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_linked_sets_share_an_index_entry():
    """Pairs at the very threshold, of many sizes."""
    draw = np.random.default_rng(2)
    for size in [*range(6, 60), 100, 333, 1000, 5000]:
        for added in {0, size * 3 // 40, size * 3 // 20}:
            pool = np.unique(draw.integers(0, 2**64, size + 2 * added + 50, dtype=np.uint64))
            draw.shuffle(pool)
            removed = 0
            while 100 * (size - removed - 1) >= 85 * (size + added):
                removed += 1
            one, other = np.sort(pool[:size]), np.sort(pool[removed : size + added])
            if 100 * (size - removed) >= 85 * (size + added):
                (mine, spare), (theirs, theirs_spare) = ngram_join.signatures(one), ngram_join.signatures(other)
                common = np.intersect1d(mine, theirs)
                kinds = [int((common & 3 == kind).sum()) for kind in range(3)]
                assert kinds[2] or any(kinds[k] > max(spare[k], theirs_spare[k]) for k in range(2))


def test_texts_with_a_common_passage_form_no_cluster(spark):
    """Made-up pages of which half is one passage meet in the index, but none is compared in full."""
    passage = [f"p{i}" for i in range(60)]
    pages = [" ".join([*passage, *(f"own{i}x{k}" for k in range(60))]) for i in range(200)]
    sets = spark.createDataFrame([(i, *grams) for i, grams in enumerate(map(indexed, [*pages, pages[0] + " end"]))], "doc_id bigint, n_shingles bigint, parities binary")
    met = sets.selectExpr("doc_id", "1L AS entry")
    assert [tuple(sorted(row)) for row in ngram_join._candidates(met, sets, 85, 100).collect()] == [(0, 200)]


def indexed(text):
    grams = near_dedup.shingle_set(text, 4)
    return len(grams), ngram_join.parities(grams)


def test_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    for size in (1, 20, 400, 9000):
        pool = draw.integers(0, 2**64, size + 300, dtype=np.uint64)
        for apart in (0, 1, 7, 300):
            one, other = (np.frombuffer(ngram_join.parities(np.sort(s)), np.uint64) for s in (pool[:size], pool[: size + apart]))
            assert np.bitwise_count(one ^ other).sum() <= apart


def brute_ranking(texts, items):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    asked = {i: set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))) for i, t in items}
    n_docs, n_terms = sum(map(bool, terms)), sum(map(len, terms))
    df, found = Counter(t for words in terms for t in set(words)), []
    for item, query in asked.items():
        scores = []
        for doc, words in enumerate(terms):
            tf, m = Counter(words), 100 - 90 + 90 * len(words) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in query if tf[t])
            scores += [(-score, doc)] * (score > 0)
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return found


@pytest.mark.parametrize("block, step", [(20_000, 32), (7, 1)])
def test_search_equals_brute_force(spark, monkeypatch, block, step):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "STEP", step)
    draw = np.random.default_rng(6)
    words = [f"t{i}" for i in range(80)] + ["ÉTÉ", "été", "x9"]
    texts = [" ".join(draw.choice(words, draw.integers(1, 90))) for _ in range(300)]
    texts += [texts[0]] * 12 + [None, "", "!!", "T1-t2_T3"]
    items = [(i, " ".join(draw.choice(words, 6))) for i in range(15)] + [(90, None), (91, "unknown"), (92, texts[0])]
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, rank int")
    rows = ranked_search.ranked_search(table(spark, texts), queries).collect()
    assert sorted(tuple(r) for r in rows) == sorted(brute_ranking(texts, items))


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    queries = spark.createDataFrame([(1, "x")], "item_id bigint, text string")
    assert spelling.spelling_variants(none).count() == ngram_join.ngram_join(none).count() == 0
    assert ranked_search.ranked_search(none, queries).count() == ranked_search.ranked_search(table(spark, ["x"]), queries.limit(0)).count() == 0
