"""Document operators on small made-up rows: nulls, empty and long texts, copies, clashing columns, empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import time
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm import (
    exact_dedup,
    fingerprints,
    jobs,
    language_model,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    warc,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()
LONG = " ".join(WORDS[i * 7 % 17] + str(i % 101) for i in range(9000))
BASE = " ".join(f"{WORDS[i % 17]}{i}" for i in range(200))
#: Made-up rows; the card number is a test number without an account.
TEXTS = [
    None, "", "  \n ", "one", "one", BASE, BASE + " tail", BASE.upper() + " tail", LONG,
    "Write to jo.23@mail.example.com or +1 (555) 555-0100. jo.23 has 4111 1111 1111 1111 and 10.0.0.300, 10.0.0.3", "<|endoftext|> ok",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, source string, size int, digest int")


def test_exact_copies_keep_the_largest_id(docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_copies(docs).collect()}
    assert (rows[0].keep_id, rows[1].keep_id, rows[1].group_size) == (1, 1, 2)
    assert not rows[3].kept and rows[4].kept and rows[10].group_size == 2
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in TEXTS})


def test_index_retires_digests_and_cuckoo_filter_grows(spark):
    digests = [bytes(np.random.default_rng(i).bytes(32)) for i in range(3000)]
    filter_ = exact_dedup._rebuilt(digests, 64)
    assert all(d in filter_ for d in digests)
    filter_.remove(digests[0])
    assert sum(d in filter_ for d in digests[1:]) == 2999
    rows = spark.createDataFrame([(d, i, 1) for i, d in enumerate(digests)], "digest binary, keep_id bigint, size bigint")
    index = exact_dedup.update_index(rows, 4)
    gone = rows.where("keep_id < 100").select("digest")
    again = exact_dedup.update_index(rows.where("keep_id = 5"), 4, index, gone)
    assert exact_dedup.index_groups(again).count() == 2901


def test_shards_are_gapless_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len({r.shard for r in rows if r.doc_id in (3, 4)}) == 1
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.least_loaded([5, 4, 3, 3, 3], 2) == [0, 1, 1, 0, 1]


def test_mixture_meets_rates_on_average_and_repeats_exactly(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'word' AS text", "if(id < 5000, 'x', 'y') AS source", "1 AS copy")
    weights = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(counts["x"] - 3000) < 220 and abs(counts["y"] - 3000) < 220
    assert mixing.mix_sources(docs, weights).count() == sum(counts.values())


def test_packing_covers_every_token_once_without_padding(docs):
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), jobs.tokenizer_definition(), capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == ids
        assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 for r in own)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset
        filled[r.sequence_id] += r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_patterns_fill_sequences_and_stay_within_the_demand():
    """Random histograms of lengths, many with no exact fill for most of their pieces."""
    draw = np.random.default_rng(3)
    for capacity in (16, 64, 256) * 10:
        lengths = draw.integers(1, capacity + 1, draw.integers(1, 300))
        demand = {int(n): int(k) for n, k in zip(lengths, draw.integers(1, 3000, len(lengths)))}
        used = Counter()
        for pattern, times in packing.choose_patterns(demand, capacity):
            assert times > 0 and sum(length * copies for length, copies in pattern.items()) == capacity
            used.update({length: copies * times for length, copies in pattern.items()})
        assert all(used[length] <= demand[length] for length in used)
    assert packing.choose_patterns({5: 3}, 16) == [] == packing.choose_patterns({}, 16)


def test_personal_data_spreads_to_partial_mentions(docs):
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    text = TEXTS[9]
    found = {(s.kind, text[s.start : s.end]) for s in rows[9] if not s.added}
    assert found == {("email", "jo.23@mail.example.com"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.3")}
    assert all(not rows[i] for i in (0, 1, 2, 3))


def test_personal_data_adds_repeats_of_found_addresses(spark):
    """Made-up addresses, among many tokens of the same shapes that are no personal data."""
    texts = ["Ask maria.lopez@mail.example.com today. Later maria.lopez wrote back.", "From ana.ruiz7@mail.example.com: ana.ruiz7, 12 left.", "Ask support@mail.example.com for support."]
    texts += [f"See part.list{i % 10} and file.name in part.list{i % 10}." for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()
    added = {(r.doc_id, s.kind, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.spans if s.added}
    assert added == {(0, "email", "maria.lopez"), (1, "email", "ana.ruiz7")}


def test_all_addresses_of_one_token_are_linked_to_later_mentions(spark):
    """Made-up addresses, joined by commas without a blank."""
    names = [f"{word}.x{i}" for i, word in enumerate(WORDS[:4] * 3)]
    text = ",".join(f"{name}@mail.example.com" for name in names) + " wrote: " + " and ".join(names)
    fillers = [f"See part.list{i % 10} and file.name in part.list{i % 10}." for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([text, *fillers])), "doc_id bigint, text string")
    spans = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).where("doc_id = 0").first().spans
    assert {text[s.start : s.end] for s in spans if s.added} == {name for name in names if len(name) >= personal_data.MIN_KEY}


def test_near_copies_ignore_case_and_blank_texts(docs):
    rows = {r.doc_id: r for r in near_dedup.near_copies(docs).collect()}
    assert [rows[i].component_id for i in range(8)] == [0, 1, 2, 3, 3, 5, 5, 5]
    assert rows[0].n_shingles == 0 and rows[3].n_shingles == 1 and rows[5].n_shingles == 196
    assert near_dedup.without_near_copies(docs).columns == docs.columns


def test_large_group_of_long_copies_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TASK_ROWS", 40)
    text = " ".join(f"{WORDS[i % 17]}{i}" for i in range(3000))
    copies = spark.createDataFrame([(i, f"{text} copy{i}") for i in range(200)], "doc_id bigint, text string")
    assert {r.component_id for r in near_dedup.near_copies(copies).collect()} == {0}


def test_near_copies_whose_shingles_are_all_frequent(spark, monkeypatch):
    """Made-up pages of 66 of 80 common passages: each passage is on hundreds of pages, and most pages are like one other."""
    monkeypatch.setattr(near_dedup, "TASK_ROWS", 2)
    monkeypatch.setattr(near_dedup, "MAX_DEPTH", 6)
    draw, pages = np.random.default_rng(8), []
    for _ in range(350):
        order = draw.permutation(80)
        pages += [np.sort(order[14:]), np.sort(np.r_[order[:4], order[18:]])]
    has = np.array([np.isin(np.arange(80), page) for page in pages]).astype(int)
    shared = has @ has.T
    label = np.arange(700)
    for i, j in np.argwhere(np.triu(100 * shared >= 85 * (132 - shared), 1)):
        label[np.isin(label, label[[i, j]])] = min(label[i], label[j])
    texts = ["x x x x " + " x x x x ".join(f"a{k} b{k}" for k in page) + " x x x x" for page in pages]
    rows = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(label.tolist()))


def test_near_copies_are_found_among_pages_of_one_template(spark):
    frame = [f"{WORDS[i % 17]}{i}" for i in range(184)]
    pages = [" ".join([*frame, *(f"own{i}x{k}" for k in range(20))]) for i in range(3000)]
    pages += [" ".join([*frame, *(f"own{i}x{k}" for k in range(8)), *(f"new{i}x{k}" for k in range(12))]) for i in range(60)]
    rows = near_dedup.near_copies(spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 3000 for i in range(3060)}


def test_fingerprints_estimate_weighted_similarity(docs):
    rows = {r.doc_id: r.samples for r in fingerprints.fingerprints(docs.dropDuplicates(["doc_id"]), ["doc_id"]).collect()}
    assert rows[0] == rows[1] == rows[2] != rows[3] and rows[3] == rows[4]
    assert np.mean(np.equal(rows[5], rows[6])) > 0.9 and np.mean(np.equal(rows[5], rows[8])) < 0.2


def test_edits_are_followed_document_by_document(spark):
    """Repeated rows, two texts under one id, and rows without an id or text."""
    texts = {1: "one two three four " * 5, 4: "", 6: "five six seven eight nine ten", 9: "zeta " * 40}
    rows = [*texts.items()] * 4 + [(4, None), (6, "five"), (None, "lost")]
    found = {r.doc_id: r for r in fingerprints.edit_sensitivity(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert fingerprints.edit_sensitivity(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == len(texts) == len(found)
    order = sorted(texts)
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id], texts[order[(i + 1) % len(order)]]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id].fingerprint == found[doc_id].edited_fingerprint) == (found[doc_id].near_edited == 1)


def test_byte_chances_sum_to_one(spark):
    import pandas as pd

    parts = pd.concat(language_model._count([pd.DataFrame({"text": ["abracadabra", "abc abd", None]})]))
    counts = parts[parts["part"] == "byte"].groupby("key", as_index=False)["n"].sum()
    table = language_model.context_tree(spark.createDataFrame(counts)).toPandas().sort_values("key")
    byte = np.arange(256)
    for context in (b"abra", b"zzzz", b"zabr"):
        code = np.full(256, int.from_bytes(context[::-1], "big"))
        scores = language_model.byte_scores(code, byte, table["key"].to_numpy(), table["value"].to_numpy())
        assert math.isclose((10**scores).sum(), 1, abs_tol=0.02)


def test_word_scores_equal_add_half_frequencies(docs):
    texts = {i: (text or "") for i, text in enumerate(TEXTS)}
    tokens = {i: [*text.encode().lower().split(), None] for i, text in texts.items()}
    seen = Counter(token for i, words in tokens.items() if i % 3 for token in words)
    total, distinct = sum(seen.values()), len(seen)
    rows = language_model.score_texts(docs.dropDuplicates(["doc_id"]), docs["doc_id"] % 3 != 0).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        words = tokens[row["doc_id"]]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-6)
        assert row["score"] < 0
    score = {row["doc_id"]: row["score"] for row in rows}
    assert score[0] == score[1] and score[3] == score[4]


def test_repeated_steps_score_like_single_ones():
    import pandas as pd

    texts = ["abracadabra abracadabra", "", "zebra", None]
    code, byte, owner = language_model._steps([(text or "").encode() for text in texts])
    keys = np.unique(language_model._context(code, 2) << 9 | byte)[::2]
    values = -np.linspace(0.1, 2, len(keys)).astype(np.float32)
    model = SimpleNamespace(value=[np.array([language_model.END_TOKEN]), np.array([4.0]), keys, values])
    scored = pd.concat(language_model._scorer(model, 0, 1)([pd.DataFrame({"doc_id": range(4), "text": texts})]))
    one_by_one = [language_model.byte_scores(code[i : i + 1], byte[i : i + 1], keys, values)[0] for i in range(len(code))]
    assert np.allclose(scored["score"], np.bincount(owner, one_by_one), rtol=1e-12)


def test_quality_separates_held_out_texts(spark):
    good = [(i, f"Plain words {WORDS[i % 17]} follow {WORDS[i % 13]} here.", 1) for i in range(60)]
    bad = [(i, f"{WORDS[i % 17]}*** {WORDS[i % 13]}&&& $$$ ###", 0) for i in range(60, 120)]
    rows = spark.createDataFrame(good + bad + [(120, None, None)], "doc_id bigint, text string, quality int")
    model = quality.fit_quality(rows, rows.where("doc_id % 3 <> 0").select("doc_id", "quality"))
    scores = {r.doc_id: r.s for r in rows.select("doc_id", quality.quality_score(rows, model).alias("s")).collect()}
    assert min(scores[i] for i in range(60)) > 0.5 > max(scores[i] for i in range(60, 120)) and 0 < scores[120] < 1


def test_labels_beyond_the_kept_vectors_vote_as_well(spark):
    """Eight copies of one text: one is drawn, and only the labels of all eight tell that most are good."""
    texts = spark.range(8).selectExpr("id doc_id", "'a plain sentence of words' text", "cast(id % 4 > 0 as int) quality")
    model = quality.fit_quality(texts, texts.select("doc_id", "quality"), max_labelled=1)
    assert model.votes.tolist() == [8] and model.labels.tolist() == [0.75]
    assert model.score(["a plain sentence of words", ""]) == pytest.approx([0.75, 0.75])


def test_quality_tells_texts_of_equal_shape_by_their_words(spark):
    """Made-up sentences: both kinds have words of five letters in the same places."""
    kinds = ["cheap bonus prize deals click money lucky spins".split(), "river stone house green field cloud water bread".split()]
    pick = np.random.default_rng(5).integers(0, 8, (240, 12))
    rows = [(i, " ".join(kinds[i % 2][k] for k in pick[i]) + ".", i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 160").select("doc_id", "quality"))
    scores = model.score([text for _, text, _ in rows[160:]])
    assert min(scores[1::2]) > 0.5 > max(scores[::2])


def test_web_derivatives_point_to_their_response(spark):
    page = "<html lang=en><head><title>T &amp; U</title></head><body><p>One</p><script>x</script><a href='/a'>two</a>"
    rows = spark.createDataFrame([("<r1>", "u", "d", "h", page), ("<r2>", None, None, None, None)], "record_id string, target_uri string, date string, http_headers string, body string")
    found = {(r.refers_to, r.record_type): r for r in warc.derive_records(rows).collect()}
    assert found["<r1>", "conversion"].block == "One\ntwo" and found["<r2>", "conversion"].content_length == 0
    assert found["<r1>", "metadata"].block == "title: T & U\r\nlanguage: en\r\noutlink: /a\r\n"
    assert warc.record_bytes(found["<r1>", "conversion"].asDict()).endswith(b"\r\n\r\nOne\ntwo\r\n\r\n")


def test_plain_text_of_a_page_without_head_end():
    head = "<html><head><title>T</title><meta charset=utf-8><script>'<p>'</script>"
    assert warc.plain_text(head + "<body><p>One</p>two") == warc.plain_text(head + "<p>One</p>two") == "One\ntwo"
    assert warc.plain_text(head + "</head><body><p>One</p>two") == "One\ntwo"


def test_elements_without_an_end_hide_what_they_hide_in_a_browser():
    assert warc.plain_text("a<script>b<p>c") == warc.plain_text("a<!-- b<p>c") == "a"
    assert warc.plain_text("a<title>b") == "ab" and warc.plain_text("a<b") == "a<b"
    page = "<html class=x><html lang='nl'><a name=n><a href=\"/x>y\">1</a><a title=t href=/z>2</a><a href="
    assert warc.page_metadata(page) == "language: nl\r\noutlink: /x>y\r\noutlink: /z\r\n"


@pytest.mark.parametrize("tag", ["<a ", "<head>", "<title>", "<html ", "<script", "<p ", "<a href='"])
def test_long_pages_of_open_tags_take_seconds(tag):
    start = time.monotonic()
    page = tag * (1_000_000 // len(tag))
    warc.plain_text(page), warc.page_metadata(page)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("job", [
    exact_dedup.exact_copies, sharding.shard_documents, mixing.mix_sources, near_dedup.near_copies, fingerprints.edit_sensitivity,
    lambda d: packing.pack_documents(d, jobs.tokenizer_definition()),
])
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.limit(0)).count() == 0
