"""The whole document pipeline on a small made-up table."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

WORDS = "river stone house green field cloud water bread table light mountain garden winter letter".split()
COLUMNS = "doc_id bigint, text string, source string, rate double, _row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good prose, junk, exact and near copies, empty and null texts, columns with clashing names."""
    draw = np.random.default_rng(11)
    good = [" ".join(draw.choice(WORDS, 60)).capitalize() + "." for _ in range(120)]
    junk = [" ".join(draw.choice(["$$$", "###", "&&&", "***"], 60)) for _ in range(60)]
    texts = [*good, *junk, good[0], good[1] + " More.", None, ""]
    rows = [(i, text, ("a", "b", None)[i % 3], 1.5, i) for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120)) for i in range(0, 180, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.saved(kept, "stage")
        seen[name] = {row["doc_id"] for row in docs.collect()}
        assert {(row["rate"], row["_row"] == row["doc_id"]) for row in docs.collect()} == {(1.5, True)}
    assert seen["quality"] >= set(range(120)) and not seen["quality"] & set(range(120, 180))
    assert not {0, 182} & seen["exact copies"] and {180, 181} <= seen["exact copies"]
    assert len({1, 181} & seen["near copies"]) == 1
    assert seen["source mixture"] <= seen["near copies"]


def test_sequences_are_full_but_for_the_last(spark, folder):
    rows = corpus_pipeline.run(spark, folder).toPandas()
    filled = rows.groupby("sequence_id")["length"].sum().sort_index()
    assert len(filled) > 1 and (filled[filled != 1024] & (filled[filled != 1024] - 1) == 0).all()


def test_empty_documents_give_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
