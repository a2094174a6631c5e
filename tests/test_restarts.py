"""Jobs that keep state must give the same rows when rerun or resumed after a stop."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from barwise.sources import table
from barwise.sources.batches import ROWS, load_batches, superseded_batches
from tests.conftest import data_dir


def expected_current(spark, folder):
    bars = table(spark, folder, "bars")
    batches = table(spark, folder, "feed_batches")
    delivered = bars.join(batches.select("batch_id"), "batch_id", "left_semi")
    return delivered.join(superseded_batches(batches), "batch_id", "left_anti")


def same(a, b):
    cols = sorted(a.columns)
    return a.select(*cols).exceptAll(b.select(*cols)).isEmpty() and b.select(*cols).exceptAll(a.select(*cols)).isEmpty()


def test_loader_is_idempotent_and_resumes_after_a_partial_run(spark):
    folder = data_dir("sf0.001")
    bars = table(spark, folder, "bars")
    batches = table(spark, folder, "feed_batches")
    store = tempfile.mkdtemp(prefix="bar-store-")
    # A run that stopped after writing some batches' rows but before recording them.
    first_ids = batches.orderBy("received_at").limit(5).select("batch_id")
    partial = bars.join(first_ids, "batch_id", "left_semi")
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/{ROWS}")
    loaded = load_batches(spark, bars, batches, store)
    want = expected_current(spark, folder)
    assert loaded.count() == want.count()
    assert same(loaded, want)
    again = load_batches(spark, bars, batches, store)
    assert again.count() == want.count()
    assert same(again, want)


def write_tables(folder, spark, bars, batches):
    """Made-up bars of one asset, with the tables a job reads beside them."""
    schema = table(spark, data_dir("sf0.001"), "bars").schema
    columns = {f.name: f.dataType for f in schema}
    rows = spark.createDataFrame(bars, "bar_id bigint, date string, open double, close double, batch_id bigint")
    full = rows.select(*[
        (F.lit("AAAAA") if n == "asset_id" else F.lit("f1") if n == "feed" else F.lit("2026-01-09 00:00:00") if n == "ingested_at"
         else F.lit(9.0) if n == "high" else F.lit(0.5) if n == "low" else F.lit(1.0) if n == "volume"
         else F.col(n) if n in rows.columns else F.lit(None)).cast(t).alias(n)
        for n, t in columns.items()
    ])
    full.write.mode("overwrite").parquet(f"{folder}/bars.parquet")
    for name in ("instruments", "asset_exclusions"):
        table(spark, data_dir("sf0.001"), name).limit(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return full, table(spark, data_dir("sf0.001"), "feed_batches").limit(0).unionByName(
        spark.createDataFrame([(b, None) for b in batches], "batch_id bigint, replaces_batch_id bigint"), allowMissingColumns=True)


FIRST = [(5, "2026-01-05 10:00:00", 3.0, 1.5, 1), (6, "2026-01-05 10:05:00", 1.5, 2.0, 1)]
LATER = [(1, "2026-01-05 10:00:00", 3.0, 1.5, 2), (7, "2026-01-05 10:30:00", 4.0, 4.5, 2)]


def test_loader_takes_rows_that_come_after_their_batch_is_listed_and_unlisted_batches(spark):
    folder, store = tempfile.mkdtemp(prefix="bar-tables-"), tempfile.mkdtemp(prefix="bar-store-")
    bars, batches = write_tables(folder, spark, FIRST, [1, 2])
    assert load_batches(spark, bars, batches, store).count() == 2
    bars, _ = write_tables(tempfile.mkdtemp(prefix="bar-tables-"), spark, FIRST + LATER + [(8, "2026-01-05 11:00:00", 1.0, 1.0, 3)], [1, 2])
    assert sorted(r.bar_id for r in load_batches(spark, bars, batches, store).collect()) == [1, 5, 6, 7, 8]


def test_late_rows_of_a_loaded_batch_are_loaded(spark):
    rows = spark.createDataFrame([(1, "A", 7), (2, " A", 7), (3, None, 7), (4, "B", 8)], "bar_id bigint, asset_id string, batch_id bigint")
    batches = spark.createDataFrame([(7, None), (8, None)], "batch_id bigint, replaces_batch_id bigint")
    folder = tempfile.mkdtemp(prefix="bar-store-")
    assert load_batches(spark, rows.where("bar_id in (1, 2, 4)"), batches, folder).count() == 3
    assert same(load_batches(spark, rows, batches, folder), rows)
    assert same(load_batches(spark, rows.where("bar_id = 3"), batches, folder), rows)
