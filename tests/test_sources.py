"""Readers, sinks and small utilities: round trips and error messages."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

import pytest

from barwise.operators.bars import sort_panel
from barwise.operators.evaluate import union_results
from barwise.plans.ingest import import_csv_bars
from barwise.sources import normalize_columns, read_raw_csv, read_table, require_columns, write_csv, write_parquet


def test_csv_round_trip_reads_text_and_keeps_header_when_empty(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([(" A ", 1.5), ("B", None)], "Asset_ID string, Close double")
    path = write_csv(df, os.path.join(folder, "bars.csv"))
    back = read_table(spark, path, required=["asset_id", "close"])
    assert back.columns == ["asset_id", "close"]
    assert sorted(r["asset_id"] for r in back.collect()) == [" A ", "B"]
    assert dict(back.dtypes)["close"] == "string"

    empty = write_csv(df.limit(0), os.path.join(folder, "empty.csv"))
    lines = [line for f in glob.glob(os.path.join(empty, "part-*.csv")) for line in open(f)]
    assert lines and lines[0].strip() == "Asset_ID,Close"


def test_raw_csv_reader_rejects_other_suffixes(spark):
    with pytest.raises(ValueError):
        read_raw_csv(spark, "/nowhere/bars.parquet")


def test_parquet_round_trip_by_suffix(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    df = spark.createDataFrame([("A", datetime(2026, 1, 5, 9, 30))], "asset_id string, date timestamp_ntz")
    path = write_parquet(df, os.path.join(folder, "t.parquet"))
    assert read_table(spark, path).collect() == df.collect()


def test_column_names_are_normalised_and_collisions_fail(spark):
    df = spark.createDataFrame([(1, 2)], "` Open ` int, CLOSE int")
    assert normalize_columns(df).columns == ["open", "close"]
    clash = spark.createDataFrame([(1, 2)], "Open int, `open ` int")
    with pytest.raises(ValueError, match="normalise"):
        normalize_columns(clash)


def test_missing_required_columns_are_all_named(spark):
    df = spark.createDataFrame([(1,)], "asset_id int")
    with pytest.raises(ValueError, match="date, close"):
        require_columns(df, ["asset_id", "date", "close"])


def test_panel_sort_puts_nulls_last_and_breaks_ties_by_id(spark):
    rows = [(3, "B", 1), (1, None, 1), (2, "A", 2), (0, "A", 2)]
    df = spark.createDataFrame(rows, "bar_id int, asset_id string, date int")
    got = [r["bar_id"] for r in sort_panel(df).collect()]
    assert got == [0, 2, 3, 1]


def test_union_by_name_fills_absent_columns(spark):
    a = spark.createDataFrame([("x", 1.0)], "asset_class string, avg_corr double")
    b = spark.createDataFrame([("y", 2.0, 3)], "asset_class string, avg_corr double, p int")
    got = {r["asset_class"]: r["p"] for r in union_results(a, b).collect()}
    assert got == {"x": None, "y": 3}


def test_csv_bars_come_back_character_by_character(spark, tmp_path):
    """Made-up vendor notes with everything that a text file can trip over."""
    notes = ['say "hi", twice', "back\\slash \\", "two\nlines\r\nand\rmore", "  outer blanks\t", "ünïcödé 漢字 🙂", '"', ",", "", None]
    header = " NOTE ,Bar_ID,asset_id,DATE,open,high,low,close,volume,feed,batch_id, Ingested_At\n"
    lines = []
    for i, note in enumerate(notes):
        quoted = "" if note is None else '"' + note.replace('"', '""') + '"'
        lines.append(f'{quoted},{i}, aBc ,2026-01-05 09:30:00.123456,0.1,1e-7,NaN,x,12345678.000000001,f,7,2026-01-05T09:31\n')
    lines.append(',99,,2026-13-05 09:30,,,,,,"",,soon\n')
    path = tmp_path / "bars.csv"
    path.write_bytes((header + "".join(lines)).encode())
    rows = {r.bar_id: r for r in import_csv_bars(spark, str(path), str(tmp_path / "out")).collect()}
    assert [rows[i].note for i in range(len(notes))] == [note or None for note in notes]
    assert rows[0][1:11] == ("aBc", datetime(2026, 1, 5, 9, 30, 0, 123456), 0.1, 1e-7, None, None, 12345678.000000001, "f", 7, datetime(2026, 1, 5, 9, 31))
    assert all(value is None for value in rows[99][1:])
    path.write_text("bar_id, BAR_ID \n1,2\n")
    with pytest.raises(ValueError, match="bar_id"):
        import_csv_bars(spark, str(path))
    path.write_text("bar_id,date\n1,2\n")
    with pytest.raises(ValueError, match="asset_id.*open.*note"):
        import_csv_bars(spark, str(path))
