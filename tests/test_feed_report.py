"""The feed delivery report against a brute-force pandas computation on the odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.plans.ingest import feed_delivery_report
from tests.conftest import data_dir


def test_feed_report_matches_brute_force(spark):
    folder = data_dir("odd")
    got = {r["feed"]: r for r in feed_delivery_report(spark, folder).collect()}
    bars = pd.read_parquet(f"{folder}/bars.parquet")
    batches = pd.read_parquet(f"{folder}/feed_batches.parquet")
    late = (bars["ingested_at"] - bars["date"]).dt.total_seconds() / 60.0
    retired = set(batches["replaces_batch_id"].dropna().astype(int))
    actual = bars.groupby("batch_id").size()
    for feed, rows in bars.groupby("feed"):
        r = got[feed]
        assert r["n_rows"] == len(rows)
        assert r["n_late_rows"] == int((late[rows.index] > 1440).sum())
        assert r["max_lateness_minutes"] == late[rows.index].max()
        median = np.nanmedian(late[rows.index])
        assert abs(r["median_lateness_minutes"] - median) <= max(1.0, 0.01 * abs(median)) + 15
    for feed, fb in batches.groupby("feed"):
        r = got[feed]
        assert r["n_batches"] == len(fb)
        assert r["n_reload_batches"] == int((fb["status"] == "reload").sum())
        assert r["n_superseded_batches"] == int(fb["batch_id"].isin(retired).sum())
        counts = fb["batch_id"].map(actual).fillna(0)
        mismatch = fb["declared_rows"].isna() | (fb["declared_rows"] != counts)
        assert r["n_row_mismatch_batches"] == int(mismatch.sum())
