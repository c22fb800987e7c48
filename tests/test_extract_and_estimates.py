"""Extractor runs over made-up API pages, and the estimated and box-plot reports against exact values."""

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmart.plans import extract, jobs
from cabmart.schemas import RAW_COLUMNS
from cabmart.sources.api_pages import scan_json_pages
from tests.golden import HEADER, ROWS

SOURCES_SCHEMA = "source_name string, base_url string, dest_path string, dest_file_prefix string, column_order array<string>"
CURSORS_SCHEMA = "source_name string, last_timestamp string, last_trip_id string, saved_at timestamp"


def records():
    out = []
    for r in ROWS:
        rec = {k: v for k, v in zip(HEADER, r) if v is not None}
        out.append(rec)
    return out


def pages(spark, recs, source="s1"):
    """Made-up fetched pages: one body fetched twice, then an empty page."""
    body = json.dumps(recs)
    rows = [(0, source, "2023-04-01 00:00:00", None, None, 500, body),
            (1, source, "2023-04-01 01:00:00", None, None, 500, body),  # fetched twice
            (2, source, "2023-04-01 02:00:00", "x", "y", 500, "[]")]
    df = spark.createDataFrame(rows, "page_id bigint, source_name string, requested_at string, after_timestamp string, "
                                     "after_trip_id string, page_limit int, body string")
    return df.withColumn("requested_at", F.col("requested_at").cast("timestamp"))


def sources(spark, cols=None):
    cols = cols or RAW_COLUMNS
    return spark.createDataFrame([("s1", "https://example.invalid/s1.json", "land/", "trips", cols)], SOURCES_SCHEMA)


def cursors(spark, ts, tid):
    import datetime as dt

    return spark.createDataFrame([("s1", ts, tid, dt.datetime(2023, 4, 1))], CURSORS_SCHEMA)


def test_scan_keeps_text_drops_unknown_keys_and_nests_json(spark):
    recs = [{"trip_id": "a", "fare": " 1.5 ", "pickup_centroid_location": {"type": "Point", "coordinates": [-87.6, 41.9]},
             ":@computed_region_x": "9"}, {"trip_id": "b", "tips": None}]
    df = scan_json_pages(pages(spark, recs).where("page_id = 0")).collect()
    assert [r["trip_id"] for r in df] == ["a", "b"]
    assert df[0]["fare"] == " 1.5 " and df[1]["tips"] is None
    assert json.loads(df[0]["pickup_centroid_location"]) == recs[0]["pickup_centroid_location"]
    assert set(df[0].asDict()) == {"page_id", "record_no", *RAW_COLUMNS}


def test_page_after_cursor_returns_next_key(spark):
    store = extract.CursorStore(spark, tempfile.mkdtemp() + "/c", seed=cursors(spark, "2023-02-27T08:00:00.000", "a1"))
    cfg = extract.source_configs(sources(spark))[0]
    run, folder, n = extract.run_extract(spark, cfg, pages(spark, records()), store, tempfile.mkdtemp(), page_size=1)
    assert (run, n) == (1, 1)
    assert store.latest("s1")[1:] == ("2023-02-27T08:00:00.000", "a2")


def test_no_qualifying_records_writes_nothing(spark):
    store = extract.CursorStore(spark, tempfile.mkdtemp() + "/c", seed=cursors(spark, "2023-03-01T00:00:00.000", "a6"))
    cfg = extract.source_configs(sources(spark))[0]
    run, folder, n = extract.run_extract(spark, cfg, pages(spark, records()), store, tempfile.mkdtemp())
    assert (run, folder, n) == (0, None, 0)
    assert store.latest("s1")[1:] == ("2023-03-01T00:00:00.000", "a6")


def test_backfill_numbers_batches_like_consecutive_runs(spark):
    store = extract.CursorStore(spark, tempfile.mkdtemp() + "/c")
    rows = extract.backfill(spark, pages(spark, records()), sources(spark), store, tempfile.mkdtemp(), page_size=2)
    got = sorted((r["batch_no"], r["position"], r["trip_id"]) for r in rows.collect())
    assert got == [(0, 1, "a1"), (0, 2, "a2"), (1, 3, "a3"), (1, 4, "a4"), (2, 5, "a5"), (2, 6, "a6")]
    assert store.latest("s1")[1:] == ("2023-03-01T00:00:00.000", "a6")


def test_land_pages_once_per_cursor_and_conformed(spark):
    cols = ["trip_id", "fare", "shared_trip_authorized"]
    root = tempfile.mkdtemp()
    for _ in range(2):
        out = extract.land_pages(spark, pages(spark, records()), sources(spark, cols), root)
    rows = out.collect()
    assert sorted(r["trip_id"] for r in rows) == ["a1", "a2", "a3", "a4", "a5", "a6"]
    assert all(r["taxi_id"] is None for r in rows)
    assert {r["fare"] for r in rows} == {"10.00", "20.00", "30.00", "5.00", "4.00", "8.00"}


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_active_taxi_estimate_within_bound(spark, sf):
    from cabmart.plans.tables import TripTables

    fact = TripTables(spark, sf).fact
    exact = {r["trip_date"]: r["n"] for r in fact.where("trip_date is not null").groupBy("trip_date")
             .agg(F.countDistinct("taxi_id").alias("n")).collect()}
    est = {r["trip_date"]: r["active_taxis_estimate"] for r in jobs.approx_daily_active_taxis(spark, sf).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_quantile_estimates_have_close_ranks(spark, sf):
    day = jobs.taxi_day_utilization(spark, sf).collect()
    est = {r["company"]: r for r in jobs.approx_utilization_quantiles(spark, sf).collect()}
    for company, r in est.items():
        xs = sorted(x["utilization_rate"] for x in day if x["company"] == company)
        n = len(xs)
        assert r["n_days"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_utilization_spread_matches_numpy(spark, sf):
    top = jobs.top_company_taxis(spark, sf).collect()
    for r in jobs.utilization_spread(spark, sf).collect():
        xs = np.array(sorted(x["utilization_rate"] for x in top if x["company"] == r["company"]))
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r["taxi_count"] == len(xs)
        assert np.allclose([r["q1"], r["median"], r["q3"]], [q1, med, q3])
        assert r["whisker_low"] == xs[xs >= lo].min() and r["whisker_high"] == xs[xs <= hi].max()
        assert r["outlier_count"] == int(((xs < lo) | (xs > hi)).sum())


def test_crash_between_write_and_cursor_save_is_retried_into_the_same_batch(spark, monkeypatch):
    landing_root = tempfile.mkdtemp()
    store = extract.CursorStore(spark, tempfile.mkdtemp() + "/c")
    cfg = extract.source_configs(sources(spark))[0]
    real_save = extract.CursorStore.save

    def crash(self, *a, **k):
        raise RuntimeError("made-up crash after the batch was written")

    monkeypatch.setattr(extract.CursorStore, "save", crash)
    with pytest.raises(RuntimeError):
        extract.run_extract(spark, cfg, pages(spark, records()), store, landing_root, page_size=4)
    monkeypatch.setattr(extract.CursorStore, "save", real_save)
    run, folder, n = extract.run_extract(spark, cfg, pages(spark, records()), store, landing_root, page_size=4)
    assert (run, n) == (1, 4)
    batches = [p for p in os.listdir(os.path.join(landing_root, "land")) if not p.startswith(".")]
    assert batches == ["trips_batch000001.csv"]
    assert sorted(r["trip_id"] for r in extract.read_batch(spark, folder, RAW_COLUMNS).collect()) == ["a1", "a2", "a3", "a4"]


def test_sources_keep_independent_cursors(spark):
    both = pages(spark, records()[:3], "s1").unionByName(
        pages(spark, records(), "s2").withColumn("page_id", F.col("page_id") + 10))
    cfgs = spark.createDataFrame(
        [("s1", "u1", "land/", "one", RAW_COLUMNS), ("s2", "u2", "land/", "two", RAW_COLUMNS)], SOURCES_SCHEMA)
    store = extract.CursorStore(spark, tempfile.mkdtemp() + "/c")
    out = extract.incremental_extract(spark, both, cfgs, store, tempfile.mkdtemp(), page_size=2)
    got = sorted((r["source_name"], r["trip_id"]) for r in out.collect())
    assert got == [("s1", "a1"), ("s1", "a2"), ("s2", "a1"), ("s2", "a2")]
    out = extract.incremental_extract(spark, both, cfgs, store, tempfile.mkdtemp(), page_size=2)
    got = sorted((r["source_name"], r["trip_id"]) for r in out.collect())
    assert got == [("s1", "a3"), ("s2", "a3"), ("s2", "a4")]
    assert store.latest("s1")[1:] == ("2023-02-27T23:45:00.000", "a3")
