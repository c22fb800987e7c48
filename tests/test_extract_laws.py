"""Extractor jobs on the given tables against a plain-Python reading of the page bodies."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cabmart.plans import jobs
from cabmart.schemas import RAW_COLUMNS

LOCATIONS = {"pickup_centroid_location", "dropoff_centroid_location"}


def norm(col, v):
    if v is None:
        return None
    if col in LOCATIONS and v.startswith("{"):
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def as_text(col, v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return norm(col, json.dumps(v))
    return v if isinstance(v, str) else json.dumps(v)


@pytest.fixture(scope="module")
def tables(data_root):
    d = os.path.join(data_root, "sf0.001")
    read = lambda t: pq.read_table(os.path.join(d, f"{t}.parquet")).to_pylist()
    return d, read("api_pages"), read("extract_sources"), {r["source_name"]: r for r in read("extract_cursors")}


def records_of(pages, source, once_per_cursor=False):
    chosen = [p for p in pages if p["source_name"] == source]
    if once_per_cursor:
        first = {}
        for p in sorted(chosen, key=lambda p: p["page_id"]):
            first.setdefault((p["after_timestamp"], p["after_trip_id"]), p)
        chosen = list(first.values())
    out = []
    for p in chosen:
        for rec in json.loads(p["body"]):
            out.append((p["after_timestamp"], p["after_trip_id"], tuple(as_text(c, rec.get(c)) for c in RAW_COLUMNS)))
    return out


def conformed(values, order):
    return tuple(v if c in order else None for c, v in zip(RAW_COLUMNS, values))


def qualifying(pages, source, cursor):
    recs = {r for _, _, r in records_of(pages, source)}
    s_i, d_i = RAW_COLUMNS.index("trip_start_timestamp"), RAW_COLUMNS.index("trip_id")
    keep = [r for r in recs if r[s_i] is not None and r[d_i] is not None
            and (cursor is None or (r[s_i], r[d_i]) > cursor)]
    return sorted(keep, key=lambda r: (r[s_i], r[d_i], tuple("" if v is None else v for v in r)))


def row_values(r):
    return tuple(norm(c, r[c]) for c in RAW_COLUMNS)


def test_land_api_pages_lands_each_cursor_once(spark, tables):
    d, pages, sources, _ = tables
    expected = Counter()
    for s in sources:
        for ts, tid, rec in records_of(pages, s["source_name"], once_per_cursor=True):
            expected[(s["source_name"], ts, tid, conformed(rec, s["column_order"]))] += 1
    got = Counter((r["source_name"], r["after_timestamp"], r["after_trip_id"], row_values(r))
                  for r in jobs.land_api_pages(spark, d).collect())
    assert got == expected


def test_incremental_extract_takes_the_first_page_after_each_cursor(spark, tables):
    d, pages, sources, cursors = tables
    expected = Counter()
    for s in sources:
        cur = cursors.get(s["source_name"])
        cursor = None if cur is None else (cur["last_timestamp"], cur["last_trip_id"])
        for rec in qualifying(pages, s["source_name"], cursor)[:50_000]:
            expected[(s["source_name"], conformed(rec, s["column_order"]))] += 1
    got = Counter((r["source_name"], row_values(r)) for r in jobs.incremental_extract(spark, d).collect())
    assert got == expected


def test_two_resumed_runs_are_disjoint_and_consecutive(spark, tables):
    d, pages, sources, cursors = tables
    runs = {(r["source_name"], r["run"]): r for r in jobs.resume_from_cursor(spark, d).collect()}
    for s in sources:
        cur = cursors.get(s["source_name"])
        cursor = None if cur is None else (cur["last_timestamp"], cur["last_trip_id"])
        q = qualifying(pages, s["source_name"], cursor)
        first, second = runs[(s["source_name"], 1)], runs[(s["source_name"], 2)]
        assert first["records"] == min(len(q), 50_000)
        assert second["records"] == min(max(len(q) - 50_000, 0), 50_000)
        if q:
            s_i, d_i = RAW_COLUMNS.index("trip_start_timestamp"), RAW_COLUMNS.index("trip_id")
            last = q[min(len(q), 100_000) - 1]
            assert (second["last_timestamp"], second["last_trip_id"]) == (last[s_i], last[d_i])
        else:
            assert second["last_timestamp"] == (cur["last_timestamp"] if cur else None)


def test_backfill_positions_follow_key_order(spark, tables):
    d, pages, sources, cursors = tables
    got = {}
    for r in jobs.backfill_batches(spark, d).collect():
        got.setdefault(r["source_name"], []).append(r)
    for s in sources:
        cur = cursors.get(s["source_name"])
        cursor = None if cur is None else (cur["last_timestamp"], cur["last_trip_id"])
        q = qualifying(pages, s["source_name"], cursor)
        rows = sorted(got.get(s["source_name"], []), key=lambda r: r["position"])
        s_i, d_i = RAW_COLUMNS.index("trip_start_timestamp"), RAW_COLUMNS.index("trip_id")
        assert [(r["trip_start_timestamp"], r["trip_id"]) for r in rows] == [(x[s_i], x[d_i]) for x in q]
        assert [r["position"] for r in rows] == list(range(1, len(q) + 1))
        assert all(r["batch_no"] == (r["position"] - 1) // 50_000 for r in rows)


def test_dry_run_previews_the_first_three_records_per_saved_cursor(spark, tables):
    d, pages, sources, cursors = tables
    expected = set()
    for s in sources:
        cur = cursors.get(s["source_name"])
        if cur is None:
            continue
        q = qualifying(pages, s["source_name"], (cur["last_timestamp"], cur["last_trip_id"]))[:1000]
        for i, rec in enumerate(q[:3], start=1):
            expected.add((s["source_name"], i, conformed(rec, s["column_order"])))
    got = {(r["source_name"], r["row_no"], row_values(r)) for r in jobs.extract_dry_run(spark, d).collect()}
    assert got == expected
