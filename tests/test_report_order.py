"""Reports come back in their presentation order."""

import os

from cabmart.plans import jobs


def test_report_orders(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    ranks = [r["rank"] for r in jobs.company_metrics(spark, d).collect()]
    assert ranks == sorted(ranks)
    dates = [r["date"] for r in jobs.daily_volume(spark, d).collect()]
    assert dates == sorted(dates)
    pay = [r["trip_count"] for r in jobs.payment_volume(spark, d).collect()]
    assert pay == sorted(pay, reverse=True)
    months = [(r["year"], r["month_num"]) for r in jobs.monthly_volume(spark, d).collect()]
    assert months == sorted(months)
    dense = [r["dense_rank"] for r in jobs.company_dense_rank(spark, d).collect()]
    assert dense == sorted(dense)


def test_tip_rate_pivot_matches_tip_rate(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rates = {(r["company"], r["payment_type"]): r["tip_rate"] for r in jobs.tip_rate(spark, d).collect()
             if r["tip_rate"] is not None}
    pivot = jobs.tip_rate_pivot(spark, d).collect()
    cells = {(r["company"], k): v for r in pivot for k, v in r.asDict().items() if k != "company" and v is not None}
    assert cells == rates


def _file_keys(df, cols):
    import pyarrow.parquet as pq
    from urllib.parse import urlparse

    out = []
    for f in sorted(df.inputFiles(), key=lambda p: p.rsplit("/", 1)[-1]):
        t = pq.read_table(urlparse(f).path, columns=cols).to_pylist()
        out.append([tuple(r[c] for c in cols) for r in t])
    return out


def _null_first(key):
    return tuple((v is not None, v) for v in key)


def test_fact_and_marts_are_written_in_key_order(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    fact = jobs.full_refresh_fact(spark, d)
    for keys in _file_keys(fact, ["trip_start_timestamp", "trip_id"]):
        assert keys == sorted(keys, key=_null_first)
    core = jobs.core_metrics_mart(spark, d)
    keys = [k for part in _file_keys(core, ["year", "month_num"]) for k in part]
    assert keys == sorted(keys, key=_null_first)
