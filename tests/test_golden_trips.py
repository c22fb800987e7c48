"""Golden trips: decisions on NULL keys, one-to-many company joins, rounding and ranks."""

import datetime as dt
from decimal import Decimal

import pytest

from cabmart.operators import dimension, marts, reports, trips
from tests.golden import calendar, golden_landed, weather

TODAY = dt.date(2023, 2, 28)


@pytest.fixture(scope="module")
def model(spark):
    enh = trips.enrich_trips(trips.clean_trips(trips.raw_from_landed(golden_landed(spark))))
    fact = trips.fact_trips(enh)
    dim = dimension.taxi_dimension(enh)
    core = marts.core_metrics(fact, calendar(spark), weather(spark))
    detailed = marts.detailed_metrics(fact, dim, calendar(spark), weather(spark))
    return {"enh": enh, "fact": fact, "dim": dim, "core": core, "detailed": detailed}


def by(rows, key):
    return {r[key]: r for r in rows}


def test_flags(model):
    rows = by(model["enh"].collect(), "trip_id")
    assert sorted(k for k, r in rows.items() if r["is_short_trip"] == 1) == ["a1", "a5", "a6"]
    assert sorted(k for k, r in rows.items() if r["has_tip"] == 1) == ["a1", "a6"]
    assert sorted(k for k, r in rows.items() if r["has_extras"] == 1) == ["a2"]
    assert rows["a2"]["pickup_community_area"] == Decimal("-1")
    assert rows["a1"]["company"] == "Top Cab Affiliation"


def test_core_mart(model):
    got = {(r["date"], r["payment_type"]): r for r in model["core"].collect()}
    r = got[(dt.date(2023, 2, 27), "Credit Card")]
    assert (r["trip_count"], r["total_trip_distance_km"], r["trip_duration_mins"]) == (2, Decimal("12.784"), Decimal("11.67"))
    assert (r["fares_amount"], r["tips_amount"], r["total_revenue_exc_tip"]) == (Decimal("30.00"), Decimal("2.00"), Decimal("31.00"))
    r = got[(dt.date(2023, 2, 28), "Cash")]
    assert (r["trip_count"], r["total_trip_distance_km"], r["fares_amount"], r["total_revenue_exc_tip"]) == (
        1, Decimal("1.600"), Decimal("9.00"), Decimal("4.00"))
    assert len(got) == 4
    assert r["day"] == "Tuesday" and r["weather_daily_temp_high"] is None


def test_dimension_and_detailed_inflation(model):
    dim = model["dim"].collect()
    assert len(dim) == 5
    assert sum(1 for r in dim if r["taxi_id"] == "t2") == 2
    det = model["detailed"].collect()
    assert len(det) == 8
    assert sum(r["trip_count"] for r in det) == 7
    assert sum(r["trip_count"] for r in model["core"].collect()) == 5


def test_daily_averages(model):
    dur = by(reports.daily_avg_duration(model["core"], TODAY).collect(), "date")
    dist = by(reports.daily_avg_distance(model["core"], TODAY).collect(), "date")
    assert dur[dt.date(2023, 2, 27)]["avg_trip_duration"] == 13.9
    assert dist[dt.date(2023, 2, 27)]["avg_trip_distance"] == 9.6
    assert dur[dt.date(2023, 2, 28)]["avg_trip_duration"] == 1.0
    assert dist[dt.date(2023, 2, 28)]["avg_trip_distance"] == 1.6


def test_market_share(model):
    rows = reports.company_market_share(model["detailed"], TODAY).orderBy("rank").collect()
    assert [r["company"] for r in rows] == ["Alpha", "Beta", "Top Cab Affiliation"]
    assert [r["share_of_trips_perc"] for r in rows] == [33.3, 33.3, 33.3]
    assert [r["cumulative_share_of_trips_perc"] for r in rows] == [33.3, 66.6, 99.9]
    assert [r["avg_revenue_per_trip"] for r in rows] == [15.0, 15.0, 15.5]
    assert [r["avg_trip_distance_km"] for r in rows] == [8.0, 8.0, 6.4]


def test_utilization(model):
    day = reports.taxi_day_utilization(model["detailed"], TODAY)
    rates = {(r["company"], r["taxi_id"], r["date"]): r["utilization_rate"] for r in day.collect()}
    assert rates[("Top Cab Affiliation", "t1", dt.date(2023, 2, 27))] == 0.8
    assert rates[("Alpha", "t2", dt.date(2023, 2, 27))] == 2.1
    assert rates[("Alpha", "t2", dt.date(2023, 2, 28))] == 0.0
    mean = {(r["company"], r["taxi_id"]): r["utilization_rate"] for r in reports.taxi_mean_utilization(day).collect()}
    assert mean == {("Alpha", "t2"): 1.0, ("Beta", "t2"): 1.0, ("Top Cab Affiliation", "t1"): 0.8}
    daily = by(reports.daily_mean_utilization(day).collect(), "date")
    assert daily[dt.date(2023, 2, 27)]["utilization_rate"] == 1.7
    assert daily[dt.date(2023, 2, 28)]["utilization_rate"] == 0.0
    ranks = {r["company"]: r["dense_rank"] for r in reports.company_dense_rank(reports.taxi_mean_utilization(day)).collect()}
    assert set(ranks.values()) == {1}


def test_tip_rate(model):
    rows = reports.tip_rate(model["detailed"], TODAY).collect()
    got = sorted((r["company"], r["payment_type"], r["tip_rate"]) for r in rows)
    assert got == [("Alpha", "Cash", 0.0), ("Beta", "Cash", 0.0), ("Top Cab Affiliation", "Credit Card", 50.0)]


def test_trailing_window_bounds(spark):
    df = spark.createDataFrame([(dt.date(2022, 8, 29),), (dt.date(2022, 8, 30),), (dt.date(2023, 2, 28),), (dt.date(2023, 3, 1),)], "date date")
    got = sorted(r["date"] for r in reports.trailing_days(df, TODAY, 183).collect())
    assert got == [dt.date(2022, 8, 30), dt.date(2023, 2, 28)]
