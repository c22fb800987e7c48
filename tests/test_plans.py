"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cabmart.operators import marts, reports
from cabmart.plans.tables import TripTables
from cabmart.schemas import DETAILED_MART_ORDER
from cabmart.sources.tables import arranged, read_table, write_table


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_window_reaches_the_stored_mart_scan(spark, data_root, capsys):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    path = tempfile.mkdtemp(prefix="mart-") + "/core"
    write_table(t.core, path, sort_by=["date", "payment_type"])
    text = plan(reports.daily_volume(read_table(spark, path), dt.date(2023, 2, 28), 90), capsys)
    assert "GreaterThanOrEqual(date,2022-12-01)" in text and "LessThanOrEqual(date,2023-02-28)" in text
    assert "ReadSchema: struct<date:date,trip_count:bigint>" in text


def test_model_scan_reads_only_needed_columns(spark, data_root, capsys):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    text = plan(marts.core_measures(t.fact), capsys)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("census_tract" not in s and "location" not in s for s in scans)


def test_side_tables_join_by_broadcast_after_aggregation(spark, data_root, capsys):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    text = plan(marts.core_metrics(t.fact, t.calendar, t.weather), capsys)
    assert text.count("BroadcastHashJoin LeftOuter") == 2
    assert text.index("HashAggregate") > text.index("BroadcastHashJoin LeftOuter")


def test_enriched_trips_are_queryable_as_a_view(spark, data_root):
    from cabmart.plans import jobs

    df = jobs.enrich_trips(spark, os.path.join(data_root, "sf0.001"))
    n = spark.sql("SELECT count(*) AS n FROM enh_taxi_trips WHERE is_short_trip = 1").first()["n"]
    assert n == df.where("is_short_trip = 1").count()


@pytest.fixture
def large_tables(spark):
    """Joins are planned as if every table were too large to be sent to all tasks unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_inputs_are_not_shuffled_to_leave_out_bad_files(spark, data_root, capsys, large_tables):
    text = plan(TripTables(spark, os.path.join(data_root, "sf0.001")).clean, capsys)
    assert "BroadcastHashJoin LeftAnti" in text and "SortMergeJoin" not in text


def test_groups_of_the_detailed_mart_are_not_shuffled_to_find_companies(spark, data_root, capsys, large_tables):
    text = plan(TripTables(spark, os.path.join(data_root, "sf0.001")).detailed, capsys)
    assert text.count("SortMergeJoin LeftOuter") <= 4 and "BroadcastHashJoin LeftOuter" in text


def test_newest_trips_carry_only_the_columns_asked_for(spark, data_root, capsys):
    text = plan(TripTables(spark, os.path.join(data_root, "sf0.001")).newest("trip_date"), capsys)
    assert "taxi_id" not in text and "company" not in text


def test_trips_are_shuffled_once_for_a_detailed_mart_in_order(spark, data_root, capsys, large_tables):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    mart = marts.detailed_metrics(t.fact, t.dim, t.calendar, t.weather, in_ranges=True)
    text = plan(arranged(mart, sort_by=DETAILED_MART_ORDER, in_ranges=True), capsys)
    assert text.count("Arguments: rangepartitioning(") == 1 and "SortMergeJoin" not in text and "payment_type" not in "".join(
        line for line in text.splitlines() if "Arguments: hashpartitioning(" in line)


def test_a_detailed_mart_in_order_has_the_same_rows(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    path = tempfile.mkdtemp(prefix="mart-") + "/detailed"
    mart = marts.detailed_metrics(t.fact, t.dim, t.calendar, t.weather, in_ranges=True)
    write_table(mart, path, sort_by=DETAILED_MART_ORDER, in_ranges=True)
    stored = read_table(spark, path, mart.schema)
    assert stored.exceptAll(t.detailed).isEmpty() and t.detailed.exceptAll(stored).isEmpty()
    files = stored.groupBy("_metadata.file_name").agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    rows = files.orderBy("file_name").collect()
    assert all(a["last"] <= b["first"] for a, b in zip(rows, rows[1:]))


def test_ids_are_packed_before_a_table_is_laid_out(spark, data_root, capsys):
    fact = TripTables(spark, os.path.join(data_root, "sf0.001")).fact
    arranged(fact, ["trip_date"], ["trip_start_timestamp", "trip_id"]).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "unhex(trip_id" in optimized.split("RebalancePartitions")[1]
