"""Whole-table jobs over a folder of landed tables, one per published relation or report.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame of its result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from cabmart.operators import dimension, marts, ordering, quality, reports, shifts, trips
from cabmart.operators import extraction_gaps as gaps
from cabmart.plans import extract, fact_loads, full_run, loading, trip_merge, warehouse
from cabmart.plans.tables import TripTables
from cabmart.schemas import (
    CLEAN_COLUMNS,
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    LANDED_AT,
    RAW_COLUMNS,
)
from cabmart.session import work_dir
from cabmart.sources import api_pages as api_pages_source
from cabmart.sources import landing
from cabmart.sources.tables import SchemaMismatch, guarded_append, publish, stored, write_table

# The warehouse's first build has the files that landed before this time.
FIRST_BUILD = dt.datetime(2023, 4, 4, tzinfo=dt.timezone.utc)


def ordered(df: DataFrame, *cols) -> DataFrame:
    """A report in its presentation order; the sort runs on the small report only."""
    return df.orderBy(*cols)


# ---------------------------------------------------------------- model


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed raw table: 23 columns of every landed row whose file loads."""
    return TripTables(spark, data_dir).raw.select(*RAW_COLUMNS)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips over the whole raw table (an inline layer: nothing is stored)."""
    return publish(TripTables(spark, data_dir).clean.select(*CLEAN_COLUMNS), "ephemeral")


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips over the whole raw table, also registered as the view ``enh_taxi_trips``."""
    return publish(TripTables(spark, data_dir).enriched.select(*ENRICHED_COLUMNS), "view", name="enh_taxi_trips")


def taxi_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the taxi dimension table with the distinct (taxi_id, company) pairs; return it."""
    return warehouse.replace_dimension(warehouse.model_tables(spark, data_dir), TripTables(spark, data_dir).enriched)


def full_refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trip fact table with a rebuild from every raw row, written in key order."""
    return warehouse.replace_fact(warehouse.model_tables(spark, data_dir), TripTables(spark, data_dir).enriched)


def core_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the core daily mart (trip date x payment type) and return the stored table."""
    return warehouse.replace_core(warehouse.model_tables(spark, data_dir), TripTables(spark, data_dir).core)


def detailed_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the detailed daily mart (seven keys and the taxi's companies) and return it."""
    return warehouse.replace_detailed(warehouse.model_tables(spark, data_dir), TripTables(spark, data_dir).detailed)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse of named tables from the first days' files, refresh it from all files, and compare its rows.

    The second load adds only files that the first one didn't have.
    """
    t = TripTables(spark, data_dir)
    root = work_dir(spark, "warehouse")
    tables = warehouse.Warehouse(spark, root, root.rsplit("/", 1)[-1].replace("-", "_"))
    landed = loading.landed_text_rows(t.landed)
    tables.load(landed.where(F.col(LANDED_AT) < F.lit(FIRST_BUILD)))
    tables.refresh(t.calendar, t.weather)
    before = tables.row_counts()
    tables.load(landed)
    tables.refresh(t.calendar, t.weather)
    return warehouse.refresh_report(before, tables)


def extract_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all history from the API pages, land and load it, build the whole model, and return the detailed mart."""
    t = TripTables(spark, data_dir)
    root = work_dir(spark, "extract-to-marts")
    tables = warehouse.Warehouse(spark, f"{root}/warehouse", root.rsplit("/", 1)[-1].replace("-", "_"))
    positions = extract.CursorStore(spark, f"{root}/cursors", seed=t.extract_cursors)
    full_run.extract_to_marts(tables, positions, f"{root}/landing", t.api_pages, t.extract_sources, t.calendar, t.weather)
    return tables.read(warehouse.DETAILED)


def merge_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a fact with one row per trip: after each landing round, add new trips and replace re-landed ones."""
    landed = TripTables(spark, data_dir).landed
    path = f"{work_dir(spark, 'model')}/trips"
    schema = trips.enriched_from_landed(landed).schema
    for first, last in trip_merge.landing_rounds(landed):
        files = landed.where(F.col(LANDED_AT).between(F.lit(first), F.lit(last)))
        trip_merge.merge_trips(spark, trips.enriched_from_landed(files), path)
    merged = trip_merge.read_trips(spark, path, schema)
    return (spark.createDataFrame([], schema) if merged is None else merged).select(*FACT_COLUMNS)


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxi's working shifts, with the share of each that it drove passengers, and its revenue."""
    return shifts.taxi_shifts(TripTables(spark, data_dir).newest(*shifts.COLUMNS))


def taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which company each taxi belonged to from when to when, so that a trip counts under one company only."""
    return dimension.taxi_company_history(TripTables(spark, data_dir).newest("taxi_id", "company", "trip_start_timestamp"))


def extraction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the extraction lost records: damaged and missing pages, each with the cursor to fetch again."""
    t = TripTables(spark, data_dir)
    return gaps.extraction_gaps(t.api_pages, t.extract_sources, t.extract_cursors)


def tip_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the tipping of the last 183 days each of eight factors explains."""
    return reports.tip_factor_strength(TripTables(spark, data_dir).newest(*reports.TIP_FACTOR_COLUMNS))


def weather_effect_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How heat, cold and rain move daily trips, against what is usual for the season and weekday."""
    t = TripTables(spark, data_dir)
    return reports.weather_effect_on_demand(t.newest("trip_date"), t.weather)


def fleet_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet mart: measures per taxi and trip date."""
    return marts.fleet_daily_metrics(TripTables(spark, data_dir).fact)


# ---------------------------------------------------------------- checks and audits


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four not-null tests on the dimension and the fact, failures per column."""
    t = TripTables(spark, data_dir)
    return quality.not_null_checks(t.dim, t.fact)


def unique_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids unique in the fact, and every fact taxi present in the dimension."""
    t = TripTables(spark, data_dir)
    return quality.unique_key_checks(t.fact, t.dim)


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips landed in more than one row: rows, files and whether the copies agree."""
    return quality.duplicate_trip_audit(TripTables(spark, data_dir).landed)


def taxi_company_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis the dimension holds under more than one company."""
    return quality.taxi_company_conflicts(TripTables(spark, data_dir).dim)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per date in the core and detailed marts, and the detailed mart's excess."""
    t = TripTables(spark, data_dir)
    return quality.mart_reconciliation(t.core, t.detailed)


def most_recent_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 3,000,000 detailed mart rows by date, in ascending order.

    The extract reads the mart several times (per-day counts, the boundary
    day, the whole days), so it runs over the published mart table rather than
    recomputing the mart from the trips each time.
    """
    return ordering.most_recent_rows(detailed_metrics_mart(spark, data_dir))


# ---------------------------------------------------------------- reports on the core mart


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day over the last 90 days."""
    return ordered(reports.daily_volume(TripTables(spark, data_dir).core), F.col("date"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month up to the report date, labelled 'year - month'."""
    return ordered(reports.monthly_volume(TripTables(spark, data_dir).core), F.col("year"), F.col("month_num"))


def monthly_volume_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips beside the same month a year earlier, with the change in percent."""
    return reports.monthly_volume_yoy(reports.monthly_volume(TripTables(spark, data_dir).core))


def last_30_days_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in the last 30 days against the same 30 days a year earlier."""
    return reports.last_days_vs_prior_year(TripTables(spark, data_dir).core)


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of daily trips up to the report date."""
    return reports.daily_volume_trend(TripTables(spark, data_dir).core)


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trip minutes per day over the last 90 days (ratio of sums)."""
    return ordered(reports.daily_avg_duration(TripTables(spark, data_dir).core), F.col("date"))


def daily_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trip kilometres per day over the last 90 days (ratio of sums)."""
    return ordered(reports.daily_avg_distance(TripTables(spark, data_dir).core), F.col("date"))


def payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type over the last 183 days."""
    return ordered(reports.payment_volume(TripTables(spark, data_dir).core), F.desc("trip_count"), F.col("payment_type"))


# ---------------------------------------------------------------- reports on the detailed mart


def company_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's trips, shares, revenue and distance per trip over 183 days."""
    return ordered(reports.company_metrics(TripTables(spark, data_dir).detailed), F.col("rank"))


def company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten companies of company_metrics."""
    return ordered(reports.company_market_share(TripTables(spark, data_dir).detailed), F.col("rank"))


def tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often riders tip, per company and payment type, over 183 days."""
    return ordered(reports.tip_rate(TripTables(spark, data_dir).detailed), F.col("company"), F.col("payment_type"))


def tip_size_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a percent of fares and tip per tipped trip, per company, over 183 days."""
    return reports.tip_size_by_company(TripTables(spark, data_dir).detailed)


def fleet_size_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active taxis and revenue per taxi, per company, over 183 days."""
    return reports.fleet_size_by_company(TripTables(spark, data_dir).detailed)


def short_long_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short and long trips per weekday name over 183 days."""
    return ordered(reports.short_long_by_weekday(TripTables(spark, data_dir).detailed), F.col("day"), F.col("is_short_trip"))


def short_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of short trips by weekday, weekend and payment type over 183 days."""
    return reports.short_trip_share(TripTables(spark, data_dir).detailed)


def taxi_day_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, taxi and day over 90 days: trips, revenue, minutes, utilization."""
    return ordered(reports.taxi_day_utilization(TripTables(spark, data_dir).detailed), F.col("date"), F.col("company"), F.desc("trip_count"), F.col("taxi_id"))


def taxi_mean_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxi's mean daily utilization and total trips over 90 days."""
    return reports.taxi_mean_utilization(reports.taxi_day_utilization(TripTables(spark, data_dir).detailed))


def daily_mean_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean taxi utilization per day over 90 days."""
    return reports.daily_mean_utilization(reports.taxi_day_utilization(TripTables(spark, data_dir).detailed))


def company_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company trip totals and dense rank, repeated on every taxi row."""
    return ordered(reports.company_dense_rank(taxi_mean_utilization(spark, data_dir)), F.col("dense_rank"), F.col("company"), F.col("taxi_id"))


def top_company_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization of every taxi of the ten busiest companies by dense rank."""
    return reports.top_company_taxis(
        reports.company_dense_rank(reports.taxi_mean_utilization(reports.taxi_day_utilization(TripTables(spark, data_dir).detailed)))
    )


def utilization_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of taxi utilization for the busiest companies."""
    return reports.utilization_spread(stored(top_company_taxis(spark, data_dir), "top-taxis"))


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily utilization per company."""
    return reports.approx_utilization_quantiles(reports.taxi_day_utilization(TripTables(spark, data_dir).detailed))


# ---------------------------------------------------------------- reports on trips


def approx_daily_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active taxis per trip date (bounded error)."""
    return reports.approx_daily_active_taxis(TripTables(spark, data_dir).fact)


def pickups_by_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per community area and hour of day."""
    return reports.pickups_by_area_hour(TripTables(spark, data_dir).fact)


def pickups_by_area_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per community area, weekday and hour, with each area's share of the hour."""
    return reports.pickups_by_area_weekday_hour(TripTables(spark, data_dir).fact)


def tipping_by_distance_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much riders tip by trip distance and duration, over 183 days."""
    return reports.tipping_by_distance_duration(TripTables(spark, data_dir).fact)


def tipping_by_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much riders tip by pickup area and hour, over 183 days."""
    return reports.tipping_by_area_hour(TripTables(spark, data_dir).fact)


def leading_company_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company with most pickups in each area and its share."""
    return reports.leading_company_per_area(TripTables(spark, data_dir).enriched)


def leading_company_per_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading company per pickup area and start hour, with its share."""
    return reports.leading_company_per_area_hour(TripTables(spark, data_dir).enriched)


def duration_by_hour_area_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trip minutes by pickup hour, area and company."""
    return reports.duration_by_hour_area_company(TripTables(spark, data_dir).enriched)


def avg_fare_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fare per company over trips with a fare."""
    return reports.avg_fare_by_company(TripTables(spark, data_dir).enriched)


def tip_variance_by_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of tips per taxi."""
    return reports.tip_variance_by_taxi(TripTables(spark, data_dir).fact)


def hourly_demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average minutes and average fare by weekday and start hour over all trips."""
    return ordered(reports.hourly_demand_by_weekday(TripTables(spark, data_dir).fact), F.col("day"), F.col("hour"))


def monthly_company_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active taxis, trips and revenue per taxi per month and company, up to the report date."""
    detailed = TripTables(spark, data_dir).detailed
    return ordered(reports.monthly_company_fleet(detailed), F.col("year"), F.col("month_num"), F.col("company"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at every stage from the landed records to both marts; the trips are cleaned once for all counts."""
    t = TripTables(spark, data_dir)
    t.enriched = stored(t.enriched, "enriched-trips")
    parts = [
        quality.row_count(t.landed, "landed_trips"),
        quality.row_count(t.enriched, "raw_taxi_trips"),
        quality.row_count(t.fact, "fct_taxi_trips"),
        quality.row_count(fact_loads.incremental_fact_rows(t.enriched), "fct_taxi_trips_incremental"),
        quality.row_count(t.dim, "dim_taxis"),
        quality.row_count(t.core, "mart_core_metrics"),
        quality.row_count(t.detailed, "mart_detailed_metrics"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- landed files and loads


def validate_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the landed records that would fail to load; nothing is loaded."""
    return loading.validate_csv_load(loading.landed_text_rows(TripTables(spark, data_dir).landed))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: records, invalid values, loadable; bad files are set aside."""
    rows = loading.landed_text_rows(TripTables(spark, data_dir).landed)
    return loading.quarantine_bad_files(rows, work_dir(spark, "quarantine"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed file's rows as one CSV file and read every file back as text."""
    root = work_dir(spark, "csv-round-trip")
    landed = TripTables(spark, data_dir).landed.select(*RAW_COLUMNS, "file_path")
    landing.write_csv_per_value(landed, root, "file_path")
    return landing.read_csv_per_value(spark, root, "file_path", RAW_COLUMNS)


# ---------------------------------------------------------------- fact loads


def incremental_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built by high-water appends over every landing round, starting empty."""
    path = work_dir(spark, "fct-incremental")
    fact_loads.append_increment(spark, TripTables(spark, data_dir).enriched, path)
    return fact_loads.read_fact(spark, path)


def late_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded raw rows the appends never take, each marked late, repeat or without start."""
    return fact_loads.skipped_rows(TripTables(spark, data_dir).enriched)


def rebuild_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact by appends, then rebuild the dates whose rows the appends missed."""
    t = TripTables(spark, data_dir)
    path = work_dir(spark, "fct-rebuild")
    fact_loads.append_increment(spark, t.enriched, path)
    fact_loads.rebuild_fact_dates(spark, t.fact, path)
    return fact_loads.read_fact(spark, path)


SCHEMA_GUARD_CUTOFF = "2023-03-01"


def schema_guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try appending altered increments to a stored fact; only the unchanged one is accepted."""
    fact = TripTables(spark, data_dir).fact
    cutoff = F.lit(SCHEMA_GUARD_CUTOFF).cast("date")
    path = work_dir(spark, "fct-guarded")
    layout = {"partition_by": fact_loads.FACT_PARTITIONS, "sort_by": fact_loads.CURSOR_COLUMNS}
    write_table(fact.where(F.col("trip_date") < cutoff), path, **layout)
    inc = fact.where(F.col("trip_date") >= cutoff)
    attempts = [
        ("added_column", inc.withColumn("note", F.lit(None).cast("string"))),
        ("dropped_column", inc.drop("has_extras")),
        ("retyped_column", inc.withColumn("trip_duration_secs", F.col("trip_duration_secs").cast("bigint"))),
        ("renamed_column", inc.withColumnRenamed("fare_amount", "fare")),
        ("same", inc),
    ]
    results = []
    for name, df in attempts:
        try:
            guarded_append(spark, df, path, **layout)
            accepted = True
        except SchemaMismatch:
            accepted = False
        results.append((name, accepted, fact_loads.read_fact(spark, path).count()))
    return spark.createDataFrame(results, "attempt string, accepted boolean, target_rows bigint")


# ---------------------------------------------------------------- extraction


def scan_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every fetched page as the 23 raw text columns."""
    return api_pages_source.scan_json_pages(TripTables(spark, data_dir).api_pages).drop("record_no")


def land_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every fetched page once per cursor (run twice to show reruns add nothing); read the batches back."""
    t = TripTables(spark, data_dir)
    root = work_dir(spark, "landing-api")
    extract.land_pages(spark, t.api_pages, t.extract_sources, root)
    return extract.land_pages(spark, t.api_pages, t.extract_sources, root)


def _cursor_store(spark: SparkSession, t: TripTables) -> extract.CursorStore:
    return extract.CursorStore(spark, work_dir(spark, "extract-cursors"), seed=t.extract_cursors)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One extractor run per source from the saved cursors."""
    t = TripTables(spark, data_dir)
    return extract.incremental_extract(
        spark, t.api_pages, t.extract_sources, _cursor_store(spark, t), work_dir(spark, "landing-extract")
    )


def resume_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two extractor runs per source, each resuming from the cursor the previous one saved."""
    t = TripTables(spark, data_dir)
    return extract.resume_runs(
        spark, t.api_pages, t.extract_sources, _cursor_store(spark, t), work_dir(spark, "landing-extract")
    )


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All history after each source's cursor, landed as numbered batches in one job per source."""
    t = TripTables(spark, data_dir)
    return extract.backfill(
        spark, t.api_pages, t.extract_sources, _cursor_store(spark, t), work_dir(spark, "landing-backfill")
    )


def extract_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the next records per saved cursor; writes nothing."""
    t = TripTables(spark, data_dir)
    return extract.dry_run(t.api_pages, t.extract_sources, t.extract_cursors)


# Cursor of the keyset page: the sample seed position of the extractor.
KEYSET_CURSOR = ("2022-01-01T00:00:00.000", "aaaaaaaaaa")
KEYSET_PAGE_SIZE = 50_000


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next distinct (start, trip_id) keys of the landed trips after a fixed cursor."""
    keys = TripTables(spark, data_dir).landed.select("trip_start_timestamp", "trip_id")
    page = ordering.first_distinct(keys, ["trip_start_timestamp", "trip_id"], KEYSET_PAGE_SIZE, after=KEYSET_CURSOR)
    w = Window.orderBy("trip_start_timestamp", "trip_id")
    return page.select(F.row_number().over(w).cast("bigint").alias("position"), "trip_start_timestamp", "trip_id")


def tip_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rates over the last 183 days as a company-by-payment-type table."""
    rates = reports.tip_rate(TripTables(spark, data_dir).detailed)
    return ordered(reports.tip_rate_pivot(rates), F.col("company"))
