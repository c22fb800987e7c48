"""Business reports over the daily marts.

Reports follow dataframe-library rules (see
``cabmart.functions.report_math``): NULL group keys are dropped, sums over only
NULLs are 0, ratios are taken on doubles and rounded half-to-even.  Every
report is an aggregation that Spark runs with partial aggregates before the
shuffle; the few whole-table orderings (ranking, running shares, dense rank,
regression) run over one row per company, month or day, never over trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmart.functions.report_math import (
    mean_of_tenths,
    ratio,
    sum_or_zero,
    tenths,
)

# Default report date and its trailing windows, in days, both
# ends included.
REPORT_DATE = dt.date(2023, 2, 28)
SHORT_WINDOW_DAYS = 7
QUARTER_WINDOW_DAYS = 90
HALF_YEAR_WINDOW_DAYS = 183
MINUTES_PER_DAY = 24 * 60


def window_start(today: dt.date, days: int) -> dt.date:
    """First day of a trailing window of ``days`` days ending on ``today``."""
    return today - dt.timedelta(days=days - 1)


def trailing_days(mart: DataFrame, today: dt.date = REPORT_DATE, days: int = QUARTER_WINDOW_DAYS) -> DataFrame:
    """Mart rows dated within the last ``days`` days up to ``today``, both ends included."""
    return mart.where(F.col("date").between(F.lit(window_start(today, days)), F.lit(today)))


def up_to_date(mart: DataFrame, today: dt.date = REPORT_DATE) -> DataFrame:
    """Mart rows dated on or before ``today``."""
    return mart.where(F.col("date") <= F.lit(today))


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL in any grouping key, as dataframe grouping does."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def _summed(col: str) -> Column:
    return sum_or_zero(F.col(col)).cast("bigint").alias(col)


def _summed_double(col: str) -> Column:
    return F.coalesce(F.sum(F.col(col)).cast("double"), F.lit(0.0)).alias(col)


# ---------------------------------------------------------------- volume


def daily_volume(core: DataFrame, today: dt.date = REPORT_DATE, days: int = QUARTER_WINDOW_DAYS) -> DataFrame:
    """Trips per day over the trailing window."""
    rows = drop_null_keys(trailing_days(core, today, days), ["date"])
    return rows.groupBy("date").agg(_summed("trip_count"))


def monthly_volume(core: DataFrame, today: dt.date = REPORT_DATE) -> DataFrame:
    """Trips per calendar month up to ``today``, labelled ``'<year> - <month>'``."""
    keys = ["year", "month_num", "month"]
    rows = drop_null_keys(up_to_date(core, today), keys)
    return rows.groupBy(*keys).agg(_summed("trip_count")).withColumn(
        "y_month", F.concat(F.col("year"), F.lit(" - "), F.col("month"))
    )


def monthly_volume_yoy(monthly: DataFrame) -> DataFrame:
    """Each month beside the same month a year earlier, with the change in percent."""
    prior = monthly.select(
        (F.col("year").cast("int") + 1).alias("_next_year"),
        F.col("month_num").alias("_month_num"),
        F.col("trip_count").alias("prior_year_trip_count"),
    )
    joined = monthly.join(
        prior,
        (F.col("year").cast("int") == F.col("_next_year")) & (F.col("month_num") == F.col("_month_num")),
        "left",
    )
    change = ratio(F.col("trip_count") - F.col("prior_year_trip_count"), F.col("prior_year_trip_count"), 1, 100.0)
    return joined.select(
        "year",
        "month_num",
        "trip_count",
        "prior_year_trip_count",
        change.alias("yoy_change_perc"),
    )


def last_days_vs_prior_year(
    core: DataFrame, today: dt.date = REPORT_DATE, days: int = 30, lag_days: int = 365
) -> DataFrame:
    """Trips in the last ``days`` days against the same span ``lag_days`` earlier."""
    cur_start = window_start(today, days)
    prior_end = today - dt.timedelta(days=lag_days)
    prior_start = cur_start - dt.timedelta(days=lag_days)
    rows = drop_null_keys(core, ["date"])
    cur = F.when(F.col("date").between(F.lit(cur_start), F.lit(today)), F.col("trip_count"))
    pri = F.when(F.col("date").between(F.lit(prior_start), F.lit(prior_end)), F.col("trip_count"))
    agg = rows.agg(
        sum_or_zero(cur).cast("bigint").alias("current_trips"),
        sum_or_zero(pri).cast("bigint").alias("prior_trips"),
    )
    return agg.select(
        "current_trips",
        "prior_trips",
        ratio(F.col("current_trips") - F.col("prior_trips"), F.col("prior_trips"), 1, 100.0).alias("change_perc"),
    )


def daily_volume_trend(
    core: DataFrame, today: dt.date = REPORT_DATE, origin: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """Least-squares line of daily trips against days since ``origin``."""
    daily = (
        up_to_date(core, today)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("trip_count").cast("double").alias("y"))
        .withColumn("x", F.datediff(F.col("date"), F.lit(origin)).cast("double"))
    )
    return daily.agg(
        F.count("*").cast("bigint").alias("n_days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r_squared"),
    )


def daily_average(
    core: DataFrame, measure: str, out: str, today: dt.date = REPORT_DATE, days: int = QUARTER_WINDOW_DAYS
) -> DataFrame:
    """Per date: summed ``measure``, summed trips and their ratio rounded to one place."""
    rows = drop_null_keys(trailing_days(core, today, days), ["date"])
    agg = rows.groupBy("date").agg(_summed_double(measure), _summed("trip_count"))
    return agg.withColumn(out, ratio(F.col(measure), F.col("trip_count"), 1))


def daily_avg_duration(core: DataFrame, today: dt.date = REPORT_DATE, days: int = QUARTER_WINDOW_DAYS) -> DataFrame:
    """Average trip minutes per day as a ratio of sums."""
    return daily_average(core, "trip_duration_mins", "avg_trip_duration", today, days)


def daily_avg_distance(core: DataFrame, today: dt.date = REPORT_DATE, days: int = QUARTER_WINDOW_DAYS) -> DataFrame:
    """Average trip kilometres per day as a ratio of sums."""
    return daily_average(core, "total_trip_distance_km", "avg_trip_distance", today, days)


def payment_volume(core: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS) -> DataFrame:
    """Trips per payment type over the trailing window."""
    rows = drop_null_keys(trailing_days(core, today, days), ["payment_type"])
    return rows.groupBy("payment_type").agg(_summed("trip_count"))


# ---------------------------------------------------------------- companies


def company_metrics(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS
) -> DataFrame:
    """Every company's trips, market share, cumulative share, revenue and km per trip.

    Rank is trips descending, then company name.  The share total covers all
    companies; the running share adds the rounded shares exactly, in tenths.
    The two unpartitioned windows run over one row per company.
    """
    rows = drop_null_keys(trailing_days(detailed, today, days), ["company"])
    per_company = rows.groupBy("company").agg(
        _summed("trip_count"),
        _summed_double("total_revenue_exc_tip"),
        _summed_double("total_trip_distance_km"),
    )
    everyone = Window.partitionBy()
    ranked = Window.orderBy(F.desc("trip_count"), F.asc("company"))
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = ratio(F.col("trip_count"), F.sum("trip_count").over(everyone), 1, 100.0)
    with_share = per_company.withColumn("share_of_trips_perc", share)
    return with_share.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "company",
        "trip_count",
        "share_of_trips_perc",
        (F.sum(tenths(F.col("share_of_trips_perc"))).over(running) / F.lit(10.0)).alias(
            "cumulative_share_of_trips_perc"
        ),
        ratio(F.col("total_revenue_exc_tip"), F.col("trip_count"), 2).alias("avg_revenue_per_trip"),
        ratio(F.col("total_trip_distance_km"), F.col("trip_count"), 1).alias("avg_trip_distance_km"),
    )


def company_market_share(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS, top: int = 10
) -> DataFrame:
    """The ``top`` companies of :func:`company_metrics`; ties at the cut are broken by name."""
    return company_metrics(detailed, today, days).where(F.col("rank") <= top)


def tip_rate(detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS) -> DataFrame:
    """How often riders tip, per company and payment type."""
    rows = drop_null_keys(trailing_days(detailed, today, days), ["company", "payment_type"])
    agg = rows.groupBy("company", "payment_type").agg(
        sum_or_zero(F.col("trip_count") * F.col("has_tip")).cast("bigint").alias("trips_with_tip"),
        _summed("trip_count"),
    )
    return agg.withColumn("tip_rate", ratio(F.col("trips_with_tip"), F.col("trip_count"), 1, 100.0))


def tip_rate_pivot(rates: DataFrame, payment_types: list[str] | None = None) -> DataFrame:
    """Tip rates as a company-by-payment-type table; missing cells NULL.

    NULL rates are dropped first, so all-NULL rows and columns disappear.  The
    payment types (a short list of categories) become columns; pass them to
    avoid the extra job that finds them.
    """
    rated = rates.where(F.col("tip_rate").isNotNull())
    if payment_types is None:
        payment_types = [r[0] for r in rated.select("payment_type").distinct().orderBy("payment_type").collect()]
    return rated.groupBy("company").pivot("payment_type", payment_types).agg(F.first("tip_rate"))


def tip_size_by_company(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS
) -> DataFrame:
    """How much riders tip per company: tips as a share of fares and per tipped trip."""
    rows = drop_null_keys(trailing_days(detailed, today, days), ["company"])
    agg = rows.groupBy("company").agg(
        _summed_double("tips_amount"),
        _summed_double("fares_amount"),
        sum_or_zero(F.col("trip_count") * F.col("has_tip")).cast("bigint").alias("trips_with_tip"),
    )
    return agg.select(
        "company",
        "tips_amount",
        "fares_amount",
        "trips_with_tip",
        ratio(F.col("tips_amount"), F.col("fares_amount"), 1, 100.0).alias("tip_perc_of_fare"),
        ratio(F.col("tips_amount"), F.col("trips_with_tip"), 2).alias("tip_per_tipped_trip"),
    )


def fleet_size_by_company(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS
) -> DataFrame:
    """Active taxis per company and revenue per active taxi.

    Distinct taxis are counted in two aggregation steps (per company and
    taxi, then per company) so no task holds a set of taxi ids.
    """
    rows = drop_null_keys(trailing_days(detailed, today, days), ["company"])
    per_taxi = rows.groupBy("company", "taxi_id").agg(F.sum("total_revenue_exc_tip").alias("rev"))
    agg = per_taxi.groupBy("company").agg(
        F.count("taxi_id").cast("bigint").alias("active_taxis"),
        F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("total_revenue_exc_tip"),
    )
    return agg.withColumn(
        "revenue_per_taxi", ratio(F.col("total_revenue_exc_tip"), F.col("active_taxis"), 2)
    )


# ---------------------------------------------------------------- utilization


def taxi_day_utilization(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = QUARTER_WINDOW_DAYS
) -> DataFrame:
    """Per company, taxi and day: trips, revenue, minutes and minutes as a percent of the day."""
    keys = ["company", "taxi_id", "date"]
    rows = drop_null_keys(trailing_days(detailed, today, days), keys)
    agg = rows.groupBy(*keys).agg(
        _summed("trip_count"), _summed_double("total_revenue_exc_tip"), _summed_double("trip_duration_mins")
    )
    return agg.withColumn(
        "utilization_rate", ratio(F.col("trip_duration_mins"), F.lit(MINUTES_PER_DAY), 1, 100.0)
    )


def taxi_mean_utilization(day_utilization: DataFrame) -> DataFrame:
    """Each taxi's mean of its rounded daily rates, in exact tenths, and its total trips."""
    return day_utilization.groupBy("company", "taxi_id").agg(
        F.count("*").cast("bigint").alias("days"),
        _summed("trip_count"),
        mean_of_tenths(tenths(F.col("utilization_rate"))).alias("utilization_rate"),
    )


def daily_mean_utilization(day_utilization: DataFrame) -> DataFrame:
    """Unweighted mean of the day's taxi rates, across all companies."""
    return day_utilization.groupBy("date").agg(
        mean_of_tenths(tenths(F.col("utilization_rate"))).alias("utilization_rate")
    )


def company_dense_rank(mean_utilization: DataFrame) -> DataFrame:
    """Company trip totals and their dense rank, repeated on every taxi row.

    The rank is computed on one row per company and joined back; equal totals
    share a rank.
    """
    totals = mean_utilization.groupBy("company").agg(F.sum("trip_count").cast("bigint").alias("trip_count_sum"))
    ranked = totals.withColumn(
        "dense_rank", F.dense_rank().over(Window.orderBy(F.desc("trip_count_sum"))).cast("int")
    )
    return mean_utilization.join(ranked, on="company", how="inner").select(
        "company", "taxi_id", "utilization_rate", "trip_count", "trip_count_sum", "dense_rank"
    )


def top_company_taxis(dense_ranked: DataFrame, top: int = 10) -> DataFrame:
    """Taxis of the companies ranked ``top`` or better; ties can admit more companies."""
    return dense_ranked.where(F.col("dense_rank") <= top).select("company", "taxi_id", "utilization_rate")


def utilization_spread(top_taxis: DataFrame) -> DataFrame:
    """Box-plot figures per company: quartiles, 1.5-IQR whiskers and outlier count.

    Quartiles interpolate linearly between sorted values (position p(n-1)).
    The exact percentile keeps a value-to-count map per company; rates carry one
    decimal, so the map stays small however many taxis a company has.
    """
    quartiles = top_taxis.groupBy("company").agg(
        F.count("utilization_rate").cast("bigint").alias("taxi_count"),
        F.percentile(F.col("utilization_rate"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        "company",
        "taxi_count",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    low = F.col("q1") - F.lit(1.5) * iqr
    high = F.col("q3") + F.lit(1.5) * iqr
    x = F.col("utilization_rate")
    joined = top_taxis.join(quartiles, on="company", how="inner")
    return joined.groupBy("company", "taxi_count", "q1", "median", "q3").agg(
        F.min(F.when(x >= low, x)).alias("whisker_low"),
        F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.count_if((x < low) | (x > high)).cast("bigint").alias("outlier_count"),
    )


def approx_utilization_quantiles(day_utilization: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily utilization per company.

    Each returned value is one of the company's rates whose rank is within
    ``1 / accuracy`` of the exact rank.
    """
    agg = day_utilization.groupBy("company").agg(
        F.count("*").cast("bigint").alias("n_days"),
        F.percentile_approx("utilization_rate", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("company", "n_days", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


# ---------------------------------------------------------------- trip shape


def short_long_by_weekday(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS
) -> DataFrame:
    """Short and long trips per weekday name."""
    rows = drop_null_keys(trailing_days(detailed, today, days), ["day", "is_short_trip"])
    return rows.groupBy("day", "is_short_trip").agg(_summed("trip_count"))


WEEKEND_DAYS = ["Saturday", "Sunday"]


def short_trip_share(
    detailed: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS
) -> DataFrame:
    """Share of short trips by weekday, weekend and payment type."""
    rows = drop_null_keys(trailing_days(detailed, today, days), ["day", "payment_type"])
    agg = rows.groupBy("day", "payment_type").agg(
        sum_or_zero(F.col("trip_count") * F.col("is_short_trip")).cast("bigint").alias("short_trips"),
        _summed("trip_count"),
    )
    return agg.select(
        "day",
        F.col("day").isin(WEEKEND_DAYS).alias("is_weekend"),
        "payment_type",
        "short_trips",
        "trip_count",
        ratio(F.col("short_trips"), F.col("trip_count"), 1, 100.0).alias("short_share_perc"),
    )


# ---------------------------------------------------------------- trip-level reports


def approx_daily_active_taxis(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct taxis per trip date (HyperLogLog++, relative error ``rsd``)."""
    return (
        fact.where(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(F.approx_count_distinct("taxi_id", rsd).cast("bigint").alias("active_taxis_estimate"))
    )


def pickups_by_area_hour(fact: DataFrame) -> DataFrame:
    """Pickups per community area and wall-clock hour of the start."""
    return (
        fact.where(F.col("trip_start_timestamp").isNotNull())
        .groupBy("pickup_community_area", F.hour("trip_start_timestamp").alias("hour"))
        .agg(F.count("*").cast("bigint").alias("trips"))
    )


def pickups_by_area_weekday_hour(fact: DataFrame) -> DataFrame:
    """Pickups per community area, weekday and hour, with each area's share of that hour's pickups.

    The window sees one row per area for each weekday and hour.
    """
    pickups = (
        fact.where(F.col("trip_start_timestamp").isNotNull())
        .groupBy("pickup_community_area", F.date_format("trip_date", "EEEE").alias("day"), F.hour("trip_start_timestamp").alias("hour"))
        .agg(F.count("*").cast("bigint").alias("trips"))
    )
    same_hour = F.sum("trips").over(Window.partitionBy("day", "hour"))
    return pickups.withColumn("share_perc", ratio(F.col("trips"), same_hour, 1, 100.0))


def _tipping(fact: DataFrame, keys: list[Column], today: dt.date, days: int) -> DataFrame:
    """How often and how much riders tip per group of fact rows within a trailing window."""
    recent = fact.where(F.col("trip_date").between(F.lit(window_start(today, days)), F.lit(today)))
    trips, tipped = F.count("*").cast("bigint"), F.count_if(F.col("has_tip") == 1).cast("bigint")
    return recent.groupBy(*keys).agg(
        trips.alias("trips"),
        tipped.alias("trips_with_tip"),
        ratio(tipped, trips, 1, 100.0).alias("tip_rate"),
        ratio(sum_or_zero(F.col("tips_amount")), F.sum("fare_amount"), 1, 100.0).alias("tip_perc_of_fare"),
    )


def _band(value: Column, starts: list[int]) -> Column:
    """The greatest of ``starts`` not above the value; NULL for a NULL or a lower value."""
    return F.array_max(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= value))


def distance_band() -> Column:
    """The lower end, in miles, of the band that a trip's distance lies in."""
    return _band(F.col("trip_distance_miles"), [0, 1, 2, 4, 8, 16])


def duration_band() -> Column:
    """The lower end, in minutes, of the band that a trip's duration lies in."""
    return _band(F.col("trip_duration_mins"), [0, 5, 10, 20, 40])


def tipping_by_distance_duration(
    fact: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS
) -> DataFrame:
    """How often and how much riders tip by bands of trip distance (miles) and duration (minutes)."""
    distance, duration = distance_band().alias("distance_from_miles"), duration_band().alias("duration_from_mins")
    return drop_null_keys(_tipping(fact, [distance, duration], today, days), ["distance_from_miles", "duration_from_mins"])


def tipping_by_area_hour(fact: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS) -> DataFrame:
    """How often and how much riders tip by pickup area and wall-clock hour of the start."""
    return _tipping(fact, [F.col("pickup_community_area"), F.hour("trip_start_timestamp").alias("hour")], today, days)


def leading_company_per_area(enriched: DataFrame) -> DataFrame:
    """The company with most pickups in each area and its share of the area's pickups.

    Counting runs per (area, company); the ranking window then sees one row per
    company in an area.
    """
    counts = (
        enriched.where(F.col("company").isNotNull())
        .groupBy("pickup_community_area", "company")
        .agg(F.count("*").cast("bigint").alias("trips"))
    )
    area = Window.partitionBy("pickup_community_area")
    best = area.orderBy(F.desc("trips"), F.asc("company"))
    ranked = counts.select(
        "*",
        F.sum("trips").over(area).cast("bigint").alias("area_trips"),
        F.row_number().over(best).alias("_rn"),
    )
    return ranked.where(F.col("_rn") == 1).select(
        "pickup_community_area",
        "company",
        "trips",
        "area_trips",
        ratio(F.col("trips"), F.col("area_trips"), 1, 100.0).alias("share_perc"),
    )


def leading_company_per_area_hour(enriched: DataFrame) -> DataFrame:
    """The company with most pickups in each area and start hour, with its share of those pickups.

    Counting runs per (area, hour, company); the ranking window sees one row per
    company of an area and hour.  Ties go to the smallest name.
    """
    counts = (
        enriched.where(F.col("company").isNotNull() & F.col("trip_start_timestamp").isNotNull())
        .groupBy("pickup_community_area", F.hour("trip_start_timestamp").alias("hour"), "company")
        .agg(F.count("*").cast("bigint").alias("trips"))
    )
    cell = Window.partitionBy("pickup_community_area", "hour")
    ranked = counts.select(
        "*",
        F.sum("trips").over(cell).cast("bigint").alias("area_hour_trips"),
        F.row_number().over(cell.orderBy(F.desc("trips"), F.asc("company"))).alias("_rn"),
    )
    return ranked.where(F.col("_rn") == 1).select(
        "pickup_community_area",
        "hour",
        "company",
        "trips",
        "area_hour_trips",
        ratio(F.col("trips"), F.col("area_hour_trips"), 1, 100.0).alias("share_perc"),
    )


def duration_by_hour_area_company(enriched: DataFrame) -> DataFrame:
    """Average trip minutes by pickup hour, pickup area and company."""
    rows = enriched.where(F.col("trip_start_timestamp").isNotNull() & F.col("company").isNotNull())
    agg = rows.groupBy(
        F.hour("trip_start_timestamp").alias("hour"), "pickup_community_area", "company"
    ).agg(
        F.count("*").cast("bigint").alias("trips"),
        F.count("trip_duration_mins").cast("bigint").alias("timed_trips"),
        F.sum("trip_duration_mins").alias("_mins"),
    )
    return agg.select(
        "hour",
        "pickup_community_area",
        "company",
        "trips",
        "timed_trips",
        ratio(F.col("_mins"), F.col("timed_trips"), 2).alias("avg_trip_duration_mins"),
    )


def avg_fare_by_company(enriched: DataFrame) -> DataFrame:
    """Average fare per company over trips with a fare."""
    agg = (
        enriched.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").cast("bigint").alias("trips"),
            F.count("fare_amount").cast("bigint").alias("fared_trips"),
            F.sum("fare_amount").alias("_fares"),
        )
    )
    return agg.select(
        "company", "trips", "fared_trips", ratio(F.col("_fares"), F.col("fared_trips"), 2).alias("avg_fare")
    )


def hourly_demand_by_weekday(fact: DataFrame) -> DataFrame:
    """Trips, average minutes and average fare by weekday name and wall-clock start hour."""
    rows = fact.where(F.col("trip_start_timestamp").isNotNull())
    agg = rows.groupBy(
        F.date_format("trip_start_timestamp", "EEEE").alias("day"),
        F.hour("trip_start_timestamp").alias("hour"),
    ).agg(
        F.count("*").cast("bigint").alias("trips"),
        F.sum("trip_duration_mins").alias("_mins"),
        F.count("trip_duration_mins").alias("_timed"),
        F.sum("fare_amount").alias("_fares"),
        F.count("fare_amount").alias("_fared"),
    )
    return agg.select(
        "day",
        "hour",
        "trips",
        ratio(F.col("_mins"), F.col("_timed"), 2).alias("avg_trip_duration_mins"),
        ratio(F.col("_fares"), F.col("_fared"), 2).alias("avg_fare"),
    )


def monthly_company_fleet(detailed: DataFrame, today: dt.date = REPORT_DATE) -> DataFrame:
    """Per calendar month up to ``today`` and company: active taxis, trips, revenue and revenue per taxi.

    Distinct taxis are counted in two aggregation steps (per month, company
    and taxi, then per month and company).
    """
    keys = ["year", "month_num", "company"]
    rows = drop_null_keys(up_to_date(detailed, today), keys)
    per_taxi = rows.groupBy(*keys, "taxi_id").agg(
        F.sum("trip_count").alias("trips"), F.sum("total_revenue_exc_tip").alias("rev")
    )
    agg = per_taxi.groupBy(*keys).agg(
        F.count("taxi_id").cast("bigint").alias("active_taxis"),
        sum_or_zero(F.col("trips")).cast("bigint").alias("trip_count"),
        F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("total_revenue_exc_tip"),
    )
    return agg.withColumn(
        "revenue_per_taxi", ratio(F.col("total_revenue_exc_tip"), F.col("active_taxis"), 2)
    )


def tip_variance_by_taxi(fact: DataFrame) -> DataFrame:
    """Mean and sample variance of tip amounts per taxi."""
    tips = F.col("tips_amount").cast("double")
    return (
        fact.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            F.count("*").cast("bigint").alias("trips"),
            F.count("tips_amount").cast("bigint").alias("tip_values"),
            F.avg(tips).alias("tip_mean"),
            F.var_samp(tips).alias("tip_var_samp"),
        )
    )


# What the factors of tipping are worked out from.
TIP_FACTOR_COLUMNS = [
    "trip_date", "has_tip", "company", "payment_type", "taxi_id", "pickup_community_area", "dropoff_community_area",
    "trip_start_timestamp", "trip_distance_miles", "trip_duration_mins",
]


def tip_factor_strength(trips: DataFrame, today: dt.date = REPORT_DATE, days: int = HALF_YEAR_WINDOW_DAYS) -> DataFrame:
    """How much of the variance of tipping each factor explains, also adjusted for its number of values.

    ``trips`` holds one row per trip, with its company. One scan counts trips and tipped
    trips per value of each factor; an unknown value is a value of its own. With n_g trips and t_g tipped ones per
    value, and n and t in all, the strength is (sum of t_g^2 / n_g - t^2 / n) / (t - t^2 / n).
    """
    factors = {
        "company": F.col("company"),
        "payment_type": F.col("payment_type"),
        "taxi_id": F.col("taxi_id"),
        "pickup_community_area": F.col("pickup_community_area"),
        "dropoff_community_area": F.col("dropoff_community_area"),
        "hour": F.hour("trip_start_timestamp"),
        "distance": distance_band(),
        "duration": duration_band(),
    }
    values = [F.struct(F.lit(name).alias("factor"), value.cast("string").alias("value")) for name, value in factors.items()]
    recent = trips.where(F.col("trip_date").between(F.lit(window_start(today, days)), F.lit(today)))
    groups = recent.select("has_tip", F.explode(F.array(*values)).alias("f")).groupBy("f.factor", "f.value")
    groups = groups.agg(F.count("*").alias("n"), F.sum("has_tip").cast("double").alias("t"))
    totals = groups.groupBy("factor").agg(
        F.sum("n").alias("trips"), F.count("*").alias("groups"), F.sum("t").alias("t"), F.sum(F.col("t") * F.col("t") / F.col("n")).alias("within")
    )
    names = trips.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    totals = names.join(totals, "factor", "left").na.fill(0, ["trips", "groups"])
    n, k, mean = F.col("trips"), F.col("groups"), F.col("t") * F.col("t") / F.col("trips")
    strength = F.when((F.col("t") > 0) & (F.col("t") < n), F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("within") - mean) / (F.col("t") - mean))))
    totals = totals.withColumn("strength", strength)
    adjusted = F.when(n > k, 1 - (1 - F.col("strength")) * (n - 1) / (n - k))
    return totals.select("factor", "trips", "groups", F.round("strength", 4).alias("strength"), F.round(adjusted, 4).alias("adjusted_strength"))


def weather_effect_on_demand(trips: DataFrame, weather_days: DataFrame, today: dt.date = REPORT_DATE) -> DataFrame:
    """Daily trips by temperature and rain, against the usual number for the year, month and weekday.

    ``trips`` holds one row per trip. A date's index is its trips in percent of the mean
    over all dates of the same year, month and weekday. Temperatures fall into steps of ten
    degrees. Several weather rows of a date count as one, with their greatest values.
    """
    daily = trips.where(F.col("trip_date") <= F.lit(today)).groupBy("trip_date").agg(F.count("*").alias("trips"))
    usual = Window.partitionBy(F.year("trip_date"), F.month("trip_date"), F.weekday("trip_date"))
    daily = daily.withColumn("index", 100 * F.col("trips") / F.avg("trips").over(usual))
    weather = weather_days.groupBy(F.col("datetime").alias("trip_date")).agg(F.max("tempmax").alias("high"), (F.max("precip") > 0).alias("wet"))
    known = daily.join(weather.where("high is not null and wet is not null"), "trip_date")
    return known.groupBy((F.floor(F.col("high") / 10) * 10).cast("int").alias("temp_from"), "wet").agg(
        F.count("*").alias("days"), F.avg("trips").alias("avg_trips"), F.avg("index").alias("demand_index")
    )
