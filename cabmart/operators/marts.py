"""Daily marts: measures by date and keys, joined to calendar, weather and company.

Aggregation runs before every join, so the joins see one row per group, not
one per trip.  The calendar and weather tables hold at most one or two rows per
day, so they are sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmart.functions.values import packed_id, unpacked_id
from cabmart.schemas import CORE_MART_COLUMNS, DETAILED_KEYS, DETAILED_MART_COLUMNS, MEASURE_COLUMNS


def measures() -> list:
    """The six mart measures over fact rows.

    ``trip_count`` counts rows with a taxi id, so a group can have zero trips
    and positive sums; sums ignore NULLs and are NULL when all inputs are.
    """
    return [
        F.count("taxi_id").alias("trip_count"),
        F.sum("trip_distance_km").alias("total_trip_distance_km"),
        F.sum("trip_duration_mins").alias("trip_duration_mins"),
        F.sum("fare_amount").alias("fares_amount"),
        F.sum("tips_amount").alias("tips_amount"),
        F.sum("total_revenue_exc_tips").alias("total_revenue_exc_tip"),
    ]


def calendar_names(calendar_days: DataFrame) -> DataFrame:
    """Calendar columns the marts carry, keyed by ``date``."""
    return calendar_days.select(
        F.col("date"),
        F.col("yearnum").cast("string").alias("year"),
        F.col("monthshortname").alias("month"),
        F.col("monthnum").cast("int").alias("month_num"),
        F.col("dayname").alias("day"),
    )


def daily_temperatures(weather_days: DataFrame) -> DataFrame:
    """Daily high and low keyed by ``date``; a date present twice stays twice."""
    return weather_days.select(
        F.col("datetime").alias("date"),
        F.col("tempmax").cast("double").alias("weather_daily_temp_high"),
        F.col("tempmin").cast("double").alias("weather_daily_temp_low"),
    )


def join_calendar_weather(agg: DataFrame, calendar_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Left joins on date: calendar names and temperatures, NULL when unmatched."""
    return agg.join(F.broadcast(calendar_names(calendar_days)), on="date", how="left").join(
        F.broadcast(daily_temperatures(weather_days)), on="date", how="left"
    )


def core_measures(fact: DataFrame, by: tuple[str, ...] = (), also: tuple[Column, ...] = ()) -> DataFrame:
    """The six measures per ``(date, payment_type)``; NULL keys are groups of their own.

    ``by`` names further keys, and ``also`` holds further aggregates.
    """
    return fact.groupBy(*by, F.col("trip_date").alias("date"), F.col("payment_type")).agg(*measures(), *also)


def core_metrics(fact: DataFrame, calendar_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Core mart: measures by trip date and payment type with calendar names and temperatures."""
    agg = core_measures(fact)
    return join_calendar_weather(agg, calendar_days, weather_days).select(*CORE_MART_COLUMNS)


def core_metrics_from_measures(
    agg: DataFrame, calendar_days: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Core mart from already aggregated ``(date, payment_type)`` measures."""
    return join_calendar_weather(agg, calendar_days, weather_days).select(*CORE_MART_COLUMNS)


def merge_core_measures(parts: DataFrame) -> DataFrame:
    """Combine partial core measures of the same ``(date, payment_type)`` into one row."""
    return parts.groupBy("date", "payment_type").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        *[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in MEASURE_COLUMNS[1:]],
    )


def detailed_metrics(
    fact: DataFrame, dim_taxis: DataFrame, calendar_days: DataFrame, weather_days: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Detailed mart: measures by seven keys, then the taxi's companies, calendar and weather.

    The company join is one-to-many: a taxi with k dimension rows gives k rows
    per group, each with all the group's measures.  The dimension is small next to
    the groups, which are almost as many as the trips, so it is sent to every task.
    Taxi ids are packed while the trips are shuffled.

    With ``in_ranges`` each task holds a range of the mart by year, month, date, payment type and taxi, so
    that it can be written in order without a second shuffle. This reads ``fact`` twice, first for
    a sample of the keys, and so suits a stored one.
    """
    trips = fact.withColumns({"date": F.col("trip_date"), "taxi_id": packed_id(F.col("taxi_id"))})
    month = []
    if in_ranges:
        month = ["_year", "_month_num"]
        days = calendar_names(calendar_days).groupBy("date").agg(F.min("year").alias("_year"), F.min("month_num").alias("_month_num"))
        trips = trips.join(F.broadcast(days), on="date", how="left").repartitionByRange(*month, "date", "payment_type", "taxi_id")
    agg = trips.groupBy(*month, *DETAILED_KEYS).agg(*measures()).withColumn("taxi_id", unpacked_id(F.col("taxi_id")))
    with_company = agg.join(F.broadcast(dim_taxis.select("taxi_id", "company")), on="taxi_id", how="left")
    return join_calendar_weather(with_company, calendar_days, weather_days).select(*DETAILED_MART_COLUMNS)


def fleet_daily_metrics(fact: DataFrame) -> DataFrame:
    """Fleet mart: the six measures per trip date and taxi, with no other joins."""
    return fact.groupBy(F.col("trip_date").alias("date"), F.col("taxi_id")).agg(*measures()).select(
        "date", "taxi_id", *MEASURE_COLUMNS
    )
