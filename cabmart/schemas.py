"""Column lists and types shared by every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 landed trip columns, in landing order.
RAW_COLUMNS = [
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "pickup_centroid_location",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "dropoff_centroid_location",
    "pickup_census_tract",
    "dropoff_census_tract",
]

# Numeric raw columns and the decimal type the raw table gives them; every
# other raw column stays text.
RAW_DECIMALS = {
    "trip_seconds": (6, 0),
    "trip_miles": (6, 2),
    "pickup_community_area": (4, 0),
    "dropoff_community_area": (4, 0),
    "fare": (6, 2),
    "tips": (6, 2),
    "tolls": (6, 2),
    "extras": (6, 2),
    "trip_total": (6, 2),
    "pickup_centroid_latitude": (11, 8),
    "pickup_centroid_longitude": (11, 8),
    "dropoff_centroid_latitude": (11, 8),
    "dropoff_centroid_longitude": (11, 8),
}

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

RAW_TYPED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DecimalType(*RAW_DECIMALS[c]) if c in RAW_DECIMALS else T.StringType())
        for c in RAW_COLUMNS
    ]
)

# Lineage columns the loaders keep beside the 23 raw columns: the landed object
# a row came from and when that object landed.
FILE_PATH = "file_path"
LANDED_AT = "landed_at"

CLEAN_COLUMNS = [
    "trip_id",
    "taxi_id",
    "trip_date",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_duration_secs",
    "trip_distance_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "fare_amount",
    "tips_amount",
    "tolls_amount",
    "extras_amount",
    "total_amount",
    "payment_type",
    "company",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
]

ENRICHED_EXTRA_COLUMNS = [
    "trip_distance_km",
    "trip_duration_mins",
    "total_revenue_exc_tips",
    "has_tip",
    "has_extras",
    "is_short_trip",
]

ENRICHED_COLUMNS = CLEAN_COLUMNS + ENRICHED_EXTRA_COLUMNS

# Trip fact: descriptive columns, flags, then measures.  No company.
FACT_COLUMNS = [
    "trip_id",
    "taxi_id",
    "trip_date",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "pickup_community_area",
    "dropoff_community_area",
    "payment_type",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "has_tip",
    "has_extras",
    "is_short_trip",
    "trip_duration_secs",
    "trip_duration_mins",
    "trip_distance_miles",
    "trip_distance_km",
    "fare_amount",
    "tips_amount",
    "tolls_amount",
    "extras_amount",
    "total_amount",
    "total_revenue_exc_tips",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_start_timestamp", T.TimestampNTZType()),
        T.StructField("trip_end_timestamp", T.TimestampNTZType()),
        T.StructField("pickup_community_area", T.DecimalType(4, 0)),
        T.StructField("dropoff_community_area", T.DecimalType(4, 0)),
        T.StructField("payment_type", T.StringType()),
        T.StructField("pickup_centroid_latitude", T.DecimalType(11, 8)),
        T.StructField("pickup_centroid_longitude", T.DecimalType(11, 8)),
        T.StructField("dropoff_centroid_latitude", T.DecimalType(11, 8)),
        T.StructField("dropoff_centroid_longitude", T.DecimalType(11, 8)),
        T.StructField("has_tip", T.IntegerType()),
        T.StructField("has_extras", T.IntegerType()),
        T.StructField("is_short_trip", T.IntegerType()),
        T.StructField("trip_duration_secs", T.DecimalType(6, 0)),
        T.StructField("trip_duration_mins", T.DecimalType(9, 2)),
        T.StructField("trip_distance_miles", T.DecimalType(6, 2)),
        T.StructField("trip_distance_km", T.DecimalType(9, 3)),
        T.StructField("fare_amount", T.DecimalType(6, 2)),
        T.StructField("tips_amount", T.DecimalType(6, 2)),
        T.StructField("tolls_amount", T.DecimalType(6, 2)),
        T.StructField("extras_amount", T.DecimalType(6, 2)),
        T.StructField("total_amount", T.DecimalType(6, 2)),
        T.StructField("total_revenue_exc_tips", T.DecimalType(7, 2)),
    ]
)

# The six measures both marts carry.
MEASURE_COLUMNS = [
    "trip_count",
    "total_trip_distance_km",
    "trip_duration_mins",
    "fares_amount",
    "tips_amount",
    "total_revenue_exc_tip",
]

CALENDAR_COLUMNS = ["year", "month", "month_num", "day"]
WEATHER_COLUMNS = ["weather_daily_temp_high", "weather_daily_temp_low"]

CORE_MART_COLUMNS = CALENDAR_COLUMNS + ["date", "payment_type"] + MEASURE_COLUMNS + WEATHER_COLUMNS

DETAILED_KEYS = [
    "date",
    "payment_type",
    "taxi_id",
    "pickup_community_area",
    "dropoff_community_area",
    "is_short_trip",
    "has_tip",
]

DETAILED_MART_COLUMNS = (
    CALENDAR_COLUMNS + DETAILED_KEYS + MEASURE_COLUMNS + ["company"] + WEATHER_COLUMNS
)


# Write order of the marts: by year and month, with the day and keys as tie-breakers so that range
# partitioning can split a month across tasks instead of giving each month to one task.
CORE_MART_ORDER = ["year", "month_num", "date", "payment_type"]
DETAILED_MART_ORDER = ["year", "month_num", "date", "payment_type", "taxi_id"]
