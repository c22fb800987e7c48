"""From landed text rows to the typed raw table, cleaned and enriched trips, and the fact.

Each function is a lazy projection or filter: Catalyst collapses the layers
into one scan, prunes columns and pushes filters down to the source.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.functions.companies import canonical_company
from cabmart.functions.values import invalid_value_count, typed_raw_columns, wall_clock
from cabmart.schemas import CLEAN_COLUMNS, FACT_COLUMNS, FILE_PATH, LANDED_AT

# What a loading job notes of a row beside its 23 columns; kept through all steps where it is there.
INVALID_VALUES = "invalid_values"
LINEAGE = (FILE_PATH, LANDED_AT, INVALID_VALUES)

# Kilometres per mile as the model defines it (a round factor, not 1.609344).
KM_PER_MILE = Decimal("1.6")
# Trips shorter than this many miles count as short.
SHORT_TRIP_MILES = 4


def files_with_invalid_values(landed: DataFrame) -> DataFrame:
    """Distinct ``file_path`` values whose rows hold at least one value that would not load."""
    return landed.where(invalid_value_count() > 0).select(FILE_PATH).distinct()


def raw_from_landed(landed: DataFrame) -> DataFrame:
    """The typed raw table: every row of every landed file that loads as a whole.

    ``landed`` holds the 23 raw text columns plus ``file_path`` and
    ``landed_at``.  A file with any invalid value adds nothing; every other
    file adds all its rows, repeats included.  The lineage columns are kept so
    that later stages can replay landing rounds.  The list of bad files has one
    row per file at most, so it is sent to every task, and no trip is shuffled for it.
    """
    bad = files_with_invalid_values(landed)
    kept = landed.join(F.broadcast(bad), on=FILE_PATH, how="left_anti")
    return kept.select(*typed_raw_columns(validated=True), F.col(FILE_PATH), F.col(LANDED_AT))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Parse wall-clock times, rename measures, mark unknown areas -1, merge company spellings."""
    start = wall_clock(F.col("trip_start_timestamp"))
    unknown_area = F.lit(-1).cast("decimal(4,0)")
    return raw.select(
        F.col("trip_id"),
        F.col("taxi_id"),
        start.cast("date").alias("trip_date"),
        start.alias("trip_start_timestamp"),
        wall_clock(F.col("trip_end_timestamp")).alias("trip_end_timestamp"),
        F.col("trip_seconds").alias("trip_duration_secs"),
        F.col("trip_miles").alias("trip_distance_miles"),
        F.coalesce(F.col("pickup_community_area"), unknown_area).alias("pickup_community_area"),
        F.coalesce(F.col("dropoff_community_area"), unknown_area).alias("dropoff_community_area"),
        F.col("fare").alias("fare_amount"),
        F.col("tips").alias("tips_amount"),
        F.col("tolls").alias("tolls_amount"),
        F.col("extras").alias("extras_amount"),
        F.col("trip_total").alias("total_amount"),
        F.col("payment_type"),
        canonical_company(F.col("company")).alias("company"),
        F.col("pickup_centroid_latitude"),
        F.col("pickup_centroid_longitude"),
        F.col("dropoff_centroid_latitude"),
        F.col("dropoff_centroid_longitude"),
        *[F.col(c) for c in LINEAGE if c in raw.columns],
    )


def _flag(condition) -> F.Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def enrich_trips(clean: DataFrame) -> DataFrame:
    """Add kilometres, minutes, revenue without tips and the tip, extras and short-trip flags.

    Minutes come from the reported seconds, not end minus start, rounded
    half-up to two places.  A NULL input gives a 0 flag, so an unknown
    distance counts as a long trip.
    """
    return clean.select(
        *[F.col(c) for c in CLEAN_COLUMNS],
        (F.col("trip_distance_miles") * F.lit(KM_PER_MILE)).cast("decimal(9,3)").alias("trip_distance_km"),
        F.round(F.col("trip_duration_secs") / F.lit(60), 2).cast("decimal(9,2)").alias("trip_duration_mins"),
        (F.col("total_amount") - F.col("tips_amount")).cast("decimal(7,2)").alias("total_revenue_exc_tips"),
        _flag(F.col("tips_amount") > 0).alias("has_tip"),
        _flag(F.col("extras_amount") > 0).alias("has_extras"),
        _flag(F.col("trip_distance_miles") < SHORT_TRIP_MILES).alias("is_short_trip"),
        *[F.col(c) for c in LINEAGE if c in clean.columns],
    )


def fact_trips(enriched: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """The trip fact: descriptive columns, flags, then measures; company is left to the dimension."""
    extra = [c for c in LINEAGE if keep_lineage and c in enriched.columns]
    return enriched.select(*FACT_COLUMNS, *extra)


def enriched_from_landed(landed: DataFrame) -> DataFrame:
    """Raw table, cleaning and enrichment in one lazy plan."""
    return enrich_trips(clean_trips(raw_from_landed(landed)))
