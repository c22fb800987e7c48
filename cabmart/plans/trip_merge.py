"""One row per trip: newest landed version wins, merged round by round or worked out at once.

A version of a trip is the file it landed in. The newest has the latest landing time,
then the greatest file path. Rows of one trip within one file are copies. Neither the order nor
the grouping of rounds matters, so :func:`newest_trips` over all rows and any
sequence of :func:`merge_trips` give the same trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmart.plans.fact_loads import CURSOR_COLUMNS, landing_round
from cabmart.schemas import FILE_PATH, LANDED_AT
from cabmart.sources.tables import read_table, stored

KEY = ["trip_id", LANDED_AT, FILE_PATH]
REPLACED = "replaced"
_REPLACED = T.StructField(REPLACED, T.BooleanType())


def version() -> Column:
    """What the versions of a trip are ordered by."""
    return F.struct(F.col(LANDED_AT), F.col(FILE_PATH))


def newest_trips(enriched: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest version of every trip. Rows without ``trip_id`` can't be told apart and are left out.

    With ``columns`` only these and the trip id are kept, and nothing else is shuffled.
    """
    columns = ["trip_id", *columns] if columns else enriched.columns
    # The version comes first, so that the greatest row is the newest one.
    row = F.struct(LANDED_AT, FILE_PATH, *[c for c in columns if c not in KEY])
    trips = enriched.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.max(row).alias("trip"))
    return trips.select(*[F.col("trip_id") if c == "trip_id" else F.col(f"trip.{c}").alias(c) for c in columns])


def landing_rounds(landed: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """First and last landing time of each landing round, in time order (one entry per hour with files)."""
    times = landed.groupBy(landing_round(F.col(LANDED_AT)).alias("round"))
    rows = times.agg(F.min(LANDED_AT).alias("first"), F.max(LANDED_AT).alias("last")).orderBy("round").collect()
    return [(r["first"], r["last"]) for r in rows]


def _current(rows: DataFrame) -> DataFrame:
    """Stored versions that no stored row names as replaced."""
    replaced = rows.where(F.col(REPLACED)).select(*KEY)
    return rows.where(~F.col(REPLACED)).join(replaced, KEY, "left_anti").drop(REPLACED)


def _of_trips(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored rows of the trips in ``ids``.

    Few trips land again. So only hashes of the stored trip ids are shuffled to find which may have, and the
    rows with these hashes are then compared by the ids themselves.
    """
    hashed = F.xxhash64("trip_id").alias("hash")
    again = stored(rows.select(hashed).join(ids.select(hashed), "hash", "left_semi").distinct(), "landed-again")
    candidates = rows.select("*", hashed).join(again, "hash", "left_semi").drop("hash")
    return candidates.join(ids.select("trip_id"), "trip_id", "left_semi")


def read_trips(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The trips merged so far, or None before the first merge."""
    rows = read_table(spark, path, T.StructType([*schema.fields, _REPLACED]))
    return None if rows is None else _current(rows).select(*schema.fieldNames())


def merge_trips(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Add the new trips of one landing round to the stored ones, and replace those it has newer versions of.

    Nothing stored is rewritten: one append adds the new versions and, for each version that
    they replace, a row that names it (``replaced``). Reading leaves these versions out. So a
    round costs a look at the stored ids and a write of its own size, however widely its
    late trips are spread over the past.

    A round merged again adds no rows. If a merge broke off
    amid its commit, merging the round again completes it, as versions that are no longer
    the newest are looked for among the stored trips each time.
    """
    fresh = stored(newest_trips(incoming), "round")
    held = read_table(spark, path, T.StructType([*incoming.schema.fields, _REPLACED]))
    if held is None:
        changes = fresh.withColumn(REPLACED, F.lit(False))
    else:
        known = stored(_current(_of_trips(held.select(*KEY, REPLACED), fresh)).select(*KEY), "known-versions")
        best = known.groupBy("trip_id").agg(F.max(version()).alias("known"))
        added = fresh.join(best, "trip_id", "left").where(F.col("known").isNull() | (version() > F.col("known"))).drop("known")
        newest = known.union(fresh.select(*KEY)).groupBy("trip_id").agg(F.max(version()).alias("newest"))
        old = known.join(newest, "trip_id").where(version() < F.col("newest")).select(*KEY, F.lit(True).alias(REPLACED))
        changes = added.withColumn(REPLACED, F.lit(False)).unionByName(old, allowMissingColumns=True)
    changes.sortWithinPartitions(*CURSOR_COLUMNS).write.mode("append").parquet(path)

