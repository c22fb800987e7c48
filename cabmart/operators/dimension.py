"""The taxi dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmart.operators.ordering import running_count


def taxi_dimension(enriched: DataFrame) -> DataFrame:
    """Every distinct ``(taxi_id, company)`` pair, NULLs kept as values.

    A taxi seen under two companies has two rows: the dimension is not one row
    per taxi, and the detailed mart counts such a taxi's trips under each
    company.  The distinct runs as a partial aggregate per task before the
    shuffle, so a taxi holding a large share of the trips sends one row per
    task, not one per trip.
    """
    return enriched.select("taxi_id", "company").distinct()


def taxi_company_history(trips: DataFrame) -> DataFrame:
    """Which company each taxi belonged to from when to when: one row per taxi and period.

    ``trips`` holds one row per trip, with its company. Trips without a taxi, start or
    company are left out. A taxi's trips are ordered by start, then trip id; neighbouring ones with the
    same company form a period, which ends where the next one begins. The order is
    followed within each month, and the company a month begins with comes from the months
    before, which have one row each.
    """
    start = F.col("trip_start_timestamp")
    known = trips.where(F.col("taxi_id").isNotNull() & start.isNotNull() & F.col("company").isNotNull())
    known = known.select("taxi_id", "trip_id", "company", start.alias("start"), F.date_trunc("month", start).alias("month"))
    order = ["start", "trip_id"]
    last = known.groupBy("taxi_id", "month").agg(F.max(F.struct(*order, "company")).alias("last"))
    last = last.select("taxi_id", "month", F.lag("last.company").over(Window.partitionBy("taxi_id").orderBy("month")).alias("before"))
    previous = F.coalesce(F.lag("company").over(Window.partitionBy("taxi_id", "month").orderBy(*order)), "before")
    marked = known.join(last, ["taxi_id", "month"]).withColumn("previous", previous)
    marked = marked.withColumn("begins", (~F.col("company").eqNullSafe(F.col("previous"))).cast("int"))
    periods = running_count(marked, "begins", "taxi_id", "month", order, "period_no").groupBy("taxi_id", "period_no")
    periods = periods.agg(F.first("company").alias("company"), F.min("start").alias("valid_from"), F.count("*").alias("trips"))
    until = F.lead("valid_from").over(Window.partitionBy("taxi_id").orderBy("period_no"))
    return periods.select("taxi_id", "period_no", "company", "valid_from", until.alias("valid_to"), "trips")
