"""Six hand-made trips whose mart and report figures are worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cabmart.schemas import RAW_COLUMNS

HEADER = ["trip_id", "taxi_id", "trip_start_timestamp", "trip_seconds", "trip_miles", "pickup_community_area",
          "fare", "tips", "extras", "trip_total", "payment_type", "company"]
ROWS = [
    ("a1", "t1", "2023-02-27T08:00:00.000", "600", "3.99", "8", "10.00", "2.00", "0.00", "12.00", "Credit Card", "Top Cab"),
    ("a2", "t1", "2023-02-27T08:00:00.000", "100", "4.00", None, "20.00", "0.00", "1.00", "21.00", "Credit Card",
     "Top Cab Affiliation"),
    ("a3", "t2", "2023-02-27T23:45:00.000", "1800", "10.00", "76", "30.00", "0.00", "0.00", "30.00", "Cash", "Alpha"),
    ("a4", "t2", "2023-02-28T09:00:00.000", None, None, "8", "5.00", None, None, "5.00", "Cash", "Beta"),
    ("a5", None, "2023-02-28T09:15:00.000", "60", "1.00", "8", "4.00", "0.00", "0.00", "4.00", "Cash", "Beta"),
    ("a6", "t3", "2023-03-01T00:00:00.000", "300", "2.00", "32", "8.00", "1.00", "0.00", "9.00", "Mobile", None),
]


def golden_landed(spark: SparkSession, rows=ROWS, file_path="golden/raw_taxi_trips_golden.csv",
                  landed_at=dt.datetime(2023, 4, 1, 2, 0)):
    """The golden trips as landed records (all text, one file)."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HEADER))
    cols = [F.col(c) if c in HEADER else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]
    return df.select(*cols, F.lit(file_path).alias("file_path"), F.lit(landed_at).cast("timestamp").alias("landed_at"))


def calendar(spark: SparkSession):
    days = [dt.date(2023, 2, 1) + dt.timedelta(days=i) for i in range(60)]
    return spark.createDataFrame(
        [(d, d.year, d.month, d.strftime("%b"), d.strftime("%A")) for d in days],
        "date date, yearnum int, monthnum int, monthshortname string, dayname string",
    )


def weather(spark: SparkSession):
    return spark.createDataFrame([], "datetime date, tempmax double, tempmin double")
