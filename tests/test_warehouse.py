"""The named warehouse: later jobs read it by name, refreshes replace it, new files are added once."""

import datetime as dt
import tempfile

from cabmart.plans.loading import landed_text_rows
from cabmart.plans.warehouse import TABLES, Warehouse
from tests.golden import ROWS, golden_landed

CALENDAR = "date date, yearnum int, monthshortname string, monthnum int, dayname string"
WEATHER = "datetime date, tempmax double, tempmin double"


def test_refresh_replaces_the_named_tables(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    calendar, weather = spark.createDataFrame([], CALENDAR), spark.createDataFrame([], WEATHER)
    first = landed_text_rows(golden_landed(spark, ROWS[:3], landed_at=dt.datetime(2023, 4, 1)))
    tables = Warehouse(spark, root, "test_refresh")
    assert set(tables.row_counts().values()) == {0}
    for _ in range(2):
        tables.load(first)
        tables.refresh(calendar, weather)
        assert (tables.row_counts()["raw_taxi_trips"], tables.row_counts()["fct_taxi_trips"]) == (3, 3)
    # A session that has forgotten the tables finds them again, and what it refreshes stands in the same place.
    for name in (*TABLES[1:], "test_results", "raw_loads", "raw_loaded_files"):
        spark.sql(f"DROP TABLE test_refresh.{name}")
    spark.sql("DROP VIEW test_refresh.raw_taxi_trips")
    later = Warehouse(spark, root, "test_refresh")
    later.attach_raw()
    assert spark.sql("SELECT count(*) FROM test_refresh.raw_taxi_trips").first()[0] == 3
    later.refresh(calendar, weather)
    assert later.row_counts()["fct_taxi_trips"] == spark.read.parquet(f"{root}/fct_taxi_trips").count() == 3
