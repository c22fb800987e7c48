"""Named input tables in one folder and the model relations derived from them."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabmart.operators import dimension, marts, trips
from cabmart.plans.trip_merge import newest_trips


class TripTables:
    """Lazy access to the landed tables in ``data_dir`` and the model built on them.

    Every relation is a lazy DataFrame; nothing runs until a caller acts on
    one.  ``data_dir`` holds one Parquet dataset per table, named
    ``<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """The input table ``name`` of the folder."""
        return self.spark.read.parquet(os.path.join(self.data_dir, f"{name}.parquet"))

    @cached_property
    def landed(self) -> DataFrame:
        return self.table("landed_trips")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("calendar_days")

    @cached_property
    def weather(self) -> DataFrame:
        return self.table("weather_days")

    @cached_property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @cached_property
    def extract_sources(self) -> DataFrame:
        return self.table("extract_sources")

    @cached_property
    def extract_cursors(self) -> DataFrame:
        return self.table("extract_cursors")

    @cached_property
    def raw(self) -> DataFrame:
        """Typed raw table with lineage columns: rows of every file that loads."""
        return trips.raw_from_landed(self.landed)

    @cached_property
    def clean(self) -> DataFrame:
        return trips.clean_trips(self.raw)

    @cached_property
    def enriched(self) -> DataFrame:
        return trips.enrich_trips(self.clean)

    @cached_property
    def fact(self) -> DataFrame:
        return trips.fact_trips(self.enriched)

    def newest(self, *columns: str) -> DataFrame:
        """``columns`` of one row per trip: its newest landed version, late and re-landed trips included."""
        return newest_trips(self.enriched, list(columns))

    @cached_property
    def dim(self) -> DataFrame:
        return dimension.taxi_dimension(self.enriched)

    @cached_property
    def core(self) -> DataFrame:
        return marts.core_metrics(self.fact, self.calendar, self.weather)

    @cached_property
    def detailed(self) -> DataFrame:
        return marts.detailed_metrics(self.fact, self.dim, self.calendar, self.weather)
