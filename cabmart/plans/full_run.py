"""The whole way from fetched API pages to the marts, in one job that can be repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabmart.plans.extract import CursorStore, backfill
from cabmart.plans.loading import load_new_files
from cabmart.plans.warehouse import Warehouse


def extract_to_marts(
    tables: Warehouse,
    positions: CursorStore,
    landing_root: str,
    api_pages: DataFrame,
    extract_sources: DataFrame,
    calendar_days: DataFrame,
    weather_days: DataFrame,
) -> DataFrame:
    """Land every source's records after its saved position, load the new batches and refresh the warehouse.

    Batches are CSV objects with the columns of their source; they are loaded by header
    name, each whole or not at all. A repeated run finds no records after the saved positions
    and no new files, so it lands and parses nothing. A run that broke off goes on where it stopped. Returns
    the outcome per new batch; the tests of the new tables are in ``test_results``.
    """
    spark = tables.spark
    backfill(spark, api_pages, extract_sources, positions, landing_root)
    outcome = load_new_files(spark, landing_root, tables.store)
    tables.attach_raw()
    tables.refresh(calendar_days, weather_days)
    return outcome
