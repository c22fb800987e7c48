"""A lasting warehouse: the raw trips, dimension, fact and marts as named tables, refreshed in place."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cabmart.operators import dimension, marts, quality, trips
from cabmart.plans.fact_loads import CURSOR_COLUMNS, FACT_PARTITIONS
from cabmart.schemas import CORE_MART_ORDER, DETAILED_MART_ORDER, FACT_COLUMNS
from cabmart.session import shared_root
from cabmart.sources.named_tables import NamedTables
from cabmart.sources.raw_store import DATA_SCHEMA, LOAD_ID, LOG_SCHEMA, RawStore

RAW, DIM, FACT, CORE, DETAILED = "raw_taxi_trips", "dim_taxis", "fct_taxi_trips", "mart_core_metrics", "mart_detailed_metrics"
TABLES = [RAW, DIM, FACT, CORE, DETAILED]


class Warehouse(NamedTables):
    """The five tables of the model at one place, each a full derivation of the raw table.

    ``raw_taxi_trips`` only grows: a file is added once, or refused whole. The other
    four are replaced by every refresh. The not-null tests of a refresh are kept in ``test_results``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "cabmart"):
        super().__init__(spark, root, database)
        self.store = RawStore(spark, f"{self.root}/raw")

    def load(self, text_rows: DataFrame) -> DataFrame:
        """Add the files among ``text_rows`` that are new; returns the outcome of each of these."""
        outcome = self.store.load(text_rows)
        self.attach_raw()
        return outcome

    def attach_raw(self) -> None:
        """Make the rows of all finished loads readable as ``raw_taxi_trips``."""
        self.store.create_if_absent()
        self.attach("raw_loads", DATA_SCHEMA, [LOAD_ID], self.store.data_path)
        self.attach("raw_loaded_files", LOG_SCHEMA, path=self.store.log_path)
        self.find_partitions("raw_loads", [LOAD_ID])
        for name in ("raw_loads", "raw_loaded_files"):
            self.spark.catalog.refreshTable(self.full_name(name))
        columns = ", ".join(f"`{c}`" for c in DATA_SCHEMA.fieldNames() if c != LOAD_ID)
        finished = f"SELECT {LOAD_ID} FROM {self.full_name('raw_loaded_files')}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(RAW)} AS SELECT {columns} FROM {self.full_name('raw_loads')} WHERE {LOAD_ID} IN ({finished})"
        )

    def refresh(self, calendar_days: DataFrame, weather_days: DataFrame) -> None:
        """Replace dimension, fact and both marts by what the raw table gives now, and test them."""
        enriched = trips.enrich_trips(trips.clean_trips(self.read(RAW)))
        dim = replace_dimension(self, enriched)
        fact = replace_fact(self, enriched)
        replace_core(self, marts.core_metrics(fact, calendar_days, weather_days))
        replace_detailed(self, marts.detailed_metrics(fact, dim, calendar_days, weather_days, in_ranges=True), in_ranges=True)
        self.replace(quality.not_null_checks(dim, fact), "test_results")

    def row_counts(self) -> dict[str, int]:
        """Rows of each of the five tables, 0 for those that don't exist yet."""
        known = [t for t in TABLES if self.spark.catalog.tableExists(self.full_name(t))]
        return dict.fromkeys(TABLES, 0) | {t: self.read(t).count() for t in known}


def replace_dimension(tables: NamedTables, enriched: DataFrame) -> DataFrame:
    """The stored taxi dimension, rebuilt from all enriched trips."""
    return tables.replace(dimension.taxi_dimension(enriched), DIM)


def replace_fact(tables: NamedTables, enriched: DataFrame) -> DataFrame:
    """The stored fact, rebuilt from all enriched trips and written in key order."""
    return tables.replace(trips.fact_trips(enriched).select(*FACT_COLUMNS), FACT, partition_by=FACT_PARTITIONS, sort_by=CURSOR_COLUMNS)


def replace_core(tables: NamedTables, core: DataFrame) -> DataFrame:
    """The stored core daily mart."""
    return tables.replace(core, CORE, sort_by=CORE_MART_ORDER)


def replace_detailed(tables: NamedTables, detailed: DataFrame, in_ranges: bool = False) -> DataFrame:
    """The stored detailed daily mart."""
    return tables.replace(detailed, DETAILED, sort_by=DETAILED_MART_ORDER, in_ranges=in_ranges)


def model_tables(spark: SparkSession, data_dir: str) -> NamedTables:
    """The named tables that jobs over the input folder ``data_dir`` replace.

    They lie in the folder that ``spark.cabmart.warehouse.dir`` names, or else under the
    cluster's shared folder. Each input folder has its own database there.
    """
    root = spark.conf.get("spark.cabmart.warehouse.dir", None) or f"{shared_root(spark)}/cabmart-warehouse"
    database = f"cabmart_{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return NamedTables(spark, f"{root.rstrip('/')}/{database}", database)


def refresh_report(before: dict[str, int], warehouse: Warehouse) -> DataFrame:
    """``(table_name, rows_before, rows_after)`` for each table of a warehouse that was refreshed."""
    after = warehouse.row_counts()
    rows = [(t, before[t], after[t]) for t in TABLES]
    return warehouse.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


