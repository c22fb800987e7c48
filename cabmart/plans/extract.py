"""The extractor: land API records as CSV batches and resume from a saved cursor per source.

A source's records are the distinct records of its fetched pages.  A record
qualifies after cursor ``(T, I)`` when its start text and trip id, compared
as strings, are after it; records lacking either never qualify.  Each run
lands the next page of qualifying records in ``(start, trip_id)`` order as one
CSV batch conformed to the source's column order, then saves the new cursor.
Batches are named by run number and written before the cursor is saved, so a
run that fails in between is retried into the same batch folder.  Sources are
configuration (a handful of rows) and are processed one after another; the
records of each are handled by Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmart.operators.ordering import after_cursor, first_distinct, with_positions
from cabmart.schemas import RAW_COLUMNS
from cabmart.sources.api_pages import conform_columns, scan_json_pages, to_raw_columns
from cabmart.sources.landing import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, write_csv_batch
from cabmart.sources.tables import read_table

PAGE_SIZE = 50_000
DRY_RUN_PAGE_SIZE = 1_000
DRY_RUN_ROWS = 3
KEY = ["trip_start_timestamp", "trip_id"]

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("records", T.LongType()),
        T.StructField("last_timestamp", T.StringType()),
        T.StructField("last_trip_id", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


def source_configs(extract_sources: DataFrame) -> list[dict]:
    """The configured sources (a small configuration table), in name order."""
    return [r.asDict() for r in extract_sources.orderBy("source_name").collect()]


def source_records(api_pages: DataFrame, source_name: str) -> DataFrame:
    """Records of a source's pages, 23 text columns; a page fetched twice gives its records twice."""
    pages = api_pages.where(F.col("source_name") == F.lit(source_name))
    return scan_json_pages(pages, keep=[]).select(*RAW_COLUMNS)


def batch_folder(landing_root: str, cfg: dict, label: str) -> str:
    """Folder of one batch of a source: ``<root>/<dest_path>/<prefix>_<label>.csv``."""
    return f"{landing_root.rstrip('/')}/{cfg['dest_path'].strip('/')}/{cfg['dest_file_prefix']}_{label}.csv"


def read_batch(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read one landed batch back with its source's columns as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


class CursorStore:
    """Saved extract positions: one row per source and run, appended after each batch lands.

    Seeded from a table of saved cursors (run 0) for sources that have no run yet.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.seed = seed

    def history(self) -> DataFrame:
        """Every saved cursor: one row per source and run."""
        saved = read_table(self.spark, self.path, CURSOR_SCHEMA)
        return saved if saved is not None else self.spark.createDataFrame([], CURSOR_SCHEMA)

    def latest(self, source_name: str) -> tuple[int, str | None, str | None]:
        """``(run, last_timestamp, last_trip_id)`` of the source's latest saved cursor."""
        row = (
            self.history()
            .where(F.col("source_name") == F.lit(source_name))
            .orderBy(F.desc("run"))
            .limit(1)
            .first()
        )
        if row is not None:
            return row["run"], row["last_timestamp"], row["last_trip_id"]
        if self.seed is not None:
            s = self.seed.where(F.col("source_name") == F.lit(source_name)).first()
            if s is not None:
                return 0, s["last_timestamp"], s["last_trip_id"]
        return 0, None, None

    def landed(self, source_name: str, page_size: int) -> tuple[int, int]:
        """Records that all saved runs of a source landed, and the batches of ``page_size`` they fill."""
        runs = self.history().where(F.col("source_name") == F.lit(source_name))
        row = runs.agg(F.sum("records"), F.sum(F.ceil(F.col("records") / page_size))).first()
        return int(row[0] or 0), int(row[1] or 0)

    def save(self, source_name: str, run: int, records: int, ts: str | None, trip_id: str | None) -> None:
        """Append the cursor a run leaves (written after its batch)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(source_name, run, records, ts, trip_id, now)], CURSOR_SCHEMA).write.mode(
            "append"
        ).parquet(self.path)


def next_page(records: DataFrame, cursor: tuple, size: int) -> DataFrame:
    """The first ``size`` distinct qualifying records after ``cursor`` in key order."""
    after = None if cursor[0] is None else cursor
    return first_distinct(records, KEY, size, after=after)


def run_extract(
    spark: SparkSession,
    cfg: dict,
    api_pages: DataFrame,
    store: CursorStore,
    landing_root: str,
    page_size: int = PAGE_SIZE,
) -> tuple[int, str | None, int]:
    """One extractor run for one source; returns ``(run, batch folder or None, records landed)``."""
    run, ts, tid = store.latest(cfg["source_name"])
    page = next_page(source_records(api_pages, cfg["source_name"]), (ts, tid), page_size).cache()
    last = page.agg(F.max(F.struct(*KEY)).alias("k"), F.count("*").alias("n")).first()
    if last["n"] == 0:
        page.unpersist()
        return run, None, 0
    folder = batch_folder(landing_root, cfg, f"batch{run + 1:06d}")
    write_csv_batch(conform_columns(page, list(cfg["column_order"])).coalesce(1), folder)
    store.save(cfg["source_name"], run + 1, last["n"], last["k"][0], last["k"][1])
    page.unpersist()
    return run + 1, folder, last["n"]


def incremental_extract(
    spark: SparkSession,
    api_pages: DataFrame,
    extract_sources: DataFrame,
    store: CursorStore,
    landing_root: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Run every configured source once; return the landed records read back from their batches."""
    out = None
    for cfg in source_configs(extract_sources):
        _, folder, _ = run_extract(spark, cfg, api_pages, store, landing_root, page_size)
        if folder is None:
            continue
        rows = to_raw_columns(
            read_batch(spark, folder, list(cfg["column_order"])).withColumn("source_name", F.lit(cfg["source_name"])),
            keep=["source_name"],
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        schema = T.StructType([T.StructField("source_name", T.StringType())]
                              + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
        return spark.createDataFrame([], schema)
    return out


def resume_runs(
    spark: SparkSession,
    api_pages: DataFrame,
    extract_sources: DataFrame,
    store: CursorStore,
    landing_root: str,
    runs: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Run the extractor ``runs`` times in a row; one row per source and run with the saved cursor."""
    results = []
    for n in range(1, runs + 1):
        for cfg in source_configs(extract_sources):
            _, _, landed = run_extract(spark, cfg, api_pages, store, landing_root, page_size)
            _, ts, tid = store.latest(cfg["source_name"])
            results.append((cfg["source_name"], n, int(landed), ts, tid))
    return spark.createDataFrame(
        results, "source_name string, run int, records bigint, last_timestamp string, last_trip_id string"
    )


def backfill(
    spark: SparkSession,
    api_pages: DataFrame,
    extract_sources: DataFrame,
    store: CursorStore,
    landing_root: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Land all history after each source's cursor as numbered batches of ``page_size`` records.

    Positions come from one sorted pass (see ``with_positions``).  Each run has a
    folder of its own, named by its number, so a retried run replaces its batches and
    a later one keeps them; batch numbers and positions go on from the runs before.
    A batch is one CSV object with exactly the source's columns, whose path the
    loads accept.  Returns ``(source_name, batch_no, position, trip_id,
    trip_start_timestamp)`` read back from the written batches.
    """
    out = None
    for cfg in source_configs(extract_sources):
        run, ts, tid = store.latest(cfg["source_name"])
        records = source_records(api_pages, cfg["source_name"])
        qualifying = records.where(after_cursor(F.col(KEY[0]), F.col(KEY[1]), ts, tid)).distinct()
        numbered = with_positions(qualifying, KEY)
        landed, batches = store.landed(cfg["source_name"], page_size)
        batch_no = F.floor((F.col("position") - 1) / page_size) + batches
        numbered = numbered.withColumn("batch", F.format_string("%08d.csv", batch_no.cast("long")))
        last = numbered.agg(F.max(F.struct(*KEY)).alias("k"), F.count("*").alias("n")).first()
        if last["n"] == 0:
            continue
        root = batch_folder(landing_root, cfg, f"backfill{run + 1:06d}").removesuffix(".csv")
        cols = list(cfg["column_order"])
        conformed = conform_columns(numbered, cols, keep=["batch", "position"])
        (
            conformed.repartition("batch")
            .sortWithinPartitions("batch", "position")
            .drop("position")
            .write.mode("overwrite")
            .options(**CSV_WRITE_OPTIONS)
            .partitionBy("batch")
            .csv(root)
        )
        store.save(cfg["source_name"], run + 1, last["n"], last["k"][0], last["k"][1])
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in cols] + [T.StructField("batch", T.StringType())]
        )
        back = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", root).csv(root)
        # A batch is one file in key order, so a record's place in it gives its position.
        back = back.withColumn("batch_no", F.regexp_extract("batch", r"^(\d+)", 1).cast("int")).withColumn("_line", F.monotonically_increasing_id())
        place = F.row_number().over(Window.partitionBy("batch_no").orderBy("_line"))
        back = back.withColumn("position", place + (F.col("batch_no") - batches) * page_size + landed)
        rows = back.select(
            F.lit(cfg["source_name"]).alias("source_name"),
            "batch_no",
            F.col("position").cast("bigint").alias("position"),
            F.col("trip_id") if "trip_id" in cols else F.lit(None).cast("string").alias("trip_id"),
            F.col("trip_start_timestamp") if "trip_start_timestamp" in cols
            else F.lit(None).cast("string").alias("trip_start_timestamp"),
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return spark.createDataFrame(
            [], "source_name string, batch_no int, position bigint, trip_id string, trip_start_timestamp string"
        )
    return out


def dry_run(api_pages: DataFrame, extract_sources: DataFrame, extract_cursors: DataFrame) -> DataFrame:
    """First rows of a small page after each saved cursor, conformed; nothing is written."""
    spark = api_pages.sparkSession
    out = None
    cursors = {r["source_name"]: r for r in extract_cursors.collect()}
    for cfg in source_configs(extract_sources):
        cur = cursors.get(cfg["source_name"])
        if cur is None:
            continue
        page = next_page(
            source_records(api_pages, cfg["source_name"]),
            (cur["last_timestamp"], cur["last_trip_id"]),
            DRY_RUN_PAGE_SIZE,
        )
        first = page.orderBy(*KEY).limit(DRY_RUN_ROWS)
        numbered = first.withColumn("row_no", F.row_number().over(Window.orderBy(*KEY)).cast("int"))
        conformed = conform_columns(numbered, list(cfg["column_order"]), keep=["row_no"])
        rows = to_raw_columns(conformed.withColumn("source_name", F.lit(cfg["source_name"])),
                              keep=["source_name", "row_no"])
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        schema = "source_name string, row_no int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
        return spark.createDataFrame([], schema)
    return out


def land_pages(
    spark: SparkSession, api_pages: DataFrame, extract_sources: DataFrame, landing_root: str
) -> DataFrame:
    """Land every fetched page as one CSV batch of its source, once per cursor.

    Re-fetched pages (same source and cursor) are landed once.  Each source
    writes its batches in one job, one CSV object per cursor
    (``after_timestamp=.../after_trip_id=.../batch=page.csv``) with dynamic partition
    overwrite, so a retried page replaces its own batch.  Empty pages write
    nothing.  Returns the landed records read back from the batches.
    """
    out = None
    for cfg in source_configs(extract_sources):
        pages = api_pages.where(F.col("source_name") == F.lit(cfg["source_name"]))
        # One fetch per cursor (a NULL cursor is a cursor too); page ids are unique.
        once = pages.groupBy("after_timestamp", "after_trip_id").agg(F.min("page_id").alias("page_id"))
        chosen = pages.join(once.select("page_id"), on="page_id", how="left_semi")
        records = scan_json_pages(chosen, keep=["after_timestamp", "after_trip_id"])
        cols = list(cfg["column_order"])
        conformed = conform_columns(records, cols, keep=["after_timestamp", "after_trip_id", "record_no"])
        root = f"{landing_root.rstrip('/')}/{cfg['dest_path'].strip('/')}/{cfg['dest_file_prefix']}"
        if conformed.limit(1).count() == 0:
            continue
        (
            conformed.withColumn("batch", F.lit("page.csv")).repartition("after_timestamp", "after_trip_id")
            .sortWithinPartitions("after_timestamp", "after_trip_id", "record_no")
            .drop("record_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_WRITE_OPTIONS)
            .partitionBy("after_timestamp", "after_trip_id", "batch")
            .csv(root)
        )
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in cols]
            + [T.StructField(c, T.StringType()) for c in ("after_timestamp", "after_trip_id", "batch")]
        )
        back = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", root).csv(root)
        rows = to_raw_columns(
            back.withColumn("source_name", F.lit(cfg["source_name"])),
            keep=["source_name", "after_timestamp", "after_trip_id"],
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        schema = "source_name string, after_timestamp string, after_trip_id string, " + ", ".join(
            f"{c} string" for c in RAW_COLUMNS
        )
        return spark.createDataFrame([], schema)
    return out
