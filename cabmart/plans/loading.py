"""Loading landed CSV batches into the raw table, and checking them without loading.

Every load reads files with the fixed 23-column all-text schema, types the
numeric columns strictly and loads each file all-or-nothing; files already in
the loaded-files log are skipped, so reruns add nothing.
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmart.schemas import FILE_PATH, LANDED_AT
from cabmart.sources.api_pages import to_raw_columns
from cabmart.sources.landing import CORRUPT, list_files, object_location, object_path, read_csv_batches
from cabmart.sources.raw_store import RawStore, file_validity, invalid_values

# Landed trip batches: the whole object path, anchored at both ends.
BATCH_PATTERN = r".*raw_taxi_trips.*\.csv"


def csv_objects_in_landing_order(spark: SparkSession, landing_root: str, suffix: str = ".csv") -> list[str]:
    """Object paths ending in ``suffix``, oldest landing first (a small file listing)."""
    files = (
        list_files(spark, landing_root)
        .groupBy(FILE_PATH)
        .agg(F.max(LANDED_AT).alias(LANDED_AT))
        .where(F.col(FILE_PATH).endswith(suffix))
        .orderBy(LANDED_AT, FILE_PATH)
    )
    return [r[FILE_PATH] for r in files.collect()]


def new_files(spark: SparkSession, landing_root: str, store: RawStore, pattern: str | None = None) -> list[str]:
    """Object paths of landed files that no load has taken or refused yet; only file names and times are read for it.

    A refused file counts as new once it has landed again. ``pattern`` keeps the objects whose whole path matches it.
    """
    try:
        landed = list_files(spark, landing_root).groupBy(FILE_PATH).agg(F.max(LANDED_AT).alias(LANDED_AT))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):  # nothing has landed yet
            return []
        raise
    if pattern is not None:
        landed = landed.where(F.col(FILE_PATH).rlike("^(?:" + pattern + r")\z"))
    loaded = store.loaded_files().select(FILE_PATH).distinct()
    refused = store.rejected_files().groupBy(FILE_PATH).agg(F.max("checked_at").alias("checked_at"))
    fresh = landed.join(loaded, FILE_PATH, "left_anti").join(refused, FILE_PATH, "left")
    fresh = fresh.where(F.col("checked_at").isNull() | (F.col(LANDED_AT) > F.col("checked_at")))
    return [r[FILE_PATH] for r in fresh.orderBy(FILE_PATH).collect()]


def columns_by_file(spark: SparkSession, landing_root: str, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Landed CSV objects by the column names in their header lines.

    The header is the first line of each file; it is found by reading the files as lines of text.
    """
    if not files:
        return {}
    lines = spark.read.text([object_location(landing_root, f) for f in files], recursiveFileLookup=True)
    named = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    first = named.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    objects = first.select(object_path(F.col("file_path"), landing_root).alias(FILE_PATH), "header").distinct()
    found: dict[tuple[str, ...], list[str]] = {}
    for r in objects.orderBy(FILE_PATH).collect():
        found.setdefault(tuple(next(csv.reader([r["header"]]))), []).append(r[FILE_PATH])
    return found


def read_by_header(spark: SparkSession, landing_root: str, files: list[str]) -> DataFrame:
    """Rows of CSV objects with different columns as raw text rows: columns match by name.

    Raw columns that a file lacks are NULL, and columns that the raw table lacks are dropped.
    """
    out = read_csv_batches(spark, landing_root, paths=[])
    for columns, same in columns_by_file(spark, landing_root, files).items():
        rows = read_csv_batches(spark, landing_root, paths=same, columns=list(columns))
        out = out.unionByName(to_raw_columns(rows, keep=[CORRUPT, FILE_PATH, LANDED_AT]))
    return out


def load_new_files(spark: SparkSession, landing_root: str, store: RawStore) -> DataFrame:
    """Load every landed CSV object that is new, whatever its name and columns; each loads whole or is reported.

    Without new files nothing is parsed. Returns the outcome per new file.
    """
    return store.load(read_by_header(spark, landing_root, new_files(spark, landing_root, store)))


def load_csv_files(spark: SparkSession, landing_root: str, raw_root: str, files: list[str]) -> DataFrame:
    """Load the named landed objects; each loads whole or fails and is reported.

    Returns the outcome per considered file.  Files already loaded are skipped.
    """
    rows = read_csv_batches(spark, landing_root, paths=files)
    return RawStore(spark, raw_root).load(rows)


def load_csv_pattern(
    spark: SparkSession, landing_root: str, raw_root: str, pattern: str = BATCH_PATTERN
) -> DataFrame:
    """Load every landed object whose whole object path matches ``pattern``, each once.

    Files that an earlier run loaded or refused aren't parsed again.
    """
    store = RawStore(spark, raw_root)
    return store.load(read_csv_batches(spark, landing_root, paths=new_files(spark, landing_root, store, pattern)))


def validate_csv_load(text_rows: DataFrame) -> DataFrame:
    """Each distinct ``(file_path, trip_id, column_name, value)`` that would fail to load."""
    return invalid_values(text_rows).distinct()


def quarantine_bad_files(text_rows: DataFrame, quarantine_root: str | None = None) -> DataFrame:
    """Per file: records, invalid values and whether it can load.

    With ``quarantine_root`` the files that cannot load and their invalid
    values are written there (``files/`` and ``values/``) so they can be
    inspected and fixed; nothing of theirs reaches the raw table.
    """
    report = file_validity(text_rows)
    if quarantine_root is not None:
        bad = report.where(~F.col("loadable"))
        bad.write.mode("overwrite").parquet(f"{quarantine_root}/files")
        invalid_values(text_rows.join(bad.select(FILE_PATH), on=FILE_PATH, how="left_semi")).write.mode(
            "overwrite"
        ).parquet(f"{quarantine_root}/values")
    return report.select(FILE_PATH, "records", "invalid_values", "loadable")


def landed_text_rows(landed: DataFrame) -> DataFrame:
    """The landed-records table as the text rows a CSV read returns (no corrupt rows)."""
    return landed.withColumn("_corrupt_record", F.lit(None).cast("string"))


__all__ = [
    "BATCH_PATTERN",
    "csv_objects_in_landing_order",
    "load_csv_files",
    "load_csv_pattern",
    "validate_csv_load",
    "quarantine_bad_files",
    "landed_text_rows",
    "read_csv_batches",
]
