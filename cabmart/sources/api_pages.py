"""Fetched API pages: JSON arrays of sparse trip records, read with a fixed all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmart.schemas import RAW_COLUMNS, RAW_TEXT_SCHEMA

RECORDS_SCHEMA = T.ArrayType(RAW_TEXT_SCHEMA)


def scan_json_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every page body: ``keep`` page columns, ``record_no``, 23 text columns.

    Absent keys and JSON nulls give NULL, unknown keys are dropped, strings
    are kept exactly and nested objects become their JSON text.  The schema
    is fixed, never inferred per page.  An empty page gives no rows.
    """
    keep = ["page_id"] if keep is None else keep
    exploded = pages.select(
        *keep, F.posexplode(F.from_json(F.col("body"), RECORDS_SCHEMA)).alias("record_no", "r")
    )
    return exploded.select(*keep, "record_no", *[F.col("r")[c].alias(c) for c in RAW_COLUMNS])


def conform_columns(records: DataFrame, column_order: list[str], keep: list[str] | None = None) -> DataFrame:
    """The listed columns in that order; absent ones NULL, unlisted ones dropped."""
    keep = keep or []
    cols = [F.col(c) if c in records.columns else F.lit(None).cast("string").alias(c) for c in column_order]
    return records.select(*[F.col(k) for k in keep], *cols)


def to_raw_columns(conformed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map conformed records onto the 23 raw columns (columns a source lacks are NULL)."""
    return conform_columns(conformed, RAW_COLUMNS, keep)
