"""Parquet tables addressed by path: read, replace, and append behind a schema guard."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmart.functions.values import packed_id, unpacked_id
from cabmart.session import work_dir

# Long identifiers, which are most of what a row takes when it is shuffled.
IDS = ("trip_id", "taxi_id")
# Identifiers in hexadecimal digits take half the room with this one; faster ones leave them as they are.
COMPRESSION = "zstd"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that several readers work it out once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SchemaMismatch(ValueError):
    """An increment's columns or types differ from its target table."""


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path`` with its columns in ``schema`` order, or None when it does not exist."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema stored in the table at ``path``, or None when there is none yet."""
    df = read_table(spark, path)
    return None if df is None else df.schema


def schema_differences(increment: T.StructType, target: T.StructType) -> list[str]:
    """Human-readable differences in column names and types (column order is not compared)."""
    inc = {f.name: f.dataType for f in increment.fields}
    tgt = {f.name: f.dataType for f in target.fields}
    out = [f"added column {n}" for n in inc if n not in tgt]
    out += [f"missing column {n}" for n in tgt if n not in inc]
    out += [f"column {n} is {inc[n].simpleString()}, target has {tgt[n].simpleString()}"
            for n in inc if n in tgt and inc[n] != tgt[n]]
    return out


def arranged(
    df: DataFrame, partition_by: list[str] | None = None, sort_by: list[str] | None = None, in_ranges: bool = False
) -> DataFrame:
    """``df`` laid out for a write: see :func:`write_table`. Identifiers are packed while the rows are shuffled."""
    order = [*(partition_by or []), *[c for c in sort_by or [] if c not in (partition_by or [])]]
    if not in_ranges and order:
        ids = [c for c in IDS if c in df.columns and c not in (partition_by or []) and df.schema[c].dataType == T.StringType()]
        packed = df.withColumns({c: packed_id(F.col(c)) for c in ids})
        packed = packed.hint("rebalance", *partition_by) if partition_by else packed.repartitionByRange(*order)
        df = packed.withColumns({c: unpacked_id(F.col(c)) for c in ids})
    return df.sortWithinPartitions(*order) if sort_by else df


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    in_ranges: bool = False,
) -> None:
    """Write ``df`` as Parquet, its rows in ``sort_by`` order.

    Unpartitioned tables are range-partitioned and sorted globally, so files
    hold consecutive key ranges.  Partitioned tables are rebalanced on the
    partition columns (adaptive execution splits an oversized partition value
    and merges small ones, with no sampling pass over the input) and sorted
    within each task by the partition columns, then ``sort_by``: every file
    holds one partition value's rows in key order.  ``in_ranges`` says that each
    task of ``df`` holds a range of the order already, so rows are only sorted within tasks.
    """
    df = arranged(df, partition_by, sort_by, in_ranges)
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def guarded_append(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    schema: T.StructType | None = None,
) -> None:
    """Append ``df`` to the table at ``path`` only if its column names and types match.

    A missing table is created.  A mismatch raises :class:`SchemaMismatch`
    before anything is written, so the target stays unchanged.  ``schema`` is the
    table's declared schema; without it the stored one counts, in which the type of
    a partition column is only inferred from its values.
    """
    target = schema or stored_schema(spark, path)
    if target is not None:
        diff = schema_differences(df.schema, target)
        if diff:
            raise SchemaMismatch("; ".join(diff))
        df = df.select(*target.fieldNames())
    write_table(df, path, mode="append", partition_by=partition_by, sort_by=sort_by)


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None
) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for."""
    (
        arranged(df, partition_by, sort_by)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def publish(
    df: DataFrame,
    kind: str,
    name: str | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Make a model result available the way its layer is materialised.

    ``ephemeral`` returns the lazy DataFrame (it is inlined into whatever reads
    it); ``view`` also registers it as a temporary view called ``name``;
    ``table`` replaces the Parquet table at ``path`` (range-sorted by
    ``sort_by``, partitioned by ``partition_by``) and returns the stored table.
    """
    if kind == "ephemeral":
        return df
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        write_table(df, path, mode="overwrite", partition_by=partition_by, sort_by=sort_by)
        stored = read_table(df.sparkSession, path, schema or df.schema)
        return stored.select(*df.columns)
    raise ValueError(f"unknown materialisation {kind!r}")
