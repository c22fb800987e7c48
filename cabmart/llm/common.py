"""Helpers shared by the corpus operators: stored steps, bounded filters and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmart.session import work_dir

# Splits text into the pieces that byte-level merges never cross: contractions,
# words, numbers and runs of other characters (each with one leading space) and
# white space. Java's \s covers ASCII only, so white space is spelled out.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

_BLOCK_BITS = 4096 * 8  # bits in one block that bitmap_construct_agg returns


_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


@contextmanager
def removed_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Remove at the end what :func:`stored` writes within, but for folders taken out of the list that this gives."""
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        yield steps
    finally:
        _STEPS.reset(outer)
        for step in steps:
            path = spark._jvm.org.apache.hadoop.fs.Path(step)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return it as read from there.

    This cuts the lineage, so a lost executor costs a re-read and not a re-run.
    """
    path = work_dir(df.sparkSession, name)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, and remove all that it stored on its way."""
    with removed_steps(spark) as steps:
        result = stored(make(), name)
        kept = steps.pop()
    if (outer := _STEPS.get()) is not None:
        outer.append(kept)
    return result


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks, and so would what they freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def byte_parts(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values in them."""
    kind = np.int64 if pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type) else np.int32
    offsets = np.frombuffer(array.buffers()[1], kind)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, as bytes, with those set that the column ``slot`` names."""
    blocks = slots.groupBy(F.expr(f"slot div {_BLOCK_BITS}").alias("block"))
    flags = np.zeros(bits // 8, np.uint8)
    for block, part in blocks.agg(F.expr(f"bitmap_construct_agg(slot % {_BLOCK_BITS})")).toLocalIterator():
        flags[block * 4096 : (block + 1) * 4096] = np.frombuffer(part, np.uint8)
    return flags


def key_filter(keys: DataFrame, column: str, bits: int = 1 << 26):
    """A function of a long column that is true for every value among ``keys[column]``.

    The values mark slots of a bitmap of ``bits`` bits (8 MB by default), which
    goes to every task whatever the number of keys. Other values may pass too,
    ever more of them as the bitmap fills, so an exact join has to follow; the
    filter only spares that join most of the rows it would throw away.
    """
    slots = keys.select(F.pmod(F.xxhash64(column), F.lit(bits)).alias("slot"))
    shared = keys.sparkSession.sparkContext.broadcast(bitmap(slots, bits))

    @F.arrow_udf("boolean")
    def marked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    return lambda value: marked(F.pmod(F.xxhash64(value), F.lit(bits)))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of undirected links between longs: ``(id, component)`` for each linked id.

    ``component`` is the smallest id that links reach. Large-star and small-star
    steps alternate until nothing changes; each keeps one row per link and takes
    minima with partial aggregation, so a node with very many links is no
    problem. The links stay on the cluster, and each step is stored.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links"
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(low).distinct(), "links")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def running_total(df: DataFrame, value: str, block: str, order: list[str], name: str, by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one, in order of ``block``, then ``order``.

    Each block is summed by itself, and its start comes from the blocks' sums, so
    no task ever holds more than one block, or one row per block. Totals run
    separately within each value of the ``by`` columns, which hold no nulls.
    """
    by = by or []
    inside = Window.partitionBy(*by, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*by, block)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .drop("_sum")
    )
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [*by, block])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside")
    )
