"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing texts chunk by chunk."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cabmart.llm.common import bitmap, byte_parts, release_memory, stored, text_or_empty

PRIMES = (2147483647, 2147483629)  # the two largest primes below 2**31
BASES = (1103515245, 1299709)
CHUNK = 4096  # 255 * 2**31 * 4096 < 2**53, so a chunk's sum is exact in a double
COMPARED = 1 << 16  # bytes per piece of the final comparison
SLOTS = 1 << 26  # bits that mark repeated fingerprints


def _power_table() -> np.ndarray:
    table = np.empty((CHUNK, 2))
    for k, (base, prime) in enumerate(zip(BASES, PRIMES)):
        power = 1
        for i in reversed(range(CHUNK)):
            table[i, k] = power
            power = power * base % prime
    return table


POWERS = _power_table()


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The fingerprint of two joined byte strings, from theirs and the second's length."""
    return tuple((h * pow(b, right_length, p) + g) % p for h, g, b, p in zip(left, right, BASES, PRIMES))


def fingerprint(data: np.ndarray) -> tuple[int, int]:
    """Polynomial hashes of bytes, modulo both primes.

    All chunks are hashed at once, as one matrix product; the chunk hashes then
    combine by length-shifted arithmetic. So the work per chunk does not depend
    on the others, and a huge document needs no second copy in memory.
    """
    head = len(data) % CHUNK
    total = tuple(int(x) for x in data[:head].astype(np.float64) @ POWERS[CHUNK - head :] % PRIMES)
    rest = data[head:].reshape(-1, CHUNK)
    for start in range(0, len(rest), 256):
        for row in rest[start : start + 256].astype(np.float64) @ POWERS % PRIMES:
            total = combine(total, (int(row[0]), int(row[1])), CHUNK)
    return total


def _fingerprints(texts: pa.Array) -> np.ndarray:
    """Both hashes of each text in one long (62 bits)."""
    data, at = byte_parts(texts)
    pairs = (fingerprint(data[i:j]) for i, j in zip(at[:-1], at[1:]))
    return np.fromiter((a << 31 | b for a, b in pairs), np.int64, len(texts))


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    found = pa.array(_fingerprints(texts))
    release_memory()
    return found


def _repeating(repeated: DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that keeps the texts whose fingerprint may be one of ``repeated``, and adds it.

    It hashes and picks in one go, so that a task needs a single Python worker. The
    fingerprints mark slots of a bitmap of fixed size, so a few others may pass.
    """
    slots = repeated.select(F.pmod("fingerprint", F.lit(SLOTS)).alias("slot"))
    shared = repeated.sparkSession.sparkContext.broadcast(bitmap(slots, SLOTS))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _fingerprints(batch["text"])
            slot = found % SLOTS
            keep = pa.array((shared.value[slot >> 3] >> (slot & 7)) & 1 == 1)
            yield pa.RecordBatch.from_arrays([pa.array(found), batch["text"]], ["fingerprint", "text"]).filter(keep)
            release_memory()

    return picked


def normalised(column: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(column), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``keep_id`` (the group's smallest doc_id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    Texts meet by length and fingerprint. Texts whose fingerprint repeats are read
    again and compared piece by piece: a group is one text if the least and the
    greatest piece at each place are the same. These minima and maxima are
    aggregated within each task first, so a group of any size sends one piece per
    task and place. Should a group fail the comparison, its SHA-256 values split it.

    Null and empty texts are equal. Rows that repeat one doc_id with equal texts
    stay or go together. A row without doc_id goes if its text has another row
    with one. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised().alias("text"))
    key = ["fingerprint", "n_bytes"]
    marked = texts.withColumn("fingerprint", fingerprints("text")).withColumn("n_bytes", F.octet_length("text"))
    marks = stored(marked.select("doc_id", *key, F.sha2("text", 256).alias("text_sha256")), "fingerprints")

    repeated = marks.groupBy(*key).count().where("count > 1").select(*key)
    pieces = (
        texts.select("text")
        .mapInArrow(_repeating(repeated), "fingerprint long, text string")
        .withColumn("n_bytes", F.octet_length("text"))
        .where("n_bytes > 0")
        .withColumn("data", F.col("text").cast("binary"))
        .select(*key, "data", F.explode(F.expr(f"sequence(0, n_bytes - 1, {COMPARED})")).alias("at"))
        .select(*key, "at", F.expr(f"substring(data, at + 1, {COMPARED})").alias("piece"))
    )
    mixed = (
        pieces.groupBy(*key, "at")
        .agg(F.min("piece").alias("least"), F.max("piece").alias("greatest"))
        .where("least != greatest")
        .select(*key, F.lit(True).alias("mixed"))
        .distinct()
    )
    exact = marks.join(mixed, key, "left").withColumn("split", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(""))
    exact = exact.select("doc_id", "text_sha256", *key, "split")
    groups = exact.groupBy(*key, "split").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return exact.join(groups, [*key, "split"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
