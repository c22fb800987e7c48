"""Passages that occur more than once anywhere in the corpus, found with suffix arrays, and their removal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import key_filter, release_memory, stored, text_or_empty
from cabmart.llm.suffixes import longest_matches, suffix_array
from cabmart.llm.words import mix

LENGTH = 200  # bytes of a passage that counts as repeated
ANCHOR = 32  # bytes hashed to choose where a passage belongs
SHARD = 1_000_000  # bytes in one suffix array, about
SEGMENTS = "text_key long, start long, key long, digest binary, data binary"


def _least_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each short string, and for each string of ``length`` bytes the least hash in it."""
    hashes, width = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    least, width, wanted = hashes, 1, length - ANCHOR + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return hashes, np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])


def segments(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into overlapping segments so that equal strings of ``length`` bytes lie in segments of equal key.

    The key of a string is the least hash in it, which only depends on its bytes.
    Neighbouring strings of the same key form a segment. Returns keys, starts and
    ends, and the hashes of all short strings; together the segments hold every
    string of ``length`` bytes whole.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes, least = _least_hashes(data, length)
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    return least[starts].view(np.int64), starts, np.append(starts[1:], len(least)) + length - 1, hashes.view(np.int64)


def keys_to_count(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The key of each segment, twice if the segment can hold one string at two places."""
    keys, starts, ends, hashes = segments(data, length)
    places = [np.count_nonzero(hashes[i : j - ANCHOR + 1] == key) for key, i, j in zip(keys, starts, ends)]
    return np.repeat(keys, np.minimum(np.array(places, int), 2))


def repeated_places(pieces: list[bytes], many: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """The parts of each piece covered by strings of ``length`` bytes that start elsewhere too.

    ``many`` tells which pieces stand for several places of the corpus.
    """
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(np.append(0, sizes + 1))[:-1]
    text = np.append(np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + 2, 0).astype(np.uint16)
    text[begins + sizes] = 1  # marks the end of a piece
    matches = longest_matches(text, suffix_array(text))
    out = []
    for begin, size, repeated in zip(begins, sizes, many):
        at = np.arange(size - length + 1) if repeated else np.flatnonzero(matches[begin : begin + size - length + 1] >= length)
        cuts = np.flatnonzero(np.diff(at) > length)  # strings that touch or overlap form one run
        out.append(list(zip(at[np.append(0, cuts + 1)].tolist(), (at[np.append(cuts, len(at) - 1)] + length).tolist())) if len(at) else [])
    return out


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``n_bytes``, ``spans`` (maximal removed runs, as ``(start, end)`` in UTF-8 bytes)
    and ``kept`` (the remaining bytes, joined). Strings never cross documents, may
    overlap, and are judged on the input.

    Texts are cut into segments whose keys bring equal strings together. Only
    segments with a repeated key go on, and equal ones only once. Each task builds
    suffix arrays over the segments of its keys, by induced sorting, and reads the
    repeated strings off the common prefixes of neighbouring suffixes.

    Null counts as empty text; texts shorter than ``length`` stay whole. Rows that
    repeat a doc_id are documents of their own. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys_to_count(np.frombuffer(t.as_buffer(), np.uint8), length) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["key"])

    repeated = texts.select("text").mapInArrow(keys, "key long").groupBy("key").count().where("count > 1")
    repeats = key_filter(repeated, "key", bits=1 << 28)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                data = text.as_py()
                found = segments(np.frombuffer(data, np.uint8), length)
                parts = [data[i:j] for i, j in zip(found[1], found[2])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(parts), pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[0], pa.int64()),
                     pa.array([hashlib.blake2b(p, digest_size=16).digest() for p in parts], pa.binary()), pa.array(parts, pa.binary())],
                    ["text_key", "start", "key", "digest", "data"])

    cuts = stored(texts.select("text_key", "text").mapInArrow(cut, SEGMENTS).where(repeats(F.col("key"))), "segments")
    distinct = cuts.groupBy("key", "digest").agg(F.min("data").alias("data"), (F.count("*") > 1).alias("many"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            places = repeated_places([r[2] for r in rows], np.array([r[3] for r in rows]), length)
            spans = [[{"start": i, "end": j} for i, j in p] for p in places]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array(spans, kind)],
                ["key", "digest", "found"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "digest", "data", "many"))):
                if size >= SHARD and row[0] != rows[-1][0]:
                    yield result(rows)
                    rows, size = [], 0
                    release_memory()
                rows.append(row)
                size += len(row[2])
        if rows:
            yield result(rows)

    matches = distinct.select("key", "digest", "data", "many").repartition("key").sortWithinPartitions("key")
    matches = matches.mapInArrow(matched, "key long, digest binary, found array<struct<start:long,end:long>>")
    matches = stored(matches.where(F.size("found") > 0), "repeated")
    spans = cuts.select("text_key", "start", "key", "digest").join(matches, ["key", "digest"])
    spans = spans.select("text_key", F.transform("found", lambda m: F.struct(
        (m["start"] + F.col("start")).alias("start"), (m["end"] + F.col("start")).alias("end"))).alias("found"))
    spans = stored(spans.groupBy("text_key").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found")), "spans")

    @F.arrow_udf("struct<spans:array<struct<start:long,end:long>>,kept:binary>")
    def without(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            merged: list[dict] = []
            for span in spans:
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
            out.append({"spans": merged, "kept": b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))})
        return pa.array(out, pa.struct([("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    touched = key_filter(spans, "text_key")
    marked = texts.withColumn("touched", touched(F.col("text_key")))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    cleaned = marked.where("touched").join(spans, "text_key", "left").withColumn("out", without("text", F.coalesce("found", nothing)))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    return cleaned.select("doc_id", size, "out.spans", "out.kept").union(
        marked.where("not touched").select("doc_id", size, nothing.alias("spans"), F.col("text").alias("kept")))
