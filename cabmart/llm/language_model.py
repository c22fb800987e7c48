"""Stupid-backoff language model scores: n-grams meet in count tables, and their counts come back to the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import byte_parts, release_memory, stored, text_or_empty
from cabmart.llm.words import mix, word_hashes

CHUNK = 4 << 20  # bytes of text that ask for their counts together, and of texts for each count table
HASH_BITS = 56  # of an n-gram; fewer would mix up n-grams of very large corpora, more take more room
TEXT_CODEC = pa.Codec("zstd", compression_level=6)  # texts are written twice, and higher levels gain little more
BACKOFF = 0.4  # factor for each word of context that is given up


def _grams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """All words, pairs and triples of adjacent words as longs above 0, the place of each one's last word, and the words' texts."""
    words, at = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    grams, ends, longer = [], [], words
    for n in range(3):
        if n:
            longer = mix(mix(longer[:-1]) + words[n:])
        inside = np.flatnonzero(text[n:] == text[: max(len(text) - n, 0)])
        grams.append(np.maximum(mix(longer[inside] + np.uint64(n)) >> np.uint64(64 - HASH_BITS), np.uint64(1)).view(np.int64))
        ends.append(inside + n)
    return np.concatenate(grams), ends, text


def _packed(values: np.ndarray) -> bytes:
    """Longs as eight rows of bytes, compressed: those of small numbers are mostly zero. Their number stands before them.

    The lower four rows are compressed apart from the others. In gaps between hashes they are random, and the one code
    for all bytes would fit neither half. A task holds the counts of many chunks at once, so they stay compressed until their turn comes.
    """
    rows = values.astype(np.int64).view(np.uint8).reshape(-1, 8).T
    halves = [pa.compress(half.tobytes(), codec="zstd", asbytes=True) for half in (rows[:4], rows[4:])]
    return len(values).to_bytes(8, "little") + b"".join(halves)


def _unpacked(data: bytes) -> np.ndarray:
    rows = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(rows, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def _compressed(texts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=TEXT_CODEC)) as out:
        out.write_batch(texts)
    return sink.getvalue().to_pybytes()


def _read(chunk: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(chunk.as_buffer()).read_next_batch()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put texts together up to the size of a chunk; a longer text is a chunk of its own."""
    for batch in batches:
        ends, start = byte_parts(batch["text"])[1], 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + CHUNK, "right")) - 1)
            part = _compressed(batch.slice(start, stop - start))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary()), pa.array([int(ends[stop] - ends[start])])], ["texts", "bytes"])
            start = stop


def _count(table: pa.Table) -> pa.Table:
    """Add up one count table, and answer each chunk with the counts of its n-grams in the order it sent them."""
    grams = [np.cumsum(_unpacked(x.as_py())) for x in table["grams"]]
    times = np.concatenate([_unpacked(x.as_py()) for x in table["times"]])
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(which, times).astype(np.int64)[which]
    answers = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
    release_memory()
    return pa.table([table["chunk"], table["part"], pa.array([_packed(a) for a in answers], pa.binary())], ["chunk", "part", "totals"])


def _score(texts: pa.Array, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of words and the score of each text, from the counts of all its chunk's n-grams in ascending order."""
    grams, ends, text = _grams(texts)
    sizes = np.bincount(text, minlength=len(texts))
    _, which = np.unique(grams, return_inverse=True)
    _, own, times = np.unique(text[np.concatenate(ends)] * len(totals) + which, return_inverse=True, return_counts=True)
    others = totals[1:][which] - times[own]
    # For each word: how often other texts hold it, and the pair and the triple that end there.
    seen = np.zeros((3, len(text) + 1))
    for n, (at, part) in enumerate(zip(ends, np.split(others, np.cumsum([len(e) for e in ends])[:-1]))):
        seen[n, at] = part
    context = np.ones((3, len(text)))
    context[0] = np.maximum(totals[0] - sizes[text], 1)
    context[1:] = seen[:2, np.arange(len(text)) - 1]
    longest = np.zeros(len(text), int)
    for n in (1, 2):
        longest[ends[n]] = n
    seen = seen[:, :-1]
    seen[0] = np.where(seen[0] > 0, seen[0], BACKOFF)
    used = np.where(seen[2] > 0, 2, np.where(seen[1] > 0, 1, 0))
    at = np.arange(len(text))
    scores = np.log(seen[used, at] / context[used, at]) + (longest - used) * np.log(BACKOFF)
    return sizes, np.bincount(text, scores, len(texts)).astype(float)


def score(docs: DataFrame) -> DataFrame:
    """Score how usual each text's wording is among the other texts: ``doc_id``, ``n_words``, ``log_score``, ``mean_log_score``.

    Reads ``doc_id`` and ``text``. A word's stupid-backoff score is the share of the
    occurrences of the two words before it that it follows. If no other text has all
    three, the word before it alone counts, times 0.4, then the word's share of all
    words, times 0.4 again. A word that no other text has counts as 0.4 of one. The
    text's own counts are left out, or rare wording would vouch for itself.
    ``log_score`` is the sum of the logarithms, the mean is that per word.

    Texts are put into chunks of fixed size. Each chunk sends its distinct n-grams
    to count tables, which divide the n-grams by their hash, and gets the counts
    over all texts back. The tables grow in number with the texts, not in size. A very common
    n-gram is one entry per chunk.

    Returns one row per input row, also for repeated or missing doc_ids. Null and
    empty texts have no words, a ``log_score`` of 0 and no mean. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(text_or_empty()).alias("text"))
    chunks = texts.mapInArrow(_chunks, "texts binary, bytes long")
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    tables = 1 + (chunks.agg(F.sum("bytes")).first()[0] or 0) // CHUNK
    bounds = np.array([(i << HASH_BITS) // tables for i in range(1, tables)], np.int64)

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch["chunk"], batch["texts"]):
                grams, _, text = _grams(_read(texts)["text"])
                grams, times = np.unique(grams, return_counts=True)
                grams, times = np.append(0, grams), np.append(len(text), times)  # 0 stands for all words together
                cuts = np.searchsorted(grams, bounds)
                rows = [(i, g, t) for i, (g, t) in enumerate(zip(np.split(grams, cuts), np.split(times, cuts))) if len(g)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.as_py()] * len(rows)), pa.array([i for i, _, _ in rows]),
                     pa.array([_packed(np.diff(g, prepend=0)) for _, g, _ in rows], pa.binary()),
                     pa.array([_packed(t) for _, _, t in rows], pa.binary())],
                    ["chunk", "part", "grams", "times"])
            release_memory()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, answers in zip(batch["texts"], batch["answers"]):
                texts = _read(chunk)
                parts = sorted(answers.as_py(), key=lambda a: a["part"])
                sizes, scores = _score(texts["text"], np.concatenate([_unpacked(a["totals"]) for a in parts]))
                yield pa.RecordBatch.from_arrays([texts["doc_id"], pa.array(sizes), pa.array(scores)], ["doc_id", "n_words", "log_score"])
            release_memory()

    asked = chunks.select("chunk", "texts").mapInArrow(requests, "chunk long, part long, grams binary, times binary")
    counted = asked.groupBy("part").applyInArrow(_count, "chunk long, part long, totals binary")
    answers = counted.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    found = chunks.join(answers, "chunk").select("texts", "answers")
    found = found.mapInArrow(scored, "doc_id long, n_words long, log_score double")
    return found.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
