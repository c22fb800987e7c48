"""Spelling variants: words one letter apart, found by walking a trie of all words, and the usual form of each."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import bitmap, stored, text_or_empty
from cabmart.llm.words import mix

SHORTEST = 7  # code points in a word, at least
SEEN = 2  # occurrences of a word, at least
TIMES = 10  # a word's usual form occurs this many times as often, at least

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SLOTS = 26  # bits of the table of words that goes to every task: 8 MB
_SINGLE = 32  # levels of the trie that are walked one by one

# A state is a word at a node of the trie, both named by hashes of their letters: `at` letters
# have been read, and `next` is the code point of the word that follows, 0 at its end. Words
# are read from both sides, as an edit leaves the first or the last half of a word alone.
_STATE = "node long, side int, at int, next int, whole long"


def word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of Latin letters of all texts, ``(doc_id, word)``, with A-Z in lower case.

    Runs under ``shortest`` code points are left out. Null texts hold none.
    """
    text = F.translate(text_or_empty(), _UPPER, _LOWER)
    runs = F.regexp_extract_all(text, F.lit(rf"[a-zÀ-ÿ]{{{shortest},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _letter(code: np.ndarray, side: np.ndarray | int) -> np.ndarray:
    """A code point's value in the hashes of words read forwards (side 0) or backwards (1)."""
    return mix((code.astype(np.int64) * 2 + side + 1).view(np.uint64))


def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _letters(words: pa.Array, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, lengths, hash sums before each code point, and where words begin, of words read from one side."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    if side:
        codes, sizes = codes[::-1], sizes[::-1]
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(begin, sizes)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_letter(codes, side) * _powers(int(sizes.max(initial=0)) + 1)[place], out=sums[1:])
    return codes, sizes, sums, begin


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its hash from either side."""
    for batch in batches:
        for side in (0, 1):
            _, sizes, sums, begin = _letters(batch.column("word"), side)
            whole = (sums[begin + sizes] - sums[begin]).view(np.int64)
            columns = [pa.array(whole[::-1] if side else whole), batch.column("word"), batch.column("n")]
            yield pa.RecordBatch.from_arrays(columns, ["whole", "word", "n"])


def _states(batches: Iterator[pa.RecordBatch], low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The states of all words that have read ``low`` to ``high - 1`` letters and at least half of theirs."""
    for batch in batches:
        for side in (0, 1):
            codes, sizes, sums, begin = _letters(batch.column("word"), side)
            first = np.maximum(low, sizes // 2)
            many = np.maximum(np.minimum(high, sizes + 1) - first, 0)
            word = np.repeat(np.arange(len(sizes)), many)
            at = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many) + first[word]
            place, start = begin[word] + at, sums[begin[word]]
            after = np.where(at < sizes[word], codes[np.minimum(place, len(codes) - 1)], 0).astype(np.int32)
            whole = (sums[begin[word] + sizes[word]] - start).view(np.int64)
            node = (sums[place] - start).view(np.int64)
            columns = [node, np.full(len(word), side, np.int32), at.astype(np.int32), after, whole]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "side", "at", "next", "whole"])


def _edited(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """The words that a state's word may turn into by one letter, put in before the next one or in its place."""
    for batch in batches:
        side, at, after, letter = (batch.column(c).to_numpy() for c in ("side", "at", "next", "letter"))
        node, whole = (batch.column(c).to_numpy().view(np.uint64) for c in ("node", "whole"))
        power = _powers(int(at.max(initial=0)) + 1)[at]
        new = _letter(letter, side) * power
        put_in = node + new + (whole - node) * np.uint64(_BASE)
        exchanged = whole + new - _letter(after, side) * power
        for near, able in ((put_in, True), (exchanged, (after > 0) & (letter > after))):
            slot = (near >> np.uint64(64 - _SLOTS)).astype(np.int64)
            hit = able & ((known.value[slot >> 3] >> (slot & 7)) & 1 == 1)
            pair = [pa.array(whole[hit].view(np.int64)), pa.array(near[hit].view(np.int64))]
            yield pa.RecordBatch.from_arrays(pair, ["whole", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced code point turns into each other.

    ``words`` holds distinct, non-empty ``word`` and any number ``n``. Returns ``word``, ``near`` and
    ``near_n``, each pair in both directions.

    The trie is walked level by level. At each level the states of all words that have
    read as many letters join the trie's edges, which are the next letters of these same
    words. An edge with another letter is an edit; after it the rest of the word is
    fixed, so the word it must end in is looked up at once, first in a bitmap of all words,
    then exactly. A node with only one way on costs nothing. Beyond
    the first levels, which hold nearly all words, several are taken together.
    """
    spark = words.sparkSession
    names = stored(words.select("word", "n").mapInArrow(_names, "whole long, word string, n long"), "names")
    slots = names.select(F.shiftrightunsigned("whole", 64 - _SLOTS).alias("slot"))
    known = spark.sparkContext.broadcast(bitmap(slots, 1 << _SLOTS))
    size = F.length("word")
    low, longest = words.agg(F.min(F.floor(size / 2)), F.max(size)).first()
    found = []
    while longest and low <= longest:
        high = low + 1 if low < _SINGLE else 2 * low
        states = words.where((size >= low) & (F.floor(size / 2) < high)).select("word").mapInArrow(partial(_states, low=low, high=high), _STATE)
        edges = states.where("next > 0").select("node", F.col("next").alias("letter")).distinct()
        ways = states.join(edges, "node").where("letter != next")
        found.append(stored(ways.mapInArrow(partial(_edited, known=known), "whole long, near long"), "near-words"))
        low = high
    if not found:
        return spark.createDataFrame([], "word string, near string, near_n long")
    one = names.select("whole", "word", "n")
    other = names.select(F.col("whole").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.union, found).distinct().join(one, "whole").join(other, "near")
    pairs = pairs.where(F.levenshtein("word", "near_word", 1) == 1).select("word", "n", "near_word", "near_n")
    return pairs.union(pairs.select("near_word", "near_n", "word", "n")).distinct().select("word", F.col("near_word").alias("near"), "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms of each word ends: ``(word, root)``. The chain doubles its stride each time."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not roots.join(onward, "root", "left_semi").limit(1).count():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, seen: int = SEEN, times: int = TIMES) -> DataFrame:
    """Group the spellings of words around their usual forms.

    Reads ``word``, one row per occurrence. Words under ``shortest`` code points or with
    fewer than ``seen`` occurrences are left out, also as forms of others. Returns one row per
    distinct word: ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words one
    inserted, deleted or replaced code point away) and ``form_n``.

    A word's ``form`` is its most frequent near word (the first in code-point order of
    equals) if it occurs at least ``times`` times as often, else null. ``root`` is where
    these forms lead to, or the word itself. Null words are left out, and an empty
    table gives an empty result.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= seen)
    counted = stored(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= F.col("n") * times
    near = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    near = stored(near, "forms")
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
