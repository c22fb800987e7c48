"""Periodic runs: word sequences that repeat back to back, found through a grammar of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import text_or_empty
from cabmart.llm.words import mix, slices

SHORTEST = 6  # words in a run, at least
REPEATS = 4  # periods in a run, at least

_SLOTS = 20  # bits of the table that counts pairs
_TRIED = 1 << 20  # boundaries and periods tried at once
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, parted by ASCII white space, and where each text's words begin."""
    lists = pc.ascii_split_whitespace(texts)
    words, at = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at an end leaves an empty word
    before = np.concatenate(([0], np.cumsum(filled)))
    return words.filter(pa.array(filled)), before[at - at[0]]


def _nodes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Derivation tree nodes of all texts as rows ``(rule, start, middle, end)``, with places in ``codes``.

    Re-Pair in rounds: each replaces every pair of neighbouring symbols that repeats and is
    more frequent than the pairs overlapping it. When little is left to replace,
    neighbours are joined whatever they are, until one symbol spans each text. A symbol is
    named by a hash of its two parts, so equal parts get the same rule without a table of rules.
    """
    symbols = mix(codes.astype(np.uint64) + np.uint64(1))
    start = np.arange(len(codes))
    end = start + 1
    last = np.zeros(len(codes), bool)
    last[at[1:][at[1:] > at[:-1]] - 1] = True
    nodes, frequent = [], True
    while not last.all():
        pairs = mix(symbols[:-1] * np.uint64(_BASE) + symbols[1:])
        place = np.arange(len(pairs))
        if frequent:
            slots = (pairs >> np.uint64(64 - _SLOTS)).astype(np.int64)
            count = np.bincount(slots[~last[:-1]], minlength=1 << _SLOTS)[slots]
            rank = np.where(last[:-1] | (count < 2), 0, (count.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24)))
            # Of equal pairs in a row, as in "a a a a", every second one is replaced.
            fresh = np.ones(len(rank), bool)
            fresh[1:] = rank[1:] != rank[:-1]
            chosen = (rank > 0) & ((place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0)
            chosen[1:] &= rank[:-1] <= rank[1:]
            chosen[:-1] &= rank[1:] <= rank[:-1]
            frequent = np.count_nonzero(chosen) * 32 > len(symbols)
        if not frequent:
            first = np.ones(len(symbols), bool)
            first[1:] = last[:-1]
            everywhere = np.arange(len(symbols))
            chosen = ~last[:-1] & ((everywhere - np.maximum.accumulate(np.where(first, everywhere, 0)))[:-1] % 2 == 0)
        i = np.flatnonzero(chosen)
        new = np.stack([pairs[i].view(np.int64), start[i], start[i + 1], end[i + 1]], axis=1)
        nodes.append(new[new[:, 3] - new[:, 1] >= SHORTEST])
        symbols[i], end[i], last[i] = pairs[i], end[i + 1], last[i + 1]
        kept = np.ones(len(symbols), bool)
        kept[i + 1] = False
        symbols, start, end, last = symbols[kept], start[kept], end[kept], last[kept]
    return np.concatenate(nodes) if nodes else np.zeros((0, 4), np.int64)


class _Matcher:
    """Compares stretches of a sequence by running sums of hashed values times powers of a base."""

    def __init__(self, codes: np.ndarray):
        self.powers = np.ones(len(codes) + 1, np.uint64)
        self.powers[1:] = _BASE
        np.cumprod(self.powers, out=self.powers)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def same(self, i: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` values from ``i`` equal those ``shift`` places later."""
        j = i + shift
        return (self.sums[i + length] - self.sums[i]) * self.powers[shift] == self.sums[j + length] - self.sums[j]

    def reach(self, i: np.ndarray, shift: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``i`` on (``step`` 1) or before ``i`` (-1) equal those ``shift`` places later."""
        found = np.zeros(len(i), np.int64)
        size = 1 << int(most.max(initial=0)).bit_length()
        while size := size >> 1:
            fits = np.flatnonzero(found + size <= most)
            begin = i[fits] + found[fits] if step > 0 else i[fits] - found[fits] - size
            found[fits[self.same(begin, shift[fits], np.full(len(fits), size))]] += size
        return found


def _crossing(codes: np.ndarray, match: _Matcher, rules: np.ndarray) -> np.ndarray:
    """Runs that cross the middle of a rule, as rows ``(index of the rule, start, end, period)``.

    A run of at least four periods that crosses the middle holds two equal blocks, one
    period long, that begin two periods before it, one before it, or at it. Most
    periods fail already on one word of these blocks.
    """
    found = []
    periods = (rules[:, 3] - rules[:, 1]) // REPEATS
    done = np.concatenate(([0], np.cumsum(periods)))
    low = 0
    while low < len(rules):
        high = max(int(np.searchsorted(done, done[low] + _TRIED, "right")) - 1, low + 1)
        rule = np.repeat(np.arange(low, high), periods[low:high])
        period = np.arange(len(rule)) - (done[rule] - done[low]) + 1
        start, middle, end = rules[rule, 1], rules[rule, 2], rules[rule, 3]
        for blocks, probe in ((2, -1), (1, -1), (0, 0)):
            i = middle - blocks * period
            able = np.flatnonzero((i >= start) & (i + 2 * period <= end))
            one = i[able] + (period[able] - 1 if probe else 0)
            able = able[codes[one] == codes[one + period[able]]]
            able = able[match.same(i[able], period[able], period[able])]
            i, q, p, e = i[able], period[able], start[able], end[able]
            left = i - match.reach(i, q, i - p, -1)
            right = i + q + match.reach(i, q, e - q - i, 1)
            long = right - left >= np.maximum(SHORTEST, REPEATS * q)
            found.append(np.stack([rule[able], left, right, q], axis=1)[long])
        low = high
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 4), np.int64)


def find_runs(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """All runs in texts of coded words, as rows ``(start, end, period)`` with places in ``codes``, in order.

    ``at`` says where each text begins, with the end of the last one. Runs are looked
    for once in each rule of the grammar and then carried to all places where the
    rule occurs. Those that go on beyond the rule's end are left to a larger rule.
    """
    nodes = _nodes(codes, at)
    if not len(nodes):
        return np.zeros((0, 3), np.int64)
    _, one, rule_of = np.unique(nodes[:, 0], return_index=True, return_inverse=True)
    rules, match = nodes[one], _Matcher(codes)
    runs = _crossing(codes, match, rules)
    runs[:, 1:3] -= rules[runs[:, 0], 1][:, None]
    # Join the runs of each rule to all its nodes.
    with_runs = np.flatnonzero(np.isin(rule_of, runs[:, 0]))
    first, after = (np.searchsorted(runs[:, 0], rule_of[with_runs], side) for side in ("left", "right"))
    many = after - first
    node = np.repeat(with_runs, many)
    run = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(len(node))
    start, end, period = nodes[node, 1] + runs[run, 1], nodes[node, 1] + runs[run, 2], runs[run, 3]
    text = np.searchsorted(at, start, "right") - 1
    begins, ends = start == at[text], end == at[text + 1]
    begins |= codes[start - 1] != codes[start - 1 + period]
    ends |= codes[np.minimum(end, len(codes) - 1)] != codes[end - period]
    whole = np.unique(np.stack([start, end, period], axis=1)[begins & ends], axis=0)
    smallest = np.ones(len(whole), bool)  # a run of period 2 also has periods 4, 6, ...
    smallest[1:] = (whole[1:, :2] != whole[:-1, :2]).any(axis=1)
    whole = whole[smallest]
    return whole[np.lexsort((whole[:, 2], whole[:, 0]))]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, at = split_words(batch.column("text"))
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        runs = find_runs(codes, at)
        start, end, period = runs.T
        edges = np.zeros(len(codes) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        kept = np.cumsum(edges[:-1]) == 0
        before = np.concatenate(([0], np.cumsum(kept)))
        left = pa.ListArray.from_arrays(pa.array(before[at].astype(np.int32)), words.filter(pa.array(kept)))
        text = np.searchsorted(at, start, "right") - 1
        fields = [pa.array(start - at[text]), pa.array(end - start), pa.array(period)]
        of_text = np.searchsorted(start, at).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(of_text), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(at)), found, pc.binary_join(left, " ")], ["doc_id", "n_words", "runs", "collapsed"]
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find word sequences that repeat at least four times back to back, and leave one of each.

    Reads ``doc_id`` and ``text``. Words are parted by ASCII white space and numbered
    from 0. A run is a stretch of words with smallest period q, so that words q apart are equal, of
    at least ``SHORTEST`` words and ``REPEATS`` periods, that no neighbouring word
    extends. Returns one row per input row: ``doc_id``, ``n_words``, ``runs``
    (``start``, ``length`` and ``period`` in words, in order of start, then period) and
    ``collapsed``: the text with single spaces, without the words that follow
    the first period of a run.

    Each text is handled whole, a few hundred at once, so nothing is shuffled. Null, empty and
    blank texts have no words and no runs. Repeated rows and ids are handled row by
    row. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(_rows, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")
