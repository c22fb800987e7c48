"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Classify suffixes: true where a suffix sorts before the one that starts a place later."""
    step = np.sign(np.diff(text.astype(np.int64)))
    place = np.where(step != 0, np.arange(len(step)), len(step))
    decides = np.minimum.accumulate(place[::-1])[::-1]  # the next place where the text changes
    return np.append(np.append(step, 1)[decides] > 0, True)


def _spread(found: np.ndarray, text: np.ndarray, to: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their characters, in their order."""
    chars = text[found]
    order = np.argsort(chars, kind="stable")
    found, chars = found[order], chars[order]
    cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
    for part in np.split(found, cuts) if len(found) else ():
        to[text[part[0]]].append(part)


def _waves(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """What a bucket holds, then what was appended to it meanwhile, until nothing is."""
    done = 0
    while done < len(parts):
        wave, done = np.concatenate(parts[done:]), len(parts)
        yield wave


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from the ordered leftmost-smaller ones.

    One pass goes up through the buckets of first characters and places each larger
    suffix right after the suffix that follows it in the text; another goes down
    and places the smaller ones likewise. Every suffix moves once per pass.
    """
    size = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(size)]
    _spread(leftmost, text, seeds)
    for char in range(size):
        for part in _waves(larger[char]):
            before = part[part > 0] - 1
            _spread(before[~small[before]], text, larger)
        for part in _waves(seeds[char]):
            before = part[part > 0] - 1
            _spread(before[~small[before]], text, larger)
    for char in reversed(range(size)):
        for part in _waves(smaller[char]):
            before = part[part > 0] - 1
            _spread(before[small[before]], text, smaller)
        for part in _waves(larger[char]):
            before = part[::-1][part[::-1] > 0] - 1
            _spread(before[small[before]], text, smaller)
    smaller[0].append(np.array([len(text) - 1]))  # nothing follows the end mark, so nothing places it
    return np.concatenate([x for c in range(size) for x in (*larger[c], *(p[::-1] for p in reversed(smaller[c])))])


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """The suffix order of a text of names, whose alphabet is too large for buckets: by doubling."""
    order = np.argsort(names, kind="stable")
    slots, items, width = np.arange(len(names)), order, 1  # the places in the order that are not settled yet
    rank = np.zeros(len(names), np.int64)
    differs = np.append(True, names[order][1:] != names[order][:-1])
    while True:
        rank[items] = slots[np.maximum.accumulate(np.where(differs, np.arange(len(slots)), 0))]
        tied = ~differs | ~np.append(differs[1:], True)
        slots, items = slots[tied], items[tied]
        if not len(slots):
            return order
        after = np.where(items + width < len(rank), rank[np.minimum(items + width, len(rank) - 1)], -1)
        by = np.lexsort((after, rank[items]))
        items, after = items[by], after[by]
        order[slots] = items
        same = (rank[items][1:] == rank[items][:-1]) & (after[1:] == after[:-1])
        differs = np.append(True, ~same)
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in their order. ``text`` ends with its only 0 and has a small alphabet.

    The substrings between leftmost-smaller suffixes are sorted by inducing from
    their first characters, and named by rank. The order of the text of names is
    that of the leftmost-smaller suffixes, from which all others are induced.
    """
    small = _smaller_than_next(text)
    is_leftmost = small & ~np.append(True, small[:-1])
    leftmost = np.flatnonzero(is_leftmost)
    if not len(leftmost):
        return np.arange(len(text))[::-1].copy()
    order = _induce(text, small, leftmost)
    order = order[is_leftmost[order]]
    number = np.zeros(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    length = np.append(np.diff(leftmost) + 1, 1)[number[order]]
    a, b = order[:-1], order[1:]
    differs = length[1:] != length[:-1]
    open_ = np.flatnonzero(~differs)
    offset = 0
    while len(open_):
        unequal = text[a[open_] + offset] != text[b[open_] + offset]
        differs[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal]
        open_ = open_[length[open_] > offset]
    names = np.zeros(len(leftmost), np.int64)
    names[number[order]] = np.append(0, np.cumsum(differs))
    return _induce(text, small, leftmost[_order_of_names(names)])


def longest_matches(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, the longest prefix that it shares with any other suffix.

    The common prefix with the preceding suffix, kept in text order, shrinks by one
    from a place to the next unless the characters before both differ. Only at
    those places are characters compared.
    """
    size = len(text)
    previous = np.full(size, size - 1)
    previous[order[1:]] = order[:-1]
    place = np.arange(size)
    fresh = np.ones(size, bool)
    fresh[1:] = (previous[1:] == 0) | (text[:-1] != text[previous[1:] - 1])
    fresh[order[0]] = True
    fresh[np.minimum(order[0] + 1, size - 1)] = True
    at = np.flatnonzero(fresh & (previous != place))
    common = np.zeros(size, np.int64)
    active, offset = at, 0
    while len(active):
        a, b = active + offset, previous[active] + offset
        inside = np.maximum(a, b) < size
        equal = np.zeros(len(active), bool)
        equal[inside] = text[a[inside]] == text[b[inside]]
        common[active[~equal]] = offset
        active = active[equal]
        offset += 1
    source = np.maximum.accumulate(np.where(fresh, place, 0))
    common = np.maximum(common[source] - (place - source), 0)
    common[order[0]] = 0
    longest = common.copy()
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common[order[1:]])
    return longest
