"""Periodic runs against a search that tries every period at every place, on made-up words."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cabmart.llm.periodic_runs import find_runs, periodic_runs


def runs_by_hand(words):
    """All runs as ``(start, length, period)``: stretches in which words a period apart are equal."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


periodic = st.builds(
    lambda head, body, length, tail: head + [body[i % len(body)] for i in range(length)] + tail,
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(0, 60), st.lists(st.integers(0, 3), max_size=12),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(periodic, min_size=1, max_size=5))
def test_runs_equal_an_exhaustive_search(texts):
    at = np.cumsum([0, *map(len, texts)])
    found = find_runs(np.array([w for t in texts for w in t], np.int64), at)
    expected = [(a + s, a + s + n, q) for t, a in zip(texts, at) for s, n, q in runs_by_hand(t)]
    assert [tuple(r) for r in found] == sorted(expected, key=lambda r: (r[0], r[2]))


def test_texts_keep_one_period(spark):
    long = " ".join(str(i % 40_000) for i in range(200_000))
    texts = {
        1: None, 2: "", 3: " \t\n ", 4: "no no no no no", 5: " no  no no\nno no no yes ", 6: "a b a b a b a b a c",
        7: "x a b c a b c a b c a b c", 8: long, 9: "no no " * 6,
    }
    rows = [*texts.items(), (None, texts[5]), (4, texts[4]), (4, texts[4])]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, runs string")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r["doc_id"] or 5] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        if r["doc_id"] == 8:
            assert [tuple(x) for x in r["runs"]] == [(0, 200_000, 40_000)]
            assert r["collapsed"] == " ".join(words[:40_000])
            continue
        runs = runs_by_hand(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert (r["n_words"], r["collapsed"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))
    assert periodic_runs(docs.limit(0)).collect() == []
