"""Mixing sources: targets against repeated sharing, and the laws of the copies, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from cabmart.llm import mixing


def shared_by_hand(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing what the bounds cut off again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        below = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        part = left / sum(weight[s] for s in below)
        left = 0.0
        for s in below:
            target[s] += part * weight[s]
            left += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 5, "c": 20, None: 3}, {"b": 7}, {"a": 0, "b": 10, "é": 1, "z": 900, "": 4},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shared_by_hand(sizes))


def test_copies_meet_the_targets(spark, monkeypatch):
    """One source holds most of the rows; small blocks make the tree several levels deep."""
    monkeypatch.setattr(mixing, "BLOCK", 16)
    monkeypatch.setattr(mixing, "LAST", 100)
    rnd = random.Random(3)
    rows = [(i, "word " * rnd.choice([1, 3, 20, 90, 400, 2500]), rnd.choice("aaaaaabc")) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, " \n ", "b"), (3002, "no source", None), (None, "no id", "c"), (5, "two words", "b"), (5, "two words", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("other"))
    got = mixing.mix(docs)
    result = got.collect()
    assert len(result) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, source in rows if source == s) for s in ("a", "b", "c", None)}
    targets = shared_by_hand(sizes)
    for source in sizes:
        mine = [r for r in result if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sizes[source]}
        assert mine[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in mine) - targets[source]) <= 3
    # Each document is taken about as often as its source's share asks for, long or short.
    for r in result:
        rate = r["target"] / r["source_size"]
        assert r["taken"] == r["copies"] * r["size"]
        assert not r["size"] or int(rate) <= r["copies"] <= min(3, int(rate) + 1)
    long = [r["copies"] for r in result if r["source"] == "a" and r["size"] == 400]
    assert sum(long) / len(long) == pytest.approx(targets["a"] / sizes["a"], abs=0.15)
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, result))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).collect() == []
