"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmart.llm.common import release_memory, text_or_empty

BITS = 20  # n-grams are hashed into 2**20 features
SHORT, LONG = 4, 6  # characters in an n-gram
SAMPLE = 4_000  # labelled texts of each class that a model is fitted on, at most
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def features(text: str) -> np.ndarray:
    """The distinct features of a lower-case text: hashes of its runs of 4 and of 6 characters."""
    chars = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, total = [], np.zeros(len(chars), np.uint64)
    for i in range(min(LONG, len(chars))):
        total = (total[: len(chars) - i] + chars[i:]) * _FACTORS[i]
        total ^= total >> np.uint64(29)
        if i + 1 in (SHORT, LONG):
            found.append(total >> np.uint64(64 - BITS))
    return _distinct(np.concatenate(found).astype(np.int64)) if found else np.zeros(0, np.int32)


_SEEN = np.zeros(1 << BITS, np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, without sorting: the last writer of a value's slot keeps it."""
    place = np.arange(len(values))
    _SEEN[values] = place
    return values[_SEEN[values] == place].astype(np.int32)


@dataclass(frozen=True)
class Model:
    """A weight for each feature, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features(text)].sum() + self.bias, -30, 30))))


def fit_model(texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, steps: int = 200) -> Model:
    """Logistic regression on binary features, each multiplied by its naive Bayes log-count ratio.

    ``texts`` holds the features of each text and ``weight`` how much each text
    counts. Features that both classes show alike (within three standard errors)
    are left out.
    """
    toxic = labels == 1
    ones, all_ = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for x, y in zip(texts, toxic):
        all_[x] += 1
        if y:
            ones[x] += 1
    n1, n0 = toxic.sum(), (~toxic).sum()
    if not n1 or not n0:
        return Model(np.zeros(1 << BITS, np.float32), 10.0 if n1 else -10.0)
    ratio = np.log((ones + 1) / (n1 + 2)) - np.log((all_ - ones + 1) / (n0 + 2))
    share = n1 / (n0 + n1)
    apart = np.abs(ones - all_ * share) >= 3 * np.sqrt(all_ * share * (1 - share))
    used = np.flatnonzero((all_ >= 3) & apart)
    column = np.full(1 << BITS, -1)
    column[used] = np.arange(len(used))
    kept = [column[x][column[x] >= 0] for x in texts]
    row, at, ratio = np.repeat(np.arange(len(kept)), [len(x) for x in kept]), np.concatenate(kept), ratio[used]

    params = np.append(np.full(len(used), 0.1), 0.0)  # the last one is the bias
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        z = np.bincount(row, (params[:-1] * ratio)[at], len(kept)) + params[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / weight.sum()
        slope = np.append(ratio * np.bincount(at, error[row], len(used)) + 1e-5 * params[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= 0.03 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = params[:-1] * ratio
    return Model(weights, float(params[-1]))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id; a model never learns from these."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on the labelled documents that are not held out.

    Reads ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` of ``labels``.
    At most ``sample`` texts of each label are used, chosen by a hash of the id; each
    counts for as many as it stands for. Labels other than 0 and 1, and labels
    without a text, are ignored. With one class only, the model always gives that class.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {y: n for y, n in usable.groupBy("toxic").count().collect()}
    chosen = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # never more than twice the sample

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary())

    texts = docs.select("doc_id", F.lower(text_or_empty()).alias("text")).join(chosen, "doc_id")
    rows = list(texts.select(packed("text"), "toxic").toLocalIterator())
    found = np.array([y for _, y in rows], int)
    stands_for = {y: sizes.get(y, 0) / max(1, (found == y).sum()) for y in (0, 1)}
    return fit_model([np.frombuffer(x, np.int32) for x, _ in rows], found, np.array([stands_for[y] for y in found], float))


def scorer(spark: SparkSession, model: Model) -> Callable[[str], Column]:
    """A function from the name of a text column to the toxicity score of its whole texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())
        release_memory()
        return scores

    return lambda column: score(F.lower(text_or_empty(column)))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score each whole text: one row per input row with ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``score`` lies between 0 and 1, ``predicted`` is 1 from 0.5 on. Only the text
    counts; null is scored as empty text. Rows without doc_id are not held out. An
    empty table gives an empty result.
    """
    score = scorer(docs.sparkSession, model)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
