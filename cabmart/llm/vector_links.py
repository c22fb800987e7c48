"""Near-duplicate vectors by NN-descent over a neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmart.llm.common import components, stored
from cabmart.llm.words import slices

NEIGHBOURS = 8  # length of a neighbour list
STARTS = 4  # random divisions that the first lists come from
GROUP = 400  # vectors in one group of a division, about
AUDITED = 200  # vectors that are compared with all others at first, to check their links
LINKED = 50  # of these must have links, or more vectors are checked
ENOUGH = 1 << 14  # vectors to check at most: without a link among them, links are too rare to matter here
RECALL = 0.97  # share of their links that must have been found
EDGES = "u long, v long, cosine double"


def _matrix(values: pa.Array) -> np.ndarray:
    """Rows of doubles from an array of equally long binary values."""
    return np.frombuffer(b"".join(values.to_pylist()), np.float64).reshape(len(values), -1)


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, np.float64) for v in batch["embedding"].to_pylist()]
        scaled = [v / np.abs(v).max() for v in vectors]  # so that no square overflows or vanishes
        units = [(v / np.linalg.norm(v)).tobytes() for v in scaled]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(units, pa.binary())], ["id", "unit"])


def _divide(seed: int, bits: int):
    """Give each vector the side of ``bits`` random planes on which it lies, for several divisions."""

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for unit in batch["unit"].to_pylist():
                v = np.frombuffer(unit)
                planes = np.random.default_rng([seed, len(v)]).standard_normal((STARTS * bits, len(v))) if bits else np.zeros((0, len(v)))
                sides = (planes @ v > 0).reshape(STARTS, bits)
                codes.append([f"{len(v)}:{k}:{side.tobytes().hex()}" for k, side in enumerate(sides)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["unit"], batch["component"], pa.array(codes, pa.list_(pa.string()))],
                ["id", "unit", "component", "codes"],
            )

    return divided


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a group, its nearest of other components there that beat the last of its present list."""
    for batch in batches:
        out = []
        for members in batch["members"]:
            group = members.values
            ids, floor = group.field("id").to_numpy(), group.field("floor").to_numpy()
            units = _matrix(group.field("unit"))
            cosines = units @ units.T
            components = group.field("component").to_numpy()
            cosines[components[:, None] == components] = -2
            near = np.argsort(-cosines, axis=1)[:, :NEIGHBOURS]
            found = np.take_along_axis(cosines, near, axis=1)
            row, col = np.nonzero((found > floor[:, None]) & (found > -2))
            out.append((ids[row], ids[near[row, col]], found[row, col]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)] if out else [[], [], []], ["u", "v", "cosine"])


def _nearest(edges: DataFrame, by: str) -> DataFrame:
    other = "v" if by == "u" else "u"
    order = Window.partitionBy(by).orderBy(F.desc("cosine"), other)
    return edges.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= NEIGHBOURS).drop("_place")


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.collect_list(F.struct("id", "unit", "component", "floor")).alias("members")).select("members")


def _first_lists(units: DataFrame, count: int, seed: int) -> DataFrame:
    """Nearest neighbours within groups of about ``GROUP`` vectors that lie on the same sides of random planes."""
    bits = max(0, math.ceil(math.log2(max(1, count / GROUP))))
    rows = units.mapInArrow(_divide(seed, bits), "id long, unit binary, component long, codes array<string>")
    rows = rows.select("id", "unit", "component", F.lit(-2.0).alias("floor"), F.explode("codes").alias("code"))
    sizes = rows.groupBy("code").agg((F.count("*") / GROUP).cast("long").alias("parts"))
    rows = rows.join(sizes, "code").withColumn("part", F.pmod(F.xxhash64("id", "code"), F.greatest("parts", F.lit(1))))
    return _grouped(rows, "code", "part").mapInArrow(_compare, EDGES)


def _descend(edges: DataFrame, units: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector, in both directions, with one another, and keep the nearest."""
    around = _nearest(edges, "v").select(F.col("v").alias("centre"), F.col("u").alias("id"))
    around = around.union(edges.select("u", "v")).union(edges.select("u", "u")).distinct()
    floors = edges.groupBy(F.col("u").alias("id")).agg(F.when(F.count("*") >= NEIGHBOURS, F.min("cosine")).otherwise(-2.0).alias("floor"))
    better = _grouped(around.join(units.join(floors, "id"), "id"), "centre").mapInArrow(_compare, EDGES)
    return _nearest(edges.union(better).groupBy("u", "v").agg(F.max("cosine").alias("cosine")), "u")


def _between(edges: DataFrame, parts: DataFrame) -> DataFrame:
    """The edges whose ends are in different components."""
    sides = [parts.select(F.col("id").alias(x), F.col("component").alias(f"c{x}")) for x in "uv"]
    return edges.join(sides[0], "u").join(sides[1], "v").where("cu != cv").select("u", "v", "cosine")


def _links_in_full(members: DataFrame, threshold: float) -> DataFrame:
    """Count each vector's links among all vectors of its component, block by block; each counts with its copies."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                a, b = left.values, right.values
                links = (_matrix(a.field("unit")) @ _matrix(b.field("unit")).T >= threshold) @ b.field("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([a.field("id"), pa.array(links.astype(np.int64))], ["id", "links"])

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / 1000).alias("blocks"))
    blocks = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    blocks = blocks.groupBy("component", "block").agg(F.collect_list(F.struct("id", "unit", "copies")).alias("left"))
    pairs = blocks.select("component", "left").join(blocks.select("component", F.col("left").alias("right")), "component")
    pairs = pairs.select("left", "right").mapInArrow(counted, "id long, links long")
    return pairs.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))  # a vector isn't linked to itself


def _recall(units: DataFrame, groups: DataFrame, threshold: float) -> float:
    """The share of their links that some vectors have in their component, on average over those with links.

    These are compared with all vectors. Links within a component are counted in
    full, so a link is missed only if its ends are in different components.
    """
    size = AUDITED
    while True:
        chosen = units.select("id", "unit").orderBy(F.xxhash64("id"), "id").limit(size).collect()
        share, linked = _audited(units, groups, chosen, threshold)
        if linked >= LINKED or len(chosen) < size or size >= ENOUGH:
            return 1.0 if share is None else share
        size = min(8 * size, ENOUGH)


def _audited(units: DataFrame, groups: DataFrame, chosen: list, threshold: float) -> tuple[float | None, int]:
    """The mean share of links found for the chosen vectors, null if none has links, and how many have."""
    by_length: dict[int, list] = {}
    for row in chosen:
        by_length.setdefault(len(row.unit), []).append(row)
    sides = {n: (np.array([r.id for r in rows]), np.frombuffer(b"".join(r.unit for r in rows)).reshape(len(rows), -1))
             for n, rows in by_length.items()}

    def true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            ids, lengths = batch["id"].to_numpy(), pc.binary_length(batch["unit"]).to_numpy()
            for length in set(lengths.tolist()) & sides.keys():
                at = np.flatnonzero(lengths == length)
                others, matrix = sides[length]
                row, col = np.nonzero(_matrix(batch["unit"].take(pa.array(at))) @ matrix.T >= threshold)
                u, v = others[col], ids[at[row]]
                yield pa.RecordBatch.from_arrays([pa.array(u[u != v]), pa.array(v[u != v])], ["u", "v"])

    true = units.select("id", "unit").mapInArrow(true_links, "u long, v long")
    ends = [groups.select(F.col("id").alias(x), F.col("component").alias(f"c{x}")) for x in "uv"]
    same = F.coalesce(F.col("cu") == F.col("cv"), F.lit(False)).cast("double")
    shares = true.join(ends[0], "u", "left").join(ends[1], "v", "left").groupBy("u").agg(F.avg(same).alias("share"))
    return tuple(shares.agg(F.avg("share"), F.count("*")).first())


def vector_links(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold``.

    Reads ``vec_id`` and ``embedding``; returns one row per input row: ``vec_id``,
    ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``.

    Each vector starts with its nearest neighbours in random groups. The lists are
    then refined by NN-descent: neighbours of a vector are compared with each
    other, until the lists hardly improve. Links in the lists join vectors to
    components. Where a list is full of links there may be more, so all vectors get
    further lists, of neighbours outside their component, until no list is full of
    links. An audit compares some vectors with all; while it finds too many links
    missing, new random groups are added. Links are then counted among all vectors
    of a component, in blocks. Equal vectors are compared as one.

    Vectors that are null, empty, zero, or hold nulls or non-finite numbers link with
    nothing, nor do rows without vec_id or vectors of different length. Rows that
    repeat a vec_id count as one vector (one of them is compared). An empty table
    gives an empty result.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = rows.where(usable & F.col("vec_id").isNotNull()).mapInArrow(_unit, "id long, unit binary")
    units = stored(units.groupBy("id").agg(F.min("unit").alias("unit")), "units")
    distinct = stored(units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-units")
    copies = stored(units.join(distinct.select("unit", F.col("id").alias("first")), "unit").select("id", "first"), "copies")
    count, edges, links, seed = distinct.count(), None, None, 0
    parts = distinct.select("id", "unit", F.col("id").alias("component"))
    while True:
        first = _first_lists(parts, count, seed)
        first = first if edges is None else first.union(_between(edges, parts))
        edges = stored(_nearest(first.groupBy("u", "v").agg(F.max("cosine").alias("cosine")), "u"), "neighbours")
        total = edges.agg(F.sum("cosine")).first()[0] or 0.0
        while True:
            edges = stored(_descend(edges, parts), "neighbours")
            before, total = total, edges.agg(F.sum("cosine")).first()[0] or 0.0
            if total - before <= 0.01 * abs(total):
                break
        found = edges.where(F.col("cosine") >= threshold).select("u", "v")
        links = found if links is None else links.union(found)
        groups = stored(components(links, "u", "v"), "groups")
        parts = distinct.select("id", "unit").join(groups, "id", "left")
        parts = stored(parts.withColumn("component", F.coalesce("component", "id")), "parts")
        seed += 1
        full = found.groupBy("u").count().where(F.col("count") >= NEIGHBOURS)
        if full.isEmpty() and _recall(distinct, groups, threshold) >= RECALL:
            break

    exact = _links_in_full(parts.join(distinct.select("id", "copies"), "id"), threshold)
    found = parts.select("id", "component").join(exact, "id").withColumnRenamed("id", "first")
    found = copies.join(found, "first").select(F.col("id").alias("vec_id"), "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
