"""Mixing sources to target weights: how often to take each document, by pivotal rounding in a reduction tree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmart.llm.common import stored, text_or_empty

WEIGHTS = (1, 2, 3)
MOST = 3  # no document is taken more often
BLOCK = 512  # documents of one source for each block, on average
LAST = 4096  # open documents of one source that the last fold takes

# One step of the fold. The carried document `a` and the next one `b` hold `mass`
# words each that are still open, between 0 and their size. Mass moves from one to
# the other until one of them is empty or full, up or down at random, so that
# both keep their expected mass. That one is settled, and the other is carried on.
_STEP = """
transform(array(struct(a, b, least(a.size - a.mass, b.mass) as up, least(a.mass, b.size - b.mass) as down)), t ->
  transform(array(b.draw * (t.up + t.down) < t.down), rises -> CASE
    WHEN rises AND t.up = a.size - a.mass THEN {a_full}
    WHEN rises THEN {b_empty}
    WHEN t.down = a.mass THEN {a_empty}
    ELSE {b_full} END)[0])[0]
"""


def _outcome(settled: str, carried: str, copy: int) -> str:
    mass = f"a.mass + b.mass - {copy} * {settled}.size"
    return (
        f"struct({carried}.doc_id as doc_id, {carried}.size as size, {carried}.whole as whole, {mass} as mass, "
        f"concat(a.done, array(struct({settled}.doc_id as doc_id, {settled}.size as size, {settled}.whole + {copy} as copies))) as done)"
    )


_STEP = _STEP.format(
    a_full=_outcome("a", "b", 1), b_empty=_outcome("b", "a", 0), a_empty=_outcome("a", "b", 0), b_full=_outcome("b", "a", 1)
)

# The last fold takes the longest documents first. Each is rounded by itself, and the
# words that this leaves owed raise or lower the chances of all shorter ones alike. A
# document that these could not make up for is not left to chance: `surplus` and `lack`
# are the words they would still miss if it is taken, and if it is not.
_LAST = """
transform(array(struct(
    b.size - b.mass - a.owed - (a.mass - b.mass) as surplus,
    a.owed + b.mass - (a.size - b.size - (a.mass - b.mass)) as lack)), t ->
  transform(array(CASE
    WHEN t.surplus > 0 OR t.lack > 0 THEN int(t.surplus < t.lack)
    ELSE int(b.draw * b.size < b.mass + a.owed * b.size / a.size) END), copy -> struct(
      a.size - b.size as size,
      a.mass - b.mass as mass,
      a.owed + b.mass - copy * b.size as owed,
      concat(a.done, array(struct(b.doc_id as doc_id, b.size as size, b.whole + copy as copies))) as done))[0])[0]
"""


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Share the total of ``source_size`` out among the sources by weight: adds ``queue`` and ``target``.

    ``sizes`` holds one row per ``source``. Weights repeat over the sources in
    order of their names, null last; ``queue`` is the place in that order. No
    target exceeds ``most`` times its source's size; what is cut off goes to the
    others by weight. Sources reach that bound in order of size by weight, so running
    sums tell which do, without repeated sharing.
    """
    named = sizes.withColumn("queue", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("queue") % len(weights) + 1).cast("int"))
    named = named.withColumn("_weight", weight).withColumn("_bound", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("_bound") / F.col("_weight"), "queue")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_bound").over(before), F.lit(0.0))
    shared = named.withColumn("_level", left / F.sum("_weight").over(rest))
    # The first source under its bound sets the level for all after it.
    under = F.when(F.col("_level") * F.col("_weight") < F.col("_bound"), F.col("_level"))
    level = F.first(under, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    shared = shared.withColumn("target", F.coalesce(level * F.col("_weight"), F.col("_bound")))
    return shared.drop("_weight", "_bound", "_level")


def _draw(seed: Column, *parts: Column | str) -> Column:
    """A repeatable random number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(seed, *parts), 11) / F.lit(float(1 << 53))


def _settle(rows: DataFrame, seed: int) -> DataFrame:
    """Settle documents that have ``whole`` copies for sure and ``mass`` words of one more: ``(queue, doc_id, size, copies)``.

    Each level of the tree folds blocks of documents of one queue and of similar length,
    and one open document of each block goes on to the next level. What is open in the
    end fits one row for each queue and is settled there, see ``_LAST``.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    done = f"cast(array() as array<struct<doc_id:{kind},size:bigint,copies:bigint>>)"
    nobody = f"struct(cast(null as {kind}) as doc_id, 0L as size, 0L as whole, 0D as mass, {done} as done)"
    level, settled = 0, []
    while True:
        largest = rows.groupBy("queue").count().agg(F.max("count")).first()[0] or 0
        if level and largest <= LAST:
            break
        salt = F.lit(seed * 1000 + level)
        rows = rows.withColumn("key", F.xxhash64(salt, "doc_id", "size"))
        block = F.pmod("key", F.lit(max(-(-largest // BLOCK), 4)))
        groups = rows.groupBy("queue", F.length(F.bin("size")).alias("bits"), block.alias("block"))
        members = groups.agg(F.sort_array(F.collect_list(F.struct("key", "size", "mass", "whole", "doc_id"))).alias("members"))
        drawn = F.transform("members", lambda m, i: m.withField("draw", _draw(salt, "queue", "bits", "block", i)))
        folded = members.withColumn("members", drawn).select("queue", F.expr(f"aggregate(members, {nobody}, (a, b) -> {_STEP})").alias("a"))
        folded = stored(folded.select("queue", "a.*"), "mixing")
        settled.append(folded.select("queue", F.explode("done").alias("row")).where("row.size > 0"))
        rows, level = folded.drop("done"), level + 1
    left = F.sort_array(F.collect_list(F.struct("size", "mass", "whole", "doc_id")), asc=False)
    rest = rows.groupBy("queue").agg(left.alias("members"), F.sum("size").alias("size"))
    # Added up in the order of the array, so that reruns agree to the last bit.
    rest = rest.withColumn("mass", F.aggregate("members", F.lit(0.0), lambda total, m: total + m["mass"]))
    drawn = F.transform("members", lambda m, i: m.withField("draw", _draw(F.lit(seed * 1000 - 1), "queue", i)))
    start = f"struct(size, mass, 0D as owed, {done} as done)"
    last = rest.withColumn("members", drawn).select("queue", F.explode(F.expr(f"aggregate(members, {start}, (a, b) -> {_LAST}).done")).alias("row"))
    return reduce(DataFrame.union, settled, last).select("queue", "row.*")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 1) -> DataFrame:
    """How often a mixture takes each document, so that every source gets its target of words.

    Reads ``doc_id``, ``text`` and ``source``. The mixture is as large as all texts together;
    see :func:`source_targets` for what each source gets of it. Returns one row
    per input row: ``doc_id``, ``source``, ``size`` (words of the text), ``source_size``,
    ``target`` (both of the whole source), ``copies`` and ``taken`` (``copies * size``).

    Every document should be taken ``target / source_size`` times. The whole part of
    that is given; for the rest, documents are rounded up or down in pairs that
    keep the sum of words. Only the last few documents of a source leave a difference,
    and the shortest of these come last, so a source misses its target by few words.

    The draws depend on ids and sizes only, so reruns agree. Null texts and texts
    without words have size 0 and are taken 0 times. Documents without a source
    form a source of their own. Repeated rows are taken independently; those that agree
    in id and size meet in one block. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(text_or_empty()).alias("size"))
    sizes = stored(texts, "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(per_source, weights, most), "sources")
    rate = F.col("target") / F.col("source_size")
    rates = sources.select("queue", F.col("source").alias("name"), F.when(F.col("source_size") > 0, rate).alias("rate"))
    rows = sizes.join(rates, F.col("source").eqNullSafe(F.col("name"))).withColumn("whole", F.floor("rate"))
    some = rows.where("size > 0").select("queue", "doc_id", "size", "whole", (F.col("size") * (F.col("rate") - F.col("whole"))).alias("mass"))
    none = rows.where("size = 0").select("queue", "doc_id", "size", F.lit(0).cast("long").alias("copies"))
    return (
        _settle(some, seed)
        .union(none)
        .join(sources, "queue")
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
