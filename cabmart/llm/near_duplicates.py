"""Near duplicates by order MinHash, confirmed by banded alignment."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import components, key_filter, release_memory, stored, text_or_empty
from cabmart.llm.words import mix, slices, word_hashes

WORDS = 5  # words in a shingle
SKETCHES = 32
MINIMA = 4  # shingles that make one sketch: texts of similarity 0.8 share a sketch with about 0.8**4
PARTNERS = 32  # members of a bucket that each one is compared with in the first round, about
WIDER = 64  # times as many in each further round
BITS = 8  # least bits a shingle of a text's bitmap: few shingles of one text then hide behind others of the next
BLOCK = 500  # members of a bucket that are compared with as many others at once, about
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_FACTORS = mix(np.arange(101, 101 + max(WORDS, MINIMA), dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of each run of five words; a shorter text is one shingle, a text without words none."""
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(_FACTORS[: min(WORDS, len(words))]):
        total += words[i : i + count] * factor
    return mix(total)


def labelled(grams: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct: each is hashed with the number of its occurrences before it."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return grams
    place = np.arange(len(grams))
    out = np.empty_like(grams)
    before = (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)
    out[order] = np.where(new, ranked, mix(ranked + before * _FACTORS[0]))  # the first stays as in texts without the others
    return out


def marked(grams: np.ndarray) -> np.ndarray:
    """A bitmap of labelled shingles, as 64-bit words: a power of two of them, with at least ``BITS`` bits a shingle."""
    size = 64 << ((BITS * len(grams) - 1) // 64).bit_length()
    flags = np.zeros(size, bool)
    flags[grams % np.uint64(size)] = True
    return np.packbits(flags).view(np.uint64)


def _by_width(bits: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The places and the bitmaps of each width."""
    widths = np.array([len(b) // 8 for b in bits])
    places = {int(w): np.flatnonzero(widths == w) for w in np.unique(widths)}
    return {w: (at, np.frombuffer(b"".join(bits[i] for i in at), np.uint64).reshape(-1, w)) for w, at in places.items()}


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, width), axis=1)


def _most_shared(bits: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most shingles that a text can share with each of ``others``, by their bitmaps of one width.

    A shingle whose bit the other text lacks isn't in that text, so the true number is never higher.
    """
    missing = np.bitwise_count(bits & ~others).sum(axis=1, dtype=np.int64)
    extra = np.bitwise_count(others & ~bits).sum(axis=1, dtype=np.int64)
    return np.minimum(size - missing, sizes - extra)


def _least(size: int, others: np.ndarray, threshold: float) -> np.ndarray:
    """How many shingles a text has to share with others of these sizes."""
    return threshold / (1 + threshold) * (size + others) - 1e-9


def possible(
    left: pa.StructArray, right: pa.StructArray, threshold: float, turn: tuple[float, float] = (0, 1)
) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of different components that may be near copies, by their sizes and bitmaps.

    Only pairs whose turn it is are looked at: each has a place between 0 and 1 that
    depends on its ids alone. Bitmaps folded to a quarter rule out most pairs at less cost,
    whole ones most of the rest. No pair that reaches the threshold is left out.
    """
    sizes, others = (x.field("size").to_numpy() for x in (left, right))
    own, groups = (x.field("component").to_numpy() for x in (left, right))
    marks, partners = (mix(x.field("id").to_numpy().view(np.uint64)) for x in (left, right))
    found = [(np.zeros(0, np.int64),) * 2]
    wide = _by_width(right.field("bits").to_pylist())
    for width, (rows, a) in _by_width(left.field("bits").to_pylist()).items():
        for other in {width // 2, width, width * 2} & wide.keys():
            columns, b = wide[other]
            whole = min(width, other)
            levels = [(_folded(a, w), _folded(b, w)) for w in sorted({max(1, whole // 4), whole})]
            for k, i in enumerate(rows):
                least = _least(sizes[i], others[columns], threshold)
                place = mix(marks[i] + partners[columns]) * 2.0**-64
                now = (place >= turn[0]) & ((place < turn[1]) | (turn[1] >= 1))
                at = np.flatnonzero(now & (groups[columns] != own[i]) & (np.minimum(sizes[i], others[columns]) >= least))
                for x, y in levels:
                    at = at[_most_shared(x[k], sizes[i], y[at], others[columns[at]]) >= least[at]]
                found.append((np.full(len(at), i), columns[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def likely(batch: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Which pairs of the texts ``left`` and ``right`` may be near copies, by their sizes and bitmaps."""
    keep = np.zeros(batch.num_rows, bool)
    sizes = [batch[side].field("size").to_numpy() for side in ("left", "right")]
    maps = [batch[side].field("bits").to_pylist() for side in ("left", "right")]
    for k, (m, n, *both) in enumerate(zip(*sizes, *maps)):
        x, y = (np.frombuffer(bits, np.uint64)[None] for bits in both)
        width = min(x.shape[1], y.shape[1])
        keep[k] = _most_shared(_folded(x, width)[0], m, _folded(y, width), n)[0] >= _least(m, n, threshold)
    return keep


def order_sketches(grams: np.ndarray) -> np.ndarray:
    """For each hash function, one key of its smallest labelled shingles in their text order."""
    size, least = len(grams), min(MINIMA, len(grams))
    keys = np.empty(SKETCHES, np.uint64)
    step = max(1, (1 << 18) // size)
    for start in range(0, SKETCHES, step):
        seeds = _SEEDS[start : start + step, None]
        places = np.argpartition((grams ^ seeds) * seeds, least - 1, axis=1)[:, :least]
        places.sort(axis=1)
        keys[start : start + step] = mix((grams[places] * _FACTORS[:least]).sum(axis=1, dtype=np.uint64) + seeds[:, 0])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, at = word_hashes(batch["text"])
        contents, sizes, keys, bits = [], [], [], []
        for i, j in zip(at[:-1], at[1:]):
            grams = shingles(words[i:j])
            contents.append(hashlib.blake2b(words[i:j].tobytes(), digest_size=16).digest())
            sizes.append(len(grams))
            grams = labelled(grams)
            keys.append(order_sketches(grams).view(np.int64) if len(grams) else None)
            bits.append(marked(grams).tobytes() if len(grams) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(bits, pa.binary())],
            ["doc_id", "content", "size", "sketches", "bits"],
        )


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most elements that an alignment of ``a`` and ``b`` within ``band`` of the diagonal can match.

    Equal ends match at once. Between them a row of the alignment is one integer,
    whose zero bits count the matches; it covers the columns of the band only.
    """
    same = 0
    for step in (1, -1):
        size = min(len(a), len(b))
        differs = np.flatnonzero(a[::step][:size] != b[::step][:size])
        end = int(differs[0]) if len(differs) else size
        same += end
        a, b = (a[end:], b[end:]) if step == 1 else (a[: len(a) - end], b[: len(b) - end])
    if not len(a) or not len(b):
        return same
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b.tolist()):
        places.setdefault(x, []).append(j + band)
    width = 2 * band + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    row = full
    for i, x in enumerate(a.tolist()):
        match = 0
        for j in places.get(x, ()):
            if 0 <= j - i < width:
                match |= 1 << (j - i)
        match &= row
        row = ((row + match) | (row - match)) & full
        same += not row & 1
        row = row >> 1 | top
    return same + width - row.bit_count()


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the shingles that align, over all shingles of both texts, reach the threshold."""
    both = len(a) + len(b)
    least = threshold / (1 + threshold) * both - 1e-9
    if min(len(a), len(b)) < least or len(np.intersect1d(labelled(a), labelled(b))) < least:
        return False  # no order of the shingles could match enough of them
    return aligned(a, b, int(both - 2 * least) + 1) >= least


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are near copies, directly or through others.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``group_id`` (smallest doc_id of the group) and ``kept``. Two texts are near
    copies if, of all runs of five words in either, at least ``threshold`` align in
    text order. Case, punctuation and white space don't count.

    Texts of equal words are grouped first, and one of each goes on. Texts that
    share an order sketch are candidates. Bitmaps of their shingles rule out most pairs
    that aren't near copies; the texts of the rest are compared. In each bucket all are compared with the
    smallest id, which joins a group of near copies with few comparisons however
    large it is. In buckets that still hold several groups, the pairs of texts from
    different groups then take turns: a few for each text first, 64 times as many in
    each further round, until all had theirs. Pairs that were joined meanwhile, by
    whatever way, need no comparison, so large groups of copies cost few. No
    pair that shares a bucket is left out.

    Null, empty and wordless texts are groups of their own, as are rows without
    doc_id. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(text_or_empty()).alias("text"))
    marks = stored(texts.mapInArrow(_sketch, "doc_id long, content binary, size long, sketches array<long>, bits binary"), "sketches")
    marks = marks.where("size > 0 and doc_id is not null")
    one = marks.groupBy("content").agg(F.min(F.struct("doc_id", "size", "sketches", "bits")).alias("one")).select("content", "one.*")
    one = stored(one.withColumnRenamed("doc_id", "id"), "distinct-texts")

    entries = one.select("id", "size", F.explode("sketches").alias("bucket"))
    leads = entries.groupBy("bucket").agg(F.min(F.struct("id", "size")).alias("lead"), F.count("*").alias("members"))
    shared = stored(entries.join(leads.where("members > 1").select("bucket", "lead"), "bucket"), "buckets")
    fits = f"least({{0}}, {{1}}) >= {threshold} * greatest({{0}}, {{1}})"
    star = shared.where("id != lead.id").where(fits.format("size", "lead.size"))
    star = star.select(F.col("lead.id").alias("a"), F.col("id").alias("b")).distinct()

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(likely(batch, threshold)))

    for key, side in (("a", "left"), ("b", "right")):
        star = star.join(one.select(F.col("id").alias(key), F.struct("size", "bits").alias(side)), key)
    star = stored(star.select("a", "b", "left", "right").mapInArrow(filtered, "a long, b long"), "lead-pairs")

    candidate = key_filter(shared, "id")
    found = stored(texts.where(candidate(F.col("doc_id"))), "candidates")

    def links(pairs: DataFrame) -> DataFrame:
        def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                (left, i), (right, j) = word_hashes(batch["left"]), word_hashes(batch["right"])
                keep = [similar(shingles(left[i[k] : i[k + 1]]), shingles(right[j[k] : j[k + 1]]), threshold)
                        for k in range(batch.num_rows)]
                yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

        both = pairs.join(found.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        both = both.join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        return both.select("u", "v", "left", "right").mapInArrow(confirmed, "u long, v long")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64),) * 4]
            for left, right, *turn in zip(*(batch[name] for name in ("outside", "all", "low", "high"))):
                i, j = possible(left.values, right.values, threshold, tuple(x.as_py() for x in turn))
                columns = [side.values.field(name).to_numpy()[at] for name in ("id", "component") for side, at in ((left, i), (right, j))]
                swap = columns[0] > columns[1]
                out.append([np.where(swap, columns[k ^ 1], columns[k]) for k in range(4)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "u", "v"])
        release_memory()

    member = F.struct("id", "size", "component", "bits")
    near, tried, partners = stored(links(star.withColumns({"u": F.col("a"), "v": F.col("b")})), "near-links"), 0, PARTNERS
    grouped = shared.select("bucket", "id", "size", F.col("id").alias("component"))
    while True:  # each round links components of the one before, so ever fewer
        joined = components(near, "u", "v").select(F.col("id").alias("component"), F.col("component").alias("root"))
        grouped = grouped.join(joined, "component", "left").select("bucket", "id", "size", F.coalesce("root", "component").alias("component"))
        grouped = stored(grouped, "grouped")
        sizes = grouped.groupBy("bucket", "component").count().groupBy("bucket")
        sizes = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("members"), F.count("*").alias("groups"))
        mixed = grouped.join(sizes.where(f"groups > 1 and members > {tried}").drop("groups"), "bucket").join(one.select("id", "bits"), "id")
        mixed = mixed.withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK)))
        blocks = stored(mixed.groupBy("bucket", "members", "block").agg(
            F.collect_list(F.when(F.col("component") != F.col("largest"), member)).alias("outside"), F.collect_list(member).alias("all")), "blocks")
        if blocks.isEmpty():
            break
        rest = blocks.where(F.size("outside") > 0).select("bucket", "members", "outside").join(blocks.select("bucket", "all"), "bucket")
        turn = [(F.lit(float(n)) / F.col("members")).alias(name) for name, n in (("low", tried), ("high", partners))]
        rest = rest.select("outside", "all", *turn).mapInArrow(compared, "a long, b long, u long, v long").distinct().join(star, ["a", "b"], "left_anti")
        near = stored(links(rest), "near-links")
        tried, partners = partners, partners * WIDER
    groups = grouped.select("id", "component").distinct()
    copies = marks.select("doc_id", "content").join(one.select("content", "id"), "content").join(groups, "id", "left")
    copies = copies.select("doc_id", F.coalesce("component", "id").alias("group_id")).distinct()
    group = F.coalesce("group_id", "doc_id")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(copies, "doc_id", "left").select(
        "doc_id", group.alias("group_id"), F.col("doc_id").eqNullSafe(group).alias("kept")
    )
