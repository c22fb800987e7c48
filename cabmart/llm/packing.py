"""Packing into fixed-length sequences whose sources keep their target shares."""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import byte_parts, release_memory, running_total, stored, text_or_empty
from cabmart.llm.vocabularies import tokenizer

LENGTH = 2048
WINDOW = 64 * LENGTH  # tokens in one mixture window
BLOCK_ROWS = 20_000  # documents of one source that are summed in one task, on average

PART = 1 << 20  # bytes of text that are split at once, but for longer single texts

# Kinds of characters, as the vocabulary splits them.
SPACE, LETTER, NUMBER, OTHER, UNUSUAL = range(5)
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0]
# What composition (NFC), context-dependent lower case or rarer white space can
# touch, besides marks. Texts that hold any go through the tokenizer as a whole.
UNUSUAL_RANGES = [
    (0x0130, 0x0130), (0x0370, 0x03FF), (0x1100, 0x11FF), (0x1680, 0x1680), (0x1F00, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x2126, 0x212B), (0x2329, 0x232A), (0x2ADC, 0x2ADC), (0x3000, 0x3000), (0xF900, 0xFFFF),
]
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]

# ASCII in lower case with plain spaces: what the vocabulary makes of it anyway.
FOLDED = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5)), np.uint8)
# The character that stands for each byte in the vocabulary: itself where it is
# visible in Latin-1, else the next one from 256 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}

_KNOWN: dict[str, dict[str, bytes]] = {}  # ids of pieces by definition
KNOWN_LIMIT = 150_000
KNOWN_LENGTH = 40  # characters of a piece that is worth remembering


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of each code point up to 0xFFFF; all above are unusual."""
    by_category = {"L": LETTER, "N": NUMBER, "M": UNUSUAL, "Cn": UNUSUAL}
    categories = (unicodedata.category(chr(c)) for c in range(0x10000))
    kinds = np.array([by_category.get(c, by_category.get(c[0], OTHER)) for c in categories], np.uint8)
    for first, last in UNUSUAL_RANGES:
        kinds[first : last + 1] = UNUSUAL
    kinds[SPACES] = SPACE
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts that begin at ``offsets``.

    A piece is a word, a digit, a contraction or a run of other characters, with the
    white space before it. A text that ``whole`` marks, or that holds unusual
    characters, is one piece; the latter are marked in ``whole`` too.
    """
    begins = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kinds = character_kinds()[np.minimum(points, 0xFFFF)]
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    first = first[:-1][begins]  # of characters, not bytes

    before = np.concatenate([[SPACE], kinds[:-1]])
    before[first] = SPACE
    starts = ((kinds != before) & (before != SPACE)) | ((kinds == NUMBER) & (before == NUMBER))
    quotes = np.flatnonzero((points == ord("'")) & (before != OTHER))
    following = np.concatenate([points, np.zeros(3, np.uint32)])
    following[:-3][first] |= 1 << 31  # a contraction doesn't reach into the next text
    for letters in CONTRACTIONS:
        found = quotes
        for k, letter in enumerate(letters, 1):
            found = found[(following[found + k] | 0x20) == ord(letter)]
        starts[found + 1] = False
        after = found + len(letters) + 1
        starts[after[after < len(starts)]] = True
    starts |= first

    at = np.zeros(len(data), bool)
    at[begins] = starts
    odd = np.zeros(len(data), bool)
    odd[begins] = kinds == UNUSUAL
    whole[np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1] = True
    for text in np.flatnonzero(whole & (np.diff(offsets) > 0)):
        at[offsets[text] + 1 : offsets[text + 1]] = False
    return np.flatnonzero(at)


def piece_ids(pieces: list[str], whole: np.ndarray, definition: str) -> list[bytes]:
    """The ids of each piece; short ones are remembered for later calls.

    Pieces go straight to the merges, but for the texts that ``whole`` marks.
    """
    known = _KNOWN.setdefault(definition, {})
    if len(known) > KNOWN_LIMIT:
        known.clear()
    coder = tokenizer(definition)
    merges, spaces = coder.model, "".join(map(chr, SPACES))
    out = list(map(known.get, pieces))
    for at in [at for at, ids in enumerate(out) if ids is None]:
        piece = pieces[at]
        if whole[at]:
            ids = coder.encode(piece, add_special_tokens=False).ids
        else:
            word = piece.lstrip(spaces).lower()
            if not word.isascii() or not word.isprintable():
                word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [token.id for token in merges.tokenize(word)]
        out[at] = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= KNOWN_LENGTH and not whole[at]:
            known[piece] = out[at]
    return out


def forget() -> None:
    """Free the tokenizer and what it encoded: a Python worker lives on after its task, and may have other work next."""
    _KNOWN.clear()
    tokenizer.cache_clear()
    release_memory()


def encode_texts(texts: pa.Array, definition: str, end_id: int, special: list[str]) -> pa.Array:
    """The ids of each text and ``end_id`` after them, as binary values."""
    data, offsets = byte_parts(texts)
    whole = np.zeros(len(texts), bool)
    for string in special:
        whole |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
    starts = piece_starts(data, offsets, whole)
    whole &= np.diff(offsets) > 0
    folded = FOLDED[data]
    for text in np.flatnonzero(whole):
        folded[offsets[text] : offsets[text + 1]] = data[offsets[text] : offsets[text + 1]]
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(folded)).dictionary_encode()
    codes, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    unsplit = np.zeros(len(distinct), bool)
    unsplit[codes[np.searchsorted(starts, offsets[:-1][whole])]] = True
    ids = [*piece_ids(distinct, unsplit, definition), struct.pack("<I", end_id)]

    # The end id stands behind the last piece of each text, as one more piece.
    ends = np.searchsorted(starts, offsets[1:])
    which = np.insert(codes, ends, len(ids) - 1)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    count = sizes[which]
    until = np.cumsum(count)
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - (until - count), count) + np.arange(until[-1])
    limits = np.concatenate([[0], until[ends + np.arange(len(ends))]]) * 4
    joined = np.frombuffer(b"".join(ids), "<u4")[source]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(limits), pa.py_buffer(joined)]).cast(pa.binary())


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> Column:
    """The ids of ``text`` followed by ``end_id``, as little-endian unsigned 32-bit integers.

    Texts are split with array operations, and each distinct piece of a
    megabyte of text is encoded once; texts with special strings or unusual
    characters are encoded as a whole.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    special = [t.content for t in tokenizer(definition).get_added_tokens_decoder().values()]
    forget()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> pa.Array:
        release_memory()
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        out, row = [pa.array([], pa.binary())], 0
        while row < len(texts):
            limit = PART + (ends[row - 1] if row else 0)
            after = max(row + 1, int(np.searchsorted(ends, limit, "right")))
            out.append(encode_texts(texts.slice(row, after - row), shared.value, end_id, special))
            row = after
        return pa.concat_arrays(out)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(encode, batches)
        forget()

    return encoded(text_or_empty())


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = LENGTH, window: int = WINDOW,
         shares: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, mixing sources by share.

    Reads ``doc_id``, ``text`` and ``source``. Each source is a queue served by
    deficit round-robin: in every window of ``window`` tokens it earns its share
    as credit, sends the documents that its credit covers, and carries the
    remainder into the next window. ``shares`` gives target weights by source;
    without it, or for sources that it doesn't name, a source's weight is its part
    of all tokens, so that all queues end together.

    A queue that always has work sends a document in the first window whose summed
    credit reaches the document's end. That window follows from the tokens before
    it in its queue, so all windows and partitions are worked out at once, from two
    running totals, and deficits cross them exactly. Windows follow each other
    without a gap, and every ``length`` tokens make a sequence; only the last one
    can fall short.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (binary, little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null
    text counts as empty and gives the end id alone; a null source is a queue of its
    own. Rows that repeat a doc_id are packed each by itself. An empty table gives
    an empty result.
    """
    ids = token_ids(docs, tokenizer_file, end_id)
    queue = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none"))
    tokens = stored(
        docs.select("doc_id", "source", queue.alias("queue"), ids.alias("ids"))
        .withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
        .withColumn("row", F.monotonically_increasing_id()),
        "tokens",
    )
    sizes = tokens.select("row", "queue", "doc_tokens")
    supply = {q: n for q, n in sizes.groupBy("queue").agg(F.sum("doc_tokens")).toLocalIterator()} if shares else None
    if shares:
        weight = {q: shares.get(q[1:], n / sum(supply.values())) for q, n in supply.items()}
        credit = F.create_map(*[F.lit(x) for q, w in weight.items() for x in (q, max(w, 1e-9) / sum(weight.values()) * window)])
        earned = sizes.select("queue").distinct().withColumn("credit", credit[F.col("queue")])
    else:
        total = sizes.agg(F.sum("doc_tokens").alias("all"))
        earned = sizes.groupBy("queue").agg(F.sum("doc_tokens").alias("own")).join(F.broadcast(total))
        earned = earned.select("queue", (F.col("own") / F.col("all") * window).alias("credit"))

    blocks = max(1, sizes.count() // BLOCK_ROWS)
    sizes = sizes.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    queued = running_total(sizes, "doc_tokens", "block", ["row"], "before", by=["queue"]).join(earned, "queue")
    sent = queued.withColumn("window", F.ceil((F.col("before") + F.col("doc_tokens")) / F.col("credit")))
    placed = running_total(sent, "doc_tokens", "window", ["queue", "before"], "position").select("row", "position")

    first, last = F.expr(f"position div {length}"), F.expr(f"(position + doc_tokens - 1) div {length}")
    begin = F.greatest("position", F.col("sequence_id") * length)
    end = F.least(F.col("position") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return (
        tokens.join(placed, "row")
        .withColumn("sequence_id", F.explode(F.sequence(first, last)))
        .withColumns({"start": begin - F.col("position"), "length": end - begin, "offset": begin % length})
        .withColumn("ids", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))"))
        .select("doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    )
