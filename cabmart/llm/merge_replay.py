"""Byte-level BPE: encode by replaying merges over an index of token pairs, and decode."""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmart.llm.common import PIECES, text_or_empty
from cabmart.llm.vocabularies import in_parts


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@dataclass(frozen=True)
class Merges:
    """Which pairs of tokens merge, by rank; the merged token's id is the rank."""

    single: np.ndarray  # the token of each byte
    first: np.ndarray  # the rank of each pair of bytes, or -1
    ranks: dict[int, int]  # the rank of each pair of tokens, (left << 32 | right)

    @classmethod
    def of(cls, tokens: dict[bytes, int]) -> Merges:
        ranks = {
            tokens[t[:i]] << 32 | tokens[t[i:]]: rank
            for t, rank in tokens.items() for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens
        }
        first = np.full((256, 256), -1)
        for t, rank in tokens.items():
            if len(t) == 2:
                first[t[0], t[1]] = rank
        return cls(np.array([tokens[bytes([b])] for b in range(256)]), first, ranks)


def replay_merges(words: list[bytes], merges: Merges) -> list[np.ndarray]:
    """Encode all words at once: apply each merge, in rank order, wherever its pair stands.

    An inverted index leads from the rank of a pair to its positions in the words,
    which lie one after another. A merge touches the two neighbours of its place
    only and enters their new pairs into the index. A new pair that ranks before
    the current one is merged first, so each word comes out as if it were merged
    alone, lowest rank and leftmost place first.
    """
    data = np.frombuffer(b"".join(words), np.uint8)
    size = len(data)
    ends = np.cumsum([len(w) for w in words])
    tokens = merges.single[data].tolist()
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    after[ends - 1] = -1
    before[ends - [len(w) for w in words]] = -1
    found = np.append(merges.first[data[:-1], data[1:]], -1)
    found[ends - 1] = -1
    places = np.argsort(found, kind="stable")[np.count_nonzero(found < 0) :]
    cuts = np.flatnonzero(np.diff(found[places])) + 1
    index = {int(found[p[0]]): p.tolist() for p in np.split(places, cuts) if len(p)}
    after, before, pair = after.tolist(), before.tolist(), found.tolist()  # pair: rank of the pair that starts here
    pending, look = sorted(index), merges.ranks.get
    while pending:
        rank = pending[0]
        places = index[rank]
        places.sort(reverse=True)
        while places:
            i = places.pop()
            if pair[i] != rank:
                continue  # an earlier merge took one of its tokens
            j = after[i]
            tokens[i], tokens[j], pair[j], pair[i] = rank, -1, -1, -1
            after[i] = k = after[j]
            sooner = False
            if k >= 0:
                before[k] = i
                if (new := look(rank << 32 | tokens[k])) is not None:
                    pair[i] = new
                    sooner = new < rank
                    if new in index:
                        index[new].append(i)
                    else:
                        index[new] = [i]
                        heappush(pending, new)
            if (h := before[i]) >= 0:
                if (new := look(tokens[h] << 32 | rank)) is not None:
                    pair[h] = new
                    sooner = sooner or new < rank
                    if new in index:
                        index[new].append(h)
                    else:
                        index[new] = [h]
                        heappush(pending, new)
                else:
                    pair[h] = -1
            if sooner:
                break
        else:
            heappop(pending)  # nothing ranks before the current pair, so it is still first
            del index[rank]
    out = np.array(tokens)
    kept = out >= 0
    return np.split(out[kept], np.cumsum(kept)[ends - 1][:-1])


_KNOWN: dict[bytes, dict[str, bytes]] = {}  # per vocabulary, pieces this worker has encoded
KNOWN_LIMIT = 600_000


def _encode(pieces: list[str], merges: Merges, name: bytes) -> list[bytes]:
    """The ids of each piece as little-endian unsigned 32-bit integers."""
    known = _KNOWN.setdefault(name, {})
    new = [p for p in pieces if p not in known]
    fresh = {}
    for start in range(0, len(new), 50_000):
        some = new[start : start + 50_000]
        ids = replay_merges([p.encode() for p in some], merges)
        fresh.update((p, i.astype("<u4").tobytes()) for p, i in zip(some, ids))
    out = [fresh[p] if p in fresh else known[p] for p in pieces]
    if len(known) + len(fresh) > KNOWN_LIMIT:
        known.clear()
    if len(fresh) <= KNOWN_LIMIT:
        known.update(fresh)
    return out


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode each text with the byte-level vocabulary of a ``.tiktoken`` file.

    Reads ``doc_id`` and ``text``; returns ``doc_id`` and ``ids``, the token ids as
    binary (little-endian unsigned 32-bit integers), one row per input row. Special
    tokens are ordinary text here. Null and empty texts have no ids.

    Spark splits texts into pieces that merges never cross. The distinct pieces of
    a batch are encoded together by :func:`replay_merges`, and each text is put
    together from them. Nothing is shuffled, so a frequent word is never a hot key.
    """
    ranks = read_ranks(ranks_file)
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).digest()
    shared = docs.sparkSession.sparkContext.broadcast(Merges.of(ranks))

    def encoded_texts(pieces: pa.Array) -> pa.Array:
        at = pieces.offsets.to_pylist()
        coded = pieces.flatten().dictionary_encode()
        encoded = _encode(coded.dictionary.to_pylist(), shared.value, name)
        where = coded.indices.to_numpy()
        return pa.array([b"".join(map(encoded.__getitem__, where[i - at[0] : j - at[0]].tolist())) for i, j in zip(at, at[1:])], pa.binary())

    @F.arrow_udf("binary")
    def ids(pieces: pa.Array) -> pa.Array:
        return in_parts(encoded_texts, pieces)

    return docs.select("doc_id", ids(F.regexp_extract_all(text_or_empty(), F.lit(PIECES), F.lit(0))).alias("ids"))


def decoder(spark: SparkSession, ranks_file: str):
    """A function from a column of binary ids, as :func:`encode` returns them, to the bytes they stand for."""
    shared = spark.sparkContext.broadcast({i: t for t, i in read_ranks(ranks_file).items()})

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x.as_buffer(), "<u4").tolist())) for x in ids], pa.binary())

    return decode
