"""Token counts with a shortcut for pieces that are whole tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmart.llm.common import PIECES, text_or_empty
from cabmart.llm.vocabularies import encodings, in_parts, tokenizer


def _counts(definition: str, pieces: list[str]) -> np.ndarray:
    return np.fromiter(map(len, encodings(definition, pieces)), np.int64, len(pieces))


def whole_tokens(definition: str) -> list[str]:
    """The vocabulary strings that the tokenizer, given each alone, encodes as one token.

    Every entry is encoded once, so the shortcut rests on the merges' own result
    and not on mere membership: some entries can't be reached by the merges.
    """
    known = tokenizer(definition)
    special = {t.content for t in known.get_added_tokens_decoder().values()}
    strings = [known.decode([i], skip_special_tokens=False) for i in known.get_vocab().values()]
    strings = [s for s in strings if s and "\ufffd" not in s and s not in special]
    return [s for s, n in zip(strings, _counts(definition, strings)) if n == 1]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of each text as a byte-level ``tokenizers`` definition gives them.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row per input
    row. The definition is read where the query is built and goes to the tasks.

    Spark splits the texts into pieces that merges never cross. In each batch the
    distinct pieces are looked up among the strings proven to be one token; only
    the others go through the merges. Nothing is shuffled. Special strings inside
    a text count as one token, as is the library's default. Null counts as empty
    text, with no tokens; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    single = whole_tokens(definition)
    special = [t.content for t in tokenizer(definition).get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((definition, single))

    def count(pieces: pa.Array) -> pa.Array:
        definition, single = shared.value
        at = pieces.offsets.to_numpy().astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        if not len(coded):
            return pa.array(np.zeros(len(pieces), np.int64))
        counts = np.ones(len(coded.dictionary), np.int64)
        rest = np.flatnonzero(~pc.is_in(coded.dictionary, pa.array(single)).to_numpy(zero_copy_only=False))
        counts[rest] = _counts(definition, coded.dictionary.take(pa.array(rest)).to_pylist())
        sums = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
        return pa.array(sums[at[1:] - at[0]] - sums[at[:-1] - at[0]])

    @F.arrow_udf("long")
    def total(pieces: pa.Array) -> pa.Array:
        return in_parts(count, pieces)

    quoted = "|".join(rf"\Q{s}\E" for s in special) or r"(?!)"
    plain = docs.select("doc_id", text_or_empty().alias("text"))
    parts = plain.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.split("text", quoted, -1).alias("parts"))
    pieces = F.flatten(F.transform("parts", lambda part: F.regexp_extract_all(part, F.lit(PIECES), F.lit(0))))
    counted = parts.select("doc_id", "n_bytes", (total(pieces) + F.size("parts") - 1).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
