"""Tokenizer definitions on the workers, used a bounded number of rows or pieces at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa

ROWS = 2_000  # texts of a batch that are split into pieces and put together at once
PIECES = 5_000  # pieces that are encoded at once: an encoding is far larger than its ids


@lru_cache(maxsize=4)
def tokenizer(definition: str):
    """The tokenizer of a JSON definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def encodings(definition: str, pieces: list[str]) -> Iterator:
    """The encoding of each piece by itself, without added special tokens."""
    for start in range(0, len(pieces), PIECES):
        yield from tokenizer(definition).encode_batch_fast(pieces[start : start + PIECES], add_special_tokens=False)


def in_parts(function: Callable[[pa.Array], pa.Array], rows: pa.Array) -> pa.Array:
    """``function`` of all rows, a bounded number at a time."""
    return pa.concat_arrays([function(rows.slice(start, ROWS)) for start in range(0, max(1, len(rows)), ROWS)])
