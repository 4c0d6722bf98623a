"""Whole-column text work on Arrow batches.

Arrow keeps a text column as one run of UTF-8 bytes with an offset per row.
The functions here cut such columns into blocks of bounded size and find and
hash words in them with numpy, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of one block, unless a single text is longer: the arrays made for a
# block are a few dozen times its size, and an executor has one worker per core.
BLOCK_BYTES = 512 << 10

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Block:
    """The texts of rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray  # uint8, all texts end to end
    bounds: np.ndarray  # int64, where each text starts, and the end

    def __len__(self) -> int:
        return self.last - self.first


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block: byte ranges, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(block: Block, is_word: np.ndarray) -> Words:
    """Maximal runs, inside one text, of bytes for which ``is_word`` holds."""
    n = len(block.data)
    inside = is_word[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def hash_words(block: Block, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    With ``lower``, A-Z count as a-z; other letters stay as they are.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    size = 1 << max(int(len(block.data)), BLOCK_BYTES).bit_length()
    up, down = _powers(size)
    terms = values[block.data]
    terms *= up[:len(terms)]
    sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, one per start."""
    out = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        out *= np.uint64(_BASE)
        out += hashes[i:i + len(out)]
    return mix(out)
