"""Token counts of a byte-level BPE vocabulary, by rank-synchronous merging.

Texts are cut into pre-tokens, and pre-tokens not met before are merged
together: all their symbols lie end to end in one array, and each step applies,
in every pre-token at once, its pair of lowest rank. What survives is counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import blocks

# The published split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens a task remembers before it starts afresh.
REMEMBERED = 1 << 20
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from
    code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """Merge ranks of a ``tokenizers`` JSON file, ready to be sent to tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.bytes = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Number of tokens that each pre-token, none empty, ends up as."""
        ids = self.bytes[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        out = lengths.copy()
        open_ = np.arange(len(pre_tokens))
        while len(ids):
            ends = np.cumsum(lengths)
            pairs = np.empty(len(ids), np.int64)
            pairs[:-1] = ids[:-1] * self.size + ids[1:]
            pairs[ends - 1] = -1
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            ranks = np.where(self.keys[at] == pairs, self.ranks[at], NO_RANK)
            least = np.minimum.reduceat(ranks, ends - lengths)
            going = least < NO_RANK
            merge = ranks == np.repeat(np.where(going, least, -1), lengths)
            # Of a run such as aaa, where pairs overlap, every other pair merges.
            place = np.flatnonzero(merge)
            run = np.r_[True, np.diff(place) > 1] if len(place) else np.zeros(0, bool)
            since = np.arange(len(place)) - np.maximum.accumulate(np.where(run, np.arange(len(place)), 0))
            place = place[since % 2 == 0]
            ids[place] = self.made[ranks[place]]
            stays = np.repeat(going, lengths)
            stays[place + 1] = False
            merged = np.bincount(np.searchsorted(ends, place, "right"), minlength=len(lengths))
            lengths = lengths - merged
            out[open_] = lengths
            ids, lengths, open_ = ids[stays], lengths[going], open_[going]
        return out


def count_tokens(df: DataFrame, text: str, merges: Merges, *, to: str = "n_tokens") -> DataFrame:
    """Replace the text column by its number of tokens (long).

    Counts equal the ``tokenizers`` library's without begin and end tokens:
    the vocabulary's special strings inside a text are one token each. Null
    and empty texts have 0. A column of ``df`` named like ``to`` is replaced.
    """
    rest = [c for c in df.columns if c not in (text, to)]
    sent = df.sparkSession.sparkContext.broadcast(merges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = sent.value
        find = regex.compile(PRE_TOKEN).findall
        special = regex.compile("|".join(regex.escape(t) for t in merges.special) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            for block in blocks(batch.column(len(rest))):
                cut = []
                for text in batch.column(len(rest)).slice(block.first, len(block)).to_pylist():
                    parts = special.split(text) if text else []
                    cut.append((max(len(parts) - 1, 0), [t for p in parts for t in find(p)]))
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*[tokens for _, tokens in cut]).difference(known))
                if new:
                    known.update(zip(new, merges.count([t.encode() for t in new]).tolist(), strict=True))
                totals = [extra + sum(map(known.__getitem__, tokens)) for extra, tokens in cut]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(block.first, len(block)) for c in range(len(rest))],
                     pa.array(totals, pa.int64())], names=[*rest, to])

    narrow = df.select(*[F.col(f"`{c}`") for c in rest], F.col(text).alias("__text"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
                       + [f"`{to}` long"])
    return narrow.mapInArrow(count, fields)
