"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file lists byte strings in the order in which they are merged. The same
vocabulary is written here as a sentencepiece BPE model: each byte becomes a
printable letter, each byte string a piece of such letters, and its score is the
negative rank, so that the library merges in the order of the ranks. Nothing is
normalised and white space has no special role. Texts are cut into pre-tokens,
which are encoded one by one; decoding looks up each id's piece and turns its
letters back into bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import blocks
from tidemark.llm.token_counts import PRE_TOKEN, byte_letters

# Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 1 << 18
# Ids decoded in one go, unless a single row has more.
DECODED_IDS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with a base64 byte string and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a message or text, a float or a whole number."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece model.

    Pieces stand in the order of their ranks; the unknown piece that every
    model must have comes last and is never used, as each byte is a piece.
    """
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"no rank for the single bytes {missing}")
    letters = byte_letters()
    spell = lambda token: "".join(letters[b] for b in token).encode()
    # Fields of a piece: text 1, score 2, kind 3 (2: unknown).
    pieces = [_field(1, spell(t)) + _field(2, float(-ranks[t])) for t in sorted(ranks, key=ranks.get)]
    pieces.append(_field(1, b"<unk>") + _field(3, 2))
    trainer = _field(3, 2)  # kind of model: BPE
    # No dummy prefix, no removal of extra white space, no escaping of it.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """A rank vocabulary at work in one process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = build_model(ranks)
        self.ids = np.array(sorted(ranks.values()), np.int32)

    def __getstate__(self) -> dict:
        return {"model": self.model, "ids": self.ids}

    def start(self) -> None:
        """Load the model; a copy that was sent to a task does so on arrival."""
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, list[int]] = {}
        self.split = regex.compile(PRE_TOKEN).findall

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and how many each text has."""
        cut = [self.split(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        spelled = [t.encode().decode("latin-1").translate(self.letters) for t in new]
        self.known.update(zip(new, self.pieces.encode(spelled, num_threads=1), strict=True))
        counts, parts = np.zeros(len(cut), np.int64), []
        for i, tokens in enumerate(cut):
            parts.append(np.fromiter(chain.from_iterable(map(self.known.__getitem__, tokens)), np.int32))
            counts[i] = len(parts[-1])
        return self.ids[np.concatenate(parts)] if parts else np.zeros(0, np.int32), counts

    def byte_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces end to end, and per id their start and length."""
        byte_of = {letter: i for i, letter in enumerate(byte_letters())}
        spelled = [bytes(map(byte_of.__getitem__, self.pieces.id_to_piece(i))) for i in range(len(self.ids))]
        sizes = np.zeros(int(self.ids[-1]) + 2, np.int64)
        starts = np.zeros(len(sizes), np.int64)
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        sizes[self.ids], starts[self.ids] = lengths, np.cumsum(lengths) - lengths
        return np.frombuffer(b"".join(spelled), np.uint8), starts, sizes


def _columns(df: DataFrame, replaced: str, to: str, kind: str) -> tuple[DataFrame, list[str], str]:
    """``df`` with the column to replace last, the other names, and the new schema."""
    rest = [c for c in df.columns if c not in (replaced, to)]
    narrow = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{replaced}`").alias("__given"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
    return narrow, rest, ", ".join([*fields, f"`{to}` {kind}"])


def encode(df: DataFrame, text: str, ranks: dict[bytes, int], *, to: str = "ids") -> DataFrame:
    """Replace the text column by its token ids (``array<int>``).

    Ids equal those of the ``tiktoken`` library with the same ranks and split
    pattern, without special tokens. Null and empty texts have no ids. A column
    of ``df`` that is named like ``to`` is replaced.
    """
    narrow, rest, schema = _columns(df, text, to, "array<int>")
    sent = df.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value
        encoder.start()
        for batch in batches:
            texts = batch.column(len(rest))
            for block in blocks(texts):
                ids, counts = encoder.encode(texts.slice(block.first, len(block)).to_pylist())
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(block.first, len(block)) for c in range(len(rest))], lists],
                    names=[*rest, to])

    return narrow.mapInArrow(run, schema)


def decode(df: DataFrame, ids: str, ranks: dict[bytes, int], *, to: str = "decoded") -> DataFrame:
    """Replace the column of token ids by the bytes they stand for (``binary``).

    Bytes of a text's ids are the text in UTF-8. A null list gives null; a null
    or unknown id stands for no bytes. A column named like ``to`` is replaced.
    """
    narrow, rest, schema = _columns(df, ids, to, "binary")
    sent = df.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value
        encoder.start()
        data, starts, sizes = encoder.byte_table()
        for batch in batches:
            lists = batch.column(len(rest))
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(lists):
                before = ends[first - 1] if first else 0
                last = max(int(np.searchsorted(ends, before + DECODED_IDS, "right")), first + 1)
                part = lists.slice(first, last - first)
                found = part.flatten().cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
                found = np.where((found >= 0) & (found < len(sizes)), found, len(sizes) - 1)
                at = np.r_[0, np.cumsum(sizes[found])]
                flat = data[np.arange(at[-1]) + np.repeat(starts[found] - at[:-1], sizes[found])]
                bounds = at[np.r_[0, ends[first:last] - before]].astype(np.int32)
                made = pa.Array.from_buffers(pa.binary(), len(part),
                                             [None, pa.py_buffer(bounds), pa.py_buffer(flat)])
                made = pc.if_else(part.is_valid(), made, None)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, len(part)) for c in range(len(rest))], made], names=[*rest, to])
                first = last

    return narrow.mapInArrow(run, schema)
