"""Language identification by segmentation-marginalised unigrams.

Each language has probabilities for the pieces of one fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
the forward algorithm; a text's is the product over its words. Probabilities
are learned by expectation-maximisation over the same sums.

Words are lower-cased (A-Z) byte strings with a mark for their beginning. Any
single byte is a piece too, so every word can be cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import ASCII_SPACE, Block, blocks, find_words, hash_words, mix
from tidemark.sinks.staging import stage

# Longer pieces are left out; longer words are scored in stretches.
PIECE_BYTES = 12
WORD_BYTES = 24
BEGIN = 32  # stands for the beginning of a word; no word contains a space
_STEP = np.uint64(0x100000001B3)


def vocabulary(model_file: str) -> list[bytes]:
    """Pieces of a sentencepiece model as byte strings, single bytes first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    named = {p.replace("▁", " ").encode().lower() for p in pieces}
    return [bytes([b]) for b in range(256)] + sorted(p for p in named if 1 < len(p) <= PIECE_BYTES)


def _hash_pieces(pieces: list[bytes]) -> np.ndarray:
    letters, step = mix(np.arange(1, 257, dtype=np.uint64)).tolist(), int(_STEP)
    out = []
    for piece in pieces:
        key = 0
        for byte in piece:
            key = (key * step + letters[byte]) % 2 ** 64
        out.append(key)
    return np.array(out, np.uint64)


@dataclass
class Model:
    """Languages, their priors, and ``probability[piece, language]``."""

    languages: list[str]
    prior: np.ndarray
    keys: np.ndarray
    order: np.ndarray
    probability: np.ndarray

    @classmethod
    def start(cls, languages: list[str], prior: np.ndarray, pieces: list[bytes]) -> Model:
        """Equal probabilities, from which learning begins."""
        keys = _hash_pieces(pieces)
        order = np.argsort(keys)
        even = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
        even[-1] = 0  # for strings that are no piece
        return cls(languages, prior, keys[order], order, even)

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def pieces_at(self, words: np.ndarray) -> list[list[np.ndarray]]:
        """For words of one length (rows of bytes): ``[end][length - 1]`` is
        the piece that ends there, or the last row of ``probability``."""
        letters = mix(np.arange(1, 257, dtype=np.uint64))[words]
        none = len(self.probability) - 1
        out: list[list[np.ndarray]] = [[]]
        keys: list[np.ndarray] = []
        for end in range(1, words.shape[1] + 1):
            # Strings that ended one byte earlier, each longer by this byte.
            keys = [np.zeros(len(words), np.uint64), *keys][:PIECE_BYTES]
            keys = [k * _STEP + letters[:, end - 1] for k in keys]
            found = [words[:, end - 1].astype(np.int64)]
            for key in keys[1:]:
                piece = np.full(len(words), none)
                at = np.flatnonzero(self.maybe[key >> np.uint64(44)])
                where = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
                hit = self.keys[where] == key[at]
                piece[at[hit]] = self.order[where[hit]]
                found.append(piece)
            # keys[0] starts at this byte, keys[1] one byte before, and so on.
            out.append(found)
        return out

    def forward(self, pieces: list[list[np.ndarray]], languages: slice = slice(None)) -> list[np.ndarray]:
        """Probability of the first ``end`` bytes, over all segmentations."""
        p = self.probability[:, languages]
        sums = [np.ones((len(pieces[1][0]), p.shape[1]))]
        for end in range(1, len(pieces)):
            total = np.zeros_like(sums[0])
            for length, piece in enumerate(pieces[end], 1):
                rows = slice(None) if length == 1 else np.flatnonzero(piece < len(p) - 1)
                total[rows] += sums[end - length][rows] * p[piece[rows]]
            sums.append(total)
        return sums


def _distinct_words(block: Block) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Distinct words by length, which one each word is, and texts' bounds."""
    words = find_words(block, ~ASCII_SPACE)
    lengths = words.ends - words.starts
    parts = -(-lengths // WORD_BYTES)
    nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    words.starts = np.repeat(words.starts, parts) + nth * WORD_BYTES
    words.ends = np.minimum(words.starts + WORD_BYTES, np.repeat(words.ends, parts))
    bounds = np.r_[0, np.cumsum(parts)][words.bounds]
    _, first, which = np.unique(hash_words(block, words, lower=True), return_index=True, return_inverse=True)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    starts, lengths = words.starts[first], (words.ends - words.starts)[first]
    groups = []
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        letters = np.empty((len(own), length + 1), np.uint8)
        letters[:, 0] = BEGIN
        letters[:, 1:] = lower[block.data[starts[own][:, None] + np.arange(length)]]
        groups.append((own, letters))
    return groups, which, bounds


def _expected_counts(model: Model):
    """Arrow function: how often each piece is used, by language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros_like(model.probability)
        none = len(used) - 1
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for k, name in enumerate(model.languages):
                for block in blocks(batch.column(1).filter(pa.array(names == name))):
                    groups, which, _ = _distinct_words(block)
                    seen = np.bincount(which)
                    p = model.probability[:, k]
                    for own, letters in groups:
                        pieces = model.pieces_at(letters)
                        ahead = [f[:, 0] for f in model.forward(pieces, slice(k, k + 1))]
                        behind = [np.zeros(len(own)) for _ in ahead]
                        behind[-1] = seen[own] / np.maximum(ahead[-1], 1e-300)
                        for end in range(len(pieces) - 1, 0, -1):
                            for length, piece in enumerate(pieces[end], 1):
                                onward = p[piece] * behind[end]
                                behind[end - length] += onward
                                used[:, k] += np.bincount(piece, ahead[end - length] * onward, none + 1)
        piece, language = np.nonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(used[piece, language])],
                                         names=["piece", "language", "n"])

    return run


def learn(labelled: DataFrame, text: str, lang: str, pieces: list[bytes], *, max_texts: int = 8000,
          rounds: int = 3, smoothing: float = 0.01) -> Model:
    """Learn piece probabilities from texts with a known language.

    At most about ``max_texts`` texts of each language are used, drawn by a hash
    of the whole row, so that a rare language is learned from any table.
    Only piece counts per language reach the driver. Rows whose text or
    language is null are not used; without any row there is no model.
    """
    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                             F.pmod(F.xxhash64(*[f"`{c}`" for c in labelled.columns]), F.lit(10**12)).alias("draw")
                             ).where("lang is not null and text is not null")
    by_lang = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not by_lang:
        raise ValueError("there is no text with a known language to learn from")
    below = F.create_map(*[F.lit(x) for name, n in by_lang.items() for x in (name, min(1.0, max_texts / n) * 1e12)])
    sample = stage(usable.where(F.col("draw") < below[F.col("lang")]).drop("draw"), "language-sample")
    languages = sorted(by_lang)
    model = Model.start(languages, np.array([by_lang[n] for n in languages], float) / sum(by_lang.values()), pieces)
    for _ in range(rounds):
        counts = (sample.mapInArrow(_expected_counts(model), "piece long, language long, n double")
                  .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        used = np.full(model.probability.shape, smoothing)
        used[counts["piece"].to_numpy(), counts["language"].to_numpy()] += counts["n"].to_numpy()
        used[-1] = 0
        model.probability = used / used.sum(axis=0)
    return model


def identify(df: DataFrame, text: str, model: Model, *, to: str = "lang_pred", score: str = "score") -> DataFrame:
    """Replace the text column by the likeliest language and its probability.

    Texts that are null or have no letter get ``und`` and score 0. On equal
    probabilities the first language by name wins. Existing columns named
    like the new ones are replaced.
    """
    rest = [c for c in df.columns if c not in (text, to, score)]
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array(model.languages, object)
        for batch in batches:
            for block in blocks(batch.column(len(rest)), 4 << 20):
                groups, which, bounds = _distinct_words(block)
                logs = np.zeros((int(which.max()) + 1 if len(which) else 0, len(names)))
                for own, letters in groups:
                    for a in range(0, len(own), 20_000):
                        sums = model.forward(model.pieces_at(letters[a:a + 20_000]))
                        logs[own[a:a + 20_000]] = np.log(np.maximum(sums[-1], 1e-300))
                total = np.tile(np.log(model.prior), (len(block), 1))
                held = np.flatnonzero(np.diff(bounds))
                if len(held):
                    total[held] += np.add.reduceat(logs[which], bounds[held])
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(block.first, len(block)) for c in range(len(rest))],
                     pa.array(names[best], pa.string()), pa.array(share),
                     batch.column(len(rest) + 1).slice(block.first, len(block))],
                    names=[*rest, to, score, "__letters"])

    narrow = df.select(*[F.col(f"`{c}`") for c in rest], F.col(text).alias("__text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:len(rest)]]
                       + [f"`{to}` string", f"`{score}` double", "__letters boolean"])
    found = narrow.mapInArrow(run, fields)
    return (found.withColumn(to, F.when(F.col("__letters"), F.col(to)).otherwise("und"))
            .withColumn(score, F.when(F.col("__letters"), F.col(score)).otherwise(0.0)).drop("__letters"))
