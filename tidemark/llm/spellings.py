"""Spelling variants: words that are one edit apart, and the form they stem from.

Comparing all words with each other is out of reach, and so is listing every
string one edit away from a word when there are ninety letters to insert. Letters
are therefore hashed to a few symbols first. One edit of a word is at most one
edit of its reduced form, so near words are found by generating the edits of the
reduced forms, joining these with the reduced vocabulary, and checking the words
themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import mix
from tidemark.sinks.staging import stage

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# With more symbols fewer words share a reduced form, but each has more edits.
SYMBOLS = 6
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of one that occurs at least so many times as often.
DOMINANCE = 10
# Letters whose edits are worked out at once, unless a single word has more.
BLOCK_LETTERS = 1 << 17

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 2 ** 64))


def find_words(docs: DataFrame, text: str, *, min_length: int = MIN_LENGTH, to: str = "word") -> DataFrame:
    """One row per word of at least ``min_length`` letters, A-Z in lower case.

    Words are maximal runs of Latin letters. The other columns are kept; null
    and empty texts have no words. A column named like ``to`` is replaced.
    """
    found = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"({LETTERS}{{{min_length},}})"), F.lit(1))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, to)]
    return (docs.select(*rest, F.explode(found).alias(to))
            .withColumn(to, F.when(F.col(to).rlike("[A-Z]"), F.translate(to, UPPER, UPPER.lower()))
                        .otherwise(F.col(to))))


def _reduced(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols (from 1) of all words end to end, and where each word starts."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    bounds = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
    return points.astype(np.uint64) % np.uint64(symbols) + np.uint64(1), bounds


def _powers(bounds: np.ndarray) -> np.ndarray:
    """For each letter, the hash base to the power of its place in its word."""
    longest = int(np.diff(bounds).max(initial=0))
    steps = np.full(longest + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)[np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))]


def reduced_keys(words: list[str], symbols: int = SYMBOLS) -> np.ndarray:
    """A 64-bit key per word, equal for words with equal reduced forms."""
    letters, bounds = _reduced(words, symbols)
    sums = np.r_[np.uint64(0), np.cumsum(letters * _powers(bounds), dtype=np.uint64)]
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def reduced_edits(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Reduced forms one edit away from each word's: place of the word, and key.

    Of two such forms each is in the other's neighbourhood. Only one of them
    lists the other: the longer one, or that with the lower symbol where they
    differ. A word's own reduced form is listed, too.
    """
    letters, bounds = _reduced(words, symbols)
    powers = _powers(bounds)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    sums = np.r_[np.uint64(0), np.cumsum(letters * powers, dtype=np.uint64)]
    whole = sums[bounds[1:]] - sums[bounds[:-1]]
    owners, keys = [np.arange(len(words))], [whole]
    for higher in range(1, symbols):
        able = np.flatnonzero(letters + np.uint64(higher) <= symbols)
        owners.append(owner[able])
        keys.append(whole[owner[able]] + np.uint64(higher) * powers[able])
    # Deleting any letter of a run of one symbol gives the same form.
    run = np.r_[True, letters[1:] != letters[:-1]][:len(letters)]
    run[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(run)
    before = sums[at] - sums[bounds[owner[at]]]
    after = sums[bounds[owner[at] + 1]] - sums[at + 1]
    owners.append(owner[at])
    keys.append(before + after * _INVERSE)
    return np.concatenate(owners), mix(np.concatenate(keys)).view(np.int64)


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """A batch's words in blocks of bounded size, each with its first row."""
    words, first, size = batch.column(0).to_pylist(), 0, 0
    for i, word in enumerate(words):
        if size and size + len(word) > BLOCK_LETTERS:
            yield first, words[first:i]
            first, size = i, 0
        size += len(word)
    if words:
        yield first, words[first:]


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in _word_blocks(batch):
            part = batch.slice(first, len(words))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(reduced_keys(words))],
                                             names=["word", "n", "key"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in _word_blocks(batch):
            own = reduced_keys(words)
            owner, keys = reduced_edits(words)
            yield pa.RecordBatch.from_arrays([pa.array(own[owner]), pa.array(keys)], names=["key", "other"])


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of different words, one inserted, deleted or replaced letter apart.

    ``words`` has ``(word, n)`` with each word once. Returns ``a, n_a, b, n_b``;
    each pair comes once.
    """
    keyed = stage(words.mapInArrow(_with_keys, "word string, n long, key long"), "spelling-words")
    # Words with equal reduced forms have equal edits: one of them is enough.
    forms = keyed.groupBy("key").agg(F.min("word").alias("word"))
    known = keyed.select(F.col("key").alias("other")).distinct()
    edits = stage(forms.select("word").mapInArrow(_edits, "key long, other long").join(known, "other", "left_semi"),
                  "spelling-edits")
    side = lambda name, key: keyed.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"),
                                          F.col("key").alias(key))
    near = F.levenshtein("a", "b", 1) == 1
    return (edits.join(side("a", "key"), "key").join(side("b", "other"), "other")
            .where(near & ((F.col("key") != F.col("other")) | (F.col("a") < F.col("b"))))
            .select("a", "n_a", "b", "n_b"))


def follow_forms(forms: DataFrame, most: int, dominance: int) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the end of each chain of forms.

    A form is ``dominance`` times as frequent as its word, so chains are short:
    with ``most`` occurrences of a word at most, few steps that double the
    distance reach every end.
    """
    longest = 1 + math.ceil(math.log(max(most, 2), dominance))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        roots = stage(roots, "spelling-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_spellings(words: DataFrame, *, word: str = "word", min_length: int = MIN_LENGTH,
                    min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Each word with its near words and the form it is a variant of.

    ``words`` has one row per occurrence. Words that are null, shorter than
    ``min_length`` or rarer than ``min_count`` are left out. Near words differ by
    one inserted, deleted or replaced letter. The most frequent of them (the
    first in code-point order, if several are) is the word's ``form`` if it
    occurs ``dominance`` times as often, else ``form`` is null; ``root`` follows
    forms to the last one. Returns ``word, form, root, n, n_near, form_n``.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    name: Column = F.col(f"`{word}`")
    counted = stage(words.where(F.length(name) >= min_length).groupBy(name.alias("word"))
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "spelling-counts")
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("form")).alias("near"))))
    best = (near_pairs(counted).select(both.alias("p")).groupBy("p.word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min("p.near").alias("near")))
    most = -F.col("near.less")
    stems = most >= dominance * F.col("n")
    found = stage(counted.join(best, "word", "left").select(
        "word", F.when(stems, F.col("near.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(stems, most).alias("form_n")),
        "spelling-forms")
    top = found.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(found.where("form is not null"), top, dominance)
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
