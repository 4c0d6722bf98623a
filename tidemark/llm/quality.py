"""Quality rules whose cutoffs come with a guarantee.

Each rule compares one measure of a text with a cutoff. Cutoffs are chosen on
labelled texts, separately per stratum: a cutoff is certified only if, by the
exact (Clopper-Pearson) binomial bound, it rejects at most a given share of
the good texts there. A rule's cutoffs are tried from mild to strict up to the
first that fails, which needs no correction; the bounds of all rules and strata
hold together with the chosen confidence (Bonferroni correction).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import ASCII_SPACE, blocks, find_words, hash_words, windows

REPEAT_WIDTH = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``measure`` lies above the stratum's cutoff."""

    name: str
    measure: Column
    cutoffs: tuple[float, ...]  # tried from the mildest to the strictest


def share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def standard_rules() -> list[Rule]:
    return [
        Rule("symbols", share("n_symbols", "n_words"), (0.5, 0.35, 0.25, 0.15, 0.1, 0.05)),
        Rule("dup_lines", share("n_dup_lines", "n_lines"), (0.6, 0.45, 0.3, 0.2, 0.1)),
        Rule("repeats", share("n_repeat_words", "n_words"), (0.25, 0.2, 0.15, 0.1, 0.05)),
        Rule("long_words", share("word_chars", "n_words"), (20.0, 16.0, 13.0, 11.0, 10.0)),
    ]


def _repeated_windows(ids: np.ndarray, width: int) -> np.ndarray:
    """For each start, whether the ``width`` ids from there occur twice.

    Doubling keeps this exact: equal pairs of numbered windows get one number.
    """
    numbers, span = ids, 1
    while span < width:
        jump = min(span, width - span)
        keys = (numbers[:-jump].astype(np.int64) << 32) | numbers[jump:]
        numbers = np.unique(keys, return_inverse=True)[1]
        span += jump
    return np.bincount(numbers)[numbers] > 1


def _repeat_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window found twice in that text."""
    out = np.zeros(len(bounds) - 1, np.int64)
    runs = windows(hashes, REPEAT_WIDTH)
    for i in np.flatnonzero(np.diff(bounds) > REPEAT_WIDTH):
        own = np.sort(runs[bounds[i]:bounds[i + 1] - REPEAT_WIDTH + 1])
        if not (own[1:] == own[:-1]).any():
            continue
        inverse = np.unique(hashes[bounds[i]:bounds[i + 1]], return_inverse=True)[1]
        found = np.flatnonzero(_repeated_windows(inverse, REPEAT_WIDTH))
        if len(found):
            cover = np.zeros(len(inverse) + 1, np.int64)
            np.add.at(cover, found, 1)
            np.add.at(cover, found + REPEAT_WIDTH, -1)
            out[i] = np.count_nonzero(np.cumsum(cover[:-1]))
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    newline = np.zeros(256, bool)
    newline[10] = True
    for batch in batches:
        last = batch.num_columns - 1
        for block in blocks(batch.column(last)):
            total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][block.bounds])
            words = find_words(block, ~ASCII_SPACE)
            # Every byte but UTF-8 continuation bytes begins a code point.
            letters = ~ASCII_SPACE[block.data] & ((block.data & 0xC0) != 0x80)
            lines = find_words(block, ~newline)
            filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
            text_of = np.repeat(np.arange(len(block)), lines.counts)[filled]
            starts, ends = lines.starts[filled], lines.ends[filled]
            line_hash = hash_words(block, type(lines)(starts, ends, lines.bounds))
            order = np.lexsort((line_hash, text_of))
            again = np.zeros(len(order), bool)
            again[1:] = ((line_hash[order][1:] == line_hash[order][:-1])
                         & (text_of[order][1:] == text_of[order][:-1]))
            made = [words.counts, total(letters), total(symbol[block.data]),
                    np.bincount(text_of[order][again], minlength=len(block)),
                    _repeat_words(hash_words(block, words), words.bounds),
                    np.bincount(text_of, minlength=len(block))]
            kept = [batch.column(c).slice(block.first, len(block)) for c in range(last)]
            yield pa.RecordBatch.from_arrays([*kept, *[pa.array(m.astype(np.int64)) for m in made]],
                                             names=[*batch.schema.names[:last], *MEASURES])


def measure(df: DataFrame, text: str) -> DataFrame:
    """Replace the text column by its measures (all long, 0 for null).

    ``n_words``: runs without ASCII white space; ``word_chars``: code points in
    them; ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a
    word; ``n_dup_lines``: those equal to an earlier line of the text;
    ``n_repeat_words``: words in eight-word windows that occur at least twice
    in the text, first occurrence included. Other columns stay, but those
    named like a measure are replaced.
    """
    rest = [c for c in df.columns if c != text and c not in MEASURES]
    narrow = df.select(*[F.col(f"`{c}`") for c in rest], F.col(text).alias("__text"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
                       + [f"{m} long" for m in MEASURES])
    return narrow.mapInArrow(_measure, fields)


def failed_base(n_words: str = "n_words", n_repeat_words: str = "n_repeat_words") -> Column:
    """Too short to judge, or more than 30 % repeated windows."""
    return (F.col(n_words) < 20) | (100 * F.col(n_repeat_words) > 30 * F.col(n_words))


def upper_bound(rejected: int, of: int, error: float) -> float:
    """Exact upper confidence bound of a binomial share (Clopper-Pearson).

    The largest share under which ``rejected`` or fewer of ``of`` still has
    probability ``error``; 1 where nothing was observed.
    """
    if rejected >= of:
        return 1.0
    k = np.arange(rejected + 1)
    ways = np.array([lgamma(of + 1) - lgamma(i + 1) - lgamma(of - i + 1) for i in k])
    low, high = rejected / of, 1.0
    for _ in range(60):
        p = (low + high) / 2
        tail = np.exp(ways + k * np.log(p) + (of - k) * np.log1p(-p)).sum()
        low, high = (p, high) if tail > error else (low, p)
    return high


def certified_cutoffs(good: DataFrame, rules: list[Rule], stratum: str, max_loss: float,
                      confidence: float) -> DataFrame:
    """One row per stratum with its cutoff per rule, null where none holds.

    ``good`` holds the measures of texts labelled good. The loss is split
    evenly over the rules, so together they reject at most ``max_loss`` of a
    stratum's good texts, with ``confidence`` that this holds in all strata.
    Only counts per stratum, rule and cutoff reach the driver; the number of
    strata must be moderate, such as languages.

    A stratum with few labels has no cutoffs, even if they reject none of its
    texts: with four strata, four rules, a loss of 2 % and a confidence of 95 %
    it needs 1,151 good texts.
    """
    spark = good.sparkSession
    counts = good.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count(F.lit(1)).alias("good"),
        *[F.count(F.when(r.measure > c, 1)).alias(f"{r.name}_{i}")
          for r in rules for i, c in enumerate(r.cutoffs)]).collect()
    tests = max(len(counts), 1) * len(rules)
    rows = []
    for row in counts:
        chosen = []
        for r in rules:
            holds = takewhile(lambda i: upper_bound(row[f"{r.name}_{i}"], row["good"], (1 - confidence) / tests)
                              <= max_loss / len(rules), range(len(r.cutoffs)))
            chosen.append(min((r.cutoffs[i] for i in holds), default=None))
        rows.append((row["stratum"], *chosen))
    kind = good.schema[stratum].dataType.simpleString()
    return spark.createDataFrame(rows, f"stratum {kind}, " + ", ".join(f"cut_{r.name} double" for r in rules))


def judge(measured: DataFrame, cutoffs: DataFrame, rules: list[Rule], stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    A text is kept unless it fails the base rules or lies above a certified
    cutoff of its stratum. A stratum without labels has no cutoffs.
    """
    joined = measured.join(F.broadcast(cutoffs), F.col(stratum).eqNullSafe(F.col("stratum")), "left")
    rejected = F.lit(False)
    for r in rules:
        rejected = rejected | F.coalesce(r.measure > F.col(f"cut_{r.name}"), F.lit(False))
    return (joined.withColumn("base_failed", failed_base())
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("stratum", *[f"cut_{r.name}" for r in rules]))
