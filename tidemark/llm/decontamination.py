"""Benchmark passages in training text, by a positional inverted index.

The index is kept in segments, one row per block of documents. A segment
holds, for every term of the benchmark, the positions at which the segment's
documents have it. A search takes each phrase's terms from the rarest in the
whole corpus to the most frequent, shifts their position lists by the terms'
places in the phrase and intersects them; usually one or two short lists
decide. Segments are searched where they lie, so nothing is shuffled but
counts and matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import blocks, find_words, hash_words
from tidemark.sinks.staging import stage

PHRASE_WORDS = 10
# Benchmark texts searched at a time: what each task is sent has a fixed bound.
ITEMS_PER_ROUND = 20_000
SEGMENT_BYTES = 4 << 20

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
for _from, _to in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    WORD_BYTES[_from:_to] = True

SEGMENT = ("segment long, rows array<long>, bounds array<int>, terms array<long>, term_ends array<int>, positions array<int>")


def term_lists(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's words, in order."""
    out: list[np.ndarray] = []
    for block in blocks(texts):
        words = find_words(block, WORD_BYTES)
        hashes = hash_words(block, words, lower=True)
        out += [hashes[a:b].view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    return out


def build_index(docs: DataFrame, row: str, text: str, terms: np.ndarray) -> DataFrame:
    """Index ``docs`` for the given sorted term hashes, one row per segment.

    Write the result before use: ``segment`` numbers are those of one run.
    ``rows`` are the documents' values in the ``row`` column; document ``i``
    has the word positions from ``bounds[i]`` to ``bounds[i + 1]``. Term ``j``
    stands at ``positions`` up to ``term_ends[j]`` from the previous end.
    """
    maybe = np.zeros(1 << 20, bool)
    maybe[terms.view(np.uint64) >> np.uint64(44)] = True
    sent = docs.sparkSession.sparkContext.broadcast((terms, maybe))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, maybe = sent.value
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column(1), SEGMENT_BYTES):
                segment += 1
                words = find_words(block, WORD_BYTES)
                hashes = hash_words(block, words, lower=True)
                at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
                found = np.searchsorted(terms, hashes[at].view(np.int64))
                known = terms[np.minimum(found, len(terms) - 1)] == hashes[at].view(np.int64) if len(terms) else at < 0
                at, found = at[known], found[known]
                order = np.argsort(found, kind="stable")
                used, counts = np.unique(found, return_counts=True)
                columns = (batch.column(0).slice(block.first, len(block)), words.bounds.astype(np.int32), terms[used],
                           np.cumsum(counts).astype(np.int32), at[order].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]),
                     *[pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()),
                                                c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]],
                    names=["segment", "rows", "bounds", "terms", "term_ends", "positions"])

    return docs.select(F.col(row).cast("long"), F.col(text)).mapInArrow(index, SEGMENT)


def term_counts(index: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each indexed term occurs in the corpus, by sorted term.

    One number per benchmark term; the corpus only adds to the numbers.
    """
    lists = index.select(F.explode(F.arrays_zip(
        "terms", F.zip_with("term_ends", F.concat(F.array(F.lit(0)), F.col("term_ends")),
                            lambda end, start: end - start).alias("n"))).alias("t"))
    counted = (lists.where("t.terms is not null").groupBy(F.col("t.terms").alias("term"))
               .agg(F.sum("t.n").alias("n")).orderBy("term").toPandas())
    return counted["term"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)


def _positions(segment: dict, term: int) -> np.ndarray:
    j = int(np.searchsorted(segment["terms"], term))
    if j == len(segment["terms"]) or segment["terms"][j] != term:
        return np.zeros(0, np.int64)
    start = segment["term_ends"][j - 1] if j else 0
    return segment["positions"][start:segment["term_ends"][j]].astype(np.int64)


def _held(values: np.ndarray, sorted_list: np.ndarray) -> np.ndarray:
    if not len(sorted_list):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_list, values), len(sorted_list) - 1)
    return sorted_list[at] == values


def phrase_starts(segment: dict, phrase: np.ndarray, rarest: np.ndarray) -> np.ndarray:
    """Positions at which the whole phrase stands inside one document.

    ``rarest`` lists the phrase's places from its rarest term onwards.
    """
    starts = _positions(segment, phrase[rarest[0]]) - rarest[0]
    for place in rarest[1:]:
        if not len(starts):
            return starts
        starts = starts[_held(starts + place, _positions(segment, phrase[place]))]
    bounds = segment["bounds"]
    text = np.searchsorted(bounds, starts, "right") - 1
    return starts[(starts >= 0) & (starts + len(phrase) <= bounds[np.minimum(text + 1, len(bounds) - 1)])]


def near_starts(segment: dict, phrase: np.ndarray, rarest: np.ndarray, within: int) -> np.ndarray:
    """Positions of the rarest term with all other terms of the phrase at most
    ``within`` words away, in any order, inside one document."""
    found = _positions(segment, phrase[rarest[0]])
    bounds = segment["bounds"]
    text = np.searchsorted(bounds, found, "right") - 1
    low = np.maximum(found - within, bounds[text]) if len(found) else found
    high = np.minimum(found + within, bounds[text + 1] - 1) if len(found) else found
    for term in np.unique(phrase):
        places = _positions(segment, term)
        near = np.searchsorted(places, low) < np.searchsorted(places, high, "right")
        found, low, high = found[near], low[near], high[near]
    return found


def search(index: DataFrame, items: list[tuple[int, np.ndarray]], counts: tuple[np.ndarray, np.ndarray], *,
           width: int = PHRASE_WORDS, within: int | None = None) -> DataFrame:
    """Find the phrases of ``items``, pairs of an id and term hashes.

    A phrase is a run of ``width`` consecutive terms of an item, or the whole
    item if it is shorter. Returns ``row, item_id, start, end``: the stretch of
    the document's words, from 0, that one or more overlapping phrases cover.
    With ``within``, instead returns where a phrase's terms stand near each
    other in any order (``start`` is the rarest term's place).
    """
    terms, numbers = counts
    phrases = []
    for item_id, hashes in items:
        at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        often = np.where(terms[at] == hashes, numbers[at], 0) if len(terms) else np.zeros(len(hashes), np.int64)
        span = min(width, len(hashes))
        for i in range(len(hashes) - span + 1 if span else 0):
            if often[i:i + span].min() > 0:
                phrases.append((item_id, hashes[i:i + span], np.argsort(often[i:i + span], kind="stable")))
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                number, rows = batch.column(0)[i].as_py(), batch.column(1)[i].values
                segment = {name: batch.column(c + 2)[i].values.to_numpy()
                           for c, name in enumerate(batch.schema.names[2:])}
                bounds = segment["bounds"]
                present = set(segment["terms"].tolist())
                found: dict[int, list[np.ndarray]] = {}
                for item_id, phrase, rarest in sent.value:
                    if int(phrase[rarest[0]]) not in present:
                        continue
                    starts = (phrase_starts(segment, phrase, rarest) if within is None
                              else near_starts(segment, phrase, rarest, within))
                    if len(starts):
                        length = len(phrase) if within is None else 1
                        found.setdefault(item_id, []).append(np.stack([starts, starts + length]))
                for item_id, parts in found.items():
                    start, end = np.concatenate(parts, axis=1)
                    order = np.argsort(start, kind="stable")
                    start, end = start[order], np.maximum.accumulate(end[order])
                    text = np.searchsorted(bounds, start, "right") - 1
                    new = np.r_[True, (start[1:] > end[:-1]) | (text[1:] != text[:-1])]
                    first = np.flatnonzero(new)
                    last = np.r_[first[1:], len(start)] - 1
                    text = text[first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), number)), pa.array(text.astype(np.int32)),
                         rows.take(pa.array(text)), pa.array(np.full(len(first), item_id, np.int64)),
                         pa.array((start[first] - bounds[text]).astype(np.int64)),
                         pa.array((end[last] - bounds[text]).astype(np.int64))],
                        names=["segment", "place", "row", "item_id", "start", "end"])

    return index.mapInArrow(find, "segment long, place int, row long, item_id long, start long, end long")


def overlap(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
            item_id: str = "item_id", item_text: str = "text", width: int = PHRASE_WORDS) -> DataFrame:
    """What each document shares with the benchmark, one row per document.

    Returns ``doc_id, n_words, n_hit, items``: the number of words, the words
    inside any occurrence of a phrase, and the sorted distinct ids, as text, of
    the items whose phrases occur. Null texts have no words; rows that repeat
    an id are judged each on its own text; an empty benchmark hits nothing.
    Items without an id count for hits under the id -1.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("long"), F.lit(-1)).alias("item_id"),
                             F.col(item_text).alias("text"))
    vocabulary = items.select("text").mapInArrow(_terms, "term long").distinct().orderBy("term").toPandas()
    index = stage(build_index(docs, doc_id, text, vocabulary["term"].to_numpy(np.int64)), "positional-index")
    counts = term_counts(index)
    rounds = -(-items.count() // ITEMS_PER_ROUND)
    matches = None
    for i in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i).toPandas()
        lists = term_lists(pa.array(part["text"], pa.string()))
        found = search(index, list(zip(part["item_id"].tolist(), lists, strict=True)), counts, width=width)
        matches = found if matches is None else matches.union(found)
    per_doc = index.select("segment", "bounds", F.posexplode("rows").alias("place", "doc_id")).select(
        "segment", "place", "doc_id",
        (F.get("bounds", F.col("place") + 1) - F.get("bounds", F.col("place"))).cast("long").alias("n_words"))
    if matches is None:
        return per_doc.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("items"))
    # Stretches of different items may overlap: add up what each adds beyond those before it.
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda at, s: F.struct((at["n"] + F.greatest(s["end"] - F.greatest(s["start"], at["upto"]), F.lit(0))).alias("n"),
                               F.greatest(at["upto"], s["end"]).alias("upto")))["n"]
    hits = matches.groupBy("segment", "place").agg(
        covered.alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (per_doc.join(hits, ["segment", "place"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = term_lists(batch.column(0))
        if lists:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(lists)))], names=["term"])
