"""Near duplicates and benchmark overlap against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.rows import odd_texts, stored_documents, table, words
from tidemark.llm import decontamination, jaccard, tables, textblocks


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1)))


def brute_components(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holders: dict[tuple, list[int]] = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    pairs = Counter((a, b) for ids in holders.values() for n, a in enumerate(ids) for b in ids[n + 1:])
    for (a, b), shared in pairs.items():
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def copies(rng: random.Random) -> list[str | None]:
    """Groups of edited copies, chains, and texts that share long passages."""
    texts: list[str | None] = []
    shared = words(rng, 60)
    for _ in range(12):
        base = words(rng, rng.choice([4, 6, 20, 80, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(1, 12)):
            changed = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                changed[rng.randrange(len(changed))] = "edit"
            texts.append(" ".join(changed).upper() if rng.random() < 0.3 else "\n".join(changed))
            base = changed if rng.random() < 0.5 else base
    texts += [" ".join([*words(rng, n), *shared, *words(rng, n)]) for n in range(2, 60, 2)]
    return texts


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts() + copies(rng)
    rng.shuffle(texts)
    df = table(spark, texts, cls=["clash"] * len(texts), component_id=["clash"] * len(texts))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(df).collect()}
    assert got == brute_components(list(enumerate(texts)))


def test_near_duplicates_without_rows_or_ids(spark):
    df = table(spark, ["a b c d e f", "a b c d e f", None])
    assert jaccard.near_duplicates(df.limit(0)).count() == 0
    rows = jaccard.near_duplicates(df.selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 1), (1, 1), (2, 2)]


def test_occurrence_search_equals_counting():
    rng = np.random.default_rng(1)
    for size in (12, 90) * 100:
        lists = [np.flatnonzero(rng.random(size) < rng.random()) for _ in range(rng.integers(1, 30))]
        lists = [x for x in lists if len(x)]
        needed = rng.integers(rng.integers(1, 8), 16, size)
        weights = rng.integers(1, 4, len(lists))
        if lists:
            totals = np.bincount(np.concatenate(lists), np.repeat(weights, [len(x) for x in lists]), size)
            found = jaccard.t_occurrence(lists, weights, [needed[x] for x in lists])
            assert sorted(found) == np.flatnonzero((totals > 0) & (totals >= needed)).tolist()


def test_long_lists_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PART_ROWS", 3)
    rng = random.Random(9)
    base = words(rng, 90)
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1:]]) for i in range(0, 90, 2)] + copies(rng)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    assert got == brute_components(list(enumerate(texts)))


def test_stored_documents_near_duplicates(spark):
    folder = stored_documents("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in tables.near_duplicate_groups(spark, folder).collect()}
    assert got == brute_components([tuple(r) for r in docs])


def item_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_overlap(docs, items) -> dict[int, tuple]:
    phrases: dict[tuple, set] = {}
    for item_id, text in items:
        own = item_words(text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            phrases.setdefault(tuple(own[i:i + 10]), set()).add(str(item_id))
    lengths = {len(p) for p in phrases}
    out = {}
    for doc_id, text in docs:
        own, hit, found = item_words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if ids := phrases.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


def test_benchmark_overlap_equals_brute_force(spark):
    rng = random.Random(8)
    items = [" ".join(words(rng, n)) for n in (3, 9, 10, 11, 40, 40)] + [None, "", "One two, three!", "a a a a"]
    texts = odd_texts() + ["x " + i.upper() + " y" for i in items if i] + [
        " ".join(items[4].split()[5:25]) + " z " + items[0], "one-two three one two THREE", "a a a a a a",
        items[4] + " " + items[4], items[5][:-1], items[2] + "\n" + items[3]]
    docs = table(spark, texts, item_id=["clash"] * len(texts))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
           for r in decontamination.overlap(docs, benchmark).collect()}
    assert got == brute_overlap(enumerate(texts), enumerate(items))
    assert decontamination.overlap(docs, benchmark.limit(0)).where("n_hit = 0").count() == len(texts)
    assert decontamination.overlap(docs.limit(0), benchmark).count() == 0


def test_stored_documents_overlap(spark):
    folder = stored_documents("sf0.01")
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    found = decontamination.overlap(spark.read.parquet(f"{folder}/documents.parquet"),
                                    spark.read.parquet(f"{folder}/benchmark.parquet"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == brute_overlap(read("documents"), read("benchmark"))


def test_words_near_each_other(spark):
    docs = table(spark, ["red blue x green", "green x x x x red blue", "blue red", "green red blue"])
    terms = decontamination.term_lists(pa.array(["red green blue"]))
    index = decontamination.build_index(docs, "doc_id", "text", np.unique(terms[0]))
    found = decontamination.search(index, [(7, terms[0])], decontamination.term_counts(index), within=3)
    assert sorted({r["row"] for r in found.collect()}) == [0, 3]


def test_overlap_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_ROUND", 3)
    rng = random.Random(2)
    items = [" ".join(words(rng, 12)) for _ in range(8)]
    texts = [" ".join(items[i:i + 3]) for i in range(6)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
           for r in decontamination.overlap(table(spark, texts), benchmark).collect()}
    assert got == brute_overlap(enumerate(texts), enumerate(items))


def test_shingling_many_texts_needs_little_memory():
    """Every core of an executor holds these arrays at once."""
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(500)) for i in range(2000)])
    textblocks._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(len(sizes) for _, _, sizes in jaccard.shingle_sets(texts)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 64e6
    finally:
        tracemalloc.stop()


def test_lookup_in_sorted_keys():
    keys = np.array([3, 5, 9], np.uint64)
    assert jaccard._held_in(keys, np.array([1, 3, 9, 10], np.uint64)).tolist() == [False, True, True, False]
    assert jaccard._held_in(keys[:0], keys).tolist() == [False] * 3
