"""Jump hashing against the published algorithm, and the mix's arithmetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_texts, stored_documents, table
from tidemark.llm import mixing, sharding, tables


def published_jump(key: int, shards: int) -> int:
    key %= 2 ** 64
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 100])
def test_jump_equals_published_algorithm(spark, shards):
    keys = [0, 1, -1, 2 ** 63 - 1, -2 ** 63, *range(1000, 1300), *[i * 7919 * 10 ** 12 for i in range(300)]]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = df.select("k", sharding.jump(F.col("k"), shards)["shard"].alias("s")).collect()
    assert [r["s"] for r in got] == [published_jump(r["k"], shards) for r in got]


def test_growing_moves_rows_only_into_the_new_shard(spark):
    df = spark.range(5000).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    now = sharding.assign_shards(df, ["doc_id"], 16, grown_col="grown")
    then = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(df, ["doc_id"], 17).collect()}
    rows = now.collect()
    assert all(r["grown"] == then[r["doc_id"]] for r in rows)
    moved = [r for r in rows if r["grown"] != r["shard"]]
    assert all(r["grown"] == 16 for r in moved) and 150 < len(moved) < 450


def test_slots_are_gapless_with_nulls_and_repeats(spark):
    df = spark.createDataFrame([(None,), (None,), *[(i // 3,) for i in range(900)]], "doc_id long")
    rows = sharding.number_slots(sharding.assign_shards(df, ["doc_id"], 4), ["doc_id"], cells=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 902 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(sharding.assign_shards(df.limit(0), ["doc_id"], 4), ["doc_id"]).count() == 0


def reshared(sizes: dict, weights: dict, most: float) -> dict:
    """Targets by resharing the excess again and again."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 500, None: 3}, {"a": 5}, {"a": 0, "b": 0}, {"a": 0, "b": 7, "é": 90, "z": 1},
    {f"s{i:02}": (i * 37) % 101 for i in range(30)}])
def test_targets_equal_repeated_resharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    rows = mixing.target_rates(mixing.cycling_weights(df, (1.0, 2.0, 3.0)), 3.0).collect()
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = reshared(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3.0)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["rate"] == pytest.approx(want[r["source"]] / sizes[r["source"]] if sizes[r["source"]] else 0)


def test_copies_follow_rates(spark):
    df = table(spark, ["w w w"] * 4000 + odd_texts(), source=["x"] * 3000 + ["y"] * 1000 + [None] * len(odd_texts()),
               target=["clash"] * (4000 + len(odd_texts())))
    sizes = mixing.source_sizes(df, "source", mixing.word_count(F.col("text")))
    rates = mixing.target_rates(mixing.cycling_weights(sizes, (1.0, 2.0, 3.0)), 3.0)
    mixed = mixing.with_copies(df, rates, "source", ["doc_id"])
    rows = mixed.collect()
    assert Counter(r["copies"] for r in mixed.collect()) == Counter(r["copies"] for r in rows)
    for source in ("x", "y"):
        own = [r for r in rows if r["source"] == source]
        assert 3 * sum(r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
    repeated = mixing.repeat_rows(df, rates, "source", ["doc_id"])
    assert repeated.columns == df.columns
    assert Counter(r["doc_id"] for r in repeated.collect()) == Counter(r["doc_id"] for r in rows for _ in range(r["copies"]))


def test_whole_tables(spark):
    folder = stored_documents()
    shards = tables.document_shards(spark, folder).collect()
    assert len(shards) == len({(r["shard"], r["slot"]) for r in shards})
    mixed = tables.mixed_documents(spark, folder).toPandas()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    assert mixed["taken"].sum() == pytest.approx(mixed["size"].sum(), rel=0.1)
