"""The routing stream over several files, with a stop between two of its writes."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import db
from tidemark.sinks.dims import DimStore
from tidemark.streaming import db as db_streams


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def files(root) -> dict[str, float]:
    found = [os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {path: os.path.getmtime(path) for path in found}


def test_readers_see_whole_batches_only(spark, tmp_path, monkeypatch):
    given = data_dir("sf0.001")
    for name in os.listdir(given):
        if name.startswith(("dim_", "route_")):
            shutil.copy(os.path.join(given, name), tmp_path / name)
    changes = spark.read.parquet(f"{given}/db_changes.parquet").orderBy("seq").toPandas()
    os.makedirs(tmp_path / "db_changes.parquet")

    def add(part, name):
        part.to_parquet(tmp_path / "db_changes.parquet" / name, coerce_timestamps="us", index=False)

    tables, base, half = str(tmp_path), str(tmp_path / "base"), len(changes) // 2
    add(changes.iloc[:half], "a.parquet")
    db_streams.run_routing(spark, tables, base)
    read = lambda: (rows(db_streams.routed_changes(spark, base)), rows(db_streams.topic_messages(spark, base)),
                    rows(db_streams.routed_dimension(spark, tables, base, "dim_user_info")))
    first = read()
    add(changes.iloc[half - 20:], "b.parquet")
    update, calls = DimStore.update, []

    def stopped(store, images, version):
        if calls:
            raise RuntimeError("stopped between two stores")
        calls.append(store)
        update(store, images, version)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped between two stores"):
        patch.setattr(DimStore, "update", stopped)
        db_streams.run_routing(spark, tables, base)
    assert calls and read() == first

    db_streams.run_routing(spark, tables, base)
    changed, messages, users = read()
    assert changed == rows(db.base_db_job(spark, given)) and changed != first[0]
    assert messages == rows(db.write_routed(spark, given).select("topic", "value"))
    columns = db.dim_upsert(spark, given).columns
    assert users == rows(db.dim_upsert(spark, given).select(columns))


def test_one_change_leaves_other_files_untouched(spark, tmp_path):
    initial = spark.range(500).select(F.col("id").cast("string"), F.lit("old").alias("name"))
    store = DimStore(spark, str(tmp_path / "store"), initial)
    images = lambda *r: spark.createDataFrame(r, "seq long, data map<string,string>")
    store.update(images(), 0)
    before = files(tmp_path)
    store.update(images((1, {"id": "7", "name": "new"}), (2, {"id": "7", "name": None}), (3, {"id": "900"})), 1)
    after = files(tmp_path)
    assert before.items() <= after.items() and 1 <= len(after) - len(before) <= 2
    got = {r["id"]: r["name"] for r in store.current().collect()}
    assert got == {str(i): "old" for i in range(500)} | {"7": None, "900": None}
    assert store.current(upto=0).where("name = 'old'").count() == 500
    store.update(images((4, {"id": "8", "name": "again"})), 1)
    assert store.published() == [0, 1] and files(tmp_path) == after
