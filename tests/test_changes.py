"""Change-record queries against a brute-force Python version that reads
every record with Python's JSON reader (numbers kept as written)."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from tests.conftest import data_dir
from tidemark.operators import cdc, dims
from tidemark.plans import db


class Num(str):
    pass


def load(text):
    try:
        return json.loads(text, parse_int=Num, parse_float=Num)
    except (ValueError, TypeError):
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def raw_changes(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/db_changes.parquet").drop_duplicates("seq")
    out = []
    for r in df.itertuples(index=False):
        rec = load(r.value)
        if rec is None:
            continue
        parts = r.topic.split(".")
        op = rec.get("op") if isinstance(rec, dict) else None
        low = op.lower() if isinstance(op, str) else None
        type_ = {"c": "insert", "r": "insert", "u": "update", "d": "delete"}.get(low, low)
        img = {k: (rec.get(k) if isinstance(rec, dict) and isinstance(rec.get(k), dict) else {})
               for k in ("before", "after")}
        out.append(dict(seq=r.seq, database=parts[1] if len(parts) > 1 else "",
                        table_name=parts[2] if len(parts) > 2 else "", type=type_,
                        before={k: text(v) for k, v in img["before"].items()},
                        after={k: text(v) for k, v in img["after"].items()},
                        raw_after=img["after"]))
    return out


def current_rules(tables_dir):
    rules = pd.read_parquet(f"{tables_dir}/route_rules.parquet").sort_values("rule_seq")
    latest = {}
    for r in rules.itertuples(index=False):
        latest[(r.source_table, r.operate_type)] = r
    return {k: r for k, r in latest.items() if r.op != "d"}


def routed(tables_dir):
    rules = current_rules(tables_dir)
    out = []
    for c in raw_changes(tables_dir):
        if c["type"] == "delete" or c["database"] != "shop":
            continue
        rule = rules.get((c["table_name"], c["type"]))
        if rule is None or rule.sink_type not in ("kafka", "hbase"):
            continue
        keep = rule.sink_columns.split(",")
        out.append(dict(seq=c["seq"], sink_type=rule.sink_type, sink_table=rule.sink_table,
                        data={k: v for k, v in c["after"].items() if k in keep},
                        raw={k: v for k, v in c["raw_after"].items() if k in keep}))
    return out


def as_dict(m):
    return dict(m) if m is not None else {}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_normalize_cdc_keeps_number_text(spark, table_set):
    tables_dir = data_dir(table_set)
    got = {r.seq: r for r in db.normalize_cdc(spark, tables_dir).collect()}
    want = raw_changes(tables_dir)
    assert len(got) == len(want)
    for w in want:
        g = got[w["seq"]]
        assert (g.database, g.table_name, g.type) == (w["database"], w["table_name"], w["type"])
        assert as_dict(g.before) == w["before"] and as_dict(g.after) == w["after"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_base_db_job_routes_like_the_rules_say(spark, table_set):
    tables_dir = data_dir(table_set)
    got = sorted((r.seq, r.sink_type, r.sink_table, tuple(sorted(as_dict(r.data).items())))
                 for r in db.base_db_job(spark, tables_dir).collect())
    want = sorted((w["seq"], w["sink_type"], w["sink_table"], tuple(sorted(w["data"].items())))
                  for w in routed(tables_dir))
    assert got == want


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_write_routed_values_parse_back_to_the_image(spark, table_set):
    tables_dir = data_dir(table_set)
    want = {w["seq"]: (w["sink_table"], w["raw"]) for w in routed(tables_dir)
            if w["sink_type"] == "kafka"}
    got = db.write_routed(spark, tables_dir).collect()
    assert len(got) == len(want)
    for r in got:
        topic, raw = want[r.seq]
        parsed = load(r.value)
        assert r.topic == topic
        assert parsed == raw
        assert {k: type(v) for k, v in parsed.items()} == {k: type(v) for k, v in raw.items()}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_dim_upsert_applies_images_in_seq_order(spark, table_set):
    tables_dir = data_dir(table_set)
    store = {r["id"]: dict(r) for r in
             pd.read_parquet(f"{tables_dir}/dim_user_info.parquet").to_dict("records")}
    columns = list(next(iter(store.values())).keys())
    for w in sorted(routed(tables_dir), key=lambda w: w["seq"]):
        if w["sink_type"] != "hbase" or w["sink_table"] != "dim_user_info":
            continue
        key = w["data"].get("id")
        if key is None:
            continue
        row = store.setdefault(key, {c: None for c in columns} | {"id": key})
        row.update({k: v for k, v in w["data"].items() if k in columns})
    got = {r.id: r.asDict() for r in db.dim_upsert(spark, tables_dir).collect()}
    assert got.keys() == store.keys()
    for key, row in store.items():
        assert got[key] == {c: (None if pd.isna(row[c]) else row[c]) for c in columns}


def test_images_are_read_once(spark):
    """An upsert's filters don't make a change's image be read a second time."""
    value = json.dumps({"op": "u", "after": {"id": 7, "name": "made up"}})
    changes = spark.createDataFrame([(1, "x.shop.user_info", value)], "seq bigint, topic string, value string")
    rules = spark.createDataFrame(
        [(1, "r", "user_info", "update", "hbase", "dim_user_info", "id,name", "id")],
        "rule_seq bigint, op string, source_table string, operate_type string, sink_type string, sink_table string,"
        "sink_columns string, sink_pk string")
    images = cdc.routed_rows(cdc.route_changes(cdc.parse_changes(changes), rules)).filter("sink_type = 'hbase'")
    store = dims.dim_upsert(spark.createDataFrame([("7", "old")], "id string, name string"), images, ("id", "name"))
    assert [tuple(r) for r in store.collect()] == [("7", "made up")]
    assert store._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
