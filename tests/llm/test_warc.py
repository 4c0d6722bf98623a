"""Exact round trips through archives, also through damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa

from tests.llm.rows import odd_texts
from tidemark.llm import warc
from tidemark.session import scratch_dir


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_round_trip(spark):
    texts = odd_texts() + ["<p>\r\n\r\nWARC/1.1\r\n</p>"] * 3
    rows = [(i, f"https://example.org/{i}\r\nX: y" if i % 5 else None, t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = scratch_dir(spark, "archives")
    warc.write_pages(pages, path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path)
           .withColumn("page_id", warc.page_of("record_id")).withColumn("to", warc.page_of("refers_to")).collect()}
    last = {t or "": i for i, t in enumerate(texts)}
    assert len(got) == len(texts) and not any(r["problem"] for r in got.values())
    for i, t in enumerate(texts):
        r, response = got[i], last[t or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len((t or "").encode()), sha1(t))
        assert (r["record_type"], r["to"]) == (("response", None) if i == response else ("revisit", response))
        assert r["payload"] == ((t or "").encode() if i == response else None)


def test_no_pages(spark):
    path = scratch_dir(spark, "archives")
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def records(n: int) -> list[bytes]:
    texts = [f"page {i} " * (i * 300 + 1) for i in range(n)]
    return [warc._record(i, None, "2026-03-01T00:00:00Z", t.encode(), len(t), sha1(t), None)
            for i, t in enumerate(texts)]


def salvaged(data: bytes) -> list[tuple[int | None, int, int]]:
    """Page id (None for a gap) and place of everything found."""
    found = list(warc.salvage(pa.BufferReader(data)))
    assert all(a.end == b.start or not (a.problem or b.problem) for a, b in zip(found, found[1:]))
    return [(None if r.problem else int(r.headers["warc-record-id"].strip("<>").rpartition(":")[2]), r.start, r.end)
            for r in found]


def test_damage_costs_only_the_damaged_records():
    """The archives are damaged on purpose: overwritten, cut and padded."""
    for packed in (True, False):
        parts = [gzip.compress(r) if packed else r for r in records(8)]
        at = [sum(map(len, parts[:i])) for i in range(9)]
        whole = b"".join(parts)
        assert salvaged(whole) == [(i, at[i], at[i + 1]) for i in range(8)]
        middle = at[3] + len(parts[3]) - 12
        broken = whole[:middle] + bytes(b ^ 255 for b in whole[middle:middle + 6]) + whole[middle + 6:]
        want = [(i if i != 3 else None, at[i], at[i + 1]) for i in range(8)]
        assert salvaged(broken) == want
        assert salvaged(whole[:-5])[-1] == (None, at[7], at[8] - 5)
        noise = b"\x00garbage" * 10
        assert salvaged(noise + whole) == [(None, 0, 80), *[(i, at[i] + 80, at[i + 1] + 80) for i in range(8)]]
        lost = whole[:at[2] + 30] + whole[at[5] - 20:]
        assert [i for i, _, _ in salvaged(lost)] == [0, 1, None, 5, 6, 7]
    assert salvaged(b"") == []


def test_very_long_url_keeps_its_page(spark):
    url = "https://example.org/" + "a" * (2 << 20)
    pages = spark.createDataFrame([(1, url, "<p>one</p>"), (2, "https://example.org/2", "<p>two</p>")],
                                  "page_id long, url string, html string")
    path = scratch_dir(spark, "archives")
    warc.write_pages(pages, path)
    found = warc.read_archives(spark, path).collect()
    assert sorted((r["payload"], len(r["target_uri"]), r["problem"]) for r in found) == [
        (b"<p>one</p>", len(url), None), (b"<p>two</p>", 21, None)]


def test_archive_packed_as_one_gzip_stream():
    made = [gzip.decompress(r) if r[:2] == b"\x1f\x8b" else r for r in records(5)]
    read = lambda data: list(warc.salvage(pa.BufferReader(data)))
    assert [r.block for r in read(gzip.compress(b"".join(made)))] == [r.block for r in read(b"".join(made))]
    made[2] = made[2].replace(b"WARC/1", b"WORC/1")  # corrupted on purpose
    found = read(gzip.compress(b"".join(made)))
    assert [bool(r.problem) for r in found] == [False] * 4 + [True]
