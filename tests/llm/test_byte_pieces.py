"""Byte-level encoding against the tiktoken library, and the way back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tests.llm.rows import odd_texts, stored_documents, table
from tidemark.llm import byte_pieces, tables
from tidemark.llm.token_counts import PRE_TOKEN


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pieces.read_ranks(tables.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def library(ranks):
    return tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


def test_every_token_encodes_to_itself(ranks):
    encoder = byte_pieces.Encoder(ranks)
    encoder.start()
    data, starts, sizes = encoder.byte_table()
    assert all(data[starts[i]:starts[i] + sizes[i]].tobytes() == token for token, i in ranks.items())


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    rng = random.Random(4)
    texts = odd_texts() + ["<|endoftext|> it's  \r\n\t x", "\x00\x01\x7f\u0085 ", "a" * 70_000,
                           "".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)]))
                                   for _ in range(5000))]
    df = table(spark, texts, ids=["clash"] * len(texts), decoded=["clash"] * len(texts))
    encoded = byte_pieces.encode(df, "text", ranks)
    want = [library(ranks).encode_ordinary(t or "") for t in texts]
    assert [r["ids"] for r in encoded.orderBy("doc_id").collect()] == want
    back = byte_pieces.decode(encoded, "ids", ranks).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]) for r in back] == [(t or "").encode() for t in texts]
    assert back[0]["lang"] == "en"
    assert byte_pieces.encode(df.limit(0), "text", ranks).count() == 0


def test_lists_with_gaps_decode(spark, ranks):
    one = ranks[b"a"]
    df = spark.createDataFrame([(1, None), (2, []), (3, [one, None, one]), (4, [-5, one, 10 ** 6])],
                               "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["decoded"] for r in byte_pieces.decode(df, "ids", ranks).collect()}
    assert found == {1: None, 2: b"", 3: b"aa", 4: b"a"}


def test_a_vocabulary_needs_every_byte():
    with pytest.raises(ValueError):
        byte_pieces.build_model({b"a": 0})


def test_stored_documents_digests(spark, ranks):
    import hashlib

    folder = stored_documents("sf0.01")
    encode = library(ranks).encode_ordinary
    want = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = encode(r["text"] or "")
        want[r["doc_id"]] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256((r["text"] or "").encode()).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:] for r in tables.encoded_documents(spark, folder).collect()}
    assert got == want
