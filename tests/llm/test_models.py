"""Learned operators: held-out accuracy, and defined results for odd texts."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest

from tests.llm.rows import odd_texts, stored_documents, table
from tidemark.llm import language, tables, toxicity


def test_forward_sums_all_segmentations():
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b" a", b"bc", b" ab"]
    model = language.Model.start(["x", "y"], np.ones(2) / 2, pieces)
    model.probability[:-1] = np.random.default_rng(0).random((len(pieces), 2))
    p = {piece: row for piece, row in zip(pieces, model.probability, strict=False)}
    word = b" abcab"
    want = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        parts = [word[a:b] for a, b in itertools.pairwise(ends)]
        if all(part in p for part in parts):
            want += np.prod([p[part] for part in parts], axis=0)
    got = model.forward(model.pieces_at(np.frombuffer(word, np.uint8)[None]))[-1][0]
    assert got == pytest.approx(want)


def test_languages_of_held_out_and_odd_texts(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = stored_documents()
    found = tables.document_languages(spark, folder).toPandas().set_index("doc_id")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id")
    held = found[found["held_out"]]
    assert (held["lang_pred"] == truth.loc[held.index, "lang"]).mean() > 0.97

    pieces = language.vocabulary(tables.tokenizer_file("piece_bpe_32k.model"))
    known = table(spark, ["the house is over there", "das Haus ist dort drüben", None, "nobody knows"],
                  lang=["en", "de", "en", None])
    model = language.learn(known, "text", "lang", pieces)
    texts = odd_texts() + ["the house", "das Haus", "12 34 %"]
    rows = language.identify(table(spark, texts, score=["clash"] * len(texts)), "text", model).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    for i, text in enumerate(texts):
        assert (by_id[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    assert [by_id[len(odd_texts()) + i]["lang_pred"] for i in range(2)] == ["en", "de"]
    with pytest.raises(ValueError, match="known language"):
        language.learn(known.limit(0), "text", "lang", pieces)


def test_rare_language_is_learned_from_a_large_table(spark):
    texts = [f"the house number {i} is over there" for i in range(3000)] + ["das Haus ist dort", "noch ein Haus"]
    known = table(spark, texts, lang=["en"] * 3000 + ["de"] * 2)
    model = language.learn(known, "text", "lang", [bytes([b]) for b in range(256)], max_texts=30)
    assert model.languages == ["de", "en"] and (np.ptp(model.probability[:-1], axis=0) > 0.01).all()
    found = language.identify(table(spark, ["das ist ein Haus"]), "text", model).first()
    assert found["lang_pred"] == "de"


def test_subsequence_kernel_tolerates_gaps():
    plain, gapped, doubled, other = toxicity.subsequence_vectors([b"grumpf", b"gr-umpf", b"grummpf", b"flower"])
    assert plain @ plain == pytest.approx(1, abs=0.01)
    assert plain @ gapped > 0.5 and plain @ doubled > 0.5 and plain @ other < 0.1
    # One contiguous and no gapped subsequence: the word "a" between its edges.
    single = toxicity.subsequence_vectors([b"a"])[0]
    assert np.count_nonzero(single) == 1 and math.isclose(single.sum(), 1, rel_tol=1e-5)


def test_toxicity_finds_hidden_insults(spark):
    rng = random.Random(4)
    # "grumpf" and "zwackel" are made-up insults.
    plain = "the quiet river runs past old stone walls and green fields every single morning".split()
    sentence = lambda extra: " ".join(rng.sample(plain, 8) + extra)
    texts = [sentence([]) for _ in range(300)] + [sentence([rng.choice(["grumpf", "zwackel"])]) for _ in range(100)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn(toxicity.labelled_texts(docs, labels))
    new = [sentence([]), sentence(["gru*mpf"]), sentence(["Zwackkel!"]), sentence(["GRUMPF"])] + odd_texts()
    rows = toxicity.score(table(spark, new, score=["clash"] * len(new)), "text", model).collect()
    got = {r["doc_id"]: r["score"] for r in rows}
    assert [got[i] >= 0.3 for i in range(4)] == [False, True, True, True]
    assert len(got) == len(new) and all(0 <= s <= 1 for s in got.values())
    unknown = toxicity.learn(toxicity.labelled_texts(docs, labels.limit(0)))
    assert toxicity.score(docs, "text", unknown).where("score < 0.3").count() == 400


def test_toxicity_of_held_out_documents(spark):
    folder = stored_documents("sf0.1")
    found = tables.document_toxicity(spark, folder).where("held_out").toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas().set_index("doc_id")
    both = found.join(labels, how="inner")
    hits = ((both["predicted"] == 1) & (both["toxic"] == 1)).sum()
    assert hits / (both["toxic"] == 1).sum() > 0.9
    assert hits / (both["predicted"] == 1).sum() > 0.85
