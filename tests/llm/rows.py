"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "an er th ing ou re tion ble st ha on en der sch ung ver lich".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, other scripts, a very long text."""
    rng = random.Random(5)
    long = " ".join(words(rng, 60_000))
    return [None, None, "", "   \n\t ", "one", "one", "ONE", "two words", "été à Zürich", "漢字 かな",
            "tail\x0bof\x0ccontrols\x1cinside\x85here too", "x" * 5000, long, long,
            "a a a a a a a a a a a a a a a a", "line one\nline one\n\nline two\n line one", "🙂 🙂🙂 ok"]


def table(spark, texts: list[str | None], **more):
    """Documents with running ids, plus columns whose names could clash."""
    columns = {"lang": ["en"] * len(texts), "source": ["s"] * len(texts), **more}
    rows = [(i, t, *[c[i] for c in columns.values()]) for i, t in enumerate(texts)]
    fields = "doc_id long, text string, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, fields)


def stored_documents(name: str = "sf0.01") -> str:
    """Folder of a stored table set, from the environment."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, name)):
        pytest.skip("TEST_DATA_DIR does not hold the tables")
    return os.path.join(root, name)
