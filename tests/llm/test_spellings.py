"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.rows import odd_texts, table
from tidemark.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(words: list[str], dominance: int = 10) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    forms, out = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        good = near and -near[0][0] >= dominance * n
        forms[w] = near[0][1] if good else None
        out[w] = (n, len(near), -near[0][0] if good else None)
    for w, rest in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *rest)
    return out


def misspelled_words(rng: random.Random) -> list[str]:
    letters = "abcdeéßÿ"
    words = []
    for _ in range(40):
        base = "".join(rng.choices(letters, k=rng.randint(7, 12)))
        words += [base] * rng.choice([2, 30, 900])
        for _ in range(6):
            at, kind = rng.randrange(len(base)), rng.randrange(3)
            edited = base[:at] + ("" if kind == 0 else rng.choice(letters)) + base[at + (kind < 2):]
            words += [edited] * rng.choice([1, 2, 3, 40])
    return words


def test_groups_equal_brute_force(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefgh", k=3000))
    words = misspelled_words(rng) + [None, None, "", "", "short", "short", long, long, long[1:], long[1:],
                                     "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaaaaaaa"]
    words += ["chainabc"] * 500 + ["chainabd"] * 40 + ["chainabde"] * 3
    df = spark.createDataFrame([(w, "clash") for w in words], "word string, n string")
    got = {r["word"]: tuple(r)[1:] for r in spellings.group_spellings(df).collect()}
    want = {w: (form, root, n, near, form_n) for w, (form, root, n, near, form_n) in brute_force(words).items()}
    assert got == want
    assert any(w[0] and w[1] != w[0] for w in want.values())
    assert spellings.group_spellings(df.limit(0)).count() == 0


def test_words_are_maximal_runs(spark):
    texts = [*odd_texts(), "Straßenbahn-ÉCLAIRAGE x" + "Y" * 6 + " naïveté×÷abc Łódźabcdefg abcdefg7hijklmn"]
    found = spellings.find_words(table(spark, texts, word=["clash"] * len(texts)), "text")
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    want = Counter((i, lower(w)) for i, t in enumerate(texts)
                   for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert Counter((r["doc_id"], r["word"]) for r in found.collect()) == want
