"""Secrets in text: regular expressions behind a trigram index.

From every rule a Boolean query over trigrams is derived: which three-byte
strings a text must hold for the rule to match at all. Blocks of documents are
indexed by those trigrams, the lists are intersected and united as the query
says, and only the texts left are matched. A rule that can match without any
fixed trigram is matched against every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import Block, blocks

try:
    from re import _constants as sre, _parser as sre_parser
except ImportError:  # Python before 3.11
    import sre_constants as sre
    import sre_parse as sre_parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has ``least``
    characters or more; matches that do not count still use up their text."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text)
                if m.end(self.group) - m.start(self.group) >= self.least]


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              least=6, group=2, flags=re.ASCII | re.IGNORECASE)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=20)
HEX = Rule("hex", r"[0-9a-f]{24,}")

STANDARD_RULES = (
    ASSIGN, ACCESS, HEX,
    # Fixed formats that issuers publish for their keys.
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
)

# A query is None (any text), a trigram, or ("and" | "or", parts).
Query = None | str | tuple


def _join(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _spelled(strings: list[str]) -> Query:
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in strings])


def _analyse(nodes) -> tuple[list[str] | None, Query]:
    """All strings that parsed nodes can match, if few, and the query implied."""
    run, complete, queries = [""], True, []
    for op, value in nodes:
        strings, query = None, None
        if op is sre.LITERAL and value < 128:
            strings = [chr(value).lower()]
        elif op is sre.IN and len(value) <= 8 and all(o is sre.LITERAL and v < 128 for o, v in value):
            strings = sorted({chr(v).lower() for _, v in value})
        elif op is sre.SUBPATTERN:
            strings, query = _analyse(value[3])
        elif op is sre.BRANCH:
            parts = [_analyse(p) for p in value[1]]
            strings = None if None in [p[0] for p in parts] else [s for p in parts for s in p[0]]
            query = _join("or", [p[1] for p in parts])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            once, query = _analyse(value[2])
            if value[:2] == (0, 1) and once is not None:
                strings = ["", *once]
            if value[0] == 0:
                query = None
        if strings is not None and len(run) * len(strings) <= 64:
            run = [a + b for a in run for b in strings]
            continue
        queries += [_spelled(run), query]
        run, complete = [""], False
    queries.append(_spelled(run))
    return (run if complete else None), _join("and", queries)


def trigram_query(pattern: str) -> Query:
    """What lower-cased trigrams a text must hold for ``pattern`` to match."""
    return _analyse(sre_parser.parse(pattern))[1]


def _trigrams(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """For a block of texts, which of them hold each of some trigrams."""

    def __init__(self, block: Block, trigrams: list[str]):
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        data = lower[block.data].astype(np.int32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        wanted = np.array(sorted(int.from_bytes(t.encode(), "big") for t in trigrams), np.int32)
        slot = np.zeros(1 << 24, np.uint8) if len(wanted) < 255 else np.zeros(1 << 24, np.int32)
        slot[wanted] = np.arange(1, len(wanted) + 1)
        which = slot[codes]
        at = np.flatnonzero(which)
        text = np.searchsorted(block.bounds, at, "right") - 1
        inside = at + 3 <= block.bounds[text + 1]
        self.size = len(block)
        self.postings = {int(w): np.zeros(0, np.int64) for w in wanted}
        pairs = np.unique(which[at[inside]].astype(np.int64) * self.size + text[inside])
        for i, code in enumerate(wanted):
            low, high = np.searchsorted(pairs, [(i + 1) * self.size, (i + 2) * self.size])
            self.postings[int(code)] = pairs[low:high] - (i + 1) * self.size

    def candidates(self, query: Query) -> np.ndarray:
        """Sorted places of the texts that the query admits."""
        if query is None:
            return np.arange(self.size)
        if isinstance(query, str):
            return self.postings[int.from_bytes(query.encode(), "big")]
        parts = sorted((self.candidates(p) for p in query[1]), key=len)
        if query[0] == "or":
            return np.unique(np.concatenate(parts))
        found = parts[0]
        for p in parts[1:]:
            found = np.intersect1d(found, p, assume_unique=True)
        return found


def find_secrets(df: DataFrame, text: str, rules: tuple[Rule, ...] = STANDARD_RULES, *,
                 to: str = "secrets") -> DataFrame:
    """Replace the text column by ``to``: an array of ``(kind, start, end)``.

    Positions count code points, the end is exclusive. Spans are ordered by
    start, then by the rules' order. Null and empty texts have none. A column
    of ``df`` named like ``to`` is replaced.
    """
    rest = [c for c in df.columns if c not in (text, to)]
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted(set().union(*map(_trigrams, queries)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for block in blocks(batch.column(len(rest))):
                index = TrigramIndex(block, trigrams)
                texts = batch.column(len(rest)).slice(block.first, len(block))
                found: dict[int, list] = {}
                for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                    for i in index.candidates(query):
                        for start, end in rule.spans(texts[int(i)].as_py() or ""):
                            found.setdefault(int(i), []).append((start, order, end))
                spans = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(found.get(i, []))]
                         for i in range(len(block))]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(block.first, len(block)) for c in range(len(rest))],
                     pa.array(spans, kind)], names=[*rest, to])

    narrow = df.select(*[F.col(f"`{c}`") for c in rest], F.col(text).alias("__text"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
                       + [f"`{to}` array<struct<kind:string,start:long,end:long>>"])
    return narrow.mapInArrow(scan, fields)
