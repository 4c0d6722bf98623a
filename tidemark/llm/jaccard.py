"""Near-duplicate documents: exact Jaccard join on word shingles.

A document's set is its distinct shingles of five consecutive words. Two
documents link when their sets' similarity reaches the threshold; linked
documents form components.

1. One pass hashes the shingles. Documents with equal sets become one class.
2. Each class posts the first shingles of its set in an order shared by all
   (rare shingles before widespread ones). Two classes that reach the threshold
   share a number of posted shingles that follows from their sizes. Shingles
   posted by the same classes become one inverted list with a weight; near
   copies have most of their shingles in few such lists.
3. A query class searches its inverted lists for the classes that reach this
   number (T-occurrence search by DivideSkip): short lists are merged, long ones
   only probed. Whole sets are compared only for what the search returns.
4. Queries go on until, in every list, all classes outside one component have
   been queried. Members of a component need no links among themselves, so a
   large group of near copies costs a few queries, not all its pairs, and no
   two components can hide a link from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import merge_labels
from tidemark.llm.textblocks import ASCII_SPACE, blocks, find_words, hash_words, mix, windows
from tidemark.sinks.staging import stage, unstage

WIDTH = 5
# Similarity of at least 3/4, as a fraction so that the test is exact.
THRESHOLD = (3, 4)
# Widespread shingles kept for the order; they only steer speed, not results.
MAX_WIDESPREAD = 1 << 17
# Rounds with one query per list, before every query left is asked at once.
SINGLE_QUERY_ROUNDS = 2
MAX_FILTER_BITS = 1 << 27
# Classes that a task remembers, to pass on one copy of each, before it starts afresh.
REMEMBERED = 1 << 17
# Tasks over which the classes that post one widespread shingle are spread.
SPREAD = 64
# Longer inverted lists are searched in parts, each holding some of the classes.
PART_ROWS = 1 << 15


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, sorted distinct shingle hashes, set sizes.

    A text of fewer words has its whole word sequence as its only shingle.
    The three highest bits of a hash are left free.
    """
    for block in blocks(texts):
        words = find_words(block, ~ASCII_SPACE)
        hashes = hash_words(block, words, lower=True)
        at, n = words.bounds[:-1], words.counts
        runs = windows(hashes, width)
        made = np.maximum(n - width + 1, 0)
        short = (n > 0) & (n < width)
        made[short] = 1
        ends = np.cumsum(made)
        starts = ends - made
        flat = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
        long = np.repeat(~short, made)
        source = np.arange(len(flat)) - np.repeat(starts - at, made)
        flat[long] = runs[source[long]]
        for i in np.flatnonzero(short):
            padded = np.zeros(width, np.uint64)
            padded[:n[i]] = hashes[at[i]:at[i] + n[i]]
            flat[starts[i]] = windows(padded, width)[0]
        flat >>= np.uint64(3)
        for a, b in zip(starts, ends, strict=True):
            flat[a:b].sort()
        fresh = np.ones(len(flat), bool)
        fresh[1:] = flat[1:] != flat[:-1]
        fresh[starts[made > 0]] = True
        sizes = np.add.reduceat(fresh.astype(np.int64), starts[made > 0]) if made.any() else np.zeros(0, np.int64)
        counts = np.zeros(len(n), np.int64)
        counts[made > 0] = sizes
        yield block.first, flat[fresh], counts


def widespread_shingles(docs: DataFrame, text: str, limit: int = MAX_WIDESPREAD) -> np.ndarray:
    """Hashes of the shingles that the most documents hold, sorted.

    Each task reports shingles that it met in several of its documents; the
    counts are added up over all documents and the ``limit`` highest kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(parts: list[np.ndarray], tallies: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            keys, inverse = np.unique(np.concatenate(parts), return_inverse=True)
            return keys, np.bincount(inverse, np.concatenate(tallies), len(keys)).astype(np.int64)

        keys, tally = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, flat, _ in shingle_sets(batch.column(0)):
                flat.sort()
                edge = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1], True][:len(flat) + 1])
                n = np.diff(edge)
                keys, tally = repeated([keys, flat[edge[:-1]][n > 1]], [tally, n[n > 1]])
        top = np.argsort(-tally, kind="stable")[:limit]
        yield pa.RecordBatch.from_arrays([pa.array(keys[top].astype(np.int64)), pa.array(tally[top])],
                                         names=["shingle", "n"])

    found = docs.select(text).mapInArrow(count, "shingle long, n long")
    top = (found.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > 3)
           .orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").toPandas())
    return np.sort(top["shingle"].to_numpy(np.int64)).astype(np.uint64)


def set_classes(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One 64-bit number per set, equal for equal sets; null for empty ones."""
    held = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if len(held):
        out[held] = np.add.reduceat(mix(flat + np.uint64(1)), (np.cumsum(sizes) - sizes)[held])
    return pa.array(mix(out + sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0)


def prefix_length(sizes: np.ndarray) -> np.ndarray:
    """How many of a set's first shingles a similar set can't all lack."""
    num, den = THRESHOLD
    return np.where(sizes > 0, sizes - -(-sizes * num // den) + 1, 0)


def signatures(docs: DataFrame, text: str, *, size: str = "n_shingles", cls: str = "cls") -> DataFrame:
    """Replace the text column by the number of shingles and the set's class.

    Texts that are null or have no word have 0 shingles and a null class.
    """
    rest = [c for c in docs.columns if c not in (text, size, cls)]
    narrow = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, flat, sizes in shingle_sets(batch.column(len(rest))):
                kept = [batch.column(c).slice(first, len(sizes)) for c in range(len(rest))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes), set_classes(flat, sizes)],
                                                 names=[*rest, size, cls])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
    return narrow.mapInArrow(run, ", ".join([*fields, f"`{size}` long", f"`{cls}` long"]))


class _Seen:
    """Tells which classes a task meets for the first time.

    It forgets them all when they become too many, so now and then one comes
    again.
    """

    def __init__(self) -> None:
        self.known: set[int] = set()

    def new(self, cls: pa.Array) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = []
        for i, c in enumerate(cls.to_pylist()):
            if c is not None and c not in self.known:
                self.known.add(c)
                fresh.append(i)
        return np.array(fresh, np.int64)


def _held_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _postings(widespread: np.ndarray):
    """Arrow function: ``(token, cls)`` for the first shingles of each set.

    Tokens of widespread shingles are negative.
    """
    top = np.uint64(1 << 63)
    maybe = np.zeros(1 << 20, bool)
    maybe[widespread >> np.uint64(41)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for batch in batches:
            for _, flat, sizes in shingle_sets(batch.column(0)):
                cls = set_classes(flat, sizes)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                common = np.flatnonzero(maybe[flat >> np.uint64(41)])
                common = common[_held_in(widespread, flat[common])]
                flat[common] |= top
                for i in np.unique(np.searchsorted(ends, common, "right")):
                    flat[starts[i]:ends[i]].sort()
                fresh = seen.new(cls)
                wanted = prefix_length(sizes[fresh])
                take = np.arange(int(wanted.sum())) + np.repeat(starts[fresh] - (np.cumsum(wanted) - wanted), wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[take].view(np.int64)), cls.take(pa.array(np.repeat(fresh, wanted)))],
                    names=["token", "cls"])

    return run


def inverted_lists(texts: DataFrame) -> DataFrame:
    """``(list, weight, cls)``: classes that post the same shingles.

    A list stands for ``weight`` shingles, all posted by exactly its classes.
    Shingles that only one class posts are left out.
    """
    # A widespread shingle may be posted by a large share of all classes.
    part = F.when(F.col("token") < 0, F.pmod(F.col("cls"), F.lit(SPREAD))).otherwise(0)
    token = Window.partitionBy("token", "__part")
    posted = (texts.mapInArrow(_postings(widespread_shingles(texts, "text")), "token long, cls long")
              .withColumn("__part", part)
              .withColumns({"__first": F.min("cls").over(token), "__last": F.max("cls").over(token)}))
    shared = stage(posted.where("__first < __last or token < 0").select("token", "cls").distinct(), "shingle-posted")
    alike = (shared.groupBy("token")
             .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("cls")).alias("x"),
                  F.bit_xor(F.xxhash64("cls", F.lit(1))).alias("y")).where("n > 1")
             .groupBy("n", "x", "y").agg(F.min("token").alias("token"), F.count(F.lit(1)).alias("weight")))
    lists = stage(shared.join(alike.select("token", "weight"), "token")
                  .select(F.col("token").alias("list"), "weight", "cls"), "shingle-lists")
    unstage(shared)
    return lists


def _least_shared(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How many posted shingles similar sets of sizes ``n`` and ``m`` share.

    All common shingles up to the point where the first of the two postings
    ends are posted for both; beyond it, that set has one less than
    ``num/den`` of its size left.
    """
    num, den = THRESHOLD
    needed = -(-(n + m) * num // (num + den))
    return np.maximum(needed + (-np.maximum(n, m) * num // den) + 1, 1)


def t_occurrence(lists: list[np.ndarray], weights: np.ndarray, needed: list[np.ndarray]) -> np.ndarray:
    """Ids whose ``lists`` have a total weight of at least what the id needs.

    ``lists`` are sorted ids; ``needed`` gives each entry's threshold, which is
    the same wherever an id occurs. DivideSkip: the longest lists are set aside.
    An id must reach its threshold less their weight in the short lists; only ids
    that do are then looked up in the long lists by binary search.
    """
    least = min(int(n.min()) for n in needed)
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    aside = 0
    # Probing pays while a list is long; the weight set aside must stay below every threshold.
    reserve = 0
    while aside < len(order) - 1:
        longest = order[-1 - aside]
        if len(lists[longest]) < 16 or reserve + weights[longest] >= least:
            break
        reserve += int(weights[longest])
        aside += 1
    short, long = order[:len(order) - aside], order[len(order) - aside:]
    flat = np.concatenate([lists[i] for i in short])
    # The lists are sorted runs, which a stable sort merges.
    merge = np.argsort(flat, kind="stable")
    flat = flat[merge]
    edge = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    ids, wanted = flat[edge], np.concatenate([needed[i] for i in short])[merge[edge]]
    found = np.add.reduceat(np.repeat(weights[short], [len(lists[i]) for i in short])[merge], edge)
    for i in long:
        able = found + reserve >= wanted
        ids, wanted, found = ids[able], wanted[able], found[able]
        at = np.minimum(np.searchsorted(lists[i], ids), len(lists[i]) - 1)
        found = found + weights[i] * (lists[i][at] == ids)
        reserve -= int(weights[i])
    return ids[found >= wanted]


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut where the first ``keys`` columns change, so that no group of
    rows is split, with the bounds of the groups."""
    def starts(batch: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(len(batch), bool)
        new[:1] = True
        for k in range(keys):
            column = batch.column(k).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    held = None
    for batch in batches:
        if not len(batch):
            continue
        whole = batch if held is None else pa.concat_batches([held, batch])
        at = starts(whole)
        if at[-1]:
            yield whole.slice(0, at[-1]), at
        held = whole.slice(at[-1])
    if held is not None:
        yield held, np.array([0, len(held)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates ``(query, part, cls)`` from each query's inverted lists.

    Rows are ``query, part, size, weight, cls, n``, sorted by the first two: one
    per list, whose classes and their sizes are the last two columns.
    """
    for batch, bounds in _whole_groups(batches, 2):
        query, part, size, weight = [batch.column(c).to_numpy() for c in range(4)]
        ends = batch.column(4).offsets.to_numpy()
        cls = batch.column(4).values.to_numpy()
        needed = _least_shared(batch.column(5).flatten().to_numpy().astype(np.int64),
                               np.repeat(size, np.diff(ends)))
        hits, rows = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            cuts = ends[a + 1:b]
            hits.append(t_occurrence(np.split(cls[ends[a]:ends[b]], cuts - ends[a]), weight[a:b],
                                     np.split(needed[ends[a] - ends[0]:ends[b] - ends[0]], cuts - ends[a])))
            rows.append(np.full(len(hits[-1]), a))
        if hits:
            row = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays([pa.array(query[row]), pa.array(part[row]), pa.array(np.concatenate(hits))],
                                             names=["query", "part", "cls"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` between queries and their candidates, by whole sets.

    Rows are ``query, part, lead, cls, text``, sorted by the first two and with
    the query's own text first. Only that text's set is kept between blocks.
    """
    num, den = THRESHOLD
    key, lead = None, np.zeros(0, np.uint64)
    for batch in batches:
        query, part, cls = [batch.column(c).to_numpy() for c in (0, 1, 3)]
        own = batch.column(2).to_numpy(zero_copy_only=False)
        for first, flat, sizes in shingle_sets(batch.column(4)):
            ends = np.cumsum(sizes)
            q, p = query[first:first + len(sizes)], part[first:first + len(sizes)]
            edge = np.flatnonzero(np.r_[True, (q[1:] != q[:-1]) | (p[1:] != p[:-1])])
            found = []
            for a, b in zip(edge, np.r_[edge[1:], len(sizes)], strict=True):
                if (q[a], p[a]) != key:
                    key, lead = (q[a], p[a]), flat[ends[a] - sizes[a]:ends[a]].copy()
                    a += 1
                if a < b:
                    begin = ends[a] - sizes[a]
                    others = flat[begin:ends[b - 1]]
                    at = np.minimum(np.searchsorted(lead, others), len(lead) - 1)
                    shared = np.add.reduceat((lead[at] == others).astype(np.int64), ends[a:b] - sizes[a:b] - begin)
                    found.append(a + np.flatnonzero(shared * den >= (sizes[a:b] + len(lead) - shared) * num))
            rows = first + np.concatenate(found) if found else np.zeros(0, np.int64)
            rows = rows[~own[rows]]
            yield pa.RecordBatch.from_arrays([pa.array(query[rows]), pa.array(cls[rows])], names=["a", "b"])


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bit per possible value of a key modulo their number, set where keys exist.

    Some 128 bits per key keep the filter sharp. Its size is bounded; past the
    bound it only lets more keys through.
    """
    bits = min(max(1 << (128 * keys.count()).bit_length(), 1 << 16), MAX_FILTER_BITS)
    place = F.pmod(F.col(key), F.lit(bits))
    words = (keys.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _wanted_texts(found: np.ndarray):
    """Arrow function: ``(text_key, text)`` where the filter has the key, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for batch in batches:
            place = batch.column(0).to_numpy() % (8 * len(found))
            batch = batch.take(pa.array(np.flatnonzero(found[place >> 3] >> (place & 7).astype(np.uint8) & 1)))
            yield batch.take(pa.array(seen.new(batch.column(0))))

    return run


def _next_queries(lists: DataFrame, labels: DataFrame, all_left: bool) -> DataFrame:
    """``lists`` with their classes' components and the queries to ask now.

    In each list the component with the most classes may stay unasked. A class
    that is asked for one list is asked for all of its lists. A list without
    classes left to ask is done for good, and classes whose lists are all done
    are left out.
    """
    named = (lists.join(labels, "cls", "left")
             .withColumn("comp", F.coalesce("comp", "cls"))
             .repartition("list"))  # one shuffle for both windows over lists
    same = Window.partitionBy("list", "comp")
    whole = Window.partitionBy("list")
    ranked = (named.withColumn("__members", F.count(F.lit(1)).over(same))
              .withColumn("__main", F.max(F.struct("__members", "comp")).over(whole)["comp"])
              .withColumn("__open", ~F.col("done") & ~F.col("asked") & (F.col("comp") != F.col("__main"))))
    first = F.min(F.when(F.col("__open"), F.col("cls"))).over(whole)
    lists_of = Window.partitionBy("cls")
    leads = F.sum(F.when(F.col("cls") == F.col("__first"), 1).otherwise(0)).over(lists_of)
    opens = F.sum(F.col("__open").cast("int")).over(lists_of)
    # One class leads most lists of a group of copies; the few that lack it wait for a later turn.
    ask = opens > 0 if all_left else (opens > 0) & (2 * leads >= opens)
    return (ranked.withColumn("__first", first).withColumn("done", F.col("__first").isNull())
            .withColumn("ask", ask).withColumn("__left", F.max(~F.col("done")).over(lists_of)).where("__left")
            .select("list", "weight", "cls", "n", "comp", "asked", "done", "ask"))


def _links(asked: DataFrame, texts: DataFrame, classes: DataFrame, parts: int) -> DataFrame:
    """Search the inverted lists of every asked class for similar classes of
    other components.

    Texts are read again only for the classes that the search returns.
    """
    num, den = THRESHOLD
    index = (asked.withColumn("part", F.pmod(F.col("cls"), F.lit(parts))).groupBy("list", "part")
             .agg(F.first("weight").alias("weight"), F.sort_array(F.collect_list(F.struct("cls", "n", "comp"))).alias("members")))
    queries = asked.where("ask").select("list", F.col("cls").alias("query"), F.col("n").alias("size"), "comp")
    able = F.filter("members", lambda m: (m["comp"] != F.col("comp"))
                    & (F.least(m["n"], "size") * den >= F.greatest(m["n"], "size") * num))
    lists = (index.join(queries, "list").withColumn("members", able).where("size(members) > 0")
             .select("query", "part", "size", "weight", F.col("members.cls").alias("cls"),
                     F.col("members.n").cast("array<int>").alias("n")))
    found = stage(lists.repartition("query", "part").sortWithinPartitions("query", "part")
                  .mapInArrow(_search, "query long, part long, cls long"), "shingle-candidates")
    wanted = (found.select("query", "part", F.lit(False).alias("lead"), "cls")
              .unionByName(found.select("query", "part", F.lit(True).alias("lead"), F.col("query").alias("cls")).distinct()))
    keys = stage(wanted.select("cls").distinct().join(classes, "cls").select("cls", "text_key"), "shingle-keys")
    held = (texts.mapInArrow(_wanted_texts(key_filter(keys, "text_key")), "text_key long, text string")
            .join(keys, "text_key").dropDuplicates(["cls"]))
    return (wanted.join(held, "cls").select("query", "part", "lead", "cls", "text").repartition("query", "part")
            .sortWithinPartitions("query", "part", F.desc("lead")).mapInArrow(_compare, "a long, b long"))


def linked_classes(docs: DataFrame, text: str, classes: DataFrame) -> DataFrame:
    """``(cls, comp)``: the component of each class that may have links.

    ``classes`` has ``(cls, n, text_key)``, each class of ``docs`` once, with its
    size and the ``xxhash64`` of one of its texts. Classes that are missing from
    the result have no links.
    """
    texts = docs.select(F.xxhash64(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text"))
    lists = inverted_lists(texts.select("text"))
    longest = lists.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    involved = stage(lists.select("cls").distinct().join(classes, "cls"), "shingle-classes")
    turns = lists.join(involved.select("cls", "n"), "cls").withColumns({"asked": F.lit(False), "done": F.lit(False)})
    labels = involved.select("cls", F.col("cls").alias("comp"))
    before = None
    for turn in range(SINGLE_QUERY_ROUNDS + 1):
        asked = stage(_next_queries(turns, labels, turn == SINGLE_QUERY_ROUNDS), "shingle-queries")
        if before is not None:
            unstage(before)
        before = asked
        if not asked.where("ask").head(1):
            break
        labels = merge_labels(labels, _links(asked, texts, involved, 1 + longest // PART_ROWS))
        turns = asked.select("list", "weight", "cls", "n", "done", (F.col("asked") | F.col("ask")).alias("asked"))
    unstage(lists)
    return labels


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable over links, the document
    itself included. Texts that are null or have no word have no shingles,
    link with nothing and keep their own id. Repeated rows are equal sets and
    so share a component. Ids may be null; such a row takes its component's
    smallest id, or null if there is none.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stage(signatures(named.withColumn("text_key", F.xxhash64("text")), "text"), "shingle-signatures")
    classes = stage(signed.where("cls is not null").groupBy("cls")
                    .agg(F.first("n_shingles").alias("n"), F.min("text_key").alias("text_key"),
                         F.min("doc_id").alias("least")), "shingle-sizes")
    labels = linked_classes(named, "text", classes.select("cls", "n", "text_key"))
    of_class = classes.join(labels, "cls", "left").withColumn("comp", F.coalesce("comp", "cls"))
    of_comp = of_class.groupBy("comp").agg(F.min("least").alias("component_id"))
    smallest = of_class.join(of_comp, "comp").select("cls", "component_id")
    return (signed.join(smallest, "cls", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
