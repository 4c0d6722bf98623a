"""Toxic text, by a support vector machine on subsequence string kernels.

Two words are alike if they share three-letter subsequences; gaps inside them
weaken a match but don't undo it, so ``id-iot`` and ``idioot`` stay close to
``idiot``. The machine is trained on the words of labelled texts, with a
Nyström map: a word is described by its kernel with a set of landmark words.
The trained sum over landmarks is linear in a word's subsequences, so it is
folded once into a table by subsequence; scoring reads that table and never
meets the landmarks again. A text is judged by its most toxic words and by how
many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import ASCII_SPACE, Block, Words, blocks, find_words, hash_words
from tidemark.sinks.staging import stage

DECAY = 0.5  # weight of a subsequence per letter that it spans
SPANS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]  # places of its second and third letter
TOXIC_WEIGHT = 2.0  # of a word in a toxic text, against 1 in a clean one
RIDGE = 0.01  # pull of the word scores towards 0
LETTERS = 64  # letter classes: 0 is the edge of a word


def _letter_classes() -> np.ndarray:
    """Bytes by letter. In UTF-8, most accented capitals differ from their small
    letters in one bit of the second byte, which is left out."""
    out = np.full(256, 63, np.int32)
    for i in range(26):
        out[65 + i] = out[97 + i] = i + 1
    out[0x80:0xC0] = 27 + np.arange(64) % 32
    out[0xC0:] = 59 + np.arange(64) % 4
    return out


CLASSES = _letter_classes()
IS_LETTER = CLASSES < 63


def _trimmed_words(block: Block) -> Words:
    """Words between white space, without the marks around their letters."""
    words = find_words(block, ~ASCII_SPACE)
    letters = np.flatnonzero(IS_LETTER[block.data])
    first, last = np.searchsorted(letters, words.starts), np.searchsorted(letters, words.ends) - 1
    spelled = first <= last
    bounds = np.r_[0, np.cumsum(spelled)][words.bounds]
    return Words(letters[first[spelled]], letters[last[spelled]] + 1, bounds)


def _spelled(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as letter classes with an edge on both sides, end to end; how many
    letters follow each in its word; and where words start."""
    sizes = ends - starts + 2
    first = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(starts - 1 - first, sizes)
    codes = CLASSES[block.data[np.clip(at, 0, len(block.data) - 1)]]
    codes[first] = 0
    codes[first + sizes - 1] = 0
    left = np.repeat(first + sizes - 1, sizes) - np.arange(len(at))
    return codes, left, first


def _subsequences(codes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Per span shape: subsequence codes, their weight, and which are valid."""
    padded = np.r_[codes, np.zeros(4, np.int32)]
    n = len(codes)
    for a, b in SPANS:
        code = (codes << 12) | (padded[a:a + n] << 6) | padded[b:b + n]
        yield code, DECAY ** (b + 1), left >= b


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's subsequence vector if no subsequence repeats."""
    return np.sqrt(sum(np.maximum(sizes - b, 0) * DECAY ** (2 * (b + 1)) for _, b in SPANS))


def subsequence_vectors(words: list[bytes], columns: np.ndarray | None = None) -> np.ndarray:
    """One row per word over all subsequences, of about unit length.

    ``columns`` (sorted subsequence codes) limits the result to those.
    """
    block = Block(0, len(words), np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
    codes, left, first = _spelled(block, block.bounds[:-1], block.bounds[1:])
    sizes = np.diff(np.r_[first, len(codes)])
    owner = np.repeat(np.arange(len(words)), sizes)
    columns = np.arange(LETTERS ** 3) if columns is None else columns
    out = np.zeros((len(words), len(columns)))
    for code, weight, valid in _subsequences(codes, left):
        at = np.minimum(np.searchsorted(columns, code), len(columns) - 1)
        valid &= columns[at] == code
        np.add.at(out, (owner[valid], at[valid]), weight)
    out /= _norms(sizes)[:, None]
    return out


@dataclass
class Model:
    """``table`` and ``offset`` score words; ``mean``, ``scale`` and ``weights``
    turn a text's features into a probability."""

    table: np.ndarray
    offset: float
    mean: np.ndarray = None
    scale: np.ndarray = None
    weights: np.ndarray = None

    def features(self, block: Block) -> np.ndarray:
        """Per text: its highest word score; the number of words that lean to
        toxic, and of those that do so clearly; and the share of the former.
        Numbers are on a log scale."""
        words = _trimmed_words(block)
        out = np.zeros((len(block), 4))
        out[:, 0] = -2.0
        held = np.flatnonzero(words.counts)
        if not len(held):
            return out
        codes, left, first = _spelled(block, words.starts, words.ends)
        total = np.zeros(len(codes), np.float32)
        for code, weight, valid in _subsequences(codes, left):
            total += self.table[code] * (valid * np.float32(weight))
        scores = np.add.reduceat(total, first) / _norms(words.ends - words.starts + 2) + self.offset
        text = np.repeat(np.arange(len(block)), words.counts)
        leaning, clear = (np.bincount(text[scores > least], minlength=len(block)) for least in (0, 0.3))
        out[held, 0] = np.maximum(np.maximum.reduceat(scores, words.bounds[held]), -2.0)
        out[:, 1:] = np.log1p(np.c_[leaning, clear, 1000 * leaning / np.maximum(words.counts, 1)])
        return out

    def probability(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.mean) / self.scale
        return 1 / (1 + np.exp(-(scaled @ self.weights[1:] + self.weights[0])))


def _train_words(words: list[bytes], toxic: np.ndarray, clean: np.ndarray, landmarks: int) -> Model:
    """Linear machine over the Nyström map of words weighted by both labels."""
    # Landmarks: the words that speak most for either label.
    lean = np.argsort(clean - toxic, kind="stable")
    chosen = [words[i] for i in np.unique(np.r_[lean[:landmarks // 2], lean[-(landmarks // 2):]])]
    columns = np.unique(np.concatenate([np.flatnonzero(subsequence_vectors([c])[0]) for c in chosen]))
    marks = subsequence_vectors(chosen, columns)
    kernel = marks @ marks.T
    values, axes = np.linalg.eigh(kernel.astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = axes[:, kept] / np.sqrt(values[kept])
    alike = np.concatenate([subsequence_vectors(words[i:i + 100], columns) @ marks.T
                            for i in range(0, len(words), 100)])
    mapped = np.c_[alike @ root, np.ones(len(words))]
    # Squared hinge loss, by Newton steps on the words inside the margin.
    w = np.zeros(mapped.shape[1])
    ridge = np.eye(len(w)) * RIDGE
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        bend, pull = ridge.copy(), np.zeros(len(w))
        for first in range(0, len(words), 500):
            x, part = mapped[first:first + 500], slice(first, first + 500)
            for label, weight in ((1, toxic[part]), (-1, clean[part])):
                inside = weight * (label * (x @ w) < 1)
                bend += (x * inside[:, None]).T @ x
                pull += label * (inside @ x)
        new = np.linalg.solve(bend, pull)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    table = np.zeros(LETTERS ** 3, np.float32)
    table[columns] = (root @ w[:-1]) @ marks
    return Model(table, float(w[-1]))


def _fit_texts(model: Model, x: np.ndarray, y: np.ndarray) -> None:
    """Logistic regression on the texts' features."""
    model.mean, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    full = np.c_[np.ones(len(x)), (x - model.mean) / model.scale]
    w = np.zeros(full.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-full @ w))
        slope = full.T @ (p - y) + 0.5 * np.r_[0, w[1:]]
        bend = (full * (p * (1 - p))[:, None]).T @ full + np.eye(len(w)) * 0.5
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    model.weights = w


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text, as lower-case bytes."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in batches:
        toxic = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            words = _trimmed_words(block)
            text = np.repeat(np.arange(len(block)), words.counts)
            hashes = hash_words(block, words, lower=True)
            order = np.lexsort((hashes, text))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
            picked = order[fresh]
            data = lower[block.data].tobytes()
            own = [data[a:min(b, a + 40)] for a, b in zip(words.starts[picked], words.ends[picked], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.binary()), pa.array(toxic[block.first + text[picked]].astype(np.int64))],
                names=["word", "toxic"])


def labelled_texts(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", max_texts: int = 20_000) -> DataFrame:
    """Texts with their label, stored: ``text, toxic``.

    At most about ``max_texts`` labels are used, drawn by a hash of the key, so
    they can be sent to wherever the texts are.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull())
    part = min(1.0, max_texts / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(part * 1_000_000))
    return stage(docs.select(key, F.col(text).alias("text"))
                 .join(F.broadcast(drawn.select(key, F.col(toxic).alias("toxic"))), key)
                 .select("text", "toxic"), "toxicity-sample")


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic", *, max_words: int = 6000,
          landmarks: int = 512) -> Model:
    """Train on texts labelled 1 (toxic) or 0, which are read several times.

    Of their words at most ``max_words`` are used: those that speak most for
    either label, and others drawn by hash. Rows with a null text or label are not used. If one label is
    missing, nothing can be learned and every text gets the share of label 1.
    """
    sample = labelled.select(F.col(toxic).cast("long").alias("toxic"), F.col(text).alias("text")).where(
        "toxic is not null and text is not null")
    by_label = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = by_label.get(1, 0), by_label.get(0, 0)
    if not n1 or not n0:
        share = n1 / max(n1 + n0, 1)
        return Model(np.zeros(LETTERS ** 3, np.float32), -1.0, np.zeros(4), np.ones(4),
                     np.r_[np.log((share + 1e-6) / (1 - share + 1e-6)), np.zeros(4)])
    lean = F.sum("toxic") / n1 - F.sum(1 - F.col("toxic")) / n0
    counted = (sample.mapInArrow(_words_by_label, "word binary, toxic long").groupBy("word")
               .agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"), lean.alias("lean"))
               .where("n1 + n0 >= 3"))
    third = max_words // 3
    rows = (counted.orderBy(F.desc("lean"), "word").limit(third)
            .union(counted.orderBy(F.asc("lean"), "word").limit(third))
            .union(counted.orderBy(F.xxhash64("word"), "word").limit(third)).distinct().toPandas())
    if rows.empty:
        return learn(labelled.where(F.lit(False)), text, toxic)
    # A word that is as usual in toxic texts as elsewhere comes out as clean.
    model = _train_words([bytes(w) for w in rows["word"]], rows["n1"].to_numpy(float) * TOXIC_WEIGHT,
                         rows["n0"].to_numpy(float), landmarks)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = model.features(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *map(pa.array, found.T)],
                    names=["toxic", "a", "b", "c", "d"])

    known = sample.mapInArrow(features, "toxic long, a double, b double, c double, d double").toPandas()
    _fit_texts(model, known[["a", "b", "c", "d"]].to_numpy(), known["toxic"].to_numpy(float))
    return model


def score(df: DataFrame, text: str, model: Model, *, to: str = "score") -> DataFrame:
    """Add the probability that each text is toxic. Null counts as empty.

    A column of ``df`` named like ``to`` is replaced.
    """
    rest = [c for c in df.columns if c != to]
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = rest.index(text)
        for batch in batches:
            for block in blocks(batch.column(at)):
                found = sent.value.probability(sent.value.features(block))
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(block.first, len(block)) for c in batch.columns], pa.array(found)],
                    names=[*rest, to])

    narrow = df.select(*[F.col(f"`{c}`") for c in rest])
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields]
                       + [f"`{to}` double"])
    return narrow.mapInArrow(run, fields)
