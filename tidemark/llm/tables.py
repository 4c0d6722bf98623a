"""The text operators applied to whole tables, with production settings.

Each function takes the session and the folder that holds the tables
(``documents``, ``labels``, ``pages``, ``benchmark``) as Parquet, and returns
one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_pieces, decontamination, jaccard, language, mixing, quality, secrets, sharding,
                          token_counts, toxicity, warc, whitening)
from tidemark.session import scratch_dir
from tidemark.sinks.staging import stage

SHARDS = 16
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3.0
TOXIC_FROM = 0.3
TOKEN_LIMIT = 512
# Good texts that the quality rules may lose, per language, and how sure that is.
MAX_LOSS = 0.02
CONFIDENCE = 0.95


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold, by its key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    pieces = language.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    known = docs.where(fold("doc_id", 3) != 1)
    model = language.learn(known, "text", "lang", pieces)
    return (language.identify(docs.select("doc_id", "text"), "text", model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    model = toxicity.learn(toxicity.labelled_texts(docs, labels))
    return toxicity.score(docs, "text", model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stage(quality.measure(docs, "text"), "quality-measures")
    good = (measured.where(~quality.failed_base())
            .join(read(spark, tables_dir, "labels").where("quality = 1").select("doc_id"), "doc_id"))
    rules = quality.standard_rules()
    cutoffs = quality.certified_cutoffs(good, rules, "lang", MAX_LOSS, CONFIDENCE)
    return quality.judge(measured, cutoffs, rules, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    dealt = sharding.assign_shards(rows, ["doc_id"], SHARDS, grown_col="grown_shard")
    return sharding.number_slots(dealt, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back."""
    path = scratch_dir(spark, "archives")
    warc.write_pages(read(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).where("problem is null").select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document shares with benchmark passages."""
    found = decontamination.overlap(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    sized = stage(read(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    weighted = mixing.cycling_weights(mixing.source_sizes(sized, "source", F.col("size")), SOURCE_WEIGHTS)
    rates = stage(mixing.target_rates(weighted, MAX_REPEATS), "source-rates")
    return mixing.with_copies(sized, rates, "source", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard.near_duplicates(read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, and all spans."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    base = [r.kind for r in (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    merges = token_counts.Merges(tokenizer_file("byte_bpe_50k.json"))
    return token_counts.count_tokens(docs, "text", merges).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main components of every usable embedding, one row each.

    ``deviation`` is null where it doesn't fit a long.
    """
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = whitening.identity_error(vectors, "embedding", model)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whitening.whiten(vectors, "embedding", model)
            .select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", F.col("col").alias("whitened"), explained[F.col("pos")].alias("explained"),
                    F.lit(error).alias("identity_error")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_pieces.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = byte_pieces.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), "text", ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return byte_pieces.decode(digests, "ids", ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
