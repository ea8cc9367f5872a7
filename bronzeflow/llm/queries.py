"""The corpus operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.llm import (
    decontaminate, lexical_search, line_dedup, ngram_join, packing, quality_knn, repetition, secret_scan, suffix_dedup, syncmers, token_shards, url_rules,
    whitening,
)
from bronzeflow.session import scratch_dir

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be kept, judged by its URL."""
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines it keeps after those of earlier documents are dropped."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from the labelled ones."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = quality_knn.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_knn.score_quality(docs, model)
    return scored.select("doc_id", quality_knn.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality_knn.MIN_SCORE).cast("int").alias("predicted"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training windows of 2048 tokens."""
    pieces = packing.pack_documents(_documents(spark, folder), tokenizer_path())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which."""
    found = decontaminate.find_benchmark_passages(_documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, scanned once for each distinct text."""
    places = _documents(spark, folder).select(F.col("doc_id").alias("path"), "text")
    ledger = f"{scratch_dir(spark, 'secret-ledger')}/blobs"
    secret_scan.scan_new_blobs(places, ledger)
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["rank"] < 3)
    return secret_scan.secret_findings(places, ledger).select(
        F.col("path").alias("doc_id"), of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
    )


def token_shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as keyed shards and read back."""
    path = f"{scratch_dir(spark, 'token-shards')}/shards"
    token_shards.write_token_shards(_documents(spark, folder), path, tokenizer_path())
    return token_shards.read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edit_proof_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of each document, and its likeness to an edited text and to another document."""
    return syncmers.fingerprint_edits(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.similar_groups(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats passages of earlier documents, and what is left."""
    cut = suffix_dedup.remove_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of each embedding, one a row, with how much of the variance each explains."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit_whitening(embeddings)
    rows = whitening.whiten_embeddings(embeddings, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("axis", "whitened"))
    explained = F.array(*[F.lit(x) for x in model.explained.tolist()]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("axis")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats itself, and whether it may be kept."""
    r = "repetition"
    judged = repetition.judge_repetition(_documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", *[f"{r}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
