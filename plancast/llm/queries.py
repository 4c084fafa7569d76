"""Corpus jobs over a folder of tables: each reads what it needs and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import (
    byte_bpe,
    chunk_dedup,
    license_scan,
    line_dedup,
    near_duplicates,
    quality_model,
    quality_rules,
    ranked_search,
    source_mix,
    vector_search,
    whitening,
    word_bpe,
)

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    scanned = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    return license_scan.license_summary(scanned).withColumnRenamed("id", "doc_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    rated = quality_rules.quality_rules(_table(spark, data_dir, "documents"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select(F.col("id").alias("doc_id"), *first, "n_lines", "n_stop_words")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    found = chunk_dedup.repeated_passages(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "end", "sources")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of every vector, uncorrelated and of unit variance."""
    vectors = _table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the blocks of lines they share with earlier ones."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return source_mix.mix_sources(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document's tokens and decoded text."""
    return word_bpe.token_digests(_table(spark, data_dir, "documents"), tokenizer_json()).withColumnRenamed("id", "doc_id")


def byte_ranks(path: str | None = None) -> str:
    """Contents of a rank file; by default the multilingual byte vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS), encoding="utf-8") as file:
        return file.read()


def byte_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document's byte-level tokens and decoded bytes."""
    return byte_bpe.token_digests(_table(spark, data_dir, "documents"), byte_ranks()).withColumnRenamed("id", "doc_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranked_search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest id of a group is kept."""
    grouped = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))
    return grouped.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def held_out(doc_id: str = "doc_id"):
    """A fixed third of all ids, which the classifier never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model.train_quality_model(docs, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
