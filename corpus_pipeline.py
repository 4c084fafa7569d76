"""From raw documents to training tokens, one written table per stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns their token counts and checksums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import line_dedup, near_duplicates, quality_model, queries, source_mix, word_bpe
from plancast.sources.storage import shared_path
from plancast.sources.versions import file_at, latest_version, new_version


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(~queries.held_out())
    model = quality_model.train_quality_model(docs, labels)
    return docs.filter(quality_model.quality_score(docs, model) >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without blocks copied from earlier ones; copies with nothing left go."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    cut = line_dedup.dedup_lines(docs.select("doc_id", "text", others))
    changed = F.col("n_cut") > 0
    kept = cut.filter(~changed | F.col("text").rlike("[^ \\t-\\r]"))
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
    out = {"text": F.col("text"), "n_chars": n_chars}
    return kept.select(*[(out[c] if c in out else F.col("rest")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more: the one with the smallest id, with all rows of that id."""
    groups = near_duplicates.near_duplicates(docs, percent=80)
    return docs.join(groups.filter("id = component").select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the amounts that the source weights ask for."""
    return source_mix.apply_mix(docs, source_mix.mix_sources(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and checksums of every document of the mix."""
    return word_bpe.token_digests(docs, queries.tokenizer_json()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the documents, writing each result below the shared folder.

    A run that was given a ``name`` can be started again under it after a stop:
    stages whose result is complete are not repeated. A name belongs to one
    input. What a stage of this run leaves is deleted once the next one is
    written; results of an earlier run stay.
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = shared_path(spark, "corpus", name or uuid.uuid4().hex)
    results = {number: latest_version(spark, f"{folder}/{number}") for number in range(len(STAGES))}
    start = max((number for number, result in results.items() if result), default=-1)
    if start >= 0:
        docs = spark.read.parquet(results[start])
    before = None
    for number in range(start + 1, len(STAGES)):
        with new_version(spark, f"{folder}/{number}") as result:
            STAGES[number][1](spark, docs, data_dir).write.parquet(result)
        docs = spark.read.parquet(result)
        if before:
            fs, location = file_at(spark, before)
            fs.delete(location, True)
        before = result
    return docs
