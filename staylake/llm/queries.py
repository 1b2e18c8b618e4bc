"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads whole tables. It returns one
row for each document or vector, the search one for each result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    compression, credentials, decontaminate, licenses, lines, mixing, neardup, personal, quality, resampling, search,
    substrings, tokens,
)
from staylake.session import written


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds 512 tokens.

    ``tokenizer_dir`` holds the tokenizer's file; by default it is the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokens.count_tokens(read(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2 and 3 in turn, takes of each document."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal.find_personal_data(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, and whether it was held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_quality(docs, read(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    return credentials.find_secrets(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark item."""
    return decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that remain without passages repeated in the corpus."""
    return substrings.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = read(spark, data_dir, "documents")
    return lines.quality_rules(docs, lines.train_lines(docs, read(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of four words."""
    return neardup.near_duplicates(read(spark, data_dir, "documents"), shingle=4)


#: DuckDB SQL for :func:`nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each embedding, its error, and the error of all embeddings with its label."""
    codes, codebooks = compression.compress(read(spark, data_dir, "embeddings"))
    codes = written(codes)
    labels = codes.groupBy(F.col("label").alias("of label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(compression.fingerprint(codebooks)).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings most similar to each one whose id is divisible by 20."""
    return search.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark, and the rank of those drawn for it."""
    return resampling.importance_ranks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
