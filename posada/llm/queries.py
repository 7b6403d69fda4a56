"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes the session and a folder of Parquet tables and returns one row per
document, piece, page or conversation of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.llm import bpe, codes, exact, languages, lines, mixing, neighbours, packing, quality, sharding, toxicity

#: Equal shards of the corpus, and the one that a larger cluster would add.
SHARDS = {shard: 1.0 for shard in range(40)}
ADDED_SHARD = {40: 1.0}


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return packing.packed_pieces(read(spark, base_dir, "documents"))


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.shard_records(read(spark, base_dir, "documents"), "doc_id", "text", SHARDS, ADDED_SHARD)


def mix_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return mixing.mixing_report(read(spark, base_dir, "documents"))


def judge_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.judge_documents(read(spark, base_dir, "documents"))


def group_equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact.group_equal_texts(read(spark, base_dir, "documents"))


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.link_documents(read(spark, base_dir, "documents"))


def find_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.line_report(read(spark, base_dir, "documents"))


def identify_page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return languages.identify_languages(read(spark, base_dir, "pages"), read(spark, base_dir, "documents"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return toxicity.score_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def compress_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return codes.code_report(read(spark, base_dir, "embeddings"))


def encode_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return bpe.encoding_report(read(spark, base_dir, "documents"))
