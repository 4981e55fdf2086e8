"""Each operator over its whole table, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzeflow.llm import (
    credentials,
    decontaminate,
    matrices,
    minhash,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    url_rules,
    vector_codes,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    return pii.find_personal_data(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Junk counts of every document, and whether it is kept."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the passages that stand elsewhere too."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from WARC archives."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in rows of fixed width."""
    return matrices.token_matrix(_table(spark, folder, "documents"))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the similarity."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans."""
    return credentials.find_credentials(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near duplicates it belongs to."""
    return simhash.group_near_duplicates(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and place of every piece of every document."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every vector, and the error it makes."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def link_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Component of similar documents that every document belongs to."""
    return minhash.link_similar(_table(spark, folder, "documents"))
