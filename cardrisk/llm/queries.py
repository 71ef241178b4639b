"""Jobs over the text tables: each reads its tables from a folder and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import (clustering, decontamination, embedding_dedup, mixing, quality, ranked_search, repeated_bytes,
                          secret_scan, simhash, top_matches, toxicity)
from cardrisk.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by SimHash distance: fingerprint and smallest linked doc_id of each."""
    return simhash.simhash_groups(read_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    return secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return (mixing.mix_plan(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is good enough to keep."""
    return quality.graded_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items each document holds a passage of."""
    return decontamination.contaminated_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out quarter marked."""
    return toxicity.toxic_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of one label grouped by cosine: links, smallest linked vec_id and survivors."""
    return embedding_dedup.embedding_groups(read_table(spark, sf_dir, "embeddings"))


def bytes_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, sf_dir, "documents")).drop("kept")


def nearest_by_inner_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings with the highest whole-number inner product for every 20th one."""
    vectors = top_matches.sparse_vectors(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return top_matches.top_matches(queries, vectors, k=20)


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    items = read_table(spark, sf_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return ranked_search.ranked_texts(items, read_table(spark, sf_dir, "documents"), k=10).withColumnRenamed("query_id", "item_id")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings in 16 clusters, with their distance to the centroid."""
    return clustering.cluster_vectors(clustering.whole_vectors(read_table(spark, sf_dir, "embeddings"), size=64, scale=64))
