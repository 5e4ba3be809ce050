"""Runnable corpus jobs over a warehouse folder.

Each takes ``(spark, warehouse_folder)`` and covers the whole of its table:
``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) or ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (boilerplate, centroids, collocations, contamination, credentials, kneser_ney, language, packing,
                          sharding, simhash, site_tree, url_filter)
from roadflow.sources.tables import table_path


#: Sites whose pages are known to be wanted or not; the rest is judged by a model.
URL_RULES = [
    (url_filter.ALLOW, "com/"),
    (url_filter.BLOCK, "example.com/en/"),
    (url_filter.ALLOW, "www.example.com/en/"),
    (url_filter.BLOCK, "net/es/"),
    (url_filter.BLOCK, "net/fr/"),
]


def read(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, table))


def fold(id_: Column, folds: int) -> Column:
    """Stable fold of a row, from its id alone."""
    return F.crc32(F.coalesce(id_.cast("string"), F.lit("")).cast("binary")) % folds


def secret_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Secrets in every document, and how many of them look live.

    A document counts as a repository and its source as the owner. Base spans
    are assignments, access key ids and long hex strings; ``spans`` adds loose
    keys that only one or two sources hold.
    """
    found = credentials.find_secrets(read(spark, warehouse, "documents"))
    return found.select(
        "doc_id",
        *(credentials.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in credentials.KINDS),
        F.sha2(credentials.digest(F.col("found")), 256).alias("base_sha256"),
        credentials.digest(F.col("spans")).alias("spans"), "live", "examples", "most_repositories")


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read(spark, warehouse, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the passage."""
    return contamination.find_leaks(read(spark, warehouse, "documents"), read(spark, warehouse, "benchmark"))


def near_duplicate_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, warehouse, "documents"))


def language_model_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score of every document under a model learned from nine of ten folds."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scores = kneser_ney.score_documents(read(spark, warehouse, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "perplexity")


def packed_sequences(spark: SparkSession, warehouse: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read(spark, warehouse, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_boilerplate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return boilerplate.drop_boilerplate(read(spark, warehouse, "documents").select("doc_id", "source", "text"))


def page_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Main text of every web page."""
    return site_tree.extract_main_text(read(spark, warehouse, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document in one of 16 shards of near equal bytes.

    The dimensions are a document's size and the checksum of its text, so
    equal texts go to one shard unless that would make sizes unequal.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, warehouse, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard(docs, ["size", "text_crc32"], "size", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Whether to keep each web page, judged by its address."""
    return url_filter.judge(read(spark, warehouse, "pages"), URL_RULES)


def phrase_collocations(spark: SparkSession, warehouse: str) -> DataFrame:
    """The 2,000 phrases per language whose words belong together most."""
    return collocations.collocations(read(spark, warehouse, "documents"))


def vector_clusters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every embedding in one of 16 clusters, with the cluster's inertia and the checksum of its centroid."""
    vectors = read(spark, warehouse, "embeddings")
    centres = centroids.fit(vectors)
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    checksum = F.get(F.array(*map(F.lit, checksums or [""])), F.col("cluster"))
    return centroids.with_inertia(centroids.assign(vectors, centres)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", checksum.alias("centroid_sha256"))
