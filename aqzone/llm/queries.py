"""The text and vector operators applied to whole stored tables.

Each job takes a session and the folder of the tables ``documents``, ``labels``,
``benchmark`` and ``embeddings``, and returns a DataFrame over every row it is about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqzone.llm import (decontamination, language_model, packing, quality, secret_scan, sharding, simhash,
                        source_divergence, token_matrices, toxicity, vector_search, weighted_sampling)
from aqzone.session import new_work_dir, read_table

QUALITY_THRESHOLD = 0.3


def _fifth(remainder: int, key: str = "doc_id") -> Column:
    """Whether a document is in one of five fixed parts of about equal size, dealt by a checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % 5 == remainder


def toxicity_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it is rejected."""
    return toxicity.document_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, by a model of four fifths of them."""
    return language_model.held_out_scores(read_table(spark, root, "documents"), _fifth(1))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality vote for every document, by the labels of four fifths of them."""
    return quality.held_out_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), _fifth(0),
                                    QUALITY_THRESHOLD)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the pattern matches, and all places."""
    return secret_scan.secret_report(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens, with a checksum of its token ids."""
    packed = packing.pack_documents(read_table(spark, root, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents written into eight shards of nearly equal bytes: each one's shard, slot and checksum.

    ``grown_shard`` is null: another number of shards moves documents between all of them.
    """
    stored = sharding.write_shards(read_table(spark, root, "documents"), new_work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return stored.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike they are."""
    return weighted_sampling.edited_fingerprints(read_table(spark, root, "documents"))


def training_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return token_matrices.matrices(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("group").alias("component_id"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat benchmark text, and the items they come from."""
    found = decontamination.find_benchmark_text(read_table(spark, root, "documents"),
                                                read_table(spark, root, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("contamination.hits", F.lit(0).cast("long"), lambda s, h: s + h["end"] - h["start"])
    items = F.col("contamination.items")
    return found.select("doc_id", "contamination.n_words", hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.divergence(read_table(spark, root, "documents"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth stored vector."""
    found = vector_search.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("neighbour").alias("vec_id"),
                        F.col("distance").alias("score"))
