"""Clean a text corpus and pack it for training.

``STAGES`` run in order; each takes (spark, docs, folder of the stored tables). All but
the last return documents with their columns as they were. ``run`` writes each stage's
result as Parquet to the shared work folder and reads it back, so that the loss of an
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqzone.llm import decontamination, packing, secret_scan, simhash, toxicity
from aqzone.session import new_work_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the classifier chain rates as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that repeat a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the new text where there is such a column."""
    masked = secret_scan.mask_secrets(docs)
    return masked.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else masked[f"`{c}`"]
                           for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_masking", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs, folder = read_table(spark, root, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
