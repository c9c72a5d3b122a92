"""Shards of nearly equal bytes at splitters sampled by size.

Documents are ordered by a hash of their text, so that copies lie together. Keys are
sampled in proportion to document size, and their quantiles cut the order into ranges.
A range that still holds too much (one text with very many copies) is subdivided. Sums
per range give each range's place in the whole order, and running sums inside the small
ranges give each document's; a shard takes every document that begins in its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqzone.llm.ranges import quantiles, range_of
from aqzone.llm.rows import column, free_name
from aqzone.session import materialize, new_work_dir

SHARDS = 8
RANGES = 1024
SAMPLES_PER_RANGE = 100


def _uniform(*parts) -> F.Column:
    """A number from 0 to below 1 that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def balanced_shards(docs: DataFrame, text: str = "text", into: str = "place", shards: int = SHARDS,
                    ranges: int = RANGES) -> DataFrame:
    """The rows of ``docs`` with one more column ``into``, a struct of ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes plus one; a null text has none. Slots
    number a shard's documents from 0. Equal texts share a shard unless they fill more
    than two ranges; shard sizes differ by about two ranges at most, or by one larger
    document. Repeated rows and rows without a key each get a slot of their own. An
    input column called ``into`` is replaced.
    """
    spark, folder, number = docs.sparkSession, new_work_dir(docs.sparkSession, "numbered"), free_name(docs, f"{into}_number")
    # Stored with numbers, so that places found from narrow rows can be given to the whole ones.
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    records = spark.read.parquet(folder)
    places = _places(records.select(column(number).alias("place"), F.coalesce(column(text), F.lit("")).alias("text")),
                     shards, ranges)
    kept = [column(c) for c in docs.columns if c.lower() != into.lower()]
    found = places.select(F.col("place").alias(number), F.struct("shard", "slot").alias(into))
    # Numbers are unique, so the narrow side's hash tables are small and even.
    return records.select(column(number), *kept).join(found.hint("shuffle_hash"), number).select(*kept, column(into))


def _places(texts: DataFrame, shards: int, ranges: int) -> DataFrame:
    """``place`` (a row's unique number), ``shard`` and ``slot`` of every row of ``texts``."""
    rows = materialize(texts.select("place", (F.octet_length("text") + 1).cast("long").alias("size"),
                                    F.xxhash64("text").alias("order")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    rate = SAMPLES_PER_RANGE * ranges / total
    # A document as large as several steps of the sample is drawn several times.
    draws = F.floor(F.col("size") * rate + _uniform(F.lit("draw"), "place")).cast("int")
    sample = rows.select("order", draws.alias("draws")).where("draws > 0").select(
        "order", F.explode(F.sequence(F.lit(1), F.least("draws", F.lit(2 * SAMPLES_PER_RANGE)))))
    rows = rows.withColumn("range", range_of(F.col("order"), quantiles(sample, "order", ranges)))

    whole = rows.groupBy("range").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    most = 2 * total / ranges
    parts = (whole.where((F.col("held") > most) & (F.col("n") > 1))
             .select("range", F.ceil(F.col("held") / (most / 2)).alias("parts")))
    # At most one row per range, of which there are about as many as splitters.
    rows = materialize(rows.join(F.broadcast(parts), "range", "left").withColumn(
        "part", F.coalesce(F.floor(_uniform("place") * F.col("parts")), F.lit(0))).drop("parts"))

    cells = rows.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("range", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))
    cell = Window.partitionBy("range", "part")
    ordered = cell.orderBy("order", "place").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy("range", "part", "order")
    begins = F.col("bytes_before") + F.min("running").over(copies)
    placed = materialize(
        rows.withColumn("running", F.sum("size").over(ordered) - F.col("size"))
        .withColumn("number", F.count("*").over(ordered) - 1)
        .join(F.broadcast(cells), ["range", "part"])
        .select("place", (F.col("rows_before") + F.col("number")).alias("number"),
                F.least(F.floor(begins / total * shards), F.lit(shards - 1)).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("place", "shard", (F.col("number") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Write the rows of ``docs`` into one Parquet folder for each shard, and read them back.

    Returns the rows with the columns ``shard`` and ``slot`` (names that ``docs`` uses get
    an underscore more). ``folder`` must be new.
    """
    into, shard, slot = free_name(docs, "place"), free_name(docs, "shard"), free_name(docs, "slot")
    placed = balanced_shards(docs, text, into, shards)
    stored = placed.select(*(column(c) for c in docs.columns), column(into)["slot"].alias(slot),
                           column(into)["shard"].alias(shard))
    stored.write.partitionBy(shard).parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(stored.schema).parquet(folder)
