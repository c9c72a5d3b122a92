"""Document fingerprints by consistent weighted sampling of words.

Every word w of weight S (its count) gets, for each of K samples, fixed random numbers
r, c ~ Gamma(2, 1) and b ~ U(0, 1), drawn from hashes of the word. With
t = floor(ln S / r + b), the word with the smallest ln a = ln c - r (t + 1 - b) is the
sample. The value of ln a tells words and their t apart, so it is all that is kept. Two
documents agree on a sample with a probability equal to the generalised Jaccard
similarity of their word counts, sum(min) / sum(max).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqzone.llm.ranges import MAX_RANGES, quantiles, range_of
from aqzone.llm.rows import column

SAMPLES = 32
RANGE_TEXT_BYTES = 4 << 20
_SAMPLES_AT_ONCE = 4
_SEPARATORS = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column, shift: int) -> Column:
    """A number above 0 and below 1 from 32 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)) * F.lit(2.0 ** -32)


def sample_value(word: Column, log_weight: Column, sample: int) -> Column:
    """ln a of a word for one sample."""
    one, two, three = (F.xxhash64(word, F.lit(sample * 3 + i)) for i in range(3))
    r = -F.log(_uniform(one, 0) * _uniform(one, 32))
    log_c = F.log(-F.log(_uniform(two, 0) * _uniform(two, 32)))
    b = _uniform(three, 0)
    return log_c - r * (F.floor(log_weight / r + b) + F.lit(1.0) - b)


def signatures(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the array ``samples`` of each text; ``keys`` must tell the rows apart.

    Words are runs of non-white-space characters in lower case. The samples of a
    text without words are all 0. If ``texts`` is partitioned by one of the keys,
    nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(F.concat(F.lower(F.col(text)), F.lit(" ")), _SEPARATORS)).alias("word"))
    # A trailing empty word keeps the row of a text without words; it has no weight and is never sampled.
    counts = (words.select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("word"))
              .groupBy(*keys, "word").agg(F.count("*").alias("n")))
    # A few samples at a time: the code generated for one row must stay small enough to be compiled.
    batches = -(-samples // _SAMPLES_AT_ONCE)
    weighted = counts.select(*keys, F.when(F.col("word").isNotNull(), F.log("n")).alias("log_weight"), "word",
                             F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    weighted = weighted.select(*keys, "batch", "log_weight", F.xxhash64("word", "batch").alias("word"))
    least = weighted.groupBy(*keys, "batch").agg(*(
        F.min(sample_value(F.col("word"), F.col("log_weight"), i)).alias(f"s{i}") for i in range(_SAMPLES_AT_ONCE)))
    part = F.array(*(F.coalesce(f"s{i}", F.lit(0.0)) for i in range(_SAMPLES_AT_ONCE)))
    return (least.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("batch", part.alias("part")))).alias("parts"))
            .select(*keys, F.slice(F.flatten("parts.part"), 1, samples).alias("samples")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two signatures: an estimate of the generalised Jaccard similarity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.size(a)


def as_text(signature: Column) -> Column:
    """A signature as text, eight hexadecimal digits for each sample."""
    return F.array_join(F.transform(signature, lambda s: F.lower(F.lpad(F.hex(
        F.xxhash64(s).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def _with_next(docs: DataFrame, bytes_per_range: int) -> DataFrame:
    """Rows (``range``, ``place``, ``key``, ``text``, ``following``) in ranges of ascending keys.

    Each range ends with a copy of the next range's first row, ``place`` still counting
    on, so that every row finds its follower inside its range; ``copy`` marks it.
    """
    size, least = docs.agg(F.sum(F.octet_length("text")), F.min("key")).first()
    bounds = quantiles(docs, "key", min(MAX_RANGES, 1 + (size or 0) // bytes_per_range))
    ranged = docs.withColumn("range", range_of(F.col("key"), bounds))
    firsts = sorted(r for r in ranged.groupBy("range").agg(F.min("key")).collect() if r[1] is not None)
    # The range before each first row; the first of all follows the last of all.
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    copies = (docs.where(F.col("key").isin(list(before)))
              .withColumn("range", F.element_at(F.create_map(*(
                  F.lit(x) for pair in before.items() for x in pair)), F.col("key")).cast("int"))
              if before else ranged.limit(0))
    both = (ranged.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))
            .repartition("range"))
    order = Window.partitionBy("range").orderBy("copy", "key", F.xxhash64("text"))
    return both.select("range", F.row_number().over(order).alias("place"), "key", "copy", "text",
                       F.lead("text").over(order).alias("following"))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES,
                        bytes_per_range: int = RANGE_TEXT_BYTES) -> DataFrame:
    """Fingerprint every text, and the text with its second half overwritten by the next document's beginning.

    The next document is the one with the next larger ``key`` (a whole number); the
    first one follows the last. The last half of the code points, rounded down, is
    replaced by as many from the start of the next text, or by all of a shorter one.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to the
    next document. A null text is an empty one; empty texts are alike.
    """
    texts = docs.select(column(key).cast("long").alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    rows = (_with_next(texts, bytes_per_range)
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                           F.substring(F.coalesce("following", F.lit("")), F.lit(1), half))))
    facts = rows.where(~F.col("copy")).select("range", "place", "key", F.length("text").cast("long").alias("n_chars"),
                                              F.sha2("edited", 256).alias("edited_sha256"))
    both = rows.select("range", "place", F.posexplode(F.array("text", "edited")).alias("edit", "text"))
    found = signatures(both, ["range", "place", "edit"], samples=samples)
    # In the order of the rows, each text is followed by its edited text and that by the next row's text.
    order = Window.partitionBy("range").orderBy("place", "edit")
    found = found.select("range", "place", "edit", "samples", F.lead("samples").over(order).alias("edited"),
                         F.lead("samples", 2).over(order).alias("following")).where("edit = 0")
    return facts.join(found, ["range", "place"]).select(
        F.col("key").alias(key), "n_chars", "edited_sha256", as_text(F.col("samples")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
        likeness(F.col("samples"), F.col("following")).alias("near_next"))
