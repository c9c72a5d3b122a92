"""Documents followed through all stages of the corpus pipeline. Planted texts and credentials are made up for the test."""

import os
import random
import tempfile

import numpy as np
import corpus_pipeline
from pyspark.sql import functions as F

from conftest import data_dir


def test_documents_go_through_all_stages(spark):
    root, rng = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(8)
    stored = {t: spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels", "benchmark")}
    item = max((r["text"] for r in stored["benchmark"].collect()), key=len)
    words = [w for r in stored["documents"].where("length(text) > 2000").limit(5).collect() for w in r["text"].split()]
    prose = lambda: " ".join(rng.choice(words) for _ in range(150))
    copied, secret, plain = prose(), prose(), prose()
    planted = [(10**9, copied), (10**9 + 1, copied), (10**9 + 2, f"{prose()} {item}"), (10**9 + 3, f"{secret} password=hunter2hunter2x {plain}"),
               (10**9 + 4, plain), (None, prose()), (10**9 + 5, None), (10**9 + 6, "")]
    docs = spark.createDataFrame([(i, t, "en", "planted", len(t or "")) for i, t in planted], stored["documents"].schema)
    stored["documents"].unionByName(docs).write.parquet(f"{root}/documents.parquet")
    for table in ("labels", "benchmark"):
        os.symlink(f"{data_dir('sf0.01')}/{table}.parquet", f"{root}/{table}.parquet")

    left, after = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, root)
        left.write.parquet(f"{root}/{name}")
        left = spark.read.parquet(f"{root}/{name}")
        after[name] = left
    ids = {name: {r[0] for r in df.where(F.coalesce("doc_id", F.lit(10**9)) >= 10**9).select("doc_id").collect()} for name, df in after.items()}
    new = lambda *numbers: {10**9 + n for n in numbers}
    assert ids["toxicity"] == {None, *new(0, 1, 2, 3, 4, 5, 6)}
    assert {None, *new(0, 2, 3, 4)} <= ids["near_duplicates"] and not new(1, 6) & ids["near_duplicates"]
    assert {None, *new(0, 3, 4)} <= ids["benchmark_decontamination"] and not new(2) & ids["benchmark_decontamination"]
    masked = after["secret_masking"].where(f"doc_id = {10**9 + 3}").first()
    assert masked["text"] == f"{secret} [secret] {plain}" and masked["n_chars"] == len(masked["text"])
    assert ids["packing"] == ids["secret_masking"]
    assert all(after[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])

    packed = corpus_pipeline.run(spark, root).collect()
    assert len(packed) == after["packing"].count()
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in packed)


def test_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    assert corpus_pipeline.run(spark, root).collect() == []
