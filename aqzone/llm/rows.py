"""Attach computed results to document rows without touching their other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.words import text_blocks
from aqzone.session import ship_package


def column(name: str):
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_struct(docs: DataFrame, text: str, into: str, result: T.StructType,
                compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with one more column ``into`` holding what ``compute`` returns for each row.

    ``compute`` gets record batches of a few MB of text and returns an array for
    each field of ``result``. ``keep`` names the input columns to return (default:
    all). An input column called ``into`` is readable by ``compute`` and replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(into, result)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text):
            found = compute(batch)
            made = pa.StructArray.from_arrays([found[f] for f in result.names], result.names)
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [made], [*kept, into])

    ship_package(docs.sparkSession)
    needed = {*kept, text, *(c for c in docs.columns if c.lower() == into.lower())}
    return docs.select(*(column(c) for c in docs.columns if c in needed)).mapInArrow(run, schema)
