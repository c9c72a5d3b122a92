"""Words of whole Arrow text columns, found and hashed with numpy instead of word by word.

A column's UTF-8 bytes are translated once (case folded, separators turned into
spaces); word borders come from comparing neighbouring bytes, and every word gets
a 64-bit polynomial hash from prefix sums. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_BASE = 0x9E3779B97F4A7C15 | 1
# Bytes hashed with one pair of power tables, and text handled at a time.
_HASH_BLOCK = 1 << 20
TEXT_BLOCK = 4 << 20


def translation(separators: bytes) -> bytes:
    """Byte table that folds A-Z to lower case and turns ``separators`` into spaces."""
    table = bytearray(range(256))
    table[0x41:0x5B] = bytes(range(0x61, 0x7B))
    for b in separators:
        table[b] = _SPACE
    return bytes(table)


# Words between white space, and words of letters, digits and non-ASCII characters.
WHITESPACE_WORDS = translation(b"\t\n\x0b\x0c\r ")
ALPHANUMERIC_WORDS = translation(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of a run of documents; ``doc`` is the document's place in the run."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    per_doc: np.ndarray

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Document and hash of the first ``length`` bytes of every longer word."""
        longer = self.end - self.start > length
        start = self.start[longer]
        return self.doc[longer], mix(_hash(self.buffer, start, start + length) + np.uint64(length))

    def text(self, i: int) -> bytes:
        return self.buffer[self.start[i]:self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        p = np.full(size, base, np.uint64)
        p[0] = 1
        return np.cumprod(p, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def _hash(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = start[i]
        j = max(i + 1, int(np.searchsorted(end, at + _HASH_BLOCK, side="right")))
        size = int(end[j - 1] - at)
        power, inverse = _powers(_HASH_BLOCK) if size <= _HASH_BLOCK else _powers.__wrapped__(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((buffer[at:at + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def text_bytes(column: pa.Array, table: bytes | None = None) -> tuple[bytes, np.ndarray]:
    """The column's bytes, one text after the other, and the offsets of the texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = b"" if data is None else data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes()
    return (raw.translate(table) if table else raw), offsets - offsets[0]


def split_words(column: pa.Array, table: bytes) -> Words:
    """All words of the texts in ``column``, in order."""
    raw, offsets = text_bytes(column, table)
    buffer = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = buffer != _SPACE
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    border = offsets[1:-1]
    border = border[(border > 0) & (border < len(buffer))]
    first[border] = inside[border + 1]
    last[border - 1] = inside[border]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    edges = np.searchsorted(start, offsets)
    per_doc = np.diff(edges)
    return Words(buffer, start, end, np.repeat(np.arange(len(column)), per_doc), _hash(buffer, start, end), per_doc)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = TEXT_BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one document at least."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch[column]).cast(pa.int64()).fill_null(0))
        ends, at = np.cumsum(lengths), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
