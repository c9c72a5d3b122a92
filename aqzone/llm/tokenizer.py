"""Token ids of byte-level BPE, read from a file of ranks on each worker.

The rank file holds one base64 token and its id in each line. The ids equal those of
the same vocabulary in the ``tokenizers`` library (``byte_bpe_50k.json``, no special
tokens added); reading ranks is several times faster. The file must be at the same
path on every worker.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

# Split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
# The token that the vocabulary has beside the ranks: texts holding it are cut there.
ADDED_TOKEN, ADDED_ID = "<|endoftext|>", 50256
# White space from this length on is found here, since the split pattern would need too much stack for it.
LONG_BLANKS = 10_000
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANKS)


def default_ranks() -> str:
    """The rank file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def encoding(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode(text: str, vocabulary: tiktoken.Encoding) -> list[int]:
    """Ids of one text of any length."""
    ids: list[int] = []
    for i, part in enumerate(text.split(ADDED_TOKEN)):
        if i:
            ids.append(ADDED_ID)
        at = 0
        for blanks in _BLANKS.finditer(part) if len(part) >= LONG_BLANKS else ():
            # The last blank before a word belongs to what follows, as in the split pattern.
            end = blanks.end() - (blanks.end() < len(part))
            ids += vocabulary.encode_ordinary(part[at:blanks.start()])
            ids += vocabulary._encode_single_piece(part[blanks.start():end])
            at = end
        ids += vocabulary.encode_ordinary(part[at:])
    return ids


def token_ids(column: pa.Array, ranks: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Ids (unsigned, 32 bits) of all texts in a row, each followed by ``end_id``, and each text's number of ids."""
    vocabulary = encoding(ranks)
    ids = [np.array([*encode(t.as_py() or "", vocabulary), end_id], np.uint32) for t in column]
    return np.concatenate(ids) if ids else np.empty(0, np.uint32), np.array([len(i) for i in ids], np.int64)


def cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents longer than ``capacity`` into full pieces after a first one that takes the rest.

    Returns each piece's document, number within it, start and length.
    """
    count = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    first = lengths - (count - 1) * capacity
    start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
    return doc, piece, start, np.where(piece > 0, capacity, first[doc])
