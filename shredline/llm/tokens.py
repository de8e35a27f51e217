"""Byte-level BPE token ids for whole columns of text, inside Spark tasks.

The vocabulary is a public rank file read by path on each worker. Words repeat, so each
worker keeps the ids of the pieces it has seen; a text is cut at single spaces, where the
split pattern always starts a new match, and its ids are the pieces' ids joined.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

RANK_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that the vocabulary was built with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ID_TYPE = np.dtype("<u4")
#: A worker keeps them between tasks, so they take memory from whatever runs next (about 30 MB).
MAX_PIECES = 150_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SINGLE_SPACE = re.compile(r"(?<=\S) ")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the rank file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def split_words(text: str) -> list[str]:
    """The text cut before single spaces, which the words after the first have lost.

    The pattern starts a match at each cut, so words can be encoded one by one. After white
    space a space may belong to a longer run, so there is no cut.
    """
    return _SINGLE_SPACE.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")


class _Pieces(dict):
    """Ids of pieces as little-endian bytes; holds at most MAX_PIECES and then starts anew."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(self.before + piece), ID_TYPE).tobytes()
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts as one string of 4-byte ids each, without special tokens."""

    def __init__(self, path: str):
        import tiktoken

        encode = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary
        self._first, self._later = _Pieces(encode, ""), _Pieces(encode, " ")

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        cut = split_words(text)
        first = self._first[cut[0]]
        return first + b"".join(map(self._later.__getitem__, cut[1:])) if len(cut) > 1 else first


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder, built once per process."""
    return Encoder(path)


def token_count_udf(path: str):
    """A column function: the number of tokens of a text (0 for null)."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        encode = encoder(path)
        return pa.array([len(encode(t.as_py())) // ID_TYPE.itemsize for t in texts], pa.int64())

    return token_count
