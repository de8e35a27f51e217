"""Conversations as token ids with a loss mask, for training chat models.

A turn becomes ``<turn>role<text>text</turn>``. The three control strings are ids of their own,
which the encoder never gives: role and text are encoded separately and the reserved ids put
between them, so no text can pass for the end of a turn, whatever it says. Control strings that
occur in a text are escaped by a backslash as well, so that the text of a formatted
conversation can also be read back without its ids.

Turns are encoded where they lie, which is the costly part. Only ids are then shuffled, and
each conversation's are joined in order, in parts of bounded length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .tokens import ID_TYPE, encoder, rank_file, read_ranks

CONTROLS = ("<turn>", "<text>", "</turn>")
#: A conversation is continued in another part after so many tokens, between two turns.
PART_TOKENS = 1 << 20
TRAINED_ROLE = "assistant"

# Backslashes matter only right before a control string or at the end, where one follows.
_ENDS = re.compile(rf"(?<!\\)(\\*)({'|'.join(CONTROLS)}|\Z)")


def escaped(text: str) -> str:
    """The text with a backslash before control strings, and backslashes before them or at the end doubled."""
    if "<" not in text and not text.endswith("\\"):
        return text
    return _ENDS.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescaped(text: str) -> str:
    if "\\" not in text:
        return text
    return _ENDS.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


class Vocabulary:
    """Ids of texts, and the texts of ids; the reserved ids follow the vocabulary's own."""

    def __init__(self, path: str):
        self.encode = encoder(path)
        self.pieces = {rank: piece for piece, rank in read_ranks(path).items()}
        # the first id behind the ranks is the end-of-text mark of this vocabulary
        self.turn, self.text, self.end = range(len(self.pieces) + 1, len(self.pieces) + 4)
        self.pieces.update(zip((self.turn, self.text, self.end), map(str.encode, CONTROLS), strict=True))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _encoded(path: str):
    """A column function: a role's or text's ids, control strings escaped."""
    @arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = vocabulary(path).encode
        return pa.array([encode(escaped(text.as_py() or "")) for text in texts], pa.binary())

    return ids


def _joined(turns: list[tuple[bytes, bytes]], words: Vocabulary, trained: bytes) -> tuple[bytes, bytes]:
    """Token ids of some turns, and for each token whether the loss counts it."""
    marks = [np.array([i], ID_TYPE).tobytes() for i in (words.turn, words.text, words.end)]
    segments, counted = [], []
    for role, text in turns:
        segments += [marks[0], role, marks[1], text, marks[2]]
        counted += [0, 0, 0, role == trained, 0]
    ends = np.cumsum([len(s) // ID_TYPE.itemsize for s in segments])
    # +1 where a counted text begins and -1 where it ends: their running sum is the mask
    change = np.zeros(ends[-1] + 1, np.int8)
    texts = np.flatnonzero(counted)
    np.add.at(change, ends[texts - 1], 1)
    np.add.at(change, ends[texts], -1)
    return b"".join(segments), np.cumsum(change[:-1], dtype=np.int8).tobytes()


def format_chats(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", tokenizer_dir: str | None = None, part_tokens: int = PART_TOKENS) -> DataFrame:
    """``<id_col>, part, token_ids, loss_mask``: each conversation's turns in order.

    ``token_ids`` are little-endian 32-bit integers and ``loss_mask`` holds a byte for each, 1 in
    texts of the assistant. Nearly every conversation has one part, numbered 0. Only a longer
    one than ``part_tokens`` has more; they follow each other in the same partition.

    A null role or text is empty. Turns with a null number come first, turns of the same number
    in the order of their ids; repeated rows stay, null ids make one conversation, and an empty
    table gives no rows. Other columns are not read.
    """
    path = rank_file(tokenizer_dir)
    ids = _encoded(path)
    turns = rows.select(
        F.col(f"`{id_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
        ids(F.col(f"`{role_col}`")).alias("role"), ids(F.col(f"`{text_col}`")).alias("text"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        trained = words.encode(TRAINED_ROLE)
        conversation, part, held, size = None, 0, [], 0

        def formatted() -> pa.RecordBatch:
            token_ids, mask = _joined(held, words, trained)
            return pa.RecordBatch.from_arrays(
                [conversation, pa.array([part], pa.int32()), pa.array([token_ids], pa.binary()), pa.array([mask], pa.binary())],
                [id_col, "part", "token_ids", "loss_mask"])

        for batch in batches:
            convs = batch.column(0)
            for i, (role, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                new = not held or convs[i].as_py() != conversation[0].as_py()
                if held and (new or size >= part_tokens):
                    yield formatted()
                    part, held, size = 0 if new else part + 1, [], 0
                if not held:
                    conversation = convs.slice(i, 1)
                held.append((role, text))
                size += (len(role) + len(text)) // ID_TYPE.itemsize + 3
        if held:
            yield formatted()

    kind = rows.schema[id_col].dataType.simpleString()
    return turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select(
        "conv", "role", "text").mapInArrow(join, f"`{id_col}` {kind}, part int, token_ids binary, loss_mask binary")


class Turn(NamedTuple):
    role: str
    text: str
    #: The part of the text that the loss counts.
    counted: str


def read_turns(token_ids: bytes, loss_mask: bytes, words: Vocabulary) -> list[Turn]:
    """The turns of one formatted part."""
    ids, mask = np.frombuffer(token_ids, ID_TYPE), np.frombuffer(loss_mask, np.int8)
    begins, texts, ends = (np.flatnonzero(ids == mark) for mark in (words.turn, words.text, words.end))
    turns = []
    for begin, text, end in zip(begins.tolist(), texts.tolist(), ends.tolist(), strict=True):
        content, counted = ids[text + 1:end], mask[text + 1:end] == 1
        said = unescaped(words.decode(content))
        turns.append(Turn(unescaped(words.decode(ids[begin + 1:text])), said,
                          said if counted.all() else unescaped(words.decode(content[counted]))))
    if int(mask.sum()) != sum(int(mask[t + 1:e].sum()) for t, e in zip(texts.tolist(), ends.tolist(), strict=True)):
        raise ValueError("the loss mask covers more than texts")
    return turns


def read_back(formatted: DataFrame, id_col: str = "conv_id", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per conversation of :func:`format_chats`, to compare what was written with its source.

    ``turns_sha256`` digests role and text of all turns, each followed by a line break;
    ``loss_chars`` and ``loss_sha256`` are length and digest of all text that the loss counts, and
    ``formatted_chars`` is the length with control strings and escapes. Reads the parts of a
    conversation where and as they lie, so pass the result of :func:`format_chats` itself.
    """
    path = rank_file(tokenizer_dir)
    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        conversation = None

        def read() -> pa.RecordBatch:
            values = [n, said.hexdigest(), chars, counted.hexdigest(), length]
            return pa.RecordBatch.from_arrays([conversation, *(pa.array([v]) for v in values)], names)

        for batch in batches:
            for i, part in enumerate(batch.column(1).to_pylist()):
                token_ids, mask = batch.column(2)[i].as_py(), batch.column(3)[i].as_py()
                if part == 0:
                    if conversation is not None:
                        yield read()
                    conversation, n, chars, length = batch.column(0).slice(i, 1), 0, 0, 0
                    said, counted = hashlib.sha256(), hashlib.sha256()
                for turn in read_turns(token_ids, mask, words):
                    said.update(f"{turn.role}\n{turn.text}\n".encode())
                    counted.update(turn.counted.encode())
                    n, chars = n + 1, chars + len(turn.counted)
                length += len(words.decode(np.frombuffer(token_ids, ID_TYPE)))
        if conversation is not None:
            yield read()

    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(id_col, "part", "token_ids", "loss_mask").mapInArrow(
        digests, f"`{id_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def formatted_text(token_ids: Column, tokenizer_dir: str | None = None) -> Column:
    """A formatted part as text, for reading."""
    path = rank_file(tokenizer_dir)

    @arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        words = vocabulary(path)
        return pa.array([words.decode(np.frombuffer(ids.as_buffer(), ID_TYPE)) for ids in rows], pa.string())

    return text(token_ids)
