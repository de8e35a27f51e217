"""Packing into sequences of several lengths, without padding.

A document is routed by its length to the shortest context tier that holds it; whole
windows of longer documents go straight to the longest tier. Each tier's documents open
its windows, and the gaps are filled with documents of shorter tiers, longest first, the
last one cut to fit. What is left at the end of a partition is cut into sequences of
power-of-two lengths. Sequences of a tier are then dealt to training steps with the same
number of tokens and about the same attention cost each.

Every task packs the documents of its own partition, holding about POOL_TOKENS tokens and
one document at a time, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import ID_TYPE, encoder, rank_file

TIERS = (1024, 512, 256, 128)
#: Tokens of one training step: 16 sequences of the longest tier, 128 of the shortest.
STEP_TOKENS = 16 * 1024
POOL_TOKENS = 1 << 20
#: Id that ends each document.
END_ID = 0


class Document(NamedTuple):
    doc_id: object
    ids: np.ndarray


class Piece(NamedTuple):
    document: Document
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the rest."""
        return (self._replace(length=length),
                self._replace(start=self.start + length, length=self.length - length))


def _length(piece: Piece) -> int:
    return piece.length


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from pieces no longer than the first tier, and the pieces left over.

    What is left over is less than one window.
    """
    pool, windows = sorted(pieces, key=_length), []
    for size, below in zip(tiers, (*tiers[1:], 0), strict=True):
        while pool and pool[-1].length > below:
            window = [pool.pop()]
            gap = size - window[0].length
            while gap and pool:
                fits = bisect_right(pool, gap, key=_length)
                if fits:
                    piece = pool.pop(fits - 1)
                else:
                    piece, rest = pool.pop(0).cut(gap)
                    insort(pool, rest, key=_length)
                window.append(piece)
                gap -= piece.length
            if gap:
                return windows, window
            windows.append(window)
    return windows, []


def cut_rest(pieces: list[Piece]) -> list[list[Piece]]:
    """The last pieces as sequences of power-of-two lengths, longest first."""
    total, windows, pieces = sum(p.length for p in pieces), [], pieces[::-1]
    while total:
        gap = 1 << (total.bit_length() - 1)
        total -= gap
        windows.append([])
        while gap:
            piece = pieces.pop()
            if piece.length > gap:
                piece, rest = piece.cut(gap)
                pieces.append(rest)
            windows[-1].append(piece)
            gap -= piece.length
    return windows


def deal_steps(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """A step for each window: equal lengths within a step, and attention cost spread evenly.

    Windows of one length are sorted by cost and dealt back and forth over the steps.
    """
    steps, dealt, first = [0] * len(windows), defaultdict(list), 0
    for i, window in enumerate(windows):
        dealt[sum(p.length for p in window)].append(i)
    for size, members in sorted(dealt.items(), reverse=True):
        members.sort(key=lambda i: -sum(p.length ** 2 for p in windows[i]))
        n = -(-len(members) * size // step_tokens)
        for at, i in enumerate(members):
            turn, place = divmod(at, n)
            steps[i] = first + (n - 1 - place if turn % 2 else place)
        first += n
    return steps


def packed(documents: Iterable[Document], tiers: tuple[int, ...], step_tokens: int,
           pool_tokens: int) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Lists of (step, window), each list from one pool of documents."""
    longest, windows, pool, held, first = tiers[0], [], [], 0, 0

    def dealt(windows: list[list[Piece]]) -> list[tuple[int, list[Piece]]]:
        nonlocal first
        steps = [first + s for s in deal_steps(windows, step_tokens)]
        first = max(steps, default=first - 1) + 1
        return list(zip(steps, windows, strict=True))

    for document in documents:
        piece = Piece(document, 0, len(document.ids))
        held += piece.length
        while piece.length > longest:
            window, piece = piece.cut(longest)
            windows.append([window])
        pool.append(piece)
        if held >= pool_tokens:
            full, pool = fill_windows(pool, tiers)
            yield dealt(windows + full)
            windows, held = [], 0
    full, rest = fill_windows(pool, tiers)
    yield dealt(windows + full + cut_rest(rest))


def pack_tiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
               tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
               pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per piece of a document, each id of each document in exactly one piece.

    ``doc_id, start, length`` say which ids of the document (with its end id), ``token_ids``
    holds them as little-endian 32-bit integers, ``doc_tokens`` is the document's number of
    ids, and ``sequence_id, offset, sequence_length, step_id`` where they stand. A null text
    is an empty document, which is its end id alone; repeated rows and null ids are packed
    like any other; an empty table gives no rows. Other columns are not read.
    """
    if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(set(tiers), reverse=True):
        raise ValueError("tiers are powers of two, longest first")
    path = rank_file(tokenizer_dir)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([END_ID], ID_TYPE).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, kind = encoder(path), TaskContext.get().partitionId() << 33, []

        def documents() -> Iterator[Document]:
            for batch in batches:
                kind[:] = [batch.column(0).type]
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield Document(doc_id.as_py(), np.frombuffer(encode(text.as_py()) + end, ID_TYPE))

        sequence = first
        for windows in packed(documents(), tiers, step_tokens, pool_tokens):
            rows = []
            for step, window in windows:
                offset, size = 0, sum(p.length for p in window)
                for (doc_id, ids), start, length in window:
                    rows.append((doc_id, start, length, len(ids), sequence, offset, size, first + step,
                                 ids[start:start + length].tobytes()))
                    offset += length
                sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*kind, *[pa.int64()] * 7, pa.binary()],
                                                    strict=True)], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id",
             "token_ids"]
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", token_ids binary"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
