"""Best-fit-decreasing packing into one context length, written as training matrices.

Documents longer than the context are split into whole windows and a rest, so no token is
lost. The pieces of a pool, longest first, each go to the open sequence with the least room
that still holds them; a segment tree over the free capacities finds it in logarithmic
time. Each task packs its own partition, one pool at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import ID_TYPE, encoder, rank_file

CONTEXT = 2048
POOL_TOKENS = 1 << 21
#: Matrix cells: two bytes hold every id of the vocabulary and every position.
CELL_TYPE = np.dtype("<u2")


class Capacities:
    """Open sequences by free capacity; a segment tree counts them over capacity ranges."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += n
            node >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A sequence with the least capacity of ``length`` or more, taken out, or None."""
        node = length + self.leaves
        if not self.counts[node]:
            while node & 1 or not self.counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], context: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence."""
    sequences, free = [], Capacities(context)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at, room = free.take(lengths[i]) or (len(sequences), context)
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        if room > lengths[i]:
            free.put(at, room - lengths[i])
    return sequences


def pack_best_fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                  context: int = CONTEXT, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per packed sequence.

    ``token_ids`` and ``position_ids`` are matrix rows of ``context`` little-endian 16-bit
    cells, zero beyond ``n_tokens``; positions start again at zero with each segment.
    ``cu_seqlens`` holds the cumulative segment lengths from 0, as variable-length attention
    takes them, and ``segments`` the document, first token and length of each segment.
    Documents without tokens (null or empty text) are in no sequence; repeated rows and null
    ids are packed like any other; an empty table gives no rows. Other columns are not read.
    """
    if not 0 < context < 1 << 16:
        raise ValueError("positions must fit in 16 bits")
    path = rank_file(tokenizer_dir)
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(path), TaskContext.get().partitionId() << 33
        pieces, held, kind = [], 0, pa.int64()

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for members in best_fit_decreasing([len(ids) for _, _, ids in pieces], context):
                segments = [pieces[i] for i in members]
                ends = np.cumsum([0, *(len(ids) for _, _, ids in segments)])
                tokens, positions = np.zeros(context, CELL_TYPE), np.zeros(context, CELL_TYPE)
                tokens[:ends[-1]] = np.concatenate([ids for _, _, ids in segments])
                positions[:ends[-1]] = np.concatenate([np.arange(len(ids)) for _, _, ids in segments])
                out.append((sequence, ends[-1], tokens.tobytes(), positions.tobytes(), ends.tolist(),
                            [{"doc_id": d, "start": s, "length": len(ids)} for d, s, ids in segments]))
                sequence += 1
            segment = pa.list_(pa.struct([("doc_id", kind), ("start", pa.int64()), ("length", pa.int32())]))
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), segment]
            for at in range(0, len(out), 1024):
                columns = zip(*out[at:at + 1024], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    ["sequence_id", "n_tokens", "token_ids", "position_ids", "cu_seqlens", "segments"])

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.frombuffer(encode(text.as_py()), ID_TYPE)
                doc_id = doc_id.as_py()
                pieces += [(doc_id, s, ids[s:s + context]) for s in range(0, len(ids), context)]
                held += len(ids)
                if held >= pool_tokens:
                    yield from rows()
                    pieces, held = [], 0
        yield from rows()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        pack, "sequence_id long, n_tokens int, token_ids binary, position_ids binary, cu_seqlens array<int>, "
              f"segments array<struct<doc_id: {id_type}, start: long, length: int>>")
