"""Document fingerprints that tell which paragraphs two versions do not share.

A text is a set of passages: each paragraph (line) in runs of up to PASSAGE_WORDS words, and
a repeated passage counts each time. The digests of its passages are hashed into the cells
of an invertible Bloom lookup sketch. Subtracting two sketches cancels what both versions
have, and peeling cells that hold one digest recovers the rest. If the difference is too
large for the sketch, the texts are sketched again in more cells until peeling ends.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, chunks, mixed

PASSAGE_WORDS = 8
#: Cells of a stored fingerprint, in three equal parts; peels about 15 differing passages.
CELLS = 24
GROWTH = 4
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])


def passage_digests(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """``owner, digest``: the text and 64-bit digest of every passage, by text."""
    n, owner = len(texts.starts), texts.text_of_word
    if not n:
        return owner, np.zeros(0, np.uint64)
    breaks = np.searchsorted(np.flatnonzero(texts.data == 10), texts.starts)
    opens = np.ones(n, bool)
    opens[1:] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(n)
    in_line = at - np.maximum.accumulate(np.where(opens, at, 0))
    first = np.flatnonzero(in_line % PASSAGE_WORDS == 0)
    last = np.append(first[1:], n) - 1
    owner, digest = owner[first], texts.hashes(texts.starts[first], texts.ends[last])
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    same = np.zeros(len(order), bool)
    same[1:] = (digest[1:] == digest[:-1]) & (owner[1:] == owner[:-1])
    at = np.arange(len(order))
    copy = at - np.maximum.accumulate(np.where(same, 0, at))
    return owner, mixed(digest + copy.astype(np.uint64) * _CHECK)


class Sketches:
    """One sketch of ``cells`` cells for each of ``n`` texts."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.count = np.zeros((n, cells), np.int64)
        self.digests = np.zeros((n, cells), np.uint64)
        self.checks = np.zeros((n, cells), np.uint64)

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> Sketches:
        part = self.cells // 3
        spread, check = mixed(digest + np.uint64(self.cells)), mixed(digest ^ _CHECK) & np.uint64(0xFFFFFFFF)
        for i in range(3):
            cell = i * part + ((spread >> np.uint64(21 * i)) % np.uint64(part)).astype(np.int64)
            flat = owner * self.cells + cell
            np.add.at(self.count.reshape(-1), flat, sign)
            np.bitwise_xor.at(self.digests.reshape(-1), flat, digest)
            np.bitwise_xor.at(self.checks.reshape(-1), flat, check)
        return self

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(0, self.cells)
        out.count, out.digests, out.checks = (
            self.count - other.count, self.digests ^ other.digests, self.checks ^ other.checks)
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``owner, digest, sign`` of what is recovered (+1: only in the first version), and
        which texts are recovered in full. Empties the sketches."""
        found = []
        while True:
            alone = (np.abs(self.count) == 1) & (self.checks == mixed(self.digests ^ _CHECK) & np.uint64(0xFFFFFFFF))
            owner, cell = np.nonzero(alone)
            if not len(owner):
                break
            rows = np.rec.fromarrays([owner, self.digests[owner, cell], self.count[owner, cell]])
            owner, digest, sign = (np.unique(rows)[f] for f in ("f0", "f1", "f2"))
            self.add(owner, digest, -sign)
            found.append((owner, digest, sign))
            if len(found) > 64 + self.cells:  # a false match that keeps coming back: not recovered
                break
        none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        done = ~(self.count.any(1) | self.digests.any(1))
        return *(np.concatenate(x) for x in zip(none, *found, strict=True)), done

    def encoded(self) -> list[str]:
        """Fingerprints as text."""
        cells = np.zeros(self.count.shape, _CELL)
        cells["count"], cells["digests"], cells["checks"] = self.count, self.digests, self.checks
        return [b64encode(row.tobytes()).decode() for row in cells]


def fingerprint_difference(one: str, other: str) -> dict[int, int] | None:
    """Digests that only one of two fingerprints has (+1: the first), or None if there are too
    many for their size and the texts must be sketched in more cells."""
    def decoded(text: str) -> Sketches:
        cells = np.frombuffer(b64decode(text), _CELL)
        out = Sketches(1, len(cells))
        out.count[0], out.digests[0], out.checks[0] = cells["count"], cells["digests"], cells["checks"]
        return out

    _, digest, sign, done = decoded(one).minus(decoded(other)).peel()
    return dict(zip(digest.tolist(), sign.tolist(), strict=True)) if done.all() else None


def differing(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """How many passages each of ``n`` pairs of texts does not share, by sketches that grow
    until every pair is recovered."""
    result, left, cells = np.zeros(n, np.int64), np.arange(n), CELLS
    while len(left):
        place = np.full(n, -1)
        place[left] = np.arange(len(left))

        def sketched(passages: tuple[np.ndarray, np.ndarray], place=place, cells=cells, m=len(left)) -> Sketches:
            owner = place[passages[0]]
            return Sketches(m, cells).add(owner[owner >= 0], passages[1][owner >= 0])

        owner, _, _, done = sketched(one).minus(sketched(other)).peel()
        result[left[done]] = np.bincount(owner, minlength=len(left))[done]
        left, cells = left[~done], cells * GROWTH
    return result


def _compared(texts: list[str]) -> Iterator[tuple]:
    """Result columns for each text but the last, given the texts in order."""
    edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:], strict=False)]
    for first, last, part in chunks(pa.array(edited, pa.large_string())):
        n = last - first
        edited_passages = passage_digests(part)
        (_, _, own), = _whole(texts[first:last + 1])
        owner, digest = passage_digests(own)
        mine, following = owner < n, owner > 0
        originals, after = (owner[mine], digest[mine]), (owner[following] - 1, digest[following])
        sizes, edited_sizes = np.bincount(owner, minlength=n + 1), np.bincount(edited_passages[0], minlength=n)
        like = [1 - differing(originals, other, n) / np.maximum(sizes[:n] + size, 1)
                for other, size in ((edited_passages, edited_sizes), (after, sizes[1:]))]
        yield from zip(
            map(len, texts[first:last]), (hashlib.sha256(t.encode()).hexdigest() for t in edited[first:last]),
            Sketches(n, CELLS).add(*originals).encoded(), Sketches(n, CELLS).add(*edited_passages).encoded(),
            like[0].tolist(), like[1].tolist(), strict=True)


def _whole(texts: list[str]) -> list[tuple[int, int, Texts]]:
    """All texts in one chunk, whatever their size."""
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    return [(0, len(texts), Texts(np.concatenate(data), np.cumsum([0, *map(len, data)])))]


def _with_followers(docs: DataFrame) -> DataFrame:
    """``id, text, part, guest``: documents in ranges of ids; each range also has, as guests,
    the rows with the first id of the range after it (after the last range: of the first)."""
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in docs.stat.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n)})
    part = F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<long>"), lambda x: x <= F.col("id")))
    ranged = docs.withColumn("part", F.when(F.col("id").isNull(), -1).otherwise(part))
    firsts = sorted((r.part, r.id) for r in ranged.groupBy("part").agg(F.min("id").alias("id")).collect())
    before = [(firsts[i - 1][0], first) for i, (_, first) in enumerate(firsts)]
    # one row per range of ids
    guests = F.broadcast(spark.createDataFrame(before, "part int, first long"))
    return ranged.withColumn("guest", F.lit(False)).unionByName(
        docs.join(guests, F.col("id").eqNullSafe(F.col("first"))).select("id", "text", "part", F.lit(True).alias("guest")))


def follow_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, and how alike they are.

    The edited text has its last quarter replaced by as much of the start of the next
    document in the order of ids (after the last: the first). ``near_edited`` and
    ``near_next`` are the shares of passages in common with the edited text and with the next
    document: 1 for equal texts and for two texts without words. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, one row per
    input row. A null text is empty; null ids come first; rows with one id are ordered by
    their text and share a task; an only document follows itself. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = _with_followers(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: list, texts: list[str]) -> pa.RecordBatch:
            columns = zip(*((i, *row) for i, row in zip(ids, _compared(texts), strict=False)), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        part, ids, texts, ended = None, [], [], True
        for batch in batches:
            columns = (c.to_pylist() for c in batch.columns)
            for new_part, group in groupby(zip(*columns, strict=True), key=lambda r: r[2]):
                if new_part != part:
                    part, ids, texts, ended = new_part, [], [], False
                for doc_id, text, _, guest in group:
                    if ended:
                        continue
                    ids.append(doc_id)
                    texts.append(text)
                    ended = guest
                if len(texts) > 1:
                    yield result(ids[:-1], texts)
                    ids, texts = ids[-1:], texts[-1:]

    return (
        rows.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
        .sortWithinPartitions("part", "guest", "id", F.xxhash64("text"), "text")
        .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )
