"""Byte-level BPE as a fold over distinct words, and its decoding.

Words repeat, so documents are first reduced to distinct words (text between single spaces,
with the leading space). For each word, Spark's higher-order functions split it by the
vocabulary's pattern, turn every match into an array of byte ids, and merge the pair of
lowest rank until none is left, looking pairs up in a literal map. The frequent words are
encoded ahead, in a table of bounded size that every worker holds. A rarer word is cut into the matches
of the pattern, which are often frequent; those that are not are encoded by the same fold where
they stand, and Spark joins their ids to the others, so texts are never shuffled. Decoding joins
the byte strings of the ids.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .inputs import written
from .tokens import ID_TYPE, PATTERN, rank_file, read_ranks, split_words

#: At most so many frequent words are encoded ahead (about 120 MB in a worker).
FREQUENT_WORDS = 800_000
#: Different words that a worker counts before it passes the counts on.
COUNTED_WORDS = 200_000
#: Words that a worker unpacks at once.
_UNPACKED = 10_000
#: Slots of the literal map; a prime, so that pairs spread.
SLOTS = 65_521


def merge_map(ranks: dict[bytes, int]) -> list[list[int | None]]:
    """Pairs of ids that merge, as ``(left + 1) * 65536 + right`` in slots, each followed by what they merge to.

    The merged id is also the rank of the merge. A slot begins with null, which stands before no pair.
    """
    slots = [[None] for _ in range(SLOTS)]
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                pair = (left + 1) * 65536 + right
                slots[pair % SLOTS] += [pair, rank]
    return slots


@lru_cache(maxsize=2)
def _literals(path: str) -> dict[str, str]:
    """SQL literals of the map, of the ids of single bytes and of what two bytes merge to."""
    ranks = read_ranks(path)
    if max(ranks.values()) >= 65536:
        raise ValueError("ids must fit in 16 bits")
    single = [bytes([b]) for b in range(256)]
    return {name: f"from_json('{json.dumps(value, separators=(',', ':'))}', '{kind}')" for name, value, kind in (
        ("slots", merge_map(ranks), "array<array<bigint>>"), ("bytes", [ranks[b] for b in single], "array<bigint>"),
        ("first", [ranks.get(a + b) for a in single for b in single], "array<bigint>"))}


def word_ids(word: str, path: str) -> str:
    """SQL: the ids of the word that an expression gives, as an array."""
    literal = _literals(path)
    pattern = ("(?U)" + PATTERN).replace("\\", "\\\\").replace("'", "\\'")  # white space as Unicode defines it

    def rank(left: str, right: str) -> str:
        pair = f"({left} * 65536 + {right} + 65536)"
        slot = f"get(map.slots, cast({pair} % {SLOTS} as int))"
        return f"get({slot}, cast(array_position({slot}, {pair}) as int))"

    # The map is bound once, so that the plan holds one copy of it. State of the fold: the ids, and the rank of each with its right neighbour
    return f"""element_at(transform(array(named_struct('slots', {literal['slots']}, 'first', {literal['first']}, 'bytes', {literal['bytes']})), map -> flatten(transform(regexp_extract_all({word}, '{pattern}', 0), match -> aggregate(
        sequence(1, octet_length(match)),
        element_at(transform(
            array(transform(split(decode(cast(match as binary), 'ISO-8859-1'), ''), byte -> ascii(byte))),
            codes -> named_struct('ids', transform(codes, b -> get(map.bytes, b)),
                                  'ranks', transform(codes, (b, i) -> get(map.first, b * 256 + get(codes, i + 1))))), 1),
        (s, _) -> element_at(transform(
            array(cast(array_position(s.ranks, array_min(s.ranks)) as int)),
            p -> if(p is null, s, named_struct(
                'ids', concat(slice(s.ids, 1, p - 1), array(get(s.ranks, p - 1)), slice(s.ids, p + 2, size(s.ids))),
                'ranks', concat(
                    slice(s.ranks, 1, greatest(p - 2, 0)),
                    if(p = 1, cast(array() as array<bigint>), array({rank('get(s.ids, p - 2)', 'get(s.ranks, p - 1)')})),
                    array({rank('get(s.ranks, p - 1)', 'get(s.ids, p + 1)')}), slice(s.ranks, p + 2, size(s.ranks)))))), 1),
        s -> s.ids)))), 1)"""


#: SQL: an id below 65,536 as a little-endian 32-bit integer in hexadecimal digits.
_HEX_ID = "concat(lpad(hex(id % 256 * 256 + id div 256), 4, '0'), '0000')"


def _words(text: str | None) -> list[str]:
    if not text:
        return []
    first, *later = split_words(text)
    return [first, *[" " + word for word in later]] if first else [" " + word for word in later]


@lru_cache(maxsize=1)
def _matches() -> Callable[[str], list[str]]:
    """Cuts a word into the matches of the split pattern, which are encoded one by one."""
    import regex

    return regex.compile(PATTERN).findall


def frequent_words(texts: DataFrame, most: int) -> DataFrame:
    """``word``: the most frequent words, at most ``most``; words equally frequent are all in or out.

    The matches that a word consists of count as words too, so that a rare word may be put together from them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            parts: Counter[str] = Counter()
            for word, n in counts.items():
                if not word[1:].isalpha() and len(matches := _matches()(word)) > 1:
                    for match in matches:
                        parts[match] += n
            for found in (counts, parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(_words(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield from counted()
                    counts.clear()
        yield from counted()

    counts = written(texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                     .where("n > 1"), "words")
    least, total = 1, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total += row["count"]
        if total > most:
            least = row.n
            break
    return counts.where(F.col("n") > least).select("word")


class WordIds:
    """Words and their ids as flat arrays, which take a few bytes each; unpickled, as in a worker, they are a dictionary."""

    def __init__(self, rows: pa.Table):
        ids = rows.column("ids").combine_chunks()
        self.words = rows.column("word").combine_chunks()
        self.ids = ids.flatten().to_numpy(zero_copy_only=False).astype(ID_TYPE)
        self.lengths = ids.value_lengths().to_numpy(zero_copy_only=False)

    def __reduce__(self) -> tuple:
        return _word_table, (self.words, self.ids, self.lengths)


def _word_table(words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> dict[str, bytes]:
    """The ids of each word, as little-endian 32-bit integers; some words at a time, as a worker has little room."""
    table, at = {}, 0
    for first in range(0, len(words), _UNPACKED):
        for word, n in zip(words[first:first + _UNPACKED].to_pylist(), lengths[first:first + _UNPACKED].tolist(), strict=True):
            table[word] = ids[at:at + n].tobytes()
            at += n
    return table


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_dir: str | None = None, most: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, token_ids``: each text's ids as little-endian 32-bit integers, one row per input row.

    A null or empty text has no ids, and special tokens are ordinary text. Repeated rows and
    null ids are encoded like any other; an empty table gives no rows. Other columns are not
    read.
    """
    path = rank_file(tokenizer_dir)
    id_type = docs.schema[id_col].dataType.simpleString()
    frequent = written(frequent_words(docs.select(F.col(text_col)), most).repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).select(
        "word", F.expr(word_ids("word", path)).alias("ids")), "encoded")
    # bounded by ``most``
    table = docs.sparkSession.sparkContext.broadcast(WordIds(frequent.toArrow()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value.get
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = _words(text.as_py())
                ids = list(map(known, words))
                if None in ids:
                    words = [part for word, x in zip(words, ids, strict=True) for part in (_matches()(word) if x is None else (word,))]
                    ids = list(map(known, words))
                rare = [i for i, x in enumerate(ids) if x is None] if None in ids else []
                bounds = [-1, *rare, len(ids)]
                rows.append(([b"".join(ids[a + 1:b]) for a, b in zip(bounds, bounds[1:], strict=False)],
                             [words[i] for i in rare]))
            parts, rare = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(parts, pa.list_(pa.binary())), pa.array(rare, pa.list_(pa.string()))],
                ["doc_id", "parts", "rare"])

    return (
        docs.select(F.col(id_col), F.col(text_col))
        .mapInArrow(look_up, f"doc_id {id_type}, parts array<binary>, rare array<string>")
        .select("doc_id", F.when(F.size("rare") == 0, F.col("parts")[0]).otherwise(F.expr(f"""unhex(array_join(
            transform(arrays_zip(parts, transform(rare, word -> {word_ids('word', path)})),
                      x -> concat(hex(x.parts), coalesce(array_join(transform(x.`1`, id -> {_HEX_ID}), ''), ''))), ''))""")).alias("token_ids"))
    )


def decoded(token_ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The bytes that ids stand for."""
    path = rank_file(tokenizer_dir)

    @arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        piece = _pieces(path).__getitem__
        return pa.array([b"".join(map(piece, np.frombuffer(ids.as_buffer(), ID_TYPE).tolist())) for ids in rows],
                        pa.binary())

    return decode(token_ids)


@lru_cache(maxsize=2)
def _pieces(path: str) -> dict[int, bytes]:
    return {rank: piece for piece, rank in read_ranks(path).items()}
