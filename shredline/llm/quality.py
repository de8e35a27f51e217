"""Quality scores from boosted trees over document statistics.

Statistics of whole texts (lengths, character classes, repetition) are computed in vectors
per batch. Spark trains histogram-based gradient-boosted trees on labelled documents; the
trees are then flattened into plain arrays, which each task walks for a batch at a time.
Language, source and id are never inputs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from ..session import run_folder
from .words import Texts, chunks, distinct_counts

#: At most about this many labelled documents train the model, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Documents below this score are rejected.
THRESHOLD = 0.3
TREES, DEPTH, BINS, RATE = 20, 4, 64, 0.2

_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "breaks": b"\n",
    "wide": bytes(range(128, 256)),
}
_MASKS = [np.isin(np.arange(256), list(c)) for c in _CLASSES.values()]
FEATURES = [*_CLASSES, "bytes", "words", "word_length", "word_length_spread", "longest_word", "distinct_words",
            "repeats_last_word", "distinct_lines", "words_per_line", "marked_words"]


def statistics(texts: Texts) -> np.ndarray:
    """One row of FEATURES for each text, finite for empty ones too."""
    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])

    n_bytes = np.diff(texts.bounds)
    n_words = np.diff(texts.word_bounds)
    some_bytes, some_words = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    lengths, hashes, owner = texts.ends - texts.starts, texts.word_hashes(), texts.text_of_word
    mean = per_text(lengths, texts.word_bounds) / some_words
    longest = np.zeros(texts.n)
    np.maximum.at(longest, owner, lengths)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    marked = _MASKS[4][texts.data[texts.ends - 1]] if len(hashes) else again

    cuts = np.unique(np.concatenate([texts.bounds, np.flatnonzero(texts.data == 10) + 1]))
    lines = np.stack([cuts[:-1], cuts[1:]])
    line_owner = np.searchsorted(texts.bounds, lines[0], "right") - 1
    n_lines = np.maximum(np.bincount(line_owner, minlength=texts.n), 1)
    distinct_lines = distinct_counts(line_owner, texts.hashes(*lines), texts.n)
    return np.stack([
        *(per_text(mask[texts.data], texts.bounds) / some_bytes for mask in _MASKS),
        np.log1p(n_bytes), np.log1p(n_words), mean,
        np.sqrt(np.maximum(per_text(lengths.astype(float) ** 2, texts.word_bounds) / some_words - mean ** 2, 0)),
        np.log1p(longest), distinct_counts(owner, hashes, texts.n) / some_words,
        per_text(again, texts.word_bounds) / some_words, distinct_lines / n_lines, n_words / n_lines,
        per_text(marked, texts.word_bounds) / some_words,
    ], axis=1)


@arrow_udf(ArrayType(DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    """FEATURES of each text."""
    rows = np.concatenate([np.zeros((0, len(FEATURES))), *(statistics(t) for _, _, t in chunks(texts))])
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))


@dataclass
class Forest:
    """Trees as arrays over all nodes; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    #: Added to the sum over trees.
    start: float = 0.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-2 * total))


def _constant(share: float) -> Forest:
    none = np.zeros(0, int)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return Forest(none, none, none, none, none, none, 0, 0.5 * np.log(share / (1 - share)))


def _flattened(model, path: str, spark) -> Forest:
    """The saved nodes of a trained ensemble (a few hundred), each tree after the other."""
    model.write().save(path)
    nodes = sorted(spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect(),
                   key=lambda r: (r.treeID, r.id))
    place = {(r.treeID, r.id): i for i, r in enumerate(nodes)}
    child = [(place.get((r.treeID, r.leftChild), i), place.get((r.treeID, r.rightChild), i))
             for i, r in enumerate(nodes)]
    return Forest(
        np.array([max(r.split.featureIndex, 0) for r in nodes]),
        np.array([(r.split.leftCategoriesOrThreshold or [0.0])[0] for r in nodes]),
        *np.array(child).T, np.array([r.prediction * model.treeWeights[r.treeID] for r in nodes]),
        np.array([place[t, 0] for t in range(model.getNumTrees)]), DEPTH)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id; their labels never train."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> Forest:
    """Trees that tell label 1 from 0, from labelled documents that are not held out.

    Null ids and labels are left out. With labels of one kind only, or none, every text
    scores their share of ones (none: one half).
    """
    spark = docs.sparkSession
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    rate = min(1.0, max_rows / max(known.count(), 1))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(rate * 1_000_000))
    path = run_folder(spark, "quality")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(chosen)
     .join(known.where(chosen), "id")
     .select(array_to_vector(document_statistics("text")).alias("features"), "label")
     .write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    seen = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return _constant(next(iter(seen), 0.5))
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, maxBins=BINS,
                          stepSize=RATE, seed=1)
    return _flattened(trees.fit(rows), f"{path}/trees", spark)


def quality_score(text: Column, forest: Forest) -> Column:
    """Score from 0 to 1 of each whole text; a null text scores as an empty one."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(forest.scores(statistics(t)) for _, _, t in chunks(texts))]))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least the threshold, with the columns of ``docs``."""
    forest = train_quality(docs, labels, id_col, text_col)
    return docs.where(quality_score(F.col(text_col), forest) >= threshold)
