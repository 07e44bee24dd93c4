"""Text quality by logistic regression over hashed word n-grams.

A text is a run of tokens: words and runs of signs.  Single tokens and pairs of
neighbours are hashed to ``SLOTS`` places, so the model has one size however many
words the texts hold.  Weights are learned with follow-the-regularised-leader
updates, which leave most of them at exactly zero, and a text's score is a sparse dot
product with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerflow.workspace import load

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
#: Labelled texts that the model is fitted to at most, drawn by hash, at any corpus size.
FITTED_TEXTS = 12_000
#: Different words whose hashes a task remembers.
KNOWN_WORDS = 500_000

STEP, SMOOTHING, SPARSITY, SHRINKAGE = 0.5, 1.0, 0.02, 0.05
#: Texts shown to the model in all; few texts are shown more often.
UPDATES = 36_000

_tokens = re.compile(r"\w+|[^\w\s]+").findall
#: Stands for a token that repeats one of the two before it, whatever its word.
_AGAIN = 1
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The hash of each token, worked out once while there is room."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = crc32(word.encode())
        return found


def ngram_features(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a text's tokens and token pairs fall into, and their weights (of length 1 together)."""
    words = np.array([hashes[w] for w in _tokens(text)], np.uint64)
    if not len(words):
        return np.empty(0, np.int32), np.empty(0, np.float32)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[2:] |= words[2:] == words[:-2]
    words[again] = _AGAIN
    pairs = (words[:-1] * _PAIR + words[1:]) * _PAIR
    slots, counts = np.unique(np.concatenate([words * _PAIR, pairs]) >> np.uint64(64 - SLOT_BITS), return_counts=True)
    value = np.sqrt(counts)
    return slots.astype(np.int32), (value / np.linalg.norm(value)).astype(np.float32)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 5) -> np.ndarray:
    """Weights of all slots, and last the constant, from follow-the-regularised-leader updates.

    Each slot keeps the sum of its adjusted slopes and of their squares.  Its weight
    follows from these whenever a text needs it, and is zero while the sum is small.
    """
    slopes, squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = slopes[at]
        active = np.where(np.abs(z) > SPARSITY, z - np.sign(z) * SPARSITY, 0)
        return -active / ((SMOOTHING + np.sqrt(squares[at])) / STEP + SHRINKAGE)

    rng = np.random.default_rng(seed)
    for _ in range(-(-UPDATES // len(rows)) if rows else 0):
        for i in rng.permutation(len(rows)):
            slots, values = np.append(rows[i][0], SLOTS), np.append(rows[i][1], 1.0)
            now = weights(slots)
            slope = (_chance(now @ values) - labels[i]) * values
            grown = squares[slots] + slope * slope
            slopes[slots] += slope - (np.sqrt(grown) - np.sqrt(squares[slots])) / STEP * now
            squares[slots] = grown
    return weights(slice(None)).astype(np.float32)


def _chance(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> np.ndarray:
    """Fit the model to at most ``FITTED_TEXTS`` texts of ``docs`` whose label in ``labels`` is 0 or 1.

    Texts are drawn by the hash of their id and used whole.  Other labels, NULL ids and
    labels without a document are passed over; a repeated row counts each time.  With
    nothing to learn from, all weights are zero and every score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    known = known.join(docs.select(id_col), id_col, "left_semi")
    share = min(1.0, 1.2 * FITTED_TEXTS / max(known.count(), 1))
    mark = F.pmod(F.xxhash64(id_col), F.lit(1 << 30))
    drawn = known.where(mark < int(share * (1 << 30))).orderBy(mark, id_col, "label").limit(FITTED_TEXTS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [ngram_features(t or "", hashes) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))],
                ["label", "slots", "weights"],
            )

    label_type = drawn.schema["label"].dataType.simpleString()
    sample = (
        docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("label", "text")
        .mapInArrow(features, f"label {label_type}, slots array<int>, weights array<float>").toArrow()
    )
    rows = [(s.values.to_numpy(), v.values.to_numpy()) for s, v in zip(sample.column(1), sample.column(2), strict=True)]
    return fit_weights(rows, sample.column(0).to_numpy().astype(float))


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Append ``score``, the chance from 0 to 1 that a text's label is 1, in place of any column of that name.

    Every row gets a score; NULL text counts as empty, and an empty text gets the
    score that the constant alone gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(*[c for c in docs.columns if c != "score"], F.col(text_col).alias("text to score"))
    schema = StructType([*rows.schema[:-1], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, hashes = shared.value, WordHashes()
        for batch in batches:
            scores = []
            for text in batch.column(batch.num_columns - 1):
                slots, values = ngram_features(text.as_py() or "", hashes)
                scores.append(_chance(learned[slots] @ values + learned[SLOTS]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], schema.names)

    return rows.mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    weights = learn_quality(docs.where(~held_out), labels)
    scored = score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
