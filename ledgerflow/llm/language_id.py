"""Language identification with a small byte-level convolutional network.

A text is read as windows of ``WINDOW`` UTF-8 bytes.  Filters over two, three and
four neighbouring bytes run along a window, each keeps its largest response, and a
softmax over those gives the window's languages.  A text's answer is the mean over
all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerflow.workspace import load

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 12
BYTE_VECTOR = 6
#: Training windows taken for each language, at any corpus size.
WINDOWS_PER_LANGUAGE = 3000
NO_LANGUAGE = "und"


@dataclass
class ByteNetwork:
    """``vectors`` (256, v), ``filters`` (4 v, f), ``bias`` (f), ``weights`` (f, languages), ``offset`` (languages)."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring bytes' vectors side by side, and the filters' responses to them."""
        seen = self.vectors[windows]
        n, width, v = seen.shape
        taps = max(WIDTHS)
        spots = np.lib.stride_tricks.as_strided(
            seen, (n, width - taps + 1, taps * v), (seen.strides[0], seen.strides[1], seen.strides[2])
        )
        return spots, (spots.reshape(-1, taps * v) @ self.filters).reshape(n, width - taps + 1, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window (rows of ``WINDOW`` bytes, zero-padded)."""
        out = []
        for i in range(0, len(windows), 64):
            top = np.maximum(self.responses(windows[i : i + 64])[1].max(axis=1) + self.bias, 0)
            out.append(_softmax(top @ self.weights + self.offset))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled windows by Adam on the cross-entropy."""
    rng, taps = np.random.default_rng(seed), max(WIDTHS)
    n_filters = FILTERS_PER_WIDTH * len(WIDTHS)
    used = np.repeat([[t < w for t in range(taps)] for w in WIDTHS], FILTERS_PER_WIDTH, axis=0).T.repeat(BYTE_VECTOR, axis=0)
    values = [
        rng.normal(0, 0.5, (256, BYTE_VECTOR)),
        rng.normal(0, 0.3, (taps * BYTE_VECTOR, n_filters)) * used,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, len(languages))),
        np.zeros(len(languages)),
    ]
    net = ByteNetwork(languages, *[v.astype(np.float32) for v in values])
    params = [net.vectors, net.filters, net.bias, net.weights, net.offset]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), 64):
            x, y = windows[order[i : i + 64]], labels[order[i : i + 64]]
            spots, found = net.responses(x)
            at = found.argmax(axis=1)
            top = np.take_along_axis(found, at[:, None], axis=1)[:, 0] + net.bias
            active = np.maximum(top, 0)
            error = _softmax(active @ net.weights + net.offset)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (top > 0)
            best = spots[np.arange(len(y))[:, None], at]
            to_spots = (back[:, :, None] * net.filters.T).reshape(len(y), n_filters, taps, BYTE_VECTOR)
            to_vectors = np.zeros_like(net.vectors)
            np.add.at(to_vectors, x[np.arange(len(y))[:, None, None], at[:, :, None] + np.arange(taps)], to_spots)
            slopes = [to_vectors, np.einsum("bf,bfk->kf", back, best) * used, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(params, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each padded with zeros, and the number of windows per text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts])
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on at most ``WINDOWS_PER_LANGUAGE`` windows of each language, drawn by hash from anywhere in the texts.

    Rows with NULL text or language are passed over; without any labelled row there is no network.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    mark = F.pmod(F.xxhash64(text_col), F.lit(1 << 30))
    # Twice the share needed, so that the limit below is reached despite chance.
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1, 2 * WINDOWS_PER_LANGUAGE / n) * (1 << 30)))])
    begin = F.pmod(F.xxhash64(F.lit("begin"), text_col), F.greatest(F.length(text_col) - WINDOW // 2, F.lit(1)))
    drawn = (
        rows.where(mark < share[F.col(lang_col)])
        .select(F.col(lang_col).alias("lang"), F.substring(text_col, (begin + 1).cast("int"), F.lit(WINDOW)).alias("text"), mark.alias("mark"))
    )
    # About twice the windows needed, from one pass; those with the lowest marks stay.
    table, languages = drawn.toArrow().sort_by([("lang", "ascending"), ("mark", "ascending"), ("text", "ascending")]), sorted(sizes)
    windows, labels = [], []
    for i, lang in enumerate(languages):
        part = table.filter(pc.field("lang") == lang).slice(0, WINDOWS_PER_LANGUAGE)
        windows += [t.encode()[:WINDOW] for t in part.column("text").to_pylist()]
        labels += [i] * len(part)
    return train_network(as_windows(windows)[0], np.array(labels), languages)


def predict_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Append lang_pred and score (the mean probability of that language, 0 to 1) to ``docs``, in place of columns so named.

    Every window of a text counts.  Texts that are NULL or hold no letter get ``und``
    with score 0, as all texts do without a network.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, letter = shared.value, regex.compile(r"\p{L}").search
        for batch in batches:
            texts = [t if net and t and letter(t) else "" for t in batch.column(text_col).to_pylist()]
            raw = [t.encode() for t in texts]
            langs, scores = [NO_LANGUAGE] * len(raw), [0.0] * len(raw)
            some = [i for i, t in enumerate(raw) if t]
            if some:
                windows, counts = as_windows([raw[i] for i in some])
                sizes = (windows != 0).sum(axis=1, dtype=np.float32)[:, None]
                starts = np.concatenate([[0], counts.cumsum()[:-1]])
                total = np.add.reduceat(net.probabilities(windows) * sizes, starts) / np.add.reduceat(sizes, starts)
                for i, best, score in zip(some, total.argmax(axis=1), total.max(axis=1), strict=True):
                    langs[i], scores[i] = net.languages[best], min(1.0, float(score))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), network).drop("text")
