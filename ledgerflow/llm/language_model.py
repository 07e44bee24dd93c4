"""Scores of texts under a bigram model held in a log-frequency Bloom filter.

Counts are quantised to steps of a logarithmic scale.  An n-gram at step ``s`` is
entered in the filter once for each step up to ``s``, so its step is read back by
probing until a probe fails; an n-gram never comes out lower than it went in.  The
filter is built in segments, one task each, and its size follows the corpus.  A small
filter is broadcast; for a larger one the n-grams of the texts go to the segments, and
their counts come back.

The probability of a word mixes its share of what follows the word before it with its
share of all words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import saved
from ledgerflow.llm.terms import RARE, RARE_SQL, add_rare, frequent_values, term_counts
from ledgerflow.workspace import load

#: Added to each word's count, and to an unseen word's.
PRIOR = 0.1
#: Part of the probability that follows the word before; the rest follows the words' shares alone.
BIGRAM_WEIGHT = 0.2
#: Ratio between neighbouring steps of the count scale.
STEP = 1.5
MIN_BIGRAM_COUNT = 1
BITS_PER_ENTRY = 10
PROBES = 5
TOKENS_PER_SEGMENT = 1 << 20
GATHERED_TOKENS = 4_000_000
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 1000
#: N-grams whose bits are probed together.
PROBED_AT_ONCE = 1 << 16
#: Largest filter to broadcast.
BROADCAST_BYTES = 1 << 27
#: Characters of text whose n-grams are looked up together in a filter that is not broadcast.
CHUNK_CHARS = 1 << 24
ODD = np.uint64(0x9E3779B97F4A7C15)
END = b""


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _words(text: str) -> list[bytes]:
    """Words split at ASCII white space with A-Z lower-cased, then the end of the text."""
    return [*text.encode().lower().split(), END]


#: What a count at each step stands for: the middle of the whole numbers there.
MIDDLES = np.array([0.0] + [(np.ceil(STEP**s - 1e-9) + np.ceil(STEP ** (s + 1) - 1e-9) - 1) / 2 for s in range(100)])


@dataclass
class BloomCounts:
    """Filter segments laid end to end: ``bits``, and each segment's first bit and size."""

    bits: np.ndarray
    first: np.ndarray
    size: np.ndarray

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Quantised counts (0: not held) of hashed n-grams."""
        segment, rest = _place(hashes, len(self.first))
        return MIDDLES[self.steps(segment, rest)]

    def steps(self, segment: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Steps of the entries with these places, looked up in blocks to bound the memory."""
        blocks = range(0, max(len(rest), 1), PROBED_AT_ONCE)
        return np.concatenate([self._block_steps(segment[i : i + PROBED_AT_ONCE], rest[i : i + PROBED_AT_ONCE]) for i in blocks])

    def _block_steps(self, segment: np.ndarray, rest: np.ndarray) -> np.ndarray:
        steps, active = np.zeros(len(rest), np.uint8), np.flatnonzero(self.size[segment])
        while len(active):
            spots = _spots(rest[active], steps[active] + 1, self.size[segment[active]]) + self.first[segment[active]][:, None]
            held = ((self.bits[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1).all(axis=1)
            active = active[held]
            steps[active] += 1
        return steps


@dataclass
class FoundCounts:
    """Counts that were looked up before: sorted ``hashes`` and the count of each."""

    hashes: np.ndarray
    found: np.ndarray

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        return self.found[np.searchsorted(self.hashes, hashes)]


def _place(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each hash, and the 32 bits that stand for it there."""
    return ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(segments)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def _spots(rest: np.ndarray, step: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bits to set or probe for each entry at its step."""
    one = _mix(rest.astype(np.uint64) * ODD + step.astype(np.uint64))
    two = _mix(one + ODD) | np.uint64(1)
    probe = np.arange(PROBES, dtype=np.uint64)
    return ((one[:, None] + probe * two[:, None]) % size.astype(np.uint64)[:, None]).astype(np.int64)


def _segment_bits(rest: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter segment that holds these entries with their counts."""
    steps = np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(rest)), steps)
    step = np.arange(len(entry)) - np.repeat(steps.cumsum() - steps, steps) + 1
    bits = np.zeros(-(-len(entry) * BITS_PER_ENTRY // 8), np.uint8)
    for i in range(0, len(entry), 1 << 20):
        spots = _spots(rest[entry[i : i + (1 << 20)]], step[i : i + (1 << 20)], np.array([8 * len(bits)])).ravel()
        np.bitwise_or.at(bits, spots >> 3, np.uint8(1) << (spots & 7).astype(np.uint8))
    return bits


class WordCodes(dict):
    """Numbers words as they are met; ``hashes`` and the arrays of ``columns`` have a value for each number.

    ``describe`` gives the columns' values for new words and their hashes.
    """

    def __init__(self, describe=lambda words, hashes: []):
        super().__init__()
        self.describe, self.new, self.hashes, self.columns = describe, [], np.zeros(0, np.uint64), None

    def __missing__(self, word: bytes) -> int:
        self[word] = out = len(self)
        self.new.append(word)
        return out

    def of(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words; valid until the next call."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.hashes, self.columns = self.hashes[:0], None
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.new), np.uint64, len(self.new))
            made = self.describe(self.new, hashes)
            self.columns = [np.concatenate(c) for c in zip(self.columns, made, strict=True)] if self.columns else made
            self.hashes = np.concatenate([self.hashes, hashes])
            self.new = []
        return codes


def bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; texts follow one another, the first after an end."""
    before = np.concatenate([np.array([xxhash.xxh3_64_intdigest(END)], np.uint64), hashes[:-1]])
    return _mix(before * ODD + hashes)


def build_filter(texts: DataFrame, counts: DataFrame, segments: int, min_bigram_count: int = MIN_BIGRAM_COUNT) -> DataFrame:
    """Filter segments (segment, bits) of the words in ``counts`` (term, n) and the bigrams of ``texts`` seen often enough."""
    parts = "segment long, words boolean, rests binary, counts binary"

    def packed(hashes: np.ndarray, n: np.ndarray, is_word: bool) -> pa.RecordBatch:
        segment, rest = _place(hashes, segments)
        order = np.argsort(segment, kind="stable")
        cuts = np.searchsorted(segment[order], np.arange(1, segments))
        rests, sizes = np.split(rest[order], cuts), np.split(n[order].astype(np.uint32), cuts)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(segments), pa.int64()), pa.array([is_word] * segments), pa.array([r.tobytes() for r in rests], pa.binary()), pa.array([s.tobytes() for s in sizes], pa.binary())],
            ["segment", "words", "rests", "counts"],
        )

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, found, size = WordCodes(), [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                codes = by_word.of([w for t in batch.column(0)[at : at + TEXTS_AT_ONCE].to_pylist() for w in _words(t or "")])
                found.append(bigram_hashes(by_word.hashes[codes]))
                size += len(codes)
                if size > GATHERED_TOKENS:
                    yield packed(*np.unique(np.concatenate(found), return_counts=True), False)
                    found, size = [], 0
        if found:
            yield packed(*np.unique(np.concatenate(found), return_counts=True), False)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in batch.column(0).to_pylist()], np.uint64)
            yield packed(hashes, np.minimum(batch.column(1).to_numpy(), 2**32 - 1), True)

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rests, sizes = [], []
        for is_word, least in ((True, 1), (False, min_bigram_count)):
            part = group[group["words"] == is_word]
            rest = np.frombuffer(b"".join(part["rests"]), np.uint32)
            rest, at = np.unique(rest, return_inverse=True)
            n = np.bincount(at, np.frombuffer(b"".join(part["counts"]), np.uint32), len(rest))
            rests.append(rest[n >= least])
            sizes.append(n[n >= least])
        return pd.DataFrame({"segment": [key[0]], "bits": [_segment_bits(np.concatenate(rests), np.concatenate(sizes)).tobytes()]})

    entries = texts.mapInArrow(bigrams, parts).unionByName(counts.select("term", "n").mapInArrow(single, parts))
    return saved(entries.groupBy("segment").applyInPandas(fill, "segment long, bits binary"), "bloom-segments")


def _joined(built: DataFrame, segments: int) -> BloomCounts:
    """The whole filter, for a broadcast."""
    by_segment = {r["segment"]: r["bits"] for r in built.toLocalIterator()}
    sizes = np.array([len(by_segment.get(i, b"")) for i in range(segments)], np.int64)
    joined = np.frombuffer(b"".join(by_segment.get(i, b"") for i in range(segments)), np.uint8)
    return BloomCounts(joined, 8 * (sizes.cumsum() - sizes), 8 * sizes)


def _chunked(rows: DataFrame) -> DataFrame:
    """``rows`` (row_key, id, text) with the chunk of about ``CHUNK_CHARS`` characters that each belongs to."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, size = None, 0
        for batch in batches:
            chunks = []
            for key, chars in zip(batch.column(0).to_pylist(), pc.utf8_length(batch.column(2)).to_pylist(), strict=True):
                if current is None or size + (chars or 0) > CHUNK_CHARS:
                    current, size = key, 0
                size += chars or 0
                chunks.append(current)
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), *batch.columns], ["chunk", "row_key", "id", "text"])

    id_type = rows.schema["id"].dataType.simpleString()
    return saved(rows.mapInArrow(chunk, f"chunk long, row_key long, id {id_type}, text string"), "text-chunks")


def _looked_up(chunks: DataFrame, built: DataFrame, segments: int) -> DataFrame:
    """Steps of all n-grams of each chunk, as (chunk, hashes, steps) for each segment that holds some of them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, found, current = WordCodes(), [], None

        def out() -> pa.RecordBatch:
            hashes = np.unique(np.concatenate(found))
            segment, _ = _place(hashes, segments)
            order = np.argsort(segment, kind="stable")
            held, first = np.unique(segment[order], return_index=True)
            parts = [part.tobytes() for part in np.split(hashes[order], first[1:])]
            return pa.RecordBatch.from_arrays([pa.array([current] * len(held), pa.int64()), pa.array(held, pa.int64()), pa.array(parts, pa.binary())], ["chunk", "segment", "hashes"])

        for batch in batches:
            chunk = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(chunk)], strict=False):
                if found and chunk[start] != current:
                    yield out()
                    found = []
                current = int(chunk[start])
                for at in range(start, end, TEXTS_AT_ONCE):
                    texts = batch.column(1)[at : min(at + TEXTS_AT_ONCE, end)].to_pylist()
                    codes = by_word.of([w for t in texts for w in _words(t or "")])
                    hashes = by_word.hashes[codes]
                    found.append(np.unique(np.concatenate([hashes, bigram_hashes(hashes)])))
        if found:
            yield out()

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        bits = np.frombuffer(b"".join(segment.column("bits").to_pylist()), np.uint8)
        held = BloomCounts(bits, np.zeros(1, np.int64), np.array([8 * len(bits)]))
        steps = []
        for hashes in asked.column("hashes"):
            _, rest = _place(np.frombuffer(hashes.as_py(), np.uint64), segments)
            steps.append(held.steps(np.zeros(len(rest), np.int64), rest).tobytes())
        return pa.table({"chunk": asked.column("chunk"), "hashes": asked.column("hashes"), "steps": pa.array(steps, pa.binary())})

    asked = chunks.select("chunk", "text").mapInArrow(ask, "chunk long, segment long, hashes binary")
    return asked.groupBy("segment").cogroup(built.groupBy("segment")).applyInArrow(answer, "chunk long, hashes binary, steps binary")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", min_bigram_count: int = MIN_BIGRAM_COUNT) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``training`` holds.

    Returns ``id_col``, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (by word shares alone) and score (by the
    bigram model).  A NULL text counts as empty; every row gets a result, also with a
    NULL or repeated id; other columns are ignored.  Without training rows all tokens
    are unknown.
    """
    context = docs.sparkSession.sparkContext
    seen = docs.where(training).select(text_col)
    counts = saved(term_counts(seen, lambda: (_words, lambda word: [word.decode()])), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    whole = total + PRIOR * (distinct + 1)
    share = F.log10((F.coalesce("n", F.lit(0)) + PRIOR) / whole)
    frequent = context.broadcast(frequent_values(counts.withColumn("share", share), "share"))
    segments = total // TOKENS_PER_SEGMENT + 1
    built = build_filter(seen, counts, segments, min_bigram_count)

    def score(batches: Iterator[pa.RecordBatch], bloom: BloomCounts | FoundCounts) -> Iterator[pa.RecordBatch]:
        shares = frequent.value

        def describe(words: list[bytes], hashes: np.ndarray) -> list[np.ndarray]:
            return [np.array([shares.get(w.decode(), np.nan) for w in words]), bloom.counts(hashes)]

        by_word = WordCodes(describe)
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, TEXTS_AT_ONCE):
                batch = whole_batch.slice(at, TEXTS_AT_ONCE)
                found = [_words(t or "") for t in batch.column(2).to_pylist()]
                sizes = np.array([len(t) for t in found])
                start = sizes.cumsum() - sizes
                tokens = list(chain.from_iterable(found))
                codes = by_word.of(tokens)
                share, count = (c[codes] for c in by_word.columns)
                other = np.flatnonzero(np.isnan(share))
                rare: list[Counter] = [Counter() for _ in found]
                for i, text in zip(other.tolist(), (np.searchsorted(start, other, "right") - 1).tolist(), strict=True):
                    rare[text][tokens[i]] += 1
                pairs = bloom.counts(bigram_hashes(by_word.hashes[codes]))
                # Every text follows an end, the first one too: the last word here is one.
                log = np.log10(_probabilities(pairs, np.roll(count, 1), count, whole))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                        pa.array(np.add.reduceat(np.nan_to_num(share), start), pa.float64()),
                        pa.array([[{"term": t.decode(), "n": n} for t, n in r.items()] for r in rare], pa.list_(RARE)),
                        pa.array(np.add.reduceat(log, start), pa.float64()),
                    ],
                    ["row_key", "id", "n_tokens", "known", "rare", "score"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"row_key long, id {id_type}, n_tokens long, known double, rare {RARE_SQL}, score double"
    if (built.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= BROADCAST_BYTES:
        model = context.broadcast(_joined(built, segments))
        scored = rows.mapInArrow(lambda batches: score(batches, model.value), columns)
    else:

        def score_chunk(texts: pa.Table, found: pa.Table) -> pa.Table:
            hashes, steps = (np.frombuffer(b"".join(found.column(c).to_pylist()), t) for c, t in (("hashes", np.uint64), ("steps", np.uint8)))
            order = np.argsort(hashes)
            counts = FoundCounts(hashes[order], MIDDLES[steps[order]])
            return pa.Table.from_batches(score(texts.select(["row_key", "id", "text"]).to_batches(), counts))

        chunks = _chunked(rows)
        scored = chunks.groupBy("chunk").cogroup(_looked_up(chunks, built, segments).groupBy("chunk")).applyInArrow(score_chunk, columns)
    scored = saved(scored, "text-scores")
    # ``n`` is the frequency in the document, ``seen`` the one in training.
    rare_share = F.log10((F.coalesce("seen", F.lit(0)) + PRIOR) / whole)
    sums = {"others": F.col("n") * rare_share, "unknown": F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)}
    return add_rare(scored, counts.select("term", F.col("n").alias("seen")), sums).select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_tokens") - F.col("unknown")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("known") + F.col("others")).alias("base_score"), "score",
    )


def _probabilities(pairs: np.ndarray, before: np.ndarray, word: np.ndarray, whole: float) -> np.ndarray:
    """Probability of each word from the counts of the pair, of the word before and of the word itself."""
    after = np.minimum(pairs / np.maximum(before, 1), 1)
    return (1 - BIGRAM_WEIGHT) * (word + PRIOR) / whole + BIGRAM_WEIGHT * after


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from nine tenths of them."""
    docs = load(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
