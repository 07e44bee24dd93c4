"""SentencePiece encoding and decoding of whole texts, batched in numpy.

Words that a task meets for the first time are encoded together, those of equal
length side by side.  Hashes of their substrings are looked up in the sorted hashes
of the vocabulary.  Unigram models take the path of the largest total score
(Viterbi); BPE models merge the best neighbouring pair until none is left.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.workspace import load

REMEMBERED_WORDS = 400_000
SPACE = "▁"
CLOSING = frozenset(".,;:!?")
BASE = np.uint64(0x100000001B3)


class PieceTable:
    """A vocabulary's pieces by substring hash, and the ids of words already met."""

    def __init__(self, model: bytes, unigram: bool):
        by = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unigram, self.ids = unigram, {}  # ids of a word as 32-bit numbers side by side
        self.fallback, held, pieces, ids, scores = {}, [], [], [], []
        for i in range(by.get_piece_size()):
            piece = by.id_to_piece(i)
            if by.is_byte(i):
                self.fallback[int(piece[3:5], 16)] = i
                held.append(bytes([int(piece[3:5], 16)]))
            elif by.is_control(i) or by.is_unknown(i) or by.is_unused(i):
                held.append(b"")
            else:
                held.append(piece.replace(SPACE, " ").encode())
                pieces.append(piece)
                ids.append(i)
                scores.append(by.get_score(i))
        self.bytes_of = pa.array(held, pa.large_binary())
        self.unknown = by.unk_id()
        self.marks = {p: np.int32(i).tobytes() for p, i in zip(pieces, ids, strict=True) if p in CLOSING}
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.powers = BASE ** np.arange(max(map(len, pieces)) + 1, dtype=np.uint64)
        keys = np.array([self._prefixes(_codes([p]))[0, -1] for p in pieces])
        order = np.argsort(keys)
        self.keys, self.piece_ids = keys[order], np.array(ids, np.int32)[order]
        self.scores = np.array(scores, np.float64)[order]

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Polynomial hashes of all prefixes of rows of code points."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
        return out

    def _find(self, prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table, and score, of the substrings from ``start`` to ``end`` of each row; -inf if none."""
        size = end - start
        short = size < len(self.powers)
        rows = np.arange(len(prefixes))[:, None]
        key = prefixes[rows, end] - prefixes[rows, start] * self.powers[np.where(short, size, 0)]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, np.where(short & (self.keys[at] == key), self.scores[at], -np.inf)

    def _merged(self, prefixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of words and their piece boundaries after merging best pairs first, leftmost on ties."""
        rows, bounds = np.arange(len(prefixes)), np.tile(np.arange(prefixes.shape[1]), (len(prefixes), 1))
        _, score = self._find(prefixes, bounds[:, :-2], bounds[:, 2:])
        while len(rows):
            pairs = score.shape[1]
            best = score.argmax(axis=1) if pairs else np.zeros(len(rows), int)
            open_ = np.isfinite(score[np.arange(len(rows)), best]) if pairs else np.zeros(len(rows), bool)
            if not open_.all():
                yield rows[~open_], bounds[~open_]
                rows, bounds, score, best = rows[open_], bounds[open_], score[open_], best[open_]
            if not len(rows):
                return
            every = np.arange(len(rows))
            bounds = bounds[np.arange(bounds.shape[1]) != best[:, None] + 1].reshape(len(rows), -1)
            score = score[np.arange(pairs) != best[:, None]].reshape(len(rows), -1)
            # Only the pairs on either side of the new piece have changed.
            for pair in (best - 1, best):
                some = every[(pair >= 0) & (pair < pairs - 1)]
                at = pair[some]
                _, new = self._find(prefixes[rows[some]], bounds[some, at][:, None], bounds[some, at + 2][:, None])
                score[some, at] = new[:, 0]

    def _viterbi(self, prefixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of words and their piece boundaries on the path of the largest total score."""
        n, length = prefixes.shape[0], prefixes.shape[1] - 1
        total, back = np.full((n, length + 1), -np.inf), np.zeros((n, length + 1), np.int64)
        total[:, 0] = 0
        unknown = self.scores.min() - 10  # what a character outside the vocabulary costs
        for end in range(1, length + 1):
            start = np.tile(np.arange(max(0, end - len(self.powers) + 1), end), (n, 1))
            _, score = self._find(prefixes, start, np.full_like(start, end))
            score[:, -1] = np.where(np.isfinite(score[:, -1]), score[:, -1], unknown)
            score += total[:, start[0]]
            best = score.argmax(axis=1)
            total[:, end], back[:, end] = score[np.arange(n), best], start[0][best]
        for i, row in enumerate(back.tolist()):
            path = [length]
            while path[-1]:
                path.append(row[path[-1]])
            yield np.array([i]), np.array([path[::-1]])

    def learn(self, words: set[str]) -> None:
        """Encode words, those of equal length together."""
        # No piece joins most marks to the letter before them: such a word is its stem and the mark.
        ended = [w for w in words if w[-1] in self.marks and len(w) > 2 and w[-2:] not in self.joined]
        by_length = defaultdict(list)
        for word in words.difference(ended) | set(filterfalse(self.ids.__contains__, {w[:-1] for w in ended})):
            by_length[len(word), word[0] == SPACE].append(word)
        for (length, _), equal in by_length.items():
            step = max(1, 400_000 // length)
            for i in range(0, len(equal), step):
                self._encode_equal(equal[i : i + step])
        for word in ended:
            self.ids[word] = self.ids[word[:-1]] + self.marks[word[-1]]

    def _encode_equal(self, words: list[str]) -> None:
        whole = words if words[0][0] == SPACE else list(map(SPACE.__add__, words))
        prefixes = self._prefixes(_codes(whole))
        for rows, bounds in (self._viterbi if self.unigram else self._merged)(prefixes):
            at, score = self._find(prefixes[rows], bounds[:, :-1], bounds[:, 1:])
            known, ids = np.isfinite(score), self.piece_ids[at]
            packed, size = ids.tobytes(), 4 * ids.shape[1]
            for i, r in enumerate(rows.tolist()):
                self.ids[words[r]] = packed[i * size : (i + 1) * size]
            for j in np.flatnonzero(~known.all(axis=1)).tolist():
                word, path = whole[rows[j]], bounds[j].tolist()
                parts = zip(known[j].tolist(), ids[j].tolist(), path, path[1:], strict=False)
                own = [x for k, i, a, b in parts for x in ([i] if k else self._bytes(word[a:b]))]
                self.ids[words[rows[j]]] = np.array(own, np.int32).tobytes()

    def _bytes(self, text: str) -> list[int]:
        return [self.fallback[b] for b in text.encode()] if self.fallback else [self.unknown]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the model's own library gives them."""
        split = [_words(t) for t in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        self.learn(set(filterfalse(self.ids.__contains__, set(chain.from_iterable(split)))))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32) for words in split]

    def decode(self, rows: pa.ListArray) -> list[str | None]:
        """The text of each sequence of ids, without the space put before its first word; NULL for NULL."""
        found = self.bytes_of.take(rows.flatten())  # the bytes of all pieces lie end to end
        first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(found), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        ends = first[np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))].tolist()
        held = memoryview(found.buffers()[2] or b"")
        texts = [str(held[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip([0, *ends], ends, strict=False)]
        return [t if valid else None for t, valid in zip(texts, rows.is_valid().to_pylist(), strict=True)]


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _words(text: str) -> list[str]:
    """Words with the spaces before them; no piece reaches over a word's end.

    A word without a mark for space stands for itself after one space.
    """
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " " and SPACE not in text:
        return text.split(" ")
    marked = SPACE + text.replace(" ", SPACE)
    return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+$", marked)


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", unigram: bool = False) -> DataFrame:
    """Append ids, the piece ids of each whole text, to ``docs``; a NULL or empty text has none.

    An input column named ids is replaced; all other columns and rows stay as they are.
    """
    return _mapped(docs, model_file, unigram, text_col, "ids array<int>", lambda by, texts: by.encode([t or "" for t in texts.to_pylist()]))


def decode_ids(encoded: DataFrame, model_file: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Append the text of each id sequence as the column ``name``; NULL ids give NULL."""
    return _mapped(encoded, model_file, False, ids_col, f"{name} string", PieceTable.decode)


def _mapped(rows: DataFrame, model_file: str, unigram: bool, source: str, column: str, change) -> DataFrame:
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    name, kind = column.split(" ", 1)
    rows = rows.select("*", F.col(source).alias("_source")) if source == name else rows
    rows, source = rows.drop(name), "_source" if source == name else source
    out = rows.withColumn(name, F.lit(None).cast(kind)).schema
    arrow = pa.list_(pa.int32()) if kind == "array<int>" else pa.string()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model.value, unigram)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                made = pa.array(change(table, batch.column(source)), arrow)
                yield pa.RecordBatch.from_arrays([*batch.columns, made], out.names)

    return rows.mapInArrow(convert, out).drop("_source")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document under the 32k vocabulary, and whether they decode to the same text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.coalesce("text", F.lit("")).alias("text")
    encoded = encode_texts(load(spark, data_dir, "documents").select("doc_id", text), model)
    return decode_ids(encoded, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("round_trip")
    )
