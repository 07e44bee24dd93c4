"""Packing of tokenised documents into windows of fixed length.

Documents longer than a window are first cut into full windows.  The rests are
packed best-fit decreasing: from the longest down, each goes into the open window
with the least room that still holds it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.tables import saved
from ledgerflow.workspace import load

#: Ids of so many distinct words are remembered in a task (about 100 bytes each).
REMEMBERED_WORDS = 400_000
CLOSING = frozenset(".,;:!?")
#: Rests packed together in one task; each such group leaves a few windows part full.
RESTS_PER_GROUP = 50_000


class WordIds(dict):
    """Token ids of a word as little-endian unsigned 32-bit bytes, encoded when first met.

    Holds for byte-level tokenizers that lower-case, drop white space and split words from marks, so
    that a text's ids are those of its words.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)

        # Byte-level vocabularies write each byte as a printable character: itself, or the next one from U+0100.
        kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.printable = dict(zip((b for b in range(256) if b not in kept), range(256, 512), strict=False))

    def of_text(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        raw = text.encode()
        # Letters count as lower case anyway; only the names of special tokens must stay as they are.
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            # One pre-token already: it goes to the model as it is.
            ids = [t.id for t in self.tokenizer.model.tokenize(raw.decode("latin-1").translate(self.printable))]
        elif word[-1] in CLOSING and word[:-1].lower().isalpha():  # lower-casing can add a mark, which belongs to the sign
            self[raw] = out = self[word[:-1].encode()] + self[word[-1].encode()]
            return out
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[raw] = out = array("I", ids).tobytes()
        return out


class OpenWindows:
    """Open windows by remaining room, in a segment tree over the rooms 0 to ``size``."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.held = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.held[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.held[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.held[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Window and offset of each length; ``lengths`` fall from 1 to ``size`` and are given longest first."""
    tree, windows, offsets, n = OpenWindows(size), [], [], 0
    for length in lengths:
        found = tree.take_tightest(length)
        if found is None:
            room, window = size, n
            n += 1
        else:
            room, window = found
        windows.append(window)
        offsets.append(size - room)
        if room > length:
            tree.add(room - length, window)
    return windows, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in windows of at most ``size`` tokens.

    A document is its ids, without added special tokens, and ``end_id``.  Returns
    one row per piece: ``id_col``, start (ids of the document before the piece),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, offset (in the window, without gaps), and
    padded_length of the window: ``size``, or its own length if that is a power of two.

    A NULL text counts as empty and packs as ``end_id`` alone; every row is packed,
    also those with NULL or repeated ids; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(definition.value), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = memoryview(words.of_text(text.as_py() or "") + end)
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((i, start, len(part) // 4, zlib.crc32(part), total))
            at, *others = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), *[pa.array(c, pa.int64()) for c in others]],
                ["id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    piece = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    rows = docs.select(id_col, text_col).mapInArrow(cut, piece)
    pieces = saved(rows.withColumn("row_key", F.monotonically_increasing_id()), "packing-pieces")
    full, rests = pieces.where(F.col("length") == size), pieces.where(F.col("length") < size)
    groups = rests.count() // RESTS_PER_GROUP + 1

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row_key"], ascending=[False, True])
        window, offset = best_fit_decreasing(group["length"].tolist(), size)
        fill = group["length"].groupby(pd.Series(window, group.index)).transform("sum")
        # Full windows are numbered by their row, packed ones below zero by group and place.
        return group.drop(columns="group").assign(sequence_id=[-1 - key[0] - groups * w for w in window], offset=offset, fill=fill)

    packed = (
        rests.withColumn("group", F.pmod(F.xxhash64("row_key"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack, f"{piece}, row_key long, sequence_id long, offset long, fill long")
    )
    alone = full.select("*", F.col("row_key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.col("length").alias("fill"))
    power_of_two = F.col("fill").bitwiseAND(F.col("fill") - 1) == 0
    return alone.unionByName(packed).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
        F.when(power_of_two, F.col("fill")).otherwise(F.lit(size)).cast("long").alias("padded_length"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as ids of the 49k word vocabulary, packed into windows of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(load(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), end_id=2)
