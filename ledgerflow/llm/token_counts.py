"""Token counts of whole documents under a byte-level BPE vocabulary, without materialising ids.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with the
space before it, a run of digits or marks, white space) and then encodes each by
itself.  So each distinct pre-token is encoded once, and a document's count is the
sum over its pre-token frequencies.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.tables import saved
from ledgerflow.llm.terms import RARE, RARE_SQL, KnownSums, add_rare, frequent_values, term_counts
from ledgerflow.workspace import load

#: The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters from here on may be newer than the tokenizer's Unicode tables.
FIRST_UNSURE = "՘"

#: Marks that often follow a word and are then a pre-token of their own.
CLOSING = frozenset(".,;:!?")


class PreTokens:
    """Cuts texts into pieces and pieces into pre-tokens, and encodes single pre-tokens.

    A string stands for itself with a space before it, a 1-tuple for a text that
    begins without one; so most pieces come straight from splitting at spaces.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(special or ["(?!)"]) + ")")
        self.plain = re.compile(f"[{FIRST_UNSURE}-\U0010ffff]|" + "|".join(special or ["(?!)"])).search
        self.split = regex.compile(PRE_TOKENS).findall
        self.joined_space = re.compile(r" (?:\s|$)").search
        # Byte-level vocabularies write each byte as a printable character: itself, or the next one from U+0100.
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in kept]
        self.printable = {b: 256 + i for i, b in enumerate(others)}

    def pieces(self, text: str) -> list:
        """A space before a word always begins a pre-token; a text with other spaces stays whole."""
        if self.joined_space(text):
            return [(text,)]
        parts = text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def terms(self, piece: str | tuple[str]) -> list[str]:
        """Pre-tokens of a piece; the vocabulary's special strings are kept whole, as the library does."""
        if isinstance(piece, tuple):
            text = piece[0]
        elif piece.isalpha():
            return [" " + piece]
        elif piece[-1:] in CLOSING and piece[:-1].isalpha():
            return [" " + piece[:-1], piece[-1]]
        else:
            text = " " + piece
        if not self.plain(text):
            return self.split(text)
        out: list[str] = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                out.append(part)
            elif any(unicodedata.category(c) == "Cn" for c in part):
                out += [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            else:
                out += self.split(part)
        return out

    def size(self, term: str) -> int:
        """Tokens of one pre-token."""
        if self.special.fullmatch(term):
            return 1
        return len(self.tokenizer.model.tokenize(term.encode().decode("latin-1").translate(self.printable)))


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of each whole text: ``id_col``, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    The counts equal those of the ``tokenizers`` library with no tokens added at the
    ends.  One row comes out for each row that goes in: a NULL text counts as empty,
    NULL and repeated ids are kept, other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut():
        by = PreTokens(definition.value)
        return by.pieces, by.terms

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = PreTokens(definition.value)
        for batch in batches:
            sizes = pa.array(map(by.size, batch.column(0).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["term", "n", "size"])

    sizes = saved(
        term_counts(docs.select(text_col), cut).mapInArrow(encode, "term string, n long, size long"), "pre-token-sizes"
    )
    known = docs.sparkSession.sparkContext.broadcast(frequent_values(sizes, "size"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = PreTokens(definition.value)
        sums = KnownSums(known.value, by.terms)
        for batch in batches:
            n_bytes, total, rare = [], [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                n_bytes.append(len(text.encode()))
                total.append(sum(map(sums.__getitem__, by.pieces(text))))
                rare.append(sums.take_rare())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_bytes, pa.int64()), pa.array(total, pa.int64()), pa.array(rare, pa.list_(RARE))],
                ["row_key", "id", "n_bytes", "known", "rare"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read_rows = saved(
        rows.mapInArrow(read, f"row_key long, id {id_type}, n_bytes long, known long, rare {RARE_SQL}"), "token-counts"
    )
    n_tokens = F.col("known") + F.col("others")
    return add_rare(read_rows, sizes.select("term", "size"), {"others": F.col("n") * F.col("size")}).select(
        F.col("id").alias(id_col), "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and which exceed a 512-token window."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(load(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
