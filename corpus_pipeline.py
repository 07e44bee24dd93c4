"""Cleaning of a document corpus in stages, from raw documents to packed training windows.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``.  ``run`` writes
each stage's result as Parquet and reads it back as the next stage's documents, so
a stopped run has lost one stage at most.  All stages but the last return the
columns of ``docs``; they leave out documents with a NULL doc_id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.exact_dedup import exact_dedup
from ledgerflow.llm.language_id import NO_LANGUAGE, learn_languages, predict_language
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.tables import saved
from ledgerflow.workspace import load

#: A text is in no language that the network knows if none reaches this probability.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no learned language predominates."""
    found = predict_language(docs.select("doc_id", "text"), learn_languages(docs))
    kept = found.where((found.lang_pred != NO_LANGUAGE) & (found.score >= LEAST_LANGUAGE_SCORE))
    return _only(docs, kept)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal after lower-casing A-Z."""
    return _only(docs, exact_dedup(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group linked by sharing 80 % of five-word shingles."""
    return _only(docs, near_duplicate_groups(docs).where("component_id = doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into windows of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
