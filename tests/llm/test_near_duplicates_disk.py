"""Near duplicates leave only the tables behind that their result still reads."""

from __future__ import annotations

import os

from ledgerflow.llm import tables
from ledgerflow.llm.near_duplicates import near_duplicate_groups


def test_used_tables_are_deleted(spark, tmp_path, monkeypatch):
    made = []

    def numbered(_, label: str) -> str:
        made.append(label)
        return str(tmp_path / f"{len(made)}.{label}")

    monkeypatch.setattr(tables, "new_run_dir", numbered)
    # Texts made up for the test: three groups whose members differ in one word of a hundred.
    texts = [[f"w{group}x{i}" for i in range(100)] for group in range(3) for _ in range(4)]
    for doc, words in enumerate(texts):
        words[8 * (doc % 4)] = f"own{doc}"
    docs = spark.createDataFrame([(doc, " ".join(words)) for doc, words in enumerate(texts)], "doc_id long, text string")
    found = near_duplicate_groups(docs)
    left = {name.partition(".")[2] for name in os.listdir(tmp_path)}
    assert {r.doc_id: r.component_id for r in found.collect()} == {doc: doc // 4 * 4 for doc in range(12)}
    assert {"near-sketches", "near-holders", "near-sets", "near-rare"} <= set(made)
    assert left <= {"near-sizes", "near-components", "near-links", "links"}
