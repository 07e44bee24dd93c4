"""Removal of repeated passages leaves only the tables behind that its result still reads."""

from __future__ import annotations

import os

from ledgerflow.llm import tables
from ledgerflow.llm.line_dedup import remove_repeated_lines


def test_used_tables_are_deleted(spark, tmp_path, monkeypatch):
    made = []

    def numbered(_, label: str) -> str:
        made.append(label)
        return str(tmp_path / f"{len(made)}.{label}")

    monkeypatch.setattr(tables, "new_run_dir", numbered)
    # Texts made up for the test: the second repeats a whole line of the first, the third a part of it.
    line = " ".join(f"w{i}" for i in range(80))
    rows = [(1, line), (2, f"own\n{line}"), (3, f"begin {line[:line.index(' w60')]} end")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {name.partition(".")[2] for name in os.listdir(tmp_path)}
    assert {r.doc_id: len(r.text.split()) for r in found.collect()} == {1: 80, 2: 1, 3: 2}
    assert {"line-texts", "word-windows"} <= set(made)
    assert left == {"line-texts", "word-runs"}
