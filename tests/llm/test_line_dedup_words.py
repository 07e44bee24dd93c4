"""Repeated words within lines are found in any text, in time that grows with its length."""

from __future__ import annotations

import time

from ledgerflow.llm.line_dedup import remove_repeated_lines


def test_a_long_text_takes_time_in_proportion_to_its_length(spark):
    # Made up for the test: one text of 300,000 different words.
    rows = spark.range(1).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 300000), i -> concat('w', i)), ' ') AS text")
    began = time.monotonic()
    found = remove_repeated_lines(rows).selectExpr("size(split(text, ' ')) AS words", "cut").first()
    assert (found.words, found.cut) == (300000, [])
    assert time.monotonic() - began < 90


def test_passages_of_any_words_are_found(spark):
    # Made up for the test: each passage is one word again and again, whatever its hash, with mixed white space.
    words = [f"x{i}" for i in range(12)]
    rows = [(2 * i + k, f"own{i}{k} " + "\t \n"[k::2].join([w] * 60) + f" end{i}{k}") for i, w in enumerate(words) for k in (0, 1)]
    found = {r.doc_id: r.text.split() for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(len(words)):
        assert found[2 * i + 1] == [f"own{i}1", f"end{i}1"]
        assert found[2 * i][0] == f"own{i}0" and found[2 * i][-1] == f"end{i}0"
