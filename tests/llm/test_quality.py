"""The quality classifier by its accuracy on held-out texts, which are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerflow.llm.quality import learn_quality, score_quality

SCHEMA = "doc_id long, text string, score string"


def texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Invented words as prose (label 1), with a sign after each word, or each word many times (label 0)."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(rng.randint(5, 200))]
        kind = i % 4
        text = " ".join(words) if kind < 2 else " ".join(w + "!!" for w in words) if kind == 2 else " ".join(w for w in words for _ in range(9))
        out.append((i, text, int(kind < 2)))
    return out


@pytest.fixture(scope="module")
def weights(spark):
    known = texts(400, 1)
    labels = [(i, q) for i, _, q in known] + [(0, None), (None, 1), (5, 7), (9999, 1), (1, 1), (1, 1)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in known] + [(None, "x", "s")], SCHEMA).repartition(3)
    return learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))


def test_held_out_texts_get_their_label(spark, weights):
    new = texts(400, 2)
    found = {r.doc_id: r.score for r in score_quality(spark.createDataFrame([(i, t, "s") for i, t, _ in new], SCHEMA), weights).collect()}
    assert sum((found[i] >= 0.5) == q for i, _, q in new) >= 0.97 * len(new)
    assert all(0 <= s <= 1 for s in found.values())


def test_odd_rows_are_scored_and_a_score_column_is_replaced(spark, weights):
    rows = [(1, None, "s"), (2, "", "s"), (3, " \n", "s"), (4, "word " * 200_000, "s"), (4, "word " * 200_000, "s"), (None, "one two", None)]
    found = score_quality(spark.createDataFrame(rows, SCHEMA), weights)
    assert found.columns == ["doc_id", "text", "score"]
    scores = {(r.doc_id, r.text): r.score for r in found.collect()}
    assert found.count() == 6 and len(scores) == 5
    assert scores[1, None] == scores[2, ""] == scores[3, " \n"]
    assert score_quality(spark.createDataFrame([], SCHEMA), weights).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "s")], SCHEMA)
    weights = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, weights).collect()] == [0.5]
