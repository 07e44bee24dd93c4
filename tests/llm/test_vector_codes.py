"""Vector codes against plain assignment of every part to every entry."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm import vector_codes
from ledgerflow.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<double>, code string, label int"


def plain_codes(vectors: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Codes, errors and codebooks by comparing each part with all entries."""
    parts = np.split(np.floor(vectors * 1024).astype(np.int64), 4, axis=1)
    books = [p[:256].copy() for p in parts]

    def away(p, b):
        return ((p[:, None] - b) ** 2).sum(axis=2)

    for part, book in zip(parts * 4, books * 4, strict=True):
        nearest = away(part, book).argmin(axis=1)
        for e in set(nearest.tolist()):
            book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
    found = [away(p, b) for p, b in zip(parts, books, strict=True)]
    codes = np.stack([f.argmin(axis=1) for f in found], axis=1).astype(np.uint8)
    return [c.tobytes().hex() for c in codes], sum(f.min(axis=1) for f in found), np.stack(books)


@pytest.mark.parametrize("kind", ["spread", "clusters", "ties"])
def test_codes_equal_plain_assignment(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_codes, "BLOCK", 300)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8))
    if kind == "clusters":
        vectors = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + 0.01 * vectors
    if kind == "ties":
        vectors = np.round(vectors) / 1024
    vectors[400:700] = vectors[3]
    odd = [(-5, None), (-4, [None] * 8), (-3, [float("nan")] * 8), (-2, [float("inf")] * 8), (-1, [])]
    rows = [(i, v, "own", 1) for i, v in [*enumerate(vectors.tolist()), *odd]]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["vec_id", "label", "code", "error"]
    codes, errors, plain_books = plain_codes(vectors)
    assert (books == plain_books).all()
    assert {(r.vec_id, r.code, r.error) for r in found.collect()} == set(zip(range(900), codes, errors.tolist(), strict=True))


def test_few_repeated_and_no_vectors(spark):
    rows = [(2, [1.0] * 4, "c", None), (2, [1.0] * 4, "c", None), (None, [0.0] * 4, "c", 1), (1, [-0.5] * 4, "c", 1)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (4, 4, 1) and books[0, :, 0].tolist() == [-512, 1024, 1024, 0]
    assert sorted((r.code, r.error) for r in found.collect()) == [("00000000", 0), ("01010101", 0), ("01010101", 0), ("03030303", 0)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).where("vec_id > 5"))
    assert found.count() == 0 and books.size == 0


def test_lengths_that_cannot_be_cut_are_refused(spark):
    for vectors in ([[1.0] * 6], [[1.0] * 4, [1.0] * 8], [[1e9] * 4]):
        with pytest.raises(ValueError, match="components"):
            compress_vectors(spark.createDataFrame([(i, v, "c", 1) for i, v in enumerate(vectors)], SCHEMA))
