"""Per-document sums of a value that belongs to each distinct term.

The value of a term (its number of pieces, its corpus count) is worked out once
per distinct term.  Bringing it back to the documents takes two routes: values of
frequent terms, at most ``FREQUENT_TERMS`` of them at any corpus size, are
broadcast and summed while a document is read; the others leave the document as
(term, frequency) pairs and are joined.  Most occurrences take the first route,
so the shuffle stays small, and no occurrence is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most terms whose values are broadcast (about 10 MB of terms and values).
FREQUENT_TERMS = 1 << 18
#: Distinct pieces of text that a task gathers before it passes its counts on.
GATHERED_PIECES = 500_000

RARE = pa.struct([("term", pa.string()), ("n", pa.int32())])
RARE_SQL = "array<struct<term: string, n: int>>"

Pieces = Callable[[str], Iterable]
Terms = Callable[[object], Iterable[str]]


def term_counts(texts: DataFrame, pieces: Callable[[], tuple[Pieces, Terms]]) -> DataFrame:
    """Occurrences of each term in a one-column table of texts: term, n.

    ``pieces()`` runs in the task and gives two functions: one cuts a text into
    pieces, the other a piece into terms.  Pieces are counted first, so the second
    runs once for each distinct piece a task gathers.  NULL texts count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, terms = pieces()
        found: Counter = Counter()

        def out() -> pa.RecordBatch:
            by_term: Counter = Counter()
            for piece, n in found.items():
                for term in terms(piece):
                    by_term[term] += n
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(by_term.keys()), pa.string()), pa.array(list(by_term.values()), pa.int64())], ["term", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                found.update(cut(text.as_py() or ""))
                if len(found) > GATHERED_PIECES:
                    yield out()
        yield out()

    return texts.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def frequent_values(values: DataFrame, value_col: str) -> dict[str, float]:
    """``value_col`` of the most frequent terms, at most ``FREQUENT_TERMS``.

    Terms are taken by whole steps of frequency, an eighth of a power of two each,
    so the cut needs only a few hundred counters.
    """
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(((r["step"], r["size"]) for r in values.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("size")).collect()), reverse=True)
    least, total = None, 0
    for level, size in sizes:
        total += size
        if total > FREQUENT_TERMS:
            break
        least = level
    if least is None:
        return {}
    table = values.where(step >= least).select("term", value_col).toArrow()
    return dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True))


class KnownSums(dict):
    """Maps a piece of text to the sum of its terms' values; other terms are put aside in ``rare``.

    Sums of pieces without rare terms are remembered, up to ``GATHERED_PIECES``.
    """

    def __init__(self, values: dict[str, float], terms: Terms):
        super().__init__()
        self.values_of, self.terms, self.rare = values, terms, []

    def __missing__(self, piece):
        total, whole = 0, True
        for term in self.terms(piece):
            value = self.values_of.get(term)
            if value is None:
                self.rare.append(term)
                whole = False
            else:
                total += value
        if whole:
            if len(self) >= GATHERED_PIECES:
                self.clear()
            self[piece] = total
        return total

    def take_rare(self) -> list[dict]:
        """The rare terms met since the last call, with their frequencies."""
        out = [{"term": t, "n": n} for t, n in Counter(self.rare).items()]
        self.rare.clear()
        return out


def add_rare(rows: DataFrame, values: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Join the put-aside terms of ``rows`` (row_key, rare) to ``values`` and append one sum per entry of ``sums``.

    ``rows`` must be a saved table, since it is read twice.  Each sum is an
    expression over the term's frequency ``n`` and the columns of ``values``; rows
    without rare terms get 0.
    """
    by_row = (
        rows.select("row_key", F.explode("rare").alias("r"))
        .select("row_key", F.col("r.term").alias("term"), F.col("r.n").alias("n"))
        .join(values, "term", "left")
        .groupBy("row_key")
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    )
    return rows.join(by_row, "row_key", "left").drop("rare", "row_key").fillna(0, list(sums))
