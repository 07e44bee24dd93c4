"""Shingles within one component are no way to a new link and so come first in the order."""

from __future__ import annotations

from ledgerflow.llm.near_duplicates import _rare_shingles


def test_shingles_of_one_component_only_move_the_ranks_of_others(spark):
    sets = spark.createDataFrame([(1, 1, [5, 10, 11]), (2, 1, [10, 11, 12]), (3, 3, [5, 13, 14])], "node long, component long, shingles array<long>")
    found = _rare_shingles(sets, percent=1)
    assert {(r.node, r.key, r["rank"]) for r in found.collect()} == {(1, 5, 3), (3, 5, 3)}
