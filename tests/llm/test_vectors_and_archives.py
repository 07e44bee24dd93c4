"""Nearest neighbours against brute force, and WARC bundles by exact round trips."""

from __future__ import annotations

import zstandard

import numpy as np

from ledgerflow.llm import nearest
from ledgerflow.llm.nearest import nearest_neighbours
from ledgerflow.llm.warc import BundleReader, read_archives, write_archives


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[50:90] = vectors[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(600), -score))[:5].tolist()) & set(found[q]))
    assert set(found) == set(range(0, 600, 50))
    assert hits >= 0.9 * 60
    assert found[50] == [7, 51, 52, 53, 54]


def test_copies_of_queries_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 50)
    monkeypatch.setattr(nearest, "LEAST_GROUPS", 4)
    vectors = np.random.default_rng(5).normal(size=(400, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    result = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5)
    found = {(r.query_id, r["rank"]): r.vec_id for r in result.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 400, 50):
        nearest_first = [i for i in np.argsort(-(unit @ unit[q])).tolist() if i != q]
        assert [found[q, rank] for rank in range(1, 6)] == nearest_first[:5]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(table, table).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(i, f"http://x/{i}", f"<p>{i % 7}</p>" * 50) for i in range(40)] + [(50, None, None), (51, "http://x/a\nb", "é\r\n\r\nx"), (52, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = write_archives(table, f"file://{tmp_path}/bundles")
    found = {r.id: r for r in read_archives(index.select("bundle").distinct()).collect()}
    same: dict[str, int] = {}
    for i, _, html in pages:
        same[html or ""] = max(i, same.get(html or "", 0))
    for i, _, html in pages:
        first = same[html or ""]
        assert found[i].payload_bytes == len((html or "").encode())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == first else ("revisit", first))
    place = index.where("id = 51").first()
    head, block = BundleReader(place.bundle).record(place.frame, place["at"])
    assert head["WARC-Record-ID"] == "<urn:record:51>" and block.endswith("é\r\n\r\nx".encode())
    # Any Zstandard reader can open the file.
    with open(place.bundle.removeprefix("file://"), "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read(8) == b"WARC/1.1"
