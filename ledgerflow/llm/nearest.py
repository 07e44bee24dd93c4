"""Approximate nearest neighbours by cosine with robust-pruned graphs.

Vectors are spread over shards by hash and each shard gets a directed graph.  A new
vector's neighbours come from a greedy search of the graph so far; a relaxed
distance rule prunes them to a few edges that lead in different directions.  Each
query runs a beam search in every shard, and the best of all shards remain.  Blocks of
queries are copied to groups of shards, which a merge join brings together: as the copies
are many times larger than the queries, they must never be broadcast.

Equal vectors are indexed once.  Of their ids only the smallest few can ever be
among the nearest, as ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import one_row_per_id, saved
from ledgerflow.workspace import load

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
#: Groups of shards that are searched side by side, and the shards a group holds before there are more groups.
LEAST_GROUPS = 32
GROUP_SHARDS = 8
EDGES = 32
BUILD_BEAM = 64
SEARCH_BEAM = 128
#: How much farther a neighbour may be from a chosen edge than from the vector itself and still be pruned.
RELAXATION = 1.2
EXPANDED = 4


def beam_search(unit: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that a search from ``entry`` finds, and their cosine distances.

    All queries advance together, each by its ``EXPANDED`` nearest vectors not yet
    followed.  Unused places hold -1 and infinity.
    """
    n = len(queries)
    found = np.full((n, beam), -1, np.int32)
    far = np.full((n, beam), np.inf, np.float32)
    followed = np.zeros((n, beam), bool)
    found[:, 0] = entry
    far[:, 0] = 1 - queries @ unit[entry]
    active = np.arange(n)
    while len(active):
        ids, dist, done = found[active], far[active], followed[active]
        pick = np.argsort(np.where(done, np.inf, dist), axis=1)[:, :EXPANDED]
        rows = np.arange(len(active))[:, None]
        fresh = np.isfinite(dist[rows, pick]) & ~done[rows, pick]
        done[rows, pick] = True
        near = np.where(fresh[:, :, None], edges[np.where(fresh, ids[rows, pick], 0)], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        to_near = 1 - np.einsum("qkd,qd->qk", unit[near], queries[active], optimize=True)
        to_near[(near < 0) | (to_near >= dist[:, -1:])] = np.inf
        # A vector already in the beam has the same distance there.
        q, k = np.nonzero(np.isfinite(to_near))
        to_near[q, k] = np.where((ids[q] == near[q, k][:, None]).any(axis=1), np.inf, to_near[q, k])
        ids, dist = np.concatenate([ids, near], axis=1), np.concatenate([dist, to_near], axis=1)
        done = np.concatenate([done, np.zeros(near.shape, bool)], axis=1)
        best = np.argsort(dist, axis=1, kind="stable")[:, :beam]
        ids, dist, done = ids[rows, best], dist[rows, best], done[rows, best]
        found[active], far[active], followed[active] = np.where(np.isfinite(dist), ids, -1), dist, done
        active = active[(np.isfinite(dist) & ~done).any(axis=1)]
    return found, far


def robust_prune(unit: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``EDGES`` diverse neighbours for each point from its row of candidates (-1: none)."""
    candidates = np.where(candidates == points[:, None], -1, candidates)
    to_point = np.where(candidates < 0, np.inf, 1 - np.einsum("pcd,pd->pc", unit[candidates], unit[points], optimize=True))
    order = np.argsort(to_point, axis=1)
    rows = np.arange(len(points))
    candidates, to_point = candidates[rows[:, None], order], to_point[rows[:, None], order]
    vectors = unit[candidates]
    out = np.full((len(points), EDGES), -1, np.int32)
    for i in range(EDGES):
        best = to_point.argmin(axis=1)
        open_ = np.isfinite(to_point[rows, best])
        if not open_.any():
            break
        out[open_, i] = candidates[rows, best][open_]
        to_best = 1 - np.einsum("pcd,pd->pc", vectors, vectors[rows, best], optimize=True)
        to_point[(RELAXATION * to_best <= to_point) | (candidates == candidates[rows, best][:, None])] = np.inf
    return out


def build_graph(unit: np.ndarray, seed: int = 3) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and the entry point of the graph over unit vectors, added in growing batches."""
    n = len(unit)
    edges = np.full((n, EDGES), -1, np.int32)
    entry = int((unit @ unit.mean(axis=0)).argmax())
    order = np.random.default_rng(seed).permutation(n)
    order = order[order != entry]
    at, size = 0, 1
    while at < len(order):
        new = order[at : at + size]
        found, _ = beam_search(unit, edges, entry, unit[new], BUILD_BEAM)
        edges[new] = robust_prune(unit, new, found)
        _add_reverse(unit, edges, new)
        at, size = at + size, min(2 * size, 512)
    return edges, entry


def _add_reverse(unit: np.ndarray, edges: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of new vectors point back, pruning those with too many edges."""
    source = np.repeat(new, EDGES)
    target = edges[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    points, starts, counts = np.unique(target[order], return_index=True, return_counts=True)
    for begin in range(0, len(points), 512):
        some, n = points[begin : begin + 512], counts[begin : begin + 512]
        back = np.full((len(some), n.max()), -1, np.int32)
        at = np.arange(n.max()) < n[:, None]
        first = starts[begin]
        back[at] = source[order][first : first + n.sum()]
        joined = np.concatenate([edges[some], back], axis=1)
        crowded = (joined >= 0).sum(axis=1) > EDGES
        kept = -np.sort(-joined, axis=1)[:, :EDGES]
        if crowded.any():
            kept[crowded] = robust_prune(unit, some[crowded], joined[crowded])
        edges[some] = kept


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Each vector divided by its length; scaled first, so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, other than itself.

    Returns query_id, rank (from 1), ``id_col`` and score: the cosine in double
    precision, largest first, ties to the smaller id.  Vectors that are NULL, empty,
    zero or hold NULL or non-finite components take no part, on either side, nor do
    rows with a NULL id; a repeated id counts once.  Vectors of different lengths
    never meet.  With fewer than ``k`` other vectors all of them are returned.
    """
    everything = _usable(one_row_per_id(vectors, id_col, vector_col), id_col, vector_col)
    first_ids = Window.partitionBy("vector").orderBy("id")
    distinct = saved(
        everything.withColumn("place", F.row_number().over(first_ids)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "nearest-vectors",
    )
    shards = distinct.count() // SHARD_VECTORS + 1
    placed = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).withColumn("width", F.size("vector"))

    def build(table: pa.Table) -> pa.Table:
        rows = table.column("vector").combine_chunks()
        found = np.asarray(rows.values).reshape(len(rows), -1)
        ids = np.full((len(rows), k + 1), -1, np.int64)
        for i, own in enumerate(table.column("ids").to_pylist()):
            ids[i, : len(own)] = own
            ids[i, len(own) :] = own[0]
        edges, entry = build_graph(_unit(found))
        return pa.table({
            "shard": table.column("shard")[:1], "width": table.column("width")[:1], "entry": pa.array([entry], pa.int32()),
            "vectors": [found.tobytes()], "ids": [ids.tobytes()], "edges": [edges.tobytes()],
        })

    index = saved(
        placed.groupBy("shard", "width").applyInArrow(
            build, "shard long, width int, entry int, vectors binary, ids binary, edges binary"
        ),
        "nearest-index",
    )
    groups = min(shards, max(LEAST_GROUPS, -(-shards // GROUP_SHARDS)))
    grouped = index.withColumn("group", F.col("shard") % groups).drop("shard")
    asked = _usable(one_row_per_id(queries, id_col, vector_col), id_col, vector_col).withColumn("width", F.size("vector"))
    blocks = asked.count() // QUERY_BLOCK + 1
    blocks_of = (
        asked.groupBy("width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select("width", "queries", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(_search_shard(row, k), ["query_id", "id", "score"])

    found = blocks_of.join(grouped.hint("merge"), ["group", "width"]).mapInArrow(search, "query_id long, id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _search_shard(row: dict, k: int) -> list[pa.Array]:
    """Best ``k`` ids of one shard for each query of a block, with exact cosines."""
    width = row["width"]
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
    ids = np.frombuffer(row["ids"], np.int64).reshape(len(vectors), -1)
    edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1)
    own = np.array([q["id"] for q in row["queries"]])
    asked = np.array([q["vector"] for q in row["queries"]], np.float64)
    near, _ = beam_search(_unit(vectors), edges, row["entry"], _unit(asked), SEARCH_BEAM)
    near = near[:, : 4 * (k + 1)]
    scale, other = np.abs(asked).max(axis=1), np.abs(vectors).max(axis=1)
    a, b = asked / scale[:, None], (vectors / other[:, None])[near]
    cosine = np.einsum("qkd,qd->qk", b, a) / (np.linalg.norm(b, axis=2) * np.linalg.norm(a, axis=1)[:, None])
    out: list[tuple[int, int, float]] = []
    for q, (row_ids, scores) in enumerate(zip(near, cosine, strict=True)):
        best = {(-s, i) for n, s in zip(row_ids.tolist(), scores.tolist(), strict=True) if n >= 0 for i in ids[n].tolist() if i != own[q]}
        out += [(own[q], i, -s) for s, i in sorted(best)[:k]]
    columns = list(zip(*out, strict=True)) or [(), (), ()]
    return [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())]


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors, as doubles, of the rows that have a direction."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(finite & F.exists(vector, lambda x: x != 0)).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one, searched among all others."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
