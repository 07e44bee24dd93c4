"""Vectors compressed to one byte per part, with codebooks refined over metric trees.

Each vector is cut into equal parts and each part position gets a codebook, refined
by Lloyd's method.  Parts are indexed once, in blocks, as trees of balls.  The trees
are grown from the middle out: anchors claim the points nearest to them, close anchors
are merged upwards, and each anchor's points are split further.  A ball caches the sum
and number of its points.  In each pass, codebook entries that cannot be nearest to any
point of a ball are struck from the list that its halves inherit; once one entry is
left, the cached sum joins that entry without a look at the points.

Components are whole numbers, so all sums are exact and don't depend on how the rows
are spread.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.llm.tables import saved
from ledgerflow.operators.shares import join_checked
from ledgerflow.workspace import load

PARTS = 4
ENTRIES = 256
#: Refinements of the codebooks before the final assignment.
PASSES = 4
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 1024
#: Largest whole component; squared distances of such parts are exact in double precision up to 64 components.
LARGEST = 1 << 22
#: Vectors indexed together.
BLOCK = 5000
#: Points in a ball that is not split further.
LEAF = 24


@dataclass
class Balls:
    """A binary tree of balls over points; ball i covers ``order[begin[i]:end[i]]`` and ball 0 all of them.

    ``left`` and ``right`` are the halves (-1: none), ``total`` the sum of the points.
    """

    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    total: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


def anchor_owners(points: np.ndarray, n_anchors: int) -> np.ndarray:
    """The anchor that owns each point; each new anchor is the point farthest from its own in the widest group."""
    away = np.linalg.norm(points - points[0], axis=1)
    owner, anchors = np.zeros(len(points), np.int32), [0]
    while len(anchors) < n_anchors:
        new = int(away.argmax())
        if away[new] == 0:
            break
        # A point less than half as far from its anchor as the new one is stays there.
        apart = np.linalg.norm(points[anchors] - points[new], axis=1)
        open_ = np.flatnonzero(2 * away >= apart[owner])
        to_new = np.linalg.norm(points[open_] - points[new], axis=1)
        won = to_new < away[open_]
        owner[open_[won]], away[open_[won]] = len(anchors), to_new[won]
        anchors.append(new)
    return owner


def grow_balls(points: np.ndarray) -> Balls:
    """The tree of balls over whole-number points."""
    real = points.astype(float)
    tree: list[list] = []  # [halves, members of a leaf, sum, number, radius]

    def ball(halves: tuple[int, int], members: np.ndarray) -> int:
        total = points[members].sum(axis=0)
        radius = np.sqrt(((real[members] - total / len(members)) ** 2).sum(axis=1).max())
        tree.append([halves, members, total, len(members), radius])
        return len(tree) - 1

    def grow(members: np.ndarray) -> int:
        owner = anchor_owners(real[members], int(np.sqrt(len(members))) + 1) if len(members) > LEAF else np.zeros(1)
        if not owner.any():
            return ball((-1, -1), members)
        return merge([grow(members[owner == a]) for a in range(owner.max() + 1)])

    def merge(open_: list[int]) -> int:
        """Join the two balls that fit into the smallest one until one is left."""
        centres = np.array([tree[b][2] / tree[b][3] for b in open_])
        radii, ids = np.array([tree[b][4] for b in open_]), np.array(open_)
        reach = np.linalg.norm(centres[:, None] - centres, axis=2) + radii + radii[:, None]
        np.fill_diagonal(reach, np.inf)
        for _ in range(len(open_) - 1):
            a, b = np.unravel_index(reach.argmin(), reach.shape)
            ids[a] = ball((ids[a], ids[b]), np.concatenate([tree[ids[a]][1], tree[ids[b]][1]]))
            reach[b] = reach[:, b] = np.inf
            _, _, total, n, radii[a] = tree[ids[a]]
            centres[a] = total / n
            alive = np.isfinite(reach[a])
            reach[a, alive] = reach[alive, a] = np.linalg.norm(centres[alive] - centres[a], axis=1) + radii[alive] + radii[a]
        return int(ids[a])

    # Numbered from the top, each ball's points lie side by side.
    place, begin, halves = [grow(np.arange(len(points)))], [0], []
    for i, at in enumerate(place):
        a, b = tree[at][0]
        halves.append((-1, -1) if a < 0 else (len(place), len(place) + 1))
        if a >= 0:
            place += [a, b]
            begin += [begin[i], begin[i] + tree[a][3]]
    left, right = np.array(halves, np.int32).T
    sizes = np.array([tree[b][3] for b in place], np.int32)
    total = np.array([tree[b][2] for b in place])
    return Balls(
        tree[place[0]][1].astype(np.int32), np.array(begin, np.int32), np.array(begin, np.int32) + sizes, left, right,
        total, total / sizes[:, None], np.array([tree[b][4] for b in place]),
    )


def owned_balls(balls: Balls, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Balls that belong to one entry as a whole, then single points: (balls or none, points or none, entries).

    ``points`` are the tree's points in its order.  Ties go to the entry that comes first.
    """
    book = entries.astype(float)
    norms = (book**2).sum(axis=1)
    between = np.sqrt(np.maximum(norms[:, None] + norms - 2 * book @ book.T, 0))
    some, listed = np.array([0]), np.ones((1, len(book)), bool)
    nothing = np.empty(0, np.int64)
    while len(some):
        centre, radius = balls.centre[some], balls.radius[some, None]
        away = np.where(listed, (centre**2).sum(axis=1)[:, None] + norms - 2 * centre @ book.T, np.inf)
        best = away.argmin(axis=1)
        # How much farther than the best entry another one is from any point of the ball, at least.
        # The allowance covers rounding; an entry that may tie stays listed.
        lead = away - away[np.arange(len(some)), best][:, None] - 2 * radius * between[best]
        listed &= lead <= 1e-9 * (norms.max() + (centre**2).sum(axis=1)[:, None] + radius**2) + 1e-6
        single = listed.sum(axis=1) == 1
        yield some[single], nothing, best[single]
        some, listed = some[~single], listed[~single]
        leaf = balls.left[some] < 0
        if leaf.any():
            sizes = (balls.end - balls.begin)[some[leaf]]
            at = _ranges(balls.begin[some[leaf]], sizes)
            for i in range(0, len(at), 4096):
                own = points[at[i : i + 4096]].astype(float)
                exact = norms - 2 * own @ book.T
                exact[~np.repeat(listed[leaf], sizes, axis=0)[i : i + 4096]] = np.inf
                yield nothing, at[i : i + 4096], exact.argmin(axis=1)
        some, listed = np.concatenate([balls.left[some[~leaf]], balls.right[some[~leaf]]]), np.tile(listed[~leaf], (2, 1))


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    return np.repeat(begin - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


def packed(vectors: np.ndarray) -> bytes:
    """A block of whole-number vectors with a tree over each part position, as bytes."""
    arrays = {"vectors": vectors.astype(np.int32)}
    for p, points in enumerate(np.split(vectors, PARTS, axis=1)):
        balls = grow_balls(points)
        arrays |= {f"{f.name}{p}": getattr(balls, f.name) for f in fields(Balls)}
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpacked(block: bytes) -> list[tuple[Balls, np.ndarray]]:
    """The tree of each part position and its points in the tree's order."""
    arrays = np.load(io.BytesIO(block))
    trees = [Balls(*[arrays[f"{f.name}{p}"] for f in fields(Balls)]) for p in range(PARTS)]
    parts = np.split(arrays["vectors"].astype(np.int64), PARTS, axis=1)
    return [(balls, points[balls.order]) for balls, points in zip(trees, parts, strict=True)]


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: an array by part, entry and position within the part.

    The table holds the other columns of ``vectors`` with code (the entry of each
    part, two hex digits each) and error (the squared distance to the coded vector, on
    whole components); input columns of these names give way.

    Rows whose vector is NULL, empty or holds NULL or non-finite components are left
    out.  The others must have one length, a multiple of ``PARTS``, and components of at
    most ``LARGEST / SCALE``; anything else is an error.  Codebooks start as the parts of
    the vectors with the smallest ids, repeated rows included, ties by vector and NULL
    ids last; with fewer than ``ENTRIES`` vectors they are shorter.  Without any vector
    there are no codes and the codebooks are empty.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(finite & (F.size(vector) > 0))
    short, long, top = kept.agg(F.min(F.size(vector)), F.max(F.size(vector)), F.max(F.array_max(F.transform(vector, F.abs)))).first()
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    if short is None:
        return kept.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((PARTS, 0, 0), np.int64)
    if short != long or long % PARTS or top * SCALE > LARGEST:
        raise ValueError(
            f"vectors have {short} to {long} components of up to {top:g}; they need one length, a multiple of {PARTS}, "
            f"and components of at most {LARGEST // SCALE}"
        )
    whole = F.transform(vector, lambda x: F.floor(x * SCALE))
    rows = kept.select(F.struct(*others).alias("row"), whole.alias("vector"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                row, vector = batch.slice(i, BLOCK).columns
                block = packed(vector.flatten().to_numpy().reshape(len(vector), -1))
                together = pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)
                yield pa.RecordBatch.from_arrays([together, pa.array([block], pa.binary())], ["rows", "block"])

    row_type = rows.schema["row"].dataType.simpleString()
    blocks = saved(rows.mapInArrow(index, f"rows array<{row_type}>, block binary"), "vector-blocks")
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), whole).limit(ENTRIES).select(whole.alias("v")).collect()
    books = np.stack(np.split(np.array([r.v for r in first], np.int64), PARTS, axis=1))
    for _ in range(PASSES):
        books = _refined(blocks, books)
    return _coded(blocks, books, StructType([*rows.schema["row"].dataType, *CODE])), books


CODE = [StructField("code", StringType()), StructField("error", LongType())]


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    width = books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for block in batch.column(0):
                for p, (balls, points) in enumerate(unpacked(block.as_py())):
                    for whole, single, entry in owned_balls(balls, points, books[p]):
                        np.add.at(total[p], entry, balls.total[whole] if len(whole) else points[single])
                        np.add.at(number[p], entry, (balls.end - balls.begin)[whole] if len(whole) else 1)
        part, entry = np.nonzero(number)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(number[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "number", "total"],
        )

    sums = (
        blocks.select("block").mapInArrow(add_up, "part int, entry int, number long, total array<long>")
        .groupBy("part", "entry").agg(F.sum("number"), *[F.sum(F.col("total")[i]) for i in range(width)])
    )
    refined = books.copy()
    for part, entry, number, *total in sums.collect():
        refined[part, entry] = np.array(total) // number
    return refined


def _coded(blocks: DataFrame, books: np.ndarray, schema: StructType) -> DataFrame:
    """Every row of the blocks with the code and error of its vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(*batch.columns, strict=True):
                codes, error = np.empty((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for p, (balls, points) in enumerate(unpacked(block.as_py())):
                    for whole, single, entry in owned_balls(balls, points, books[p]):
                        sizes = (balls.end - balls.begin)[whole]
                        at = _ranges(balls.begin[whole], sizes) if len(whole) else single
                        codes[balls.order[at], p] = np.repeat(entry, sizes) if len(whole) else entry
                    error[balls.order] += ((points - books[p][codes[balls.order, p]]) ** 2).sum(axis=1)
                text = [c.tobytes().hex() for c in codes]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(text, pa.string()), pa.array(error)], schema.names)

    return blocks.mapInArrow(assign, schema)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors singly and by label, and a digest of the codebooks."""
    codes, books = compress_vectors(load(spark, data_dir, "embeddings"))
    codes = saved(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_checked(codes, by_label, "label", null_safe=True).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
