"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

Each set is hashed into a sketch of 64-bit words: a shingle belongs to one word and
XORs its hash into it.  Shingles that two sets share cancel out, so the number of
words in which their sketches differ is at most the size of the sets' symmetric
difference.  Similar sets differ in fewer shingles than the sketch has words;
some word must therefore be equal.  Sets are compared within bands of similar size, as
the number of words follows the size.

Joining on single words pairs each set with one other that shares its words, and tells
which sets may have further similar ones.  Those pairs come from a join on rare shingles,
since texts with a long passage in common share words without being similar.  There a
finer sketch of single bits turns away most pairs that are not similar: it too differs in
no more places than the sets do.  The exact similarity of every pair is checked on the
shingles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.tables import discard, one_row_per_id, saved
from ledgerflow.workspace import load

REMEMBERED_WORDS = 500_000
#: Ratio between the smallest sizes of neighbouring bands.
BAND_RATIO = 1.5
#: Shingles that an emitted sketch word should hold at least, if enough words do.
FULL_WORD = 3
#: Nodes with a frequent shingle in common that are compared with one of them at a time.
HAND = 8
#: Part of the open nodes that a round of dealing must link for another round to follow.
WORTHWHILE = 0.02
#: Bits of a parity sketch for each shingle of its set, at least.
BITS_PER_SHINGLE = 4
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles(dict):
    """Turns texts into sets of hashed shingles; remembers the hashes of words."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingles of the text with A-Z lower-cased; with fewer words, all of them as one."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        out = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            out = mix(out * ODD + hashes[i : i + len(out)])
        return np.unique(out)


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """First size and number of sketch words of each band in which a set of ``size`` shingles is compared."""
    out, start = [], 1
    while start <= size:
        following = max(start + 1, int(start * BAND_RATIO))
        largest = (following - 1) * 100 // percent
        if size <= largest:  # the set's own band, or one below that may hold a similar set
            out.append((start, most_different(largest, percent) + 1))
        start = following
    return out[::-1]


def most_different(size: int, percent: int) -> int:
    """Largest symmetric difference of a set of ``size`` shingles and one similar to it."""
    return size * (100 - percent) // percent


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch words to join on.

    Words that hold few shingles agree by chance; they are left out as long as more
    words stay than can differ.  Of two similar sets the one that leaves out more
    still has an equal word, and the other one keeps that word too.
    """
    allowed = most_different(len(shingles), percent)
    if not allowed:  # only an equal set is similar
        return np.zeros(0, np.uint64)
    out = []
    for start, words in bands(len(shingles), percent):
        word = (shingles % np.uint64(words)).astype(np.int64)
        held = np.bincount(word, minlength=words)
        order = np.argsort(word, kind="stable")
        sketch = np.zeros(words, np.uint64)
        full = np.flatnonzero(held)
        sketch[full] = np.bitwise_xor.reduceat(mix(shingles[order]), (held.cumsum() - held)[full])
        least = next((c for c in range(FULL_WORD, 0, -1) if (held >= c).sum() > allowed), 0)
        kept = np.flatnonzero(held >= least).astype(np.uint64)
        out.append(mix(sketch[kept] + mix(kept * ODD + np.uint64(start))))
    return np.concatenate(out)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Sketch of single bits, as 64-bit numbers: each shingle flips one bit.

    Their number is a power of two.  Halves of a sketch XORed give the sketch of half the size.
    """
    bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    spot = (mix(shingles + ODD) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(spot, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``.

    Returns one row per document: ``id_col``, n_shingles and component_id, the
    smallest id reachable over links.  Words are split at ASCII white space after
    lower-casing A-Z.  Texts that are NULL or without words are linked with nothing.
    Rows with a NULL id are left out; a repeated id counts once.
    """
    rows = one_row_per_id(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column(1):
                found = shingles.of(text.as_py())
                sizes.append(len(found))
                nodes.append(int(np.add.reduce(mix(found + ODD)).view(np.int64)) if len(found) else None)
                keys.append(sketch_keys(found, percent).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "keys"],
            )

    # A node is a distinct set; equal sets need no comparison.
    sketches = saved(
        rows.mapInArrow(sketch, f"id {id_type}, n_shingles long, node long, keys array<long>"), "near-sketches"
    )
    nodes = saved(sketches.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id")), "near-nodes")
    sizes = saved(sketches.select("id", "n_shingles", "node"), "near-sizes")
    links = _links(rows, sketches, nodes, shingle_words, percent)
    found = components(links) if links is not None else None
    of_node = nodes if found is None else nodes.join(found, "node", "left")
    component = F.lit(None).cast("long") if found is None else F.col("component")
    named = of_node.select("node", "first_id", F.coalesce(component, F.col("node")).alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(named.join(first, "component").select("node", "component_id"), "near-components")
    discard(nodes)
    return sizes.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _links(rows: DataFrame, sketches: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame | None:
    """Verified links (a, b) between nodes that connect all similar ones.  Discards ``sketches``."""
    words = sketches.select("node", F.explode("keys").alias("key"))
    shared = saved(
        words.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other").drop("other"),
        "near-shared-words",
    )
    held = saved(words.join(shared, "key").select("key", "hub", "node").distinct(), "near-holders")
    discard(sketches, shared)
    if held.isEmpty():
        return None
    involved = nodes.join(held.select("node").distinct(), "node").select("node", F.col("first_id").alias("id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            found = [shingles.of(t.as_py()) for t in batch.column(1)]
            columns = [[s.view(np.int64) for s in found], [parity_bits(s) for s in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.list_(pa.int64())) for c in columns]], ["node", "shingles", "bits"]
            )

    table = saved(
        rows.join(involved, "id").select("node", "text").mapInArrow(sets, "node long, shingles array<long>, bits array<long>"),
        "near-sets",
    )

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b and other columns) whose sets are similar."""
        one, other = (table.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
        both = F.size(F.array_intersect("set_a", "set_b"))
        enough = 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)
        return pairs.join(one, "a").join(other, "b").where(enough).select(pairs.columns)

    # First each node with the hub it shares most words with; this joins most copies into groups.
    closest = (
        held.where("hub != node").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("node").agg(F.max(F.struct("n", "hub")).getField("hub").alias("a")).select("a", F.col("node").alias("b"))
    )
    links = saved(similar(closest), "near-links")
    grouped = saved(_grouped(held.withColumn("component", F.col("node")), links), "near-grouped")
    discard(held)
    rare = _rare_shingles(table.join(_split(grouped).select("node", "component").distinct(), "node"), percent)
    discard(grouped)
    # Then members of large groups with a few others each, for as long as this joins many copies that differ too much from the hub.
    for turn in itertools.count():
        more = saved(similar(_dealt_pairs(rare, turn)), "near-links")
        found = more.count()
        if not found:
            break
        links = links.unionByName(more.select("a", "b"))
        open_nodes = rare.select("node").distinct().count()
        old, rare = rare, saved(_split(_grouped(rare, more.select(F.col("x").alias("a"), F.col("y").alias("b")))), "near-open")
        discard(old)
        if found < WORTHWHILE * open_nodes:
            break
    # What is still apart is compared in full.
    bits = table.select("node", "bits").join(rare.select("node").distinct(), "node")
    last = saved(similar(_open_pairs(rare.join(bits, "node"), percent)), "near-links")
    discard(table, rare)
    return links.unionByName(last)


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with their components merged over ``links`` between components."""
    merged = components(links).toDF("component", "merged")
    return members.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")


def _split(members: DataFrame) -> DataFrame:
    """Members (key, node, component) of keys that several components share."""
    shared = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return members.join(shared.select("key"), "key")


def _last_rank(size: str, other: str, percent: int) -> Column:
    """Last rank in a set of ``size`` shingles of the first one shared with a similar set of ``other``."""
    return F.expr(f"{size} - ceil({percent} * ({size} + {other}) / {100 + percent}) + 1")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles that may be the rarest one a node shares with a similar node of another component.

    Documents with a long passage in common share sketch words without being
    similar.  Ordered from rare to frequent, however, the first shingle that two
    similar sets share leaves room behind it for all others that they must share.  In
    the smaller set it comes early, where such a passage does not reach.

    Shingles that only one component has come first of all.  No pair is found by them,
    so they are counted and not kept, which leaves little to sort.
    """
    each = saved(sets.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("key")), "near-rare")
    frequency = saved(
        each.groupBy("key").agg(F.count(F.lit(1)).alias("df"), F.min("component").alias("x"), F.max("component").alias("y"))
        .where("x != y").select("key", "df"),
        "near-frequency",
    )
    from_last = Window.partitionBy("node").orderBy(F.desc("df"), F.desc("key"))
    rare = (
        each.join(frequency, "key").withColumn("rank", F.col("n") + 1 - F.row_number().over(from_last))
        .where(F.expr(f"rank <= n - ceil({percent} * n / 100) + 1"))
        .select("key", "node", "component", "n", "rank", (F.col("rank") <= _last_rank("n", "n", percent)).alias("early"))
    )
    rarest = saved(rare, "near-rarest")
    discard(each, frequency)
    still_open = saved(_split(rarest), "near-open")
    discard(rarest)
    return still_open


def _dealt_pairs(rare: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of different components (x, y), from dealing the nodes of each frequent key into hands.

    Each node is paired with the first of its hand; every turn deals anew.
    """
    sizes = rare.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > HAND)
    deal = F.expr(f"pmod(xxhash64(node, key, {turn}), ceil(size / {HAND}))").alias("hand")
    order = F.xxhash64("node", F.lit(turn)).alias("order")
    dealt = rare.join(sizes, "key").select("key", "node", "component", deal, order)
    first = dealt.groupBy("key", "hand").agg(F.min(F.struct("order", "node", "component")).alias("first"))
    return (
        dealt.join(first, ["key", "hand"]).where("first.component != component")
        .select(F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.component").alias("x"), F.col("component").alias("y"))
        .distinct()
    )


def _open_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of nodes of different components that may be similar, also by their parity ``bits``."""
    smaller = rare.where("early").select(
        "key", F.col("node").alias("a"), F.col("component").alias("x"), "n", F.col("rank").alias("i"), F.col("bits").alias("bits_a")
    )
    half = F.expr("size(bits) div 2")
    folded = F.zip_with(F.slice("bits", 1, half), F.slice("bits", half + 1, half), lambda p, q: p.bitwiseXOR(q))
    larger = rare.select(
        "key", F.col("node").alias("b"), F.col("component").alias("y"), F.col("n").alias("m"), F.col("rank").alias("j"),
        F.col("bits").alias("bits_b"), F.when(half > 0, folded).alias("half_b"),
    )
    same_size = F.when(F.expr("size(bits_a) = size(bits_b)"), F.col("bits_b")).otherwise(F.col("half_b"))
    differing = F.aggregate(
        F.zip_with("bits_a", same_size, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n
    )
    may_be_similar = (
        F.expr(f"x != y and (n < m or n = m and a < b) and 100 * n >= {percent} * m")
        & (F.col("i") <= _last_rank("n", "m", percent)) & (F.col("j") <= _last_rank("m", "n", percent))
        & ((100 + percent) * F.coalesce(differing, F.lit(0)) <= (100 - percent) * (F.col("n") + F.col("m")))
    )
    return smaller.join(larger, "key").where(may_be_similar).select("a", "b").distinct()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_groups(load(spark, data_dir, "documents"), shingle_words=4, percent=85)
