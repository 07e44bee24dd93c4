"""Shared beginnings of conversations, found with compacted tries under fat binary search.

Conversations that begin with the same turns share a path of a tree.  Each turn prefix
has a digest of its own, so a task can keep its conversations in a trie whose nodes are
long runs of turns, hashed by the digest at one depth: the node's *handle*, the depth
within the run that is divisible by the largest power of two.  The place where a new
conversation leaves the trie takes a number of lookups that grows with the logarithm of
its length.  Tries are then expanded to one row per prefix, and rows of equal digest
from all tasks are summed.

Totals over subtrees need no walk through the tree.  Each prefix is credited to its
smallest conversation; what a conversation shares with smaller ones is a single length,
which every prefix sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import saved

#: Turns of one conversation that travel together; longer conversations are cut.
STRETCH = 256
#: Turns that a task's trie holds before it is expanded and begun anew.
TRIE_TURNS = 200_000
#: Conversation ids joined to one text while the members of a prefix are digested.
IDS_TOGETHER = 50_000
#: Beginnings whose continuations may each be more than this share of all.
CROWDED = 1000


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Stretch:
    """Some turns of one conversation: digests and text lengths of its prefixes from depth ``start`` on."""

    __slots__ = ("start", "end", "keys", "before")

    def __init__(self, start: int, keys: list, before: list):
        self.start, self.end, self.keys, self.before = start, start + len(keys) - 1, keys, before

    def key(self, depth: int):
        return self.keys[depth - self.start]


class Node:
    """A run of turns from above depth ``low`` to depth ``high``, as found in ``path``.

    The totals cover the conversations that reach the node: how many, the smallest, the
    lengths they share with smaller ones (sum and least) and the leaves credited to
    them.  ``ends`` counts those whose last turn is the node's.
    """

    __slots__ = ("low", "high", "path", "parent", "ends", "members", "smallest", "shared", "least", "leaves")

    def __init__(self, low: int, high: int, path: Stretch, parent: Node | None):
        self.low, self.high, self.path, self.parent = low, high, path, parent
        self.ends = self.members = self.shared = self.leaves = 0
        self.smallest = self.least = None

    def add(self, members: int, smallest: int, shared: int, least: int, leaves: int) -> None:
        self.members += members
        self.shared += shared
        self.leaves += leaves
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)
        self.least = least if self.least is None else min(self.least, least)


class ConversationTrie:
    """A compacted trie of conversations, hashed by handle digests."""

    def __init__(self):
        self.nodes: list[Node] = []
        self.handles: dict = {}
        self.first_turns: dict = {}
        self.roots: dict = {}

    def exit_node(self, path: Stretch) -> tuple[Node, bool]:
        """The deepest node that ``path`` enters, and whether it runs through all of it."""
        root = path.keys[0]
        if root not in self.roots:
            self.roots[root] = Node(path.start, path.start, path, None)
            self.nodes.append(self.roots[root])
        found, low, high = self.roots[root], path.start, path.end
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(path.key(depth))
            if node is None:
                high = depth - 1
            elif node.high <= path.end and node.path.key(node.high) == path.key(node.high):
                found, low = node, node.high
            else:
                return node, False
        if found.high < path.end:
            node = self.first_turns.get(path.key(found.high + 1))
            if node:
                return node, False
        return found, True

    def insert(self, path: Stretch) -> Node:
        """The node at which ``path`` ends, after a split and a new leaf where they are needed."""
        node, through = self.exit_node(path)
        if not through:
            low, high = node.low + 1, min(node.high, path.end)
            while low < high:
                depth = (low + high + 1) // 2
                if node.path.key(depth) == path.key(depth):
                    low = depth
                else:
                    high = depth - 1
            if low < node.high:
                node = self._split(node, low)
        if node.high < path.end:
            node = self._hashed(Node(node.high, path.end, path, node))
            self.nodes.append(node)
        return node

    def _split(self, node: Node, depth: int) -> Node:
        upper = Node(node.low, depth, node.path, node.parent)
        self.nodes.append(upper)
        node.low, node.parent = depth, upper
        self._hashed(node)
        return self._hashed(upper)

    def _hashed(self, node: Node) -> Node:
        self.handles[node.path.key(fattest(node.low, node.high))] = node
        self.first_turns[node.path.key(node.low + 1)] = node
        return node

    def prefixes(self) -> Iterator[tuple]:
        """One row per turn prefix in the trie, in the order of ``PREFIX``."""
        for node in sorted(self.nodes, key=lambda n: -n.high):
            if node.parent:
                node.parent.add(node.members, node.smallest, node.shared, node.least, node.leaves)
        for node in self.nodes:
            path = node.path
            for depth in range(node.low + 1, node.high + 1):
                parent, length = path.key(depth - 1), path.before[depth - path.start - 1]
                # Only the smallest conversation of all may share less than this prefix with others.
                saved_text = node.shared - node.members * length + max(0, length - node.least)
                yield (*path.key(depth), *parent, depth, length, node.smallest, node.members, node.ends if depth == node.high else 0, node.leaves, saved_text)
            if node.high == 0:
                yield (*path.key(0), None, None, 0, 0, node.smallest, node.members, node.ends, node.leaves, node.shared)


PREFIX = ["x", "y", "parent_x", "parent_y", "depth", "before", "conv", "n_convs", "n_ends", "n_leaves", "saved"]


def number_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns as ``conv``, no (from 1 in each conversation), role and text.

    Turns are ordered by turn, NULL first, then role and text; NULL role and text become
    empty and rows with a NULL id are left out.  A very long conversation is spread over
    several slices of a sorted table; each slice numbers its turns and the few
    conversations that began in an earlier slice are moved up.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["conv", F.col("turn").asc_nulls_first()]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, last, n = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            convs = batch.column(0).to_numpy()
            if not len(convs):
                continue
            starts = np.flatnonzero(np.diff(convs, prepend=convs[0] - 1 if convs[0] != last else convs[0]))
            begin = np.zeros(len(convs), np.int64)
            begin[starts] = starts
            places = np.arange(len(convs)) - np.maximum.accumulate(begin) + 1
            if convs[0] == last:
                places[: starts[0] if len(starts) else None] += n
            last, n = convs[-1], int(places[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(convs), piece)), pa.array(places), *batch.columns[2:]], ["conv", "slice", "place", "role", "text"]
            )

    local = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
        .mapInArrow(number, "conv long, slice long, place long, role string, text string"),
        "numbered-turns",
    )
    earlier = Window.partitionBy("conv").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    moved = (
        local.groupBy("conv", "slice").agg(F.max("place").alias("n")).withColumn("earlier", F.sum("n").over(earlier))
        .where("earlier is not null").select("conv", "slice", "earlier")
    )
    # At most one conversation of each slice began in an earlier one.
    return local.join(F.broadcast(moved), ["conv", "slice"], "left").select(
        "conv", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("no"), "role", "text"
    )


def _stretches(numbered: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations cut into stretches, and one row per conversation.

    A stretch has conv, start, x, y and before (digest and text length of all turns
    before it), is_last and turns.  A conversation has conv, x, y and size, over all its
    turns.  A prefix's digest combines those of its turns, each hashed with its number,
    so any stretch can be added to it.
    """
    lane = [F.xxhash64(F.lit(i), "no", F.length("role"), "role", "text") for i in (1, 2)]
    turn = F.struct("no", lane[0].alias("x"), lane[1].alias("y"), F.length("text").cast("long").alias("size"))
    start = F.expr(f"(no - 1) div {STRETCH} * {STRETCH}")
    cut = numbered.groupBy("conv", start.alias("start")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    without = ids.join(numbered.select("conv"), "conv", "left_anti").select("conv", F.lit(0).cast("long"), F.array().cast(cut.schema["turns"].dataType))
    cut = saved(cut.union(without), "conversation-stretches")

    zero, in_order = F.lit(0).cast("long"), Window.partitionBy("conv").orderBy("start")
    earlier, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    sums = cut.select(
        "conv", "start", F.aggregate("turns", zero, lambda a, t: a.bitwiseXOR(t.x)).alias("x"),
        F.aggregate("turns", zero, lambda a, t: a.bitwiseXOR(t.y)).alias("y"), F.aggregate("turns", zero, lambda a, t: a + t.size).alias("size"),
    )
    placed = saved(sums.select(
        "conv", "start", F.lead("start").over(in_order).isNull().alias("is_last"),
        *[F.coalesce(f(c).over(earlier), zero).alias(name) for f, c, name in ((F.bit_xor, "x", "x"), (F.bit_xor, "y", "y"), (F.sum, "size", "before"))],
        *[f(c).over(so_far).alias(f"all_{c}") for f, c in ((F.bit_xor, "x"), (F.bit_xor, "y"), (F.sum, "size"))],
    ), "conversation-places")
    whole = placed.where("is_last").select("conv", F.col("all_x").alias("x"), F.col("all_y").alias("y"), F.col("all_size").alias("size"))
    return cut.join(placed.drop("all_x", "all_y", "all_size"), ["conv", "start"]), whole


def _prefixes(stretches: DataFrame) -> DataFrame:
    """Every turn prefix of the conversations, once, with its totals over all tries."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = ConversationTrie(), 0
        for batch in batches:
            turns = batch.column("turns")
            offsets, fields = turns.offsets.to_numpy(), turns.values
            lanes = np.stack([fields.field(f).to_numpy() for f in ("x", "y", "size")], axis=1)
            heads = np.stack([batch.column(f).to_numpy() for f in ("x", "y", "before")], axis=1)
            small = [batch.column(f).to_pylist() for f in ("conv", "start", "is_last", "shared", "leaf")]
            for i, (conv, start, is_last, shared, leaf) in enumerate(zip(*small, strict=True)):
                path = np.concatenate([heads[i : i + 1], lanes[offsets[i] : offsets[i + 1]]])
                digests = np.bitwise_xor.accumulate(path[:, :2], axis=0).tolist()
                node = trie.insert(Stretch(start, list(map(tuple, digests)), path[:, 2].cumsum().tolist()))
                node.add(1, conv, shared, shared, leaf)
                node.ends += is_last
                held += len(path)
                if held >= TRIE_TURNS:
                    yield from _as_batches(trie)
                    trie, held = ConversationTrie(), 0
        yield from _as_batches(trie)

    totals = {"conv": F.min, "n_convs": F.sum, "n_ends": F.sum, "n_leaves": F.sum, "saved": F.sum}
    same = ["parent_x", "parent_y", "depth", "before"]
    return (
        stretches.mapInArrow(expand, ", ".join(f"{c} long" for c in PREFIX)).groupBy("x", "y")
        .agg(*[F.min(c).alias(c) for c in same], *[f(c).alias(c) for c, f in totals.items()])
    )


def _as_batches(trie: ConversationTrie) -> Iterator[pa.RecordBatch]:
    rows = trie.prefixes()
    while some := list(islice(rows, 50_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some, strict=True)], PREFIX)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv`` of each (x, y).

    Ids are sorted over all tasks and joined to longer texts first, so a prefix at which
    very many conversations end is read in pieces and never held whole.
    """
    key = ["x", "y"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, no = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            out = []
            for (x, y), group in groupby(rows, key=lambda r: r[:2]):
                while ids := ",".join(str(r[2]) for r in islice(group, IDS_TOGETHER)):
                    out.append((x, y, piece, no, ids))
                    no += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["x", "y", "slice", "no", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids")), strict=True):
                if (x, y) == now:
                    running.update(b",")
                else:
                    if now:
                        done.append((*now, running.hexdigest()))
                    now, running = (x, y), hashlib.sha256()
                running.update(ids.encode())
            yield _digests(done)
        if now:
            yield _digests([(*now, running.hexdigest())])

    together = ends.repartitionByRange(*key, "conv").sortWithinPartitions(*key, "conv").select(*key, "conv").mapInArrow(
        join, "x long, y long, slice long, no long, ids string"
    )
    return together.repartition(*key).sortWithinPartitions(*key, "slice", "no").mapInArrow(digest, "x long, y long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    x, y, text = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(text, pa.string())], ["x", "y", "ends_sha256"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``id_col``, turn (any order; NULL first, ties by role, then text), role
    and text (NULL counts as empty); other columns are ignored and rows with a NULL id
    left out.  A repeated turn counts each time.  ``conversations`` may name more ids:
    those without a turn belong to the empty beginning.  No conversation gives no row.

    * conv_id: the smallest conversation that begins so; depth: its number of turns;
    * parent_conv_id: conv_id of the beginning one turn shorter; n_children: how many are one turn longer;
    * n_convs: conversations that begin so; ends_sha256: digest of the ascending, comma-joined ids of those that end here;
    * n_leaves: longest beginnings among this one and its continuations;
    * saved_chars: characters of text, from this turn on, that need no second copy when each beginning is stored once.
    """
    numbered = number_turns(turns, id_col)
    ids = numbered.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long")))
    cut, whole = _stretches(numbered, ids.distinct())
    zero = F.lit(0).cast("long")
    first = _prefixes(cut.select("*", zero.alias("shared"), zero.alias("leaf")))
    # A conversation is the smallest of its kind from some depth on; up to there it shares its turns.
    credited = first.groupBy("conv").agg(
        F.min(F.struct("depth", "before"))["before"].alias("before"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf")
    )
    share = whole.join(credited, "conv", "left").select("conv", F.coalesce("before", "size").alias("shared"), F.coalesce("leaf", zero).alias("leaf"))
    found = saved(_prefixes(cut.join(share, "conv")), "prefixes")

    key = ["x", "y"]
    children = found.where("depth > 0").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    complete = saved(
        found.join(children, key, "left").join(_member_digests(whole.select(*key, "conv")), key, "left")
        .fillna({"n_children": 0, "ends_sha256": hashlib.sha256().hexdigest()}),
        "prefixes-complete",
    )
    # Beginnings with very many continuations, at most CROWDED of them, are looked up without a shuffle.
    crowd = complete.count() // CROWDED + 1
    parents = complete.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv").alias("parent_conv_id"), "n_children")
    few, many = parents.where(F.col("n_children") <= crowd).drop("n_children"), F.broadcast(parents.where(F.col("n_children") > crowd).drop("n_children"))
    up = ["parent_x", "parent_y"]
    placed = complete.join(many, up).unionByName(complete.join(many, up, "left_anti").join(few, up, "left"))
    return placed.select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_chars"), "ends_sha256"
    )
