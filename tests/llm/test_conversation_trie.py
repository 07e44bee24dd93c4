"""Shared beginnings of conversations against plain grouping by prefix.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerflow.llm import conversation_trie
from ledgerflow.llm.conversation_trie import ConversationTrie, Stretch, fattest, shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        convs, below = sorted(members[prefix]), children[prefix]
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        saved[prefix] = sum(saved[p] for p in below) + (len(convs) - 1) * len(prefix[-1][1] if prefix else "")
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(prefix))
        out.add((
            convs[0], len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(below),
            leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations that repeat, continue or leave earlier ones, some of them long or empty."""
    rng = random.Random(seed)
    found: dict[int, list[tuple[str, str]]] = {7: [("u", "x" * i) for i in range(40)], 8: []}
    for conv in range(20, 140):
        other = found[rng.choice(sorted(found))]
        own = [(rng.choice("ua"), rng.choice(["", "é", "ab", "🙂b"])) for _ in range(rng.randint(0, 4))]
        found[conv] = other[: rng.randint(0, len(other))] + own
    return found


@pytest.mark.parametrize("stretch,trie_turns", [(256, 200_000), (4, 30)])
def test_prefixes_equal_plain_grouping(spark, monkeypatch, stretch, trie_turns):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    monkeypatch.setattr(conversation_trie, "TRIE_TURNS", trie_turns)
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", 3)
    monkeypatch.setattr(conversation_trie, "CROWDED", 20)
    conversations = made_up(trie_turns)
    rows = [(c, i, r, t, "own") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = shared_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(4), ids)
    assert {tuple(r) for r in found.collect()} == plain_prefixes(conversations)
    assert found.count() == len(plain_prefixes(conversations))


def test_odd_turns(spark):
    rows = [(1, None, None, None, "a"), (1, 3, "u", "b", "a"), (1, 3, "u", "b", "a"), (2, 0, "", "", "a"), (2, 5, "u", "b", None), (None, 1, "u", "b", "a")]
    found = shared_prefixes(spark.createDataFrame(rows, SCHEMA))
    same = {1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", ""), ("u", "b")]}
    assert {tuple(r) for r in found.collect()} == plain_prefixes(same)
    assert shared_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_conversation_over_several_slices_is_numbered_through(spark):
    rows = [(5, i, "u", str(i), "") for i in range(3000)] + [(c, 0, "u", "x", "") for c in range(200) if c != 5]
    numbered = conversation_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)).where("conv = 5").collect()
    assert sorted((r.no, r.text) for r in numbered) == [(i + 1, str(i)) for i in sorted(range(3000))]


def test_exit_nodes_equal_a_walk_through_the_trie():
    assert [fattest(a, b) for a, b in ((0, 7), (4, 7), (5, 7), (7, 8), (8, 15))] == [4, 6, 6, 8, 12]
    rng, trie, seen = random.Random(2), ConversationTrie(), []
    for _ in range(400):
        path = "".join(rng.choices("ab", k=rng.randint(0, 12)))
        node = trie.insert(Stretch(0, [path[:i] for i in range(len(path) + 1)], [0] * (len(path) + 1)))
        seen.append(path)
        assert node.high == len(path) and node.path.key(node.high) == path
        branching = {p[:i] for p in seen for i in range(len(p) + 1) if p[:i] in seen or len({q[i] for q in seen if q[:i] == p[:i] and len(q) > i}) > 1}
        assert {n.path.key(n.high) for n in trie.nodes} == branching | {""}
