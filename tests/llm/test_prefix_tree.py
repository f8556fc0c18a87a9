"""The tree of conversation openings against one built opening by opening. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from civicledger.llm import prefix_tree
from civicledger.llm.prefix_tree import conversation_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(turns, ids=()):
    said = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv_id)
    out = []
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        childless = [m for m in under if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in members)]
        ends = ",".join(str(c) for c in sorted(c for c in convs if talks[c] == node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in under), len(childless),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in under if m),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_talks(seed, n):
    rng = random.Random(seed)
    turns = []
    for conv_id in range(n):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9, 12])):
            turns.append((conv_id * 5000 % 70001, turn, "user", "hi" if turn < 6 and rng.random() < 0.8 else rng.choice("abcé")))
    return turns


@pytest.mark.parametrize("container", [1, 7, 20_000])
def test_equals_a_tree_built_opening_by_opening(spark, monkeypatch, container):
    monkeypatch.setattr(prefix_tree, "CONTAINER", container)
    turns = made_up_talks(container, 150)
    ids = [1, 2, 70002]
    found = conversation_tree(spark.createDataFrame(turns, SCHEMA).repartition(4),
                              spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted((tuple(r) for r in found.select(*COLUMNS).collect()), key=str) == plain_tree(turns, ids)


def test_odd_rows(spark):
    turns = [(1, None, None, None), (1, 0, "user", "a"), (2, 5, "", ""), (2, 6, "user", "a"), (None, 0, "user", "lost"),
             (3, 0, "user", "same"), (3, 0, "user", "same"), (-4, 1, "us", "era"), (-5, 1, "user", "a"), (6, 0, "x", "long " * 50000)]
    rows = [(*t, "clash") for t in turns]
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA + ", path string"))
    assert sorted((tuple(r) for r in found.select(*COLUMNS).collect()), key=str) == plain_tree(turns)
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
