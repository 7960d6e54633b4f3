"""The trie of conversation beginnings against a plain dictionary of prefixes. The turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from tessera.llm import prefixes

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_dictionary(conversations):
    """The same table from a dictionary of all prefixes."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [leaf for leaf in below if not any(len(o) > len(leaf) and o[: len(leaf)] == leaf for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(other) == len(node) + 1 for other in below)
        rows.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("per_shard", [100_000, 40, 7])
def test_nodes_equal_a_dictionary_of_prefixes(spark, per_shard):
    pick = random.Random(per_shard)
    conversations = {}
    for conv in range(120):
        turns = [(pick.choice(["user", "assistant", ""]), pick.choice(["", "ä b", "yes"])) for _ in range(pick.choice([0, 1, 2, 3, 5, 9]))]
        conversations[conv * 7 % 1000] = tuple(turns)
    hot = (("user", "the same"), ("assistant", "every time"))
    conversations.update({2000 + i: hot for i in range(60)})
    rows = [(c, i, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefixes.prefix_nodes(turns, every, turns_per_shard=per_shard).select(*COLUMNS).collect()
    assert sorted((tuple(r) for r in found), key=repr) == by_dictionary(conversations)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefixes.prefix_nodes(turns).collect() == []


def test_parentheses_find_where_subtrees_end():
    pick = random.Random(3)
    for nodes in (1, 2, 50, 3000):
        depth = [0]
        while len(depth) < nodes:
            depth.append(pick.randint(1, depth[-1] + 1))
        after, leaves = prefixes.Parentheses(np.array(depth)).subtrees()
        for node in range(nodes):
            end = next((i for i in range(node + 1, nodes) if depth[i] <= depth[node]), nodes)
            assert after[node] == end
            assert leaves[node] == sum(i + 1 == nodes or depth[i + 1] <= depth[i] for i in range(node, end))
