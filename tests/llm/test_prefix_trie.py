"""The trie of conversation prefixes against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

from tickpanel.llm.prefix_trie import prefix_trie


def plain(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_all_nodes(spark):
    # Made-up turns from few texts, so that many conversations begin alike; one is much longer than the others.
    draw = random.Random(3)
    texts = ["hello there", "one two three", "", "a"]
    conversations = {c: [("user", draw.choice(texts)) for _ in range(draw.randrange(7))] for c in range(-3, 60)}
    conversations |= {70: [("user", "a")] * 37, 71: [("user", "a")] * 21, 72: []}
    conversations |= {c: [("system", "same"), ("user", "same")] for c in range(100, 140)}
    rows = [(c, k or None, role, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's turn", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, ids).collect()
    expected = plain(conversations)
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_repeated_rows_and_nulls(spark):
    rows = [(1, 0, None, "hi"), (1, 0, None, "hi"), (2, 0, "", "hi"), (2, None, "", None)]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert set(map(tuple, found)) == plain({1: [("", "hi"), ("", "hi")], 2: [("", ""), ("", "hi")]})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
