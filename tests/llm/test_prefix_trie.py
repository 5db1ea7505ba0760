"""The trie of shared conversation prefixes against one built from the rebuilt texts."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from loadlens.llm import prefix_trie


def _trie(turns):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        role, text = role or "", text or ""
        own[conv].append((turn is not None, turn or 0, sha256(f"{len(role)}:{role}{text}".encode()).digest(), role, text))
    own = {conv: [said[3:] for said in sorted(rows)] for conv, rows in own.items()}
    whole = {}
    for conv, rows in own.items():
        head = crc32(str(conv).encode()) % 4
        whole[conv] = tuple(own.get(conv - conv % 20, [])[:head] + rows[head:])
    members, below = defaultdict(list), defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        convs, parent = members[node], members[node[:-1]][0] if node else None
        if node:
            below[node[:-1]].append(node)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = (len(convs) - 1) * words + sum(saved[child] for child in below[node])
        ends = ",".join(str(conv) for conv in convs if len(whole[conv]) == len(node))
        out.append((convs[0], len(node), parent, len(convs), len(below[node]), leaves[node], saved[node],
                    sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _turns():
    """Made-up turns: families with common openings, copies, a long conversation twice, ties and nulls."""
    turns = [(conv, turn, "user" if turn % 2 == 0 else "assistant", f"turn {turn} of {conv % 3 if turn < 3 else conv % 7}")
             for conv in range(60) if conv != 20 for turn in range(conv % 6 + 1)]
    turns += [(conv, turn, "user", f"long {turn % 5}") for conv in (100, 140) for turn in range(40)]
    return turns + [(7, None, None, "x  y"), (7, None, None, None), (33, 1, "user", ""), (33, 1, "user", ""), (61, 0, "a", "b c")]


@pytest.mark.parametrize("stretch", [4096, 3])
def test_trie_matches_rebuilt_texts(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    turns = spark.createDataFrame([*_turns(), (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    conv = F.col("conv_id")
    out = prefix_trie.prefix_trie(turns.withColumn("depth", F.lit("clash")), conv - conv % 20, F.crc32(conv.cast("string")) % 4)
    assert sorted(map(tuple, out.collect()), key=str) == _trie(_turns())


def test_equal_hashes_of_different_turns_are_noticed(spark, monkeypatch):
    """The first attempt's points give all prefixes of one depth the same hash."""
    points, rebuilt = prefix_trie.hash_points, prefix_trie.rebuilt_prefixes
    monkeypatch.setattr(prefix_trie, "hash_points", lambda attempt: points(attempt) if attempt else [2**31 - 1] * 3)
    monkeypatch.setattr(prefix_trie, "rebuilt_prefixes", lambda products, at, *rest: rebuilt(products, points(0), *rest))
    rows = [(1, 0, "user", "one"), (1, 1, "user", "two"), (2, 0, "user", "other")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = prefix_trie.prefix_trie(turns, F.lit(None).cast("long"), F.lit(0)).collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in nodes) == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (2, 1, 1)]


def test_tries_without_turns(spark):
    turns = spark.createDataFrame([(3, 0, "user", "one"), (8, 0, "user", "two")], "conv_id long, turn long, role string, text string")
    nodes = prefix_trie.prefix_trie(turns, F.lit(None).cast("long"), F.lit(2)).collect()
    assert [tuple(r)[:7] for r in nodes] == [(3, 0, None, 2, 0, 1, 0)]
    assert nodes[0]["ends_sha256"] == sha256(b"3,8").hexdigest()
    assert prefix_trie.prefix_trie(turns.limit(0), F.lit(0), F.lit(2)).count() == 0
