"""The conversation trie against a brute-force count over all prefixes of small made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from vitrine.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _brute_force(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                 sum(children(m) == 0 for m in subtree), sum((len(members[m]) - 1) * words(m) for m in subtree),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("per_shard", [3, 4096])
def test_nodes_match_brute_force(spark, monkeypatch, per_shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", per_shard)
    rng = random.Random(per_shard)
    says = [("user", "a b"), ("user", "a  b"), ("assistant", "a b"), ("", ""), ("user", "Wörter\x0bzwei"), ("use", "ra b")]
    conversations = {c: [rng.choice(says[:rng.choice([2, 6])]) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
                     for c in rng.sample(range(10_000), 60)}
    conversations[10_001] = [says[0]] * 150
    conversations |= {20_000 + c: conversations[10_001][:149] for c in range(5)}
    rows = [(c, None if at == 0 else at, role or None, text or None, "x")
            for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without a conversation", "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_brute_force(conversations), key=str)


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
