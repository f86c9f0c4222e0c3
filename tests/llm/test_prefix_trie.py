"""The trie equals one built conversation by conversation."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from invoflow.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, words string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaf = lambda n: not any(len(o) == len(n) + 1 and o[: len(n)] == n for o in members)
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(node))
        out.append((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside),
                    sum(len(n) == len(node) + 1 for n in below), sum(map(leaf, below)), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1, 7, 20_000])
def test_trie_equals_plain_one(spark, shard):
    rng = random.Random(shard)
    # Made-up chats from few turns, so that many begin alike; one is long, some are copies, some are empty.
    turns = [("user", "a  b"), ("user", ""), ("assistant", "x y\tz"), ("", "a  b")]
    chats = {c * 3: [rng.choice(turns[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 5))] for c in range(60)}
    chats |= {200 + c: [turns[0]] * 40 for c in range(12)} | {500: [turns[0]] * 300}
    rows = [(c, i if i else None, r or None, t or None, "clash") for c, chat in chats.items() for i, (r, t) in enumerate(chat)]
    rows.append((None, 1, "user", "nobody", None))
    rng.shuffle(rows)
    empty = spark.createDataFrame([(c,) for c, chat in chats.items() if not chat], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), empty, shard)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(chats)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
