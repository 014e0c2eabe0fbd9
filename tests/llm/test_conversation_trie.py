"""The prefix trie of conversations, against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from blotter.llm.conversation_trie import conversation_nodes
from tests.llm import plain

SCHEMA = "conv_id long, turn int, role string, text string, is_turn boolean, path string, chain int"


def _conversations():
    draw = random.Random(2)
    known = [()]
    for _ in range(120):
        start = draw.choice(known)
        start = start[:draw.randint(0, len(start))]
        known.append(start + tuple((draw.choice(["user", "", None]), draw.choice(["a", "é", "", None, "long " * 20])) for _ in range(draw.randint(0, 4))))
    return {3 * i - 30: turns for i, turns in enumerate(known + known[:40] + [known[7]] * 50)}


def _expected(conversations):
    whole = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()}
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = {}
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        leaves = [q for q in below if not any(x[:-1] == q for x in members if x)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        ends = ",".join(map(str, sorted(c for c in m if whole[c] == p)))
        out[min(m), len(p)] = (min(members[p[:-1]]) if p else None, len(m), sum(len(q) == len(p) + 1 for q in below), len(leaves), saved, plain.sha(ends))
    return out


@pytest.mark.parametrize("capacity", [2, 20, 10_000])
def test_nodes(spark, capacity):
    rows = [(None, 1, "user", "no conversation", True, "x", 1)]
    for c, turns in _conversations().items():
        rows += [(c, None, "user", "names the conversation", False, "x", 1)]
        rows += [(c, k if k else None, role, text, True, "x", 1) for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = conversation_nodes(spark.createDataFrame(rows, SCHEMA), is_turn_col="is_turn", capacity=capacity).collect()
    expected = _expected(_conversations())
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


def test_no_conversations(spark):
    assert conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_a_conversation_without_turns(spark):
    rows = spark.createDataFrame([(5, None, None, None, False, "", 0)], SCHEMA)
    assert [tuple(r) for r in conversation_nodes(rows, is_turn_col="is_turn").collect()] == [(5, 0, None, 1, 0, 1, 0, plain.sha("5"))]
