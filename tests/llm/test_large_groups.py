"""Large groups of near copies, and scores learned from labels. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

from blotter.llm import ngram_join, toxicity
from tests.llm import plain


@pytest.mark.parametrize("outside, copies", [(1, 1), (25, 3)])
def test_linked_sets_do_not_meet_again(spark, outside, copies):
    for n in (200, 800):
        rows = [(i, 7, 0) for i in range(n)] + [(n + i, 7, n + i) for i in range(outside)]
        tasks = ngram_join.meetings(spark.createDataFrame(rows, "set long, cluster long, component long"), 10).collect()
        blocks, held = n // 10, -(-outside // 10)
        assert held == copies and len(tasks) == n * held + outside * (blocks + held)


def test_sets_of_different_components_meet(spark):
    rows = [(i, i % 2, i % 5 if i < 300 else i) for i in range(400)]
    tasks = {}
    for r in ngram_join.meetings(spark.createDataFrame(rows, "set long, cluster long, component long"), 20).collect():
        tasks.setdefault(r.set, set()).add(tuple(r.blocks))
    for a, cluster, component in rows:
        for b, cluster_b, component_b in rows[:a]:
            if cluster == cluster_b and component != component_b:
                assert tasks[a] & tasks[b]


def test_a_group_with_unlinked_sets(spark):
    dice = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(150):  # near copies of one text; every tenth keeps only its beginning
        words = list(base)
        words[dice.randrange(60, 120)] = f"x{i}"
        docs.append((i, " ".join(words if i % 10 else words[:70] + [f"y{i // 20}-{k}" for k in range(50)])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for group_sets in (8, 1000):
        found = ngram_join.near_copy_groups(frame, group_sets=group_sets)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain.near_copies(docs)


def test_toxicity_learns_from_labels(spark):
    dice = random.Random(3)
    plain_words = [f"word{i}" for i in range(200)]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = dice.choices(plain_words, k=40)
        for _ in range(3 * toxic):
            words[dice.randrange(40)] = "grumblewort"  # no word of the built-in list
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, t in labels if i % 5 == 0]
    assert sum(right) > 0.95 * len(right)
