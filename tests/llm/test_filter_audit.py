"""Copies found by tries, and filters in every order, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from blotter.llm import filter_audit
from blotter.llm.reports import filter_interactions
from tests.llm import plain


def _rows():
    draw = random.Random(6)
    opening = "the same opening of many texts " * 20
    texts = [None, "", "", "a", "ab", "abc", opening, opening + "x", "Ünï€ " * 9]
    texts += [opening + " ".join(draw.choice(["one", "two", "Three", "#"]) for _ in range(draw.randint(0, 4))) for _ in range(150)]
    texts += [" ".join(f"w{draw.randrange(900)}" for _ in range(draw.choice([150, 250]))) + draw.choice(["", " BIG WORDS HERE", "$"]) for _ in range(60)]
    texts += [draw.choice(texts) for _ in range(150)]
    return [(draw.randrange(10**9), t, draw.choice([None, "", "s1", "s2"])) for t in texts]


def _copies(rows):
    least = {}
    for i, t, _ in rows:
        least[t or ""] = min(i, least.get(t or "", i))
    return {i: least[t or ""] < i for i, t, _ in rows}


@pytest.mark.parametrize("range_bytes", [100, 2_000, 1 << 25])
def test_copies(spark, range_bytes):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, place int").repartition(7)
    found = filter_audit.flag_copies(docs, range_bytes=range_bytes).select("row.doc_id", "row.place", "is_copy").collect()
    assert len(found) == len(rows) and {r.doc_id: r.is_copy for r in found} == _copies(rows)


def test_a_trie_keeps_the_smallest_id_of_each_text():
    draw, trie = random.Random(1), filter_audit.Trie()
    rows = [("".join(draw.choice("ab") for _ in range(draw.randint(0, 9))), draw.randrange(999)) for _ in range(2000)]
    ends = [trie.insert(*r) for r in rows]
    assert [e[2] for e in ends] == [min(i for t, i in rows if t == text) for text, _ in rows]


def test_every_order_of_filters(spark, tmp_path):
    rows, draw = _rows(), random.Random(7)
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i, _, _ in rows if draw.random() < 0.5}
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    copies, parts = _copies(rows), defaultdict(list)
    for i, t, source in rows:
        text, words = t or "", plain.WORD.findall(t or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": copies[i]}
        parts[source or ""].append((i, {f for f, bad in fails.items() if bad}))
    expected, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                removed = [i for i, fails in left if f in fails]
                failing = sum(f in fails for _, fails in docs)
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(removed)
                expected[part, order, step] = (len(left), len(removed), failing - len(removed), sum(fails == {f} for _, fails in docs),
                                               sum(labels.get(i, (0, 0))[0] for i in removed), sum(labels.get(i, (0, 0))[1] for i in removed))
    found = filter_interactions(spark, str(tmp_path)).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == expected
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert filter_audit.flag_copies(none).count() == 0
