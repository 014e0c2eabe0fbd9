"""Counts of repetition and the verdicts drawn from them, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from blotter.llm import quality_rules
from tests.llm import plain


def _texts():
    draw = random.Random(8)
    some = lambda n, kinds: " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))
    texts = [None, "", " \n\t ", "one", "a " * 400, "x\ny\nx\n\n \nx", some(30, 2), some(2000, 9), "#1 $2 <b>|é&%*", "\u00a0 \u2003é\x0b\x0c"]
    for n in (5, 19, 20, 60, 300):
        passage = some(draw.randint(6, 40), 10_000)
        texts += [some(n, 10_000), f"{some(n, 10_000)} {passage}\n{some(n, 10_000)}\n{passage}", "\n".join([passage] * 3)]
    quoted = some(130, 10_000)
    return texts + [" ".join([some(2000, 100_000), quoted, some(2000, 100_000), quoted])]


def _longest(words, k):
    most = 0
    for j in range(len(words)):
        n = 0
        while j != k and max(j, k) + n < len(words) and words[j + n] == words[k + n]:
            n += 1
        most = max(most, n)
    return most


def test_longest_runs_are_found_in_many_texts_at_once():
    texts = [t for t in _texts() if len(t or "") < 3000]
    words = [plain.WORD.findall(t or "") for t in texts]
    expected = [[_longest(w, k) for k in range(len(w))] for w in words]
    found = quality_rules.words_of(pa.array(texts, pa.string()))
    assert quality_rules.longest_runs(found.hashes, found.owner).tolist() == [n for runs in expected for n in runs]


def test_verdicts(spark):
    expected = {}
    for i, text in enumerate(_texts()):
        words, lines = plain.WORD.findall(text or ""), [x for x in (text or "").split("\n") if plain.WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(_texts())], "doc_id long, text string, n_words int, id string")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert {i: tuple(r[1:7]) for i, r in found.items()} == expected
    assert not any(r.kept and r.base_failed for r in found.values())
    last = found[len(_texts()) - 1]  # a passage of 130 words twice among 4,000 others
    assert not last.base_failed and last.longest_repeat == 130 and not last.kept
    assert sum(r.kept for r in found.values()) >= 3


def test_no_documents(spark):
    assert quality_rules.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
