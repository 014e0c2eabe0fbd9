"""What the labelers and the classifier make of looser candidates. All names, numbers and secrets are made up for the tests."""

from __future__ import annotations

import pytest

from blotter.llm import pii

#: Texts with a span to find, by kind. ``{}`` is a number that makes each text its own.
PLANTED = {
    "person": ("we met Dr. Zorvan Quill at gate {}", "Dr. Zorvan Quill"),
    "credential": ("password = hunter{}Xy9z then", "password = hunter{}Xy9z"),
    "identity": ("his ssn 123-45-{} was read", "123-45-{}"),
    "local_phone": ("call (555) 123-{} today", "(555) 123-{}"),
    "account": ("iban GB29 NWBK 6016 1331 {} is hers", "GB29 NWBK 6016 1331 {}"),  # too few digits in a row for a card number
}
#: Texts with the same shapes, where the words before them say that they are something else.
DECOYS = {"identity": "order 123-45-{} was sent", "local_phone": "serial 555 123-{} of the pump"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for number in range(1000, 1030):
        for kind, (text, span) in PLANTED.items():
            text, span = text.format(number), span.format(number)
            rows.append((text, kind, text.index(span), text.index(span) + len(span)))
        rows += [(text.format(number), None, None, None) for text in DECOYS.values()]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, kind string, first int, stop int")


def _added(docs, **options):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.added] for r in pii.find_personal_data(docs, **options).collect()}


def test_planted_spans_are_found_and_decoys_are_not(spark, docs):
    names = spark.createDataFrame([("ZORVAN",), (None,), ("",)], "given string")
    found = _added(docs, names=names)
    recall, alarms = {kind: [] for kind in PLANTED}, []
    for r in docs.collect():
        if r.kind:
            recall[r.kind].append((r.kind, r.first, r.stop) in found[r.doc_id])
        else:
            alarms += found[r.doc_id]
    assert {kind: sum(hits) / len(hits) for kind, hits in recall.items()} == dict.fromkeys(PLANTED, 1.0)
    assert not alarms, (len(alarms), {a[0] for a in alarms})


def test_names_of_the_table_vote(spark):
    docs = spark.createDataFrame([(1, "my name is Zorvan Quill"), (1, "Mr Anna Bell"), (2, None)], "doc_id long, text string")
    spans = pii.matches(docs.na.fill(""), pii.MORE).select(pii._candidates("person").alias("more"), "doc_id").selectExpr("doc_id as id", "array() as base", "more", "monotonically_increasing_id() as row")
    names = spark.createDataFrame([("zorvan",)], "name string")
    votes = {(r.id, m.start): m.votes[pii.VOTERS.index("gazetteer")] for r in pii._with_known_names(spans, names).collect() for m in r.more}
    assert votes == {(1, 11): 1, (1, 0): 0}


def test_accuracies_are_estimated_from_agreement():
    # Two labelers agree on most candidates; the third contradicts them half of the time.
    counts = {(1, 1, 1, 0): 40, (1, 1, -1, 0): 40, (-1, -1, 1, 0): 40, (-1, -1, -1, 0): 40}
    chance = pii.estimate(counts)
    assert min(chance[1, 1, 1, 0], chance[1, 1, -1, 0]) > 0.9 and max(chance[-1, -1, 1, 0], chance[-1, -1, -1, 0]) < 0.1
