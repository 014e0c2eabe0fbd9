"""The corpus operators on small tables with odd rows, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from blotter.llm import bpe, decontaminate, exact_dedup, html_text, ngram_join, pii, substring_dedup, suffix_dedup, toxicity
from tests.llm import plain

SCHEMA = "doc_id long, text string, row string, id long, bucket int"


def _docs(seed=3):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (49, 50, 51, 80, 120)]
    texts = [None, "", " ", "one", "a b c d", "a b c d", "x " * 400, "y" * 5000]
    for i in range(60):
        own = [word() for _ in range(draw.randint(5, 120))]
        own.insert(draw.randrange(len(own)), draw.choice(passages))
        texts.append(" ".join(own))
    for text in texts[10:30]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = word()
        texts += [" ".join(words), text]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 1, 2) for i, t in _docs()], SCHEMA)


def _rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_exact_copies(docs):
    assert _rows(exact_dedup.exact_copy_groups(docs)) == plain.exact_copies(_docs())
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for _, t in _docs()})


def test_spill_files_hold_every_text():
    import hashlib

    import pyarrow as pa
    texts = [f"text {i % 700}" for i in range(3000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(3000)), "text": texts, "group_size": [1] * 3000,
                                        "digest": [hashlib.sha256(t.encode()).hexdigest().encode() for t in texts]})
    found = [r for t in exact_dedup.grace([batch.slice(a, 300) for a in range(0, 3000, 300)], 4000) for r in t.to_pylist()]
    assert len(found) == 700 and sum(r["group_size"] for r in found) == 3000
    assert all(r["id"] >= 2300 for r in found)


def test_spill_files_take_columns_without_nulls():
    import hashlib

    import pyarrow as pa
    schema = pa.schema([("id", pa.int64()), ("text", pa.string()), ("digest", pa.binary()), pa.field("group_size", pa.int64(), nullable=False)])
    texts = [f"text {i // 2}" for i in range(600)] + [f"text {i}" for i in range(1000, 1600)]  # copies in the first batches only
    rows = [{"id": i, "text": t, "digest": hashlib.sha256(t.encode()).hexdigest().encode(), "group_size": 1} for i, t in enumerate(texts)]
    batches = [pa.RecordBatch.from_pylist(rows[a:a + 100], schema=schema) for a in range(0, 1200, 100)]
    found = {r["text"]: (r["id"], r["group_size"]) for t in exact_dedup.grace(batches, 4000) for r in t.to_pylist()}
    assert found == {t: (i, texts.count(t)) for i, t in enumerate(texts)}


def test_copies_return_in_small_batches():
    import pyarrow as pa
    rows = pa.table({"text": [f"{i} " + "x" * 1000 for i in range(3000)]})
    found = exact_dedup.in_batches(rows, 100_000)
    assert pa.Table.from_batches(found) == rows and max(b.nbytes for b in found) < 110_000
    assert exact_dedup.in_batches(rows.slice(0, 0)) == [] and len(exact_dedup.in_batches(rows, 10)) == 3000


def test_exact_copies_in_partitions_that_spill(spark):
    texts = [f"text {i // 2 % 900}" for i in range(2000)] + [f"text {i}" for i in range(2000, 4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = exact_dedup.distinct_texts(docs, bucket_bytes=20_000).select("id", "row.text", "group_size").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    last, size = {t: i for i, t in enumerate(texts)}, {}
    for t in texts:
        size[t] = size.get(t, 0) + 1
    assert {r.text: (r.id, r.group_size) for r in found} == {t: (last[t], size[t]) for t in last} and len(found) == len(last)


def test_repeated_passages(docs):
    out = substring_dedup.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, plain.sha(r.kept_text)) for r in out} == plain.repeated_words(_docs())


def test_repeated_strings(docs):
    out = suffix_dedup.drop_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, plain.sha(bytes(r.kept))) for r in out} == plain.repeated_bytes(_docs())


def test_repeated_strings_around_busy_anchors(docs):
    out = suffix_dedup.drop_repeated_strings(docs, most_places=5).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, plain.sha(bytes(r.kept))) for r in out} == plain.repeated_bytes(_docs())


def test_strings_are_merged_in_parts_that_split_no_anchor():
    draw = np.random.default_rng(6)
    anchor, sizes = draw.integers(0, 400, 3000), draw.integers(50, 100, 3000)
    found = list(suffix_dedup.by_anchor(anchor, sizes, 5000))
    assert len(found) > 20 and max(sizes[x].sum() for x in found) < 7000
    shared = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
    assert sorted(np.concatenate(found)) == shared.tolist() and all((np.diff(x) > 0).all() for x in found)
    assert sum(len(np.unique(anchor[x])) for x in found) == len(np.unique(anchor[shared]))


def test_only_strings_with_a_repeated_window_are_merged():
    own = lambda seed: bytes(random.Random(seed).choices(b"abcdefgh ", k=60))
    strings = [own(1), own(2)[:20] + own(1)[:50], own(3), own(4), own(5)[:30] + own(4)[5:54] + own(6)[:9], b"x" * 51]
    found = suffix_dedup.with_repeats(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings]), 50)
    assert found.tolist() == [True, True, False, False, False, True]


def test_no_key_gathers_the_surroundings_of_a_shared_passage():
    import pyarrow as pa
    draw = random.Random(4)
    own = lambda: "".join(draw.choice("abcdefgh ") for _ in range(80))
    texts = suffix_dedup.as_texts(pa.array([own() + "a passage that all of these texts have in common" + own() for _ in range(300)]))
    found = suffix_dedup.add_places(suffix_dedup.anchors(suffix_dedup.anchor_hashes(texts), 27) | np.uint64(1))
    places, anchors = found & suffix_dedup.FLAGS, found & ~suffix_dedup.FLAGS
    begins, ends, _, keys = suffix_dedup.strings_to_send(texts, anchors[places > 1], anchors[places > 20], 50)
    strings = {(k, texts.data[a:b].tobytes()) for k, a, b in zip(keys.tolist(), begins, ends)}
    assert len(strings) > 300 and max(np.unique([k for k, _ in strings], return_counts=True)[1]) <= 20


def test_near_copies(docs):
    assert _rows(ngram_join.near_copy_groups(docs)) == plain.near_copies(_docs())


def test_prefix_tree_connects_what_is_similar():
    draw = np.random.default_rng(5)
    base = [np.sort(draw.choice(300, 60, replace=False)) for _ in range(8)]
    sets = [np.unique(np.r_[b[draw.random(60) > draw.random() * 0.25], draw.choice(300, 3)]) for b in base for _ in range(9)]
    sizes = np.array([len(s) for s in sets])
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    def parts(links):
        root[:] = range(len(sets))
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(i for i in range(len(sets)) if find(i) == r) for r in map(find, range(len(sets)))}

    true = [(a, b) for a in range(len(sets)) for b in range(a) if ngram_join.similar(len(np.intersect1d(sets[a], sets[b])), sizes[a], sizes[b], 80)]
    found = ngram_join.tree_links(sets, sizes, np.arange(len(sets)), 80)
    assert {tuple(sorted(x)) for x in found} <= {tuple(sorted(x)) for x in true}
    assert parts(found) == parts(true)


def test_personal_data(spark):
    texts = [None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", "card 4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (555) 010-9999 now", "é +4930123456789 4012888888881881", "9" * 3000, "a" * 3000 + "@", "1.1.1.1 " * 1200]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.base] for r in found}
    assert spans == {i: plain.personal_data(t)[1] for i, t in enumerate(texts)}


def test_a_long_credential_is_covered_whole(spark):
    text = "see token=" + "aB3." * 5000 + " here"  # made up for the test
    docs = spark.createDataFrame([(text,)], "text string")
    found = pii.matches(docs, {"credential": pii.MORE["credential"]}).first()["credential"]
    assert [(m.start, m.end) for m in found] == [(4, len(text) - 5)]


def test_tokens_of_chunks_equal_those_of_the_text(docs, spark):
    from blotter.llm.reports import rank_file
    ranks = bpe.read_ranks(spark, rank_file())
    out = bpe.encode_documents(docs, ranks, chunk_chars=300, overlap_chars=60)
    both = bpe.decode_ids(out.selectExpr("row.doc_id", "ids", "ids as copy"), ranks, "copy").collect()
    assert {r.doc_id: (len(r.ids), plain.sha(" ".join(map(str, r.ids))), plain.sha(bytes(r.decoded))) for r in both} == plain.tokens(_docs())


def test_token_totals_count_every_row(spark, tmp_path):
    from blotter.llm.reports import token_totals
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en") for i, t in _docs()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    sizes, expected = plain.tokens(_docs()), {}
    for i, _, source, _ in rows:
        documents, tokens = expected.get(source, (0, 0))
        expected[source] = documents + 1, tokens + sizes[i][0]
    assert {r.source: (r.documents, r.tokens) for r in token_totals(spark, str(tmp_path)).collect()} == expected


def test_benchmark_with_other_values_is_found(spark):
    item = "a train leaves the old station at 40 km and after 3 hours it has passed 40 towns on its way"
    same = item.replace("40", "75").replace(" 3 ", " 9 ")
    mixed = item.replace("40 towns", "41 towns")
    texts = [None, "", "so " + item + " and so on", "so " + same + " and so on", mixed, "a train leaves the old station"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert found == {(2, 7): 0, (3, 7): 3}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [0, 1, 4, 5]


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Title &amp; more</h1><p>First\n part.<p>Second<br>part.<script>var a='</p>';</script></article>"
            "<div class='comments'><p>A reader</p></div><footer>&copy;</footer>")
    assert html_text.main_text(page) == "Title & more First part. Second part."
    assert html_text.main_text("") == "" and html_text.main_text("<<<a") == html_text.main_text("<<<a")


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [0.0, 0.0, 0.0]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for job in (exact_dedup.exact_copy_groups, substring_dedup.drop_repeated_passages, suffix_dedup.drop_repeated_strings,
                ngram_join.near_copy_groups, pii.find_personal_data):
        assert job(none).count() == 0


def test_empty_tables_of_jobs_with_two_inputs(spark, tmp_path):
    from blotter.llm import reports
    none = lambda schema: spark.createDataFrame([], schema)
    none("doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    none("doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    none("item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none("page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for job in (reports.toxicity_scores, reports.benchmark_passages, reports.page_texts, reports.token_totals, reports.token_digests):
        assert job(spark, str(tmp_path)).count() == 0


def test_rows_without_an_id_are_judged_by_their_own_text(spark):
    item = "a train leaves the old station at 40 km and after 3 hours it has passed 40 towns on its way"
    docs = spark.createDataFrame([(None, item), (None, "a clean text"), (None, None), (1, "another clean text"), (2, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "a clean text", "another clean text"]


def test_a_large_group_of_near_copies_is_compared_with_its_centre(spark):
    # Made-up texts: near copies of one text with one word changed each, and unrelated ones.
    words = [f"w{i}" for i in range(60)]
    copies = [(i, " ".join(words[:i % 60] + [f"x{i}"] + words[i % 60 + 1:])) for i in range(120)]
    others = [(1000 + i, " ".join(f"y{i}_{k}" for k in range(60))) for i in range(20)]
    texts = copies + others
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in texts}
    expected = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if expected[a] != expected[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = {i: low if c == high else c for i, c in expected.items()}
    found = ngram_join.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
