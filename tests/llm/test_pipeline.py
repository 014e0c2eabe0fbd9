"""The corpus pipeline from end to end on small tables. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm import plain

ITEM = "a train leaves the old station at 40 km an hour and after 3 hours it has passed 40 towns on its way"


def test_each_stage_takes_effect(spark, tmp_path):
    own = lambda n: " ".join(f"w{n}_{k}" for k in range(40))
    texts = [(1, own(1)), (2, own(1)), (3, own(1) + " end"), (4, None), (5, ""), (6, "we saw that " + ITEM), (7, own(7)), (8, "y" * 70_000)]
    texts += [(100 + i, ("you stupid idiot " if i % 2 else "a kind remark ") + own(100 + i)) for i in range(60)]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "s", "en", 1, [i]) for i, t in texts],
                                 "doc_id long, text string, source string, lang string, n_tokens int, ids array<int>")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in out}
    near = {1, 2, 3} & set(kept)
    assert len(near) == 1 and len({4, 5} & set(kept)) == 1
    assert set(kept) - near - {4, 5} == {7, 8} | {100 + i for i in range(0, 60, 2)}
    sizes = plain.tokens([(r.doc_id, dict(texts)[r.doc_id]) for r in out])
    for i, r in kept.items():
        assert r.text == (dict(texts)[i] or "") and r.n_tokens == len(r.ids) == sizes[i][0]
