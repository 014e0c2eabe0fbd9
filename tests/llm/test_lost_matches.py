"""Passages and articles that are easily missed. All texts and pages are made up for the tests."""

from __future__ import annotations

import pytest

from blotter.llm import decontaminate, html_text

ITEM = "a train leaves the old station at 40 km and after 3 hours it has passed 40 towns on its way"
LONG = " ".join(f"word{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[k // 100]}" for k in range(120))


def test_every_copy_every_text_and_long_quotes_count(spark):
    mixed, quote = ITEM.replace("40 towns", "41 towns"), " ".join(LONG.split()[20:75])
    texts = {1: f"{mixed} and then {ITEM}", 2: f"{mixed} and then {mixed}", 3: f"they wrote {quote} and left", 4: " ".join(LONG.split()[20:45]),
             5: "What is it?", 6: "they asked what is it and went on with their long way home", 7: "the other text of an item whose id comes twice", 8: "a passage of an item that has no id at all here",
             9: None, 10: "", 11: f"so {ITEM.replace('passed', 'quickly passed')}"}
    items = [(1, ITEM), (2, LONG), (3, "what is it"), (4, "the first text of an item whose id comes twice"), (4, texts[7]), (None, texts[8]), (5, ""), (6, None)]
    found = decontaminate.benchmark_matches(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (5, 3), (7, 4), (8, None), (11, 1)} and len(found) == 6


def test_no_items_and_no_documents(spark):
    docs, none = spark.createDataFrame([(1, ITEM)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert decontaminate.benchmark_matches(docs, none).count() == decontaminate.benchmark_matches(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0


ARTICLE = "<h1>The title</h1><p>" + "This is the text of the article that a reader of the page came for. " * 4 + "</p><p>Short end.</p>"
RUSSIAN = "Это довольно длинный абзац о погоде в городе, который читают жители этого города каждое утро перед работой. " * 3
AROUND = "<nav><a href=/>Home</a></nav><div class='comments-list'><p>" + "I am a reader and this is what I think of it all. " * 6 + "</p></div><div class='site-footer'>Imprint</div>"


@pytest.mark.parametrize("page, text", [
    (f"<body><div class='has-sidebar comments-open'>{ARTICLE}</div>{AROUND}", ARTICLE),
    (f"<body><form action=/ id=page>{ARTICLE}{AROUND}</form>", ARTICLE),
    (f"<body>{ARTICLE}<form><label>Your name</label><input><p>Send</p></form>{AROUND}", ARTICLE),
    (f"<body><div class=widget>{ARTICLE}</div>", ARTICLE),
    (f"<body><div><p>{RUSSIAN}</p><p>{RUSSIAN}</p></div><ul><li><a href=/>Главная страница</a></li></ul>", f"<p>{RUSSIAN}</p><p>{RUSSIAN}</p>"),
])
def test_articles_are_kept_whole(page, text):
    assert html_text.main_text(page) == " ".join(text.replace("<", " <").replace(">", "> ").replace("<h1>", "").replace("</h1>", "").replace("<p>", "").replace("</p>", "").split())


def test_short_blocks_follow_their_neighbours():
    labels = html_text.second_pass([None, True, None, None, None, False, None], [False] * 7)
    assert labels == [True, True, True, True, False, False, False]
    assert html_text.second_pass([None, None], [True, False]) == [True, False]


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "y"), (3, "u", ARTICLE, None)], "page_id long, url string, html string, text string")
    found = {r.row.page_id: (r.row.text, r.main_text) for r in html_text.extract_main_text(pages).collect()}
    assert found[1] == ("x", "") and found[2] == ("y", "") and found[3][1].startswith("The title This is")
    assert html_text.extract_main_text(pages.limit(0)).count() == 0
