"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so that a question and a copy of it with other
values have the same template. Windows of eight template words are joined by hash. Windows at one distance from
those of the item are one copy of it, and a copy counts if its slots are filled consistently: each value of the item
stands for one value of the document, wherever it occurs. A document matches if its consistent copies hold at least half
of an item's windows, or one of them a long quote without any change. An item of fewer than eight words is one
window, and matches documents that consist of nothing else.

All of it is DataFrame expressions. Documents first join by anchors, five words at every fourth word;
each window of eight words holds one of them, so no window is missed. Only documents with a shared anchor
are compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import broadcast_if_small, named_texts, stored, text_of, without_names

WINDOW_WORDS, ANCHOR_WORDS = 8, 5
#: Share of an item's windows that a document must hold, or words that it must quote without a change.
LEAST_COVERAGE, LONG_QUOTE = 0.5, 40
#: Marks that are dropped from words.
MARKS = ".,;:!?\"()[]{}«»“”„…"
#: Words that measure a number which stands before them.
UNITS = """percent|%|mm|cm|km|m|metres|meters|kilometres|kilometers|miles|feet|inches|g|kg|grams|kilograms|pounds|tons|tonnes
l|ml|litres|liters|gallons|seconds|minutes|hours|days|weeks|months|years|dollars|cents|euros|usd|eur|°c|°f|degrees|mph|kmh|watts|kw""".replace("\n", "|")

_BLANKS = r"[\x20\x09-\x0D]+"


def plain_words(text: Column) -> Column:
    """The words of ``text`` without marks."""
    return F.split(F.trim(F.regexp_replace(F.translate(text, MARKS, ""), _BLANKS, " ")), " ")


def template_words(text: Column) -> Column:
    """The words of :func:`plain_words` in lower case, with ``#name``, ``#number`` and ``#unit`` for values.

    A name is a capitalised word inside a sentence. Both functions give as many words.
    """
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\d,;][\x20\x09-\x0D])\p{Lu}[\p{L}'’-]*", "#name")
    flat = F.lower(F.trim(F.regexp_replace(F.translate(named, MARKS, ""), _BLANKS, " ")))
    counted = F.regexp_replace(flat, r"(?<![^ ])[-+$€£]?\d[\d/%-]*(?![^ ])", "#number")
    return F.split(F.regexp_replace(counted, rf"(?<=#number )(?:{UNITS})(?![^ ])", "#unit"), " ")


def window_hashes(words: Column, length: int, step: int = 1) -> Column:
    """Hashes of runs of ``length`` words that start at every ``step``-th word. A text without a whole window is one run."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1, F.lit(step))
    return F.when(F.size(words) >= WINDOW_WORDS, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(F.array(F.xxhash64(words)))


def judged_copy(copy: Column) -> Column:
    """A copy with its slots, those with another value, and whether one value stands for several.

    ``copy`` has the item's windows that were ``found`` and the ``shift`` from the item's words to the document's. The
    words of both sides are in the columns of ``b`` and ``c``.
    """
    last = F.size("b.template") - 1
    places = F.array_distinct(F.flatten(F.transform(copy["found"], lambda i: F.sequence(i, F.least(i + (WINDOW_WORDS - 1), last)))))
    slots = F.transform(F.filter(places, lambda i: F.get("b.template", i).startswith("#")), lambda i: F.struct(
        F.lower(F.get("b.plain", i)).alias("value"), F.lower(F.get("c.plain", i + copy["shift"])).alias("there")))
    return F.struct(
        F.size(copy["found"]).alias("windows"), (-F.size(F.filter(slots, lambda s: s["value"] != s["there"]))).alias("less_changed"), F.size(slots).alias("slots"),
        copy["found"].alias("found"), (F.size(F.array_distinct(slots)) > F.size(F.array_distinct(F.transform(slots, lambda s: s["value"])))).alias("conflict"))


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each document and benchmark item whose passage it holds: ``id_col``, ``item_col``,
    ``coverage`` (share of the item's windows), ``slots`` and ``changed_slots`` (values that differ) of the longest copy.

    Null and empty texts match nothing. Every text of an item counts, also under a null or repeated id. Rows of documents
    that repeat an id count as one document; a null id is matched like any other.
    """
    item_text = text_of(item_text_col)
    bench = items.select(
        F.col(item_col).alias("item"), F.md5(F.concat(F.coalesce(F.col(item_col).cast("string"), F.lit("-")), F.lit(":"), item_text)).alias("key"),
        template_words(item_text).alias("template"), plain_words(item_text).alias("plain")).where("template[0] != ''").dropDuplicates(["key"])
    anchors = bench.select(F.explode(window_hashes(F.col("template"), ANCHOR_WORDS)).alias("hash")).distinct()
    texts = docs.select(F.col(id_col).alias("doc"), text_of(text_col).alias("text"))
    sampled = texts.select("doc", template_words(F.col("text")).alias("template")).select(
        "doc", F.explode(window_hashes(F.col("template"), ANCHOR_WORDS, WINDOW_WORDS - ANCHOR_WORDS + 1)).alias("hash"))
    touched = stored(sampled.join(broadcast_if_small(anchors), "hash", "left_semi").select("doc").distinct())

    near = broadcast_if_small(touched).alias("t")
    candidates = stored(texts.alias("d").join(near, F.col("d.doc").eqNullSafe(F.col("t.doc")), "left_semi").select(
        "doc", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain")))
    item_windows = bench.select("key", F.greatest(F.size("template") - WINDOW_WORDS + 1, F.lit(1)).alias("n_windows"),
                                F.posexplode(window_hashes(F.col("template"), WINDOW_WORDS)).alias("item_at", "hash"))
    doc_windows = candidates.select("doc", F.posexplode(window_hashes(F.col("template"), WINDOW_WORDS)).alias("doc_at", "hash"))
    copies = doc_windows.join(broadcast_if_small(item_windows), "hash").groupBy("doc", "key", "n_windows", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found"))
    coverage = lambda found: F.size(F.array_distinct(F.flatten(found))) / F.col("n_windows")
    quote = LONG_QUOTE - WINDOW_WORDS + 1
    likely = copies.groupBy("doc", "key", "n_windows").agg(F.collect_list(F.struct("shift", "found")).alias("copies")).where(
        (coverage(F.col("copies.found")) >= least_coverage) | F.exists("copies", lambda c: F.size(c["found"]) >= quote))
    sides = likely.alias("p").join(candidates.alias("c"), F.col("p.doc").eqNullSafe(F.col("c.doc"))).join(bench.alias("b"), F.col("p.key") == F.col("b.key"))
    judged = sides.select("p.doc", "b.item", "n_windows", F.filter(F.transform("copies", judged_copy), lambda c: ~c["conflict"]).alias("copies")).select(
        "doc", "item", coverage(F.col("copies.found")).alias("coverage"), F.array_max("copies").alias("best"),
        F.exists("copies", lambda c: (c["windows"] >= quote) & (c["less_changed"] == 0)).alias("quoted"))
    found = judged.where((F.col("coverage") >= least_coverage) | F.col("quoted")).groupBy("doc", "item").agg(F.max(F.struct("coverage", "best")).alias("m"))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "m.coverage", "m.best.slots", (-F.col("m.best.less_changed")).alias("changed_slots"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item; the columns stay as they are.

    Rows that share an id go together. Rows without an id are judged by their own text.
    """
    matches = benchmark_matches(named_texts(docs, id_col, text_col), items, "name", "text")
    return without_names(docs, matches.select("name"), id_col, text_col)
