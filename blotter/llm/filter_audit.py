"""How filters interact: what each removes in every order in which they can be applied.

Most filters judge a text by itself. Copies of other texts are found by radix tries:

1. Texts are dealt out by ranges. A range holds all texts with one beginning, which is longer where many texts begin
   alike, so that no range has more than ``RANGE_BYTES`` of different texts.
2. The texts of a range are inserted, whole, into a compressed trie, whose ends hold the smallest id of each text.
   Each batch of rows goes through such a trie first, so a text sends one row for a batch, however many copies it has.
3. A look back at the ends tells which rows are copies.

What filters a document fails is then a short string, and only the numbers of documents by part and string remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.common import text_of
from blotter.llm.exchange import NO_ID
from blotter.llm.hashing import mix

#: Characters of the beginnings that ranges can have; after these, the whole text.
BEGINNINGS = (32, 256, 2_048, 16_384)
#: Bytes of text that may begin alike before a range is divided by longer beginnings. A task holds one range at a time.
RANGE_BYTES = 32 << 20


class Trie:
    """A compressed trie. Nodes are lists: the text on the way there, nodes by next character, and the smallest id that ends there."""

    def __init__(self) -> None:
        self.root: list = ["", {}, None]

    def insert(self, text: str, owner: int) -> list:
        """The node at which ``text`` ends, after ``owner`` is added to it."""
        node, at = self.root, 0
        while at < len(text):
            below = node[1].get(text[at])
            if below is None:
                below = node[1][text[at]] = [text[at:], {}, None]
            edge = below[0]
            if not text.startswith(edge, at):
                same = common_length(edge, text, at)
                upper = [edge[:same], {edge[same]: below}, None]
                below[0] = edge[same:]
                node[1][text[at]] = below = upper
            node, at = below, at + len(below[0])
        node[2] = owner if node[2] is None else min(node[2], owner)
        return node


def common_length(edge: str, text: str, at: int) -> int:
    """How many characters ``edge`` shares with ``text`` from ``at`` on."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def crowded_beginnings(docs: DataFrame, range_bytes: int) -> list[np.ndarray]:
    """Hashes of the beginnings, for each length, that more than ``range_bytes`` of text have.

    The driver holds at most five such hashes for every ``range_bytes`` of all texts.
    """
    each = docs.select(F.octet_length("text").alias("size"), F.posexplode("beginnings").alias("length", "beginning"))
    rows = each.groupBy("length", "beginning").agg(F.sum("size").alias("size")).where(F.col("size") > range_bytes).collect()
    return [np.array(sorted(r.beginning for r in rows if r.length == k), dtype=np.int64) for k in range(len(BEGINNINGS) + 1)]


def combine(batches: Iterator[pa.RecordBatch], crowded: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows with their range. Copies of a text with a smaller id in the same batch lose their text and go anywhere."""
    for batch in batches:
        trie, ids = Trie(), batch.column("own_id").to_numpy()
        ends = [trie.insert(t, i) for t, i in zip(batch.column("text").to_pylist(), ids.tolist())]
        copy = np.fromiter((end[2] for end in ends), np.int64, len(ends)) < ids
        by_length = batch.column("beginnings").flatten().to_numpy().reshape(-1, len(crowded))
        place, open_ = by_length[:, 0].copy(), np.ones(len(ids), dtype=bool)
        for k in range(1, len(crowded)):
            open_ &= np.isin(by_length[:, k - 1], crowded[k - 1])
            place[open_] = by_length[open_, k]
        place[copy] = mix(ids[copy].view(np.uint64)).view(np.int64)
        texts = pa.array(np.where(copy, None, batch.column("text").to_numpy(zero_copy_only=False)), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("own_id"), texts, pa.array(place)], names=["row", "own_id", "text", "place"])


def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row`` and ``is_copy`` of rows that are sorted by range. Rows of the last range wait until it ends."""
    held, ends, place, trie = None, [], None, Trie()

    def judged(rows: pa.Table, marks: list) -> Iterator[pa.RecordBatch]:
        copies = [end is None or end[2] < own for end, own in zip(marks, rows["own_id"].to_pylist())]
        yield from pa.table({"row": rows["row"], "is_copy": pa.array(copies, pa.bool_())}).to_batches()

    for batch in batches:
        closed = 0
        for own, text, at in zip(*(batch.column(c).to_pylist() for c in ("own_id", "text", "place"))):
            if at != place:
                place, trie, closed = at, Trie(), len(ends)
            ends.append(None if text is None else trie.insert(text, own))
        rows = pa.Table.from_batches([batch.select(["row", "own_id"])])
        held = rows if held is None else pa.concat_tables([held, rows])
        yield from judged(held.slice(0, closed), ends[:closed])
        held, ends = held.slice(closed), ends[closed:]
    if held is not None:
        yield from judged(held, ends)


def flag_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text) and ``is_copy``: whether a row with a smaller id has the same text.

    Null texts are empty. A null id counts as the largest. Ids are whole numbers.
    """
    text = text_of(text_col)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    beginnings = F.array(*(F.xxhash64(F.substring(text, 1, n)) for n in BEGINNINGS), F.xxhash64(text))
    rows = docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("own_id"), text.alias("text"), beginnings.alias("beginnings"))
    crowded = crowded_beginnings(rows, range_bytes)
    kind = rows.schema["row"]
    sent = T.StructType([kind, T.StructField("own_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("place", T.LongType())])
    dealt = rows.mapInArrow(lambda batches: combine(batches, crowded), sent).repartition("place").sortWithinPartitions("place")
    return dealt.mapInArrow(flag, T.StructType([kind, T.StructField("is_copy", T.BooleanType())]))


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """For each part, each order of ``filters`` and each step: what the filter of that step does there.

    ``filters`` gives each filter, named by one letter, the condition on which a document fails it; a null condition does not
    fail. ``kept`` documents pass this and all earlier steps. ``removed`` ones fail here, ``redundant`` ones would but were removed
    before, and ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` count removed documents that are ``good`` or
    ``toxic``. ``shapley`` adds up what the filter removes over all orders.
    """
    names = "".join(filters)
    fails = F.concat(*(F.when(failed, name).otherwise("") for name, failed in filters.items()))
    counts = docs.select(part.alias("part"), fails.alias("fails"), good.alias("good"), toxic.alias("toxic")).groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    steps = parts.select("part", "groups", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step")).withColumns({
            "name": F.expr("substring(filter_order, step, 1)"), "before": F.expr("substring(filter_order, 1, step - 1)")})

    here = lambda g: g["fails"].contains(F.col("name"))
    gone = lambda g: F.call_function("translate", F.col("before"), g["fails"], F.lit("")) != F.col("before")
    total = lambda which, value=lambda g: g["n"]: F.aggregate(F.filter("groups", which), F.lit(0).cast("long"), lambda sum_, g: sum_ + value(g))
    removed = lambda g: here(g) & ~gone(g)
    return steps.select(
        "part", "filter_order", "step", total(lambda g: ~here(g) & ~gone(g)).alias("kept"), total(removed).alias("removed"),
        total(lambda g: here(g) & gone(g)).alias("redundant"), total(lambda g: g["fails"] == F.col("name")).alias("unique_fails"),
        total(removed, lambda g: g["good"]).alias("good_lost"), total(removed, lambda g: g["toxic"]).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        total(here, lambda g: g["n"] * (F.lit(factorial(len(names))) / F.length(g["fails"])).cast("long")).alias("shapley"))


def text_filters(text_col: str = "text") -> dict[str, Column]:
    """Common filters: A too short, B too few different words, C too many capitals, D symbols of markup and code."""
    text = text_of(text_col)
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}
