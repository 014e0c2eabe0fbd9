"""Quality rules for documents, among them how much of a text repeats itself.

Repetition is found in suffix arrays over the words of a text. The longest common prefix of neighbouring suffixes is
the longest run of words at that place which the text also has elsewhere. The spans of all runs of some length are
united; a text is rejected if they cover too much of it, or if a single run is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.common import text_of
from blotter.llm.hashing import slices, words_of

#: Words of a run that counts as repeated.
RUN_WORDS = 8
#: Percent of the words that such runs may cover, and words that one of them may have.
MOST_COVERED, LONGEST_RUN = 20, 100
FEWEST_WORDS, MOST_REPEATED = 20, 30
SYMBOLS = "#*$%&|<>"
BLANKS = r"[\x20\x09-\x0D]+"


def suffix_array(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of each text in sorted order, text by text, and their ranks by 1, 2, 4, ... values.

    ``values`` holds the texts one after another, and ``owner``, ascending, the text of each value. Ranks are equal if the
    suffixes have so many values in common; each step sorts only what the one before left tied.
    """
    n = len(values)
    order = np.lexsort((values, owner))
    new = np.r_[True, (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, width = [rank], 1
    while True:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))  # places in the order
        if not len(tied):
            return order, ranks
        at = order[tied]
        ahead = np.minimum(at + width, n - 1)
        further = np.where((at + width < n) & (owner[ahead] == owner[at]), rank[ahead], -1)
        group = rank[at]
        sort = np.lexsort((further, group))
        at, further, group = at[sort], further[sort], group[sort]
        order[tied] = at
        split = np.r_[True, (group[1:] != group[:-1]) | (further[1:] != further[:-1])]
        new[tied] = split
        rank = rank.copy()
        rank[at] = tied[np.maximum.accumulate(np.where(split, np.arange(len(tied)), 0))]
        ranks.append(rank)
        width *= 2


def longest_runs(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """At each value, the length of the longest run that starts there and at another place of the same text."""
    longest = np.zeros(len(values), dtype=np.int64)
    if len(values) < 2:
        return longest
    order, ranks = suffix_array(values, owner)
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(ranks))):
        x, y = a + common, b + common
        inside = (x < len(values)) & (y < len(values))
        x, y = np.minimum(x, len(values) - 1), np.minimum(y, len(values) - 1)
        common[inside & (owner[x] == owner[a]) & (owner[y] == owner[a]) & (ranks[k][x] == ranks[k][y])] += 1 << k
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def repetition(texts: pa.Array, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its words, those in repeated runs of ``run_words`` or more, and the words of the longest repeated run."""
    words = words_of(texts)
    longest = longest_runs(words.hashes, words.owner)
    starts = np.flatnonzero(longest >= run_words)
    change = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    edges = np.r_[words.first[:len(texts)], len(longest)]
    covered = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
    most = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(most, words.owner, longest)
    return np.diff(edges), np.diff(covered[edges]), most


def with_repetition(docs: DataFrame, text_col: str, run_words: int) -> DataFrame:
    """``docs`` with ``n_words``, ``n_repeat_words`` and ``longest_repeat`` in place of the text."""
    schema = T.StructType([f for f in docs.schema if f.name != text_col] + [
        T.StructField(name, T.LongType()) for name in ("n_words", "n_repeat_words", "longest_repeat")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rest = batch.column(text_col), batch.drop_columns([text_col])
            found = [repetition(part, run_words) for _, part in slices(pa.chunked_array([texts]), 1 << 20)]
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], names=schema.names)

    return docs.mapInArrow(count, schema)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_covered: int = MOST_COVERED,
                  longest_run: int = LONGEST_RUN) -> DataFrame:
    """One row for each document: its counts and whether it is ``kept``.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters of :data:`SYMBOLS`,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words in runs of eight or more that the
    text has twice or more, and ``longest_repeat`` the words of the longest run that it has twice.

    ``base_failed`` is true for fewer than 20 words or more than 30 percent of repeated ones. A document is kept unless
    ``base_failed`` is true, repeated runs cover more than ``most_covered`` percent of its words, or one run has more than
    ``longest_run`` words. Null and empty texts have no words and are not kept.
    """
    text = text_of(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        F.col(id_col).alias("id"), F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), text.alias("text"))
    share = 100 * F.col("n_repeat_words")
    failed = (F.col("n_words") < FEWEST_WORDS) | (share > MOST_REPEATED * F.col("n_words"))
    repeats = (share > most_covered * F.col("n_words")) | (F.col("longest_repeat") > longest_run)
    return with_repetition(counts, "text", RUN_WORDS).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~repeats).alias("kept"), "longest_repeat")
