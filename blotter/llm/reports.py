"""Each corpus operator applied to the stored tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Every function takes a session and the folder of the tables, reads all rows and whole texts, and returns
one row for each document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (bpe, decontaminate, exact_dedup, filter_audit, html_text, ngram_join, pii, quality_rules, substring_dedup, suffix_dedup,
                         token_rollups, toxicity)
from blotter.llm.common import read_table, stored, text_of
from blotter.session import run_folder


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_copy_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the ids is held out: their labels are never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages, out="text").select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of each document and of the bytes decoded from them."""
    ranks = bpe.read_ranks(spark, rank_file())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, ranks).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the four base kinds, and where all spans lie."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.BASE), F.sha2(written("base"), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages that an earlier document has, and what is left."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies to which each document belongs."""
    return ngram_join.near_copy_groups(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in strings that an earlier document has, and what is left."""
    kept = suffix_dedup.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of all rows by source, language and tokenizer.

    One batch enters every document with an estimate, a token for four bytes, so that totals are there at once. A second
    one replaces the estimates by the counts of the encoded texts.
    """
    ranks = rank_file()
    docs = read_table(spark, data_dir, "documents").select(
        "source", "lang", F.lit(os.path.basename(ranks)).alias("tokenizer"), F.ceil(F.octet_length(text_of("text")) / 4).alias("estimate"), "text")
    estimated = lambda df: df.select(*token_rollups.GROUP, F.col("estimate").alias("n_tokens"))
    rollup = token_rollups.TokenRollup(spark, run_folder(spark, "token-totals"))
    rollup.commit("estimate", token_rollups.changes(None, estimated(docs)))
    counts = stored(bpe.encode_documents(docs, bpe.read_ranks(spark, ranks)).select("row.*", F.size("ids").cast("long").alias("n_tokens")))
    rollup.commit("count", token_rollups.changes(estimated(counts), counts))
    return rollup.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated passages of each document, and whether it is worth keeping."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, what five common filters remove in every order: too short (A), too few different words (B), too many
    capitals (C), symbols of markup and code (D), copies of a document with a smaller id (E)."""
    docs = read_table(spark, data_dir, "documents")
    letters = filter_audit.text_filters()
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text", *(fails.alias(name) for name, fails in letters.items()))
    rows = filter_audit.flag_copies(judged).select("row.*", F.col("is_copy").alias("E"))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    both = rows.join(labels, F.col("doc_id") == F.col("labelled"), "left")
    return filter_audit.audit_filters(both, {name: F.col(name) for name in "ABCDE"}, F.col("source"), F.col("good"), F.col("toxic"))
