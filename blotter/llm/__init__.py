"""Operators that clean, deduplicate and encode large text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Documents are rows with an id and a text;
column names are parameters. :mod:`blotter.llm.reports` applies each operator to stored tables.
"""
