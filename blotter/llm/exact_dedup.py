"""Exact deduplication by Grace hashing.

Rows with equal texts meet in one shuffle partition. A partition whose distinct texts outgrow the
memory limit is dealt into spill files by further bits of the text's digest, again and again, until
each file fits an open-addressing hash table. The table compares complete texts, never digests alone.

Equal texts are combined within each Arrow batch before the shuffle and again whenever a bucket fills
up, so a text that a third of all rows share costs one row a batch and never fills a table.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored, text_of

#: Bytes of distinct rows that a task holds before it deals them into spill files.
BUCKET_BYTES = 16 << 20
#: Spill files of one level.
FANOUT = 16
#: Bytes of a batch that a task returns; the JVM holds each batch outside its heap.
BATCH_BYTES = 4 << 20


class ContentTable:
    """An open-addressing hash table, with linear probing, from complete texts to group numbers.

    It holds row numbers of ``texts``; a text is only looked at when another one has the same digest.
    """

    def __init__(self, digests: list[str], texts: pa.ChunkedArray):
        self.slots = [-1] * (1 << max(4, (2 * len(digests)).bit_length()))
        self.digests, self.texts = digests, texts
        self.rows: list[int] = []

    def group(self, row: int) -> int:
        """The number of the group that holds the text of ``row``; a new one if no equal text was seen."""
        mask, digest = len(self.slots) - 1, self.digests[row]
        at = int(digest[-12:], 16) & mask
        while (held := self.slots[at]) >= 0:
            other = self.rows[held]
            if self.digests[other] == digest and self.texts[other].as_py() == self.texts[row].as_py():
                return held
            at = (at + 1) & mask
        self.slots[at] = len(self.rows)
        self.rows.append(row)
        return self.slots[at]


def combine(rows: pa.Table) -> pa.Table:
    """One row for each distinct text: the one with the largest id (null is smallest), with the
    number of rows it stands for."""
    table = ContentTable(rows["digest"].cast(pa.string()).to_pylist(), rows["text"])
    groups = np.fromiter(map(table.group, range(rows.num_rows)), dtype=np.int64, count=rows.num_rows)
    if len(table.rows) == rows.num_rows:
        return rows
    sizes = np.zeros(len(table.rows), dtype=np.int64)
    np.add.at(sizes, groups, rows["group_size"].to_numpy())
    order = pc.sort_indices(pa.table({"g": groups, "i": rows["id"]}),
                            sort_keys=[("g", "ascending"), ("i", "descending")], null_placement="at_end").to_numpy()
    best = rows.take(pa.array(order[np.r_[True, np.diff(groups[order]) > 0]]))
    at = best.schema.get_field_index("group_size")
    return best.set_column(at, best.schema.field(at), pa.array(sizes))  # spill files take rows of one schema only


def grace(batches: Iterable[pa.RecordBatch], bucket_bytes: int, level: int = 0) -> Iterator[pa.Table]:
    """Distinct texts of ``batches``, bucket by bucket, with at most about twice ``bucket_bytes`` in memory."""
    held: list[pa.Table] = []
    size = 0
    batches = iter(batches)
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size > bucket_bytes:
            held = [combine(pa.concat_tables(held))]
            size = held[0].nbytes
            if size > bucket_bytes // 2 and held[0].num_rows > 1 and level < 60:
                break
    else:
        if held:
            yield combine(pa.concat_tables(held))
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        paths = [os.path.join(folder, str(i)) for i in range(FANOUT)]
        writers = [pa.ipc.new_stream(p, held[0].schema) for p in paths]
        try:
            def deal(table: pa.Table) -> None:
                hexdigits = pc.utf8_slice_codeunits(table["digest"].cast(pa.string()), level, level + 1)
                for i in range(FANOUT):
                    part = table.filter(pc.equal(hexdigits, f"{i:x}"))
                    if part.num_rows:
                        writers[i].write_table(part)

            deal(held.pop())
            for batch in batches:
                deal(pa.Table.from_batches([batch]))
        finally:
            for w in writers:
                w.close()
        for path in paths:
            with pa.ipc.open_stream(path) as reader:
                yield from grace(reader, bucket_bytes, level + 1)


def in_batches(rows: pa.Table, most_bytes: int = BATCH_BYTES) -> list[pa.RecordBatch]:
    """``rows`` in batches of about ``most_bytes``."""
    return rows.to_batches(max_chunksize=max(1, rows.num_rows * most_bytes // max(1, rows.nbytes)))


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from in_batches(combine(pa.Table.from_batches([batch])))


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each distinct text: ``id`` and whole ``row`` of the document that stays, the
    ``digest`` of the text (SHA-256, hexadecimal) and its ``group_size``.

    The row with the largest id stays; a null id is smaller than any other, and of rows that also
    share the id any one stays. A null text counts as empty. All columns of ``docs`` are kept in the
    struct ``row``, so their names cannot clash with those added here.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        text_of(text_col).alias("text"),
        F.sha2(text_of(text_col), 256).cast("binary").alias("digest"),
        F.lit(1).cast("long").alias("group_size"),
        F.struct(*[F.col(c) if c != text_col else F.col(c).isNull().alias(c) for c in docs.columns]).alias("row"),
    )

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grace(batches, bucket_bytes):
            yield from in_batches(table)

    once = rows.mapInArrow(_combine_batches, rows.schema)
    found = once.repartition(F.col("digest")).mapInArrow(resolve, rows.schema)
    text = F.when(~F.col(f"row.`{text_col}`"), F.col("text"))
    return found.select(
        "id", F.col("digest").cast("string").alias("digest"), "group_size",
        F.struct(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]).alias("row"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger id has too; the columns stay as they are."""
    return distinct_texts(docs, id_col, text_col).select("row.*")


def exact_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, ``keep_id`` (the id that stays of its group of equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.

    Repeated rows (same id and text) come back as often as they are there, one of them kept. An empty
    table gives no rows. Members find their group by digest in a join that adaptive execution splits
    when a group is hot; both sides are a few dozen bytes a row.
    """
    groups = stored(distinct_texts(docs.select(id_col, text_col), id_col, text_col).select(
        F.col("digest").alias("text_sha256"), F.col("id").alias("keep_id"), "group_size"))
    members = docs.groupBy(F.col(id_col), F.sha2(text_of(text_col), 256).alias("text_sha256")).count()
    return members.join(groups, "text_sha256").select(
        id_col, "keep_id", "group_size", "text_sha256",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("nth"),
    ).select(id_col, "keep_id", "group_size",
             (F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")
