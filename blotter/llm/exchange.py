"""Finds keys that documents share, without a row for each key.

Documents are dealt into chunks of some megabytes. A chunk sends its sorted, distinct 64-bit keys to buckets,
one packed row for each bucket; a bucket sees every occurrence of its keys and returns to each chunk what it
needs to know. A key that a third of all documents hold costs one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import text_of

#: Bytes of text in a chunk. More fit larger executors and make fewer, larger rows.
CHUNK_BYTES = 8 << 20
#: Most partitions of the shuffle that deals out the chunks. Beyond it a task works on several chunks, one after another.
MOST_PARTITIONS = 20_000
#: The low bits of a key are free for flags. TWICE: several documents or places have the key.
FLAGS, TWICE = np.uint64(0xFFFF), np.uint64(2)
#: Stands for a null id.
NO_ID = (1 << 63) - 1
PACKED = "chunk int, bucket int, keys binary, extra array<binary>"


def pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones, and so on; sorted keys then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


class Chunks:
    """``docs`` as rows (``chunk``, ``id``, ``text``), dealt by chunk. Every use of :attr:`rows` shares one shuffle.

    Null texts are empty. Null ids count as the largest.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES):
        text = text_of(text_col)
        total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
        self.n = 1 + total // chunk_bytes
        own = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id")
        rows = docs.select(F.pmod(F.xxhash64(F.col(id_col), text), F.lit(self.n)).cast("int").alias("chunk"), own, text.alias("text"))
        self.rows = rows.repartition(min(self.n, MOST_PARTITIONS), "chunk")

    def map(self, work: Callable[[int, pa.Table], Iterator[dict]]) -> DataFrame:
        """Rows :data:`PACKED` that ``work`` sends for each chunk."""
        return self.rows.groupBy("chunk").applyInArrow(lambda t: table(work(t["chunk"][0].as_py(), t)), PACKED)

    def meet(self, sent: DataFrame, work: Callable[[list[dict]], Iterator[dict]]) -> DataFrame:
        """What ``work`` returns to the chunks from all rows of a bucket."""
        return sent.groupBy("bucket").applyInArrow(lambda t: table(work(t.to_pylist())), PACKED)

    def map_with(self, returned: DataFrame, work: Callable[[int, pa.Table, list[dict]], Iterator[dict]]) -> DataFrame:
        """Rows :data:`PACKED` that ``work`` sends for each chunk and the rows that were returned to it."""
        return self.finish(returned, lambda *args: table(work(*args)), PACKED)

    def finish(self, returned: DataFrame, work: Callable[[int, pa.Table, list[dict]], pa.Table], schema: str) -> DataFrame:
        """The table that ``work`` makes of each chunk and the rows that were returned to it."""
        def both(left: pa.Table, right: pa.Table) -> pa.Table:
            return work(left["chunk"][0].as_py(), left, right.to_pylist())

        return self.rows.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInArrow(both, schema)


def bucket_edges(buckets: int, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each bucket, of ``buckets``, that has any of the sorted ``keys``, and where they begin and end."""
    edges = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64))
    for bucket, (a, b) in enumerate(zip(np.r_[0, edges].tolist(), np.r_[edges, len(keys)].tolist())):
        if a < b:
            yield bucket, a, b


def send(buckets: int, chunk: int, keys: np.ndarray, *extra: np.ndarray) -> Iterator[dict]:
    """Rows that take sorted ``keys``, and what belongs to them, to their bucket, of ``buckets``."""
    for bucket, a, b in bucket_edges(buckets, keys):
        yield {"chunk": chunk, "bucket": bucket, "keys": pack(keys[a:b]), "extra": [pack(x[a:b]) for x in extra]}


def table(rows: Iterator[dict]) -> pa.Table:
    """Packed rows as an Arrow table."""
    schema = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("extra", pa.list_(pa.binary()))])
    made = pa.Table.from_pylist(list(rows), schema=schema)
    pa.default_memory_pool().release_unused()
    return made


def merge_flags(keys: np.ndarray) -> np.ndarray:
    """``keys`` sorted and distinct, with their flags united, and :data:`TWICE` set where a key occurred more than once."""
    keys = np.sort(keys)
    if not len(keys):
        return keys
    first = np.flatnonzero(np.r_[True, (keys[1:] | FLAGS) != (keys[:-1] | FLAGS)])
    twice = np.diff(np.r_[first, len(keys)]) > 1
    return (keys[first] & ~FLAGS) | np.bitwise_or.reduceat(keys & FLAGS, first) | np.where(twice, TWICE, np.uint64(0))


def joined(rows: list[dict]) -> np.ndarray:
    """The keys of all ``rows``, sorted."""
    return np.sort(np.concatenate([unpack(r["keys"]) for r in rows])) if rows else np.zeros(0, np.uint64)


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` is among ``sorted_keys``. Most others are told by a table of the first bits."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool)
    bits = np.uint64(64 - min(24, max(8, len(sorted_keys).bit_length() + 3)))
    table = np.zeros(1 << (64 - int(bits)), dtype=bool)
    table[sorted_keys >> bits] = True
    found = table[keys >> bits]
    some = np.flatnonzero(found)
    at = np.minimum(np.searchsorted(sorted_keys, keys[some]), len(sorted_keys) - 1)
    found[some] = sorted_keys[at] == keys[some]
    return found


def unpack_each(extra: list[bytes]) -> list[np.ndarray]:
    """The columns in a row's ``extra``: the second half of 128-bit keys, then columns of ids."""
    return [unpack(extra[0]), *(unpack(x, np.int64) for x in extra[1:])]


def least_and_most(keys: np.ndarray, checks: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of ``keys`` and ``checks``, sorted, with the smallest and largest value of each."""
    order = np.lexsort((checks, keys))
    keys, checks = keys[order], checks[order]
    if not len(keys):
        return keys, checks, least, most
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])])
    return keys[first], checks[first], np.minimum.reduceat(least[order], first), np.maximum.reduceat(most[order], first)


def locate(keys: np.ndarray, checks: np.ndarray, own: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Where each pair (``own``, ``check``) is among the sorted pairs; -1 if it isn't there."""
    at = np.searchsorted(keys, own)
    while True:
        there = np.minimum(at, len(keys) - 1)
        same = (at < len(keys)) & (keys[there] == own)
        right = same & (checks[there] == check)
        if not (same & ~right).any():
            return np.where(right, there, -1)
        at = at + (same & ~right)


def real_id(name: str, held: str = "id") -> Column:
    """The ids in the column ``held`` as ``name``, with null for :data:`NO_ID`."""
    return F.when(F.col(held) != NO_ID, F.col(held)).alias(name)
