"""Byte-level BPE encoding and decoding with a public rank file.

Long documents are cut into overlapping chunks that are pre-tokenised in parallel. Two neighbouring
chunks are stitched at the first place in their overlap where both have a pre-token boundary after a
visible character: the split pattern looks forward only, so from there on both agree. The pieces between
the stitches are then encoded in parallel, and their ids joined in order. Decoding concatenates raw bytes.
"""

from __future__ import annotations

import base64
import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.common import text_of
from blotter.llm.hashing import slices

#: The pre-token pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters between the starts of two chunks, and characters that neighbours share.
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 1_024
#: Bytes of text, or numbers of ids, that are encoded or decoded at a time.
BATCH_BYTES = 1 << 20

_encodings: dict[int, object] = {}


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file at ``path``: a file of the driver, or with a scheme one in any store that Spark reads.

    Executors get its content by broadcast. Its size is that of the vocabulary, about a megabyte.
    """
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def encoding(ranks: bytes):
    """The tokenizer for the content of a rank file, built once in each Python worker."""
    import tiktoken

    if (key := hash(ranks)) not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[key] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    return _encodings[key]


def boundaries(text: str) -> list[int]:
    """Ends of pre-tokens of ``text`` that follow a visible character."""
    return [m.end() for m in regex.finditer(SPLIT_PATTERN, text) if not text[m.end() - 1].isspace()]


def _release() -> None:
    """Gives freed memory back to the system, so that idle workers hold none that a later stage needs."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # other C libraries than glibc have no such call
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _replaced(batch: pa.RecordBatch, name: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` without the column ``name`` and with ``columns`` at its end."""
    at = batch.schema.get_field_index(name)
    names = [*batch.schema.names[:at], *batch.schema.names[at + 1:], *columns]
    return pa.RecordBatch.from_arrays([*batch.columns[:at], *batch.columns[at + 1:], *columns.values()], names=names)


def _encode_column(df: DataFrame, ranks, text_col: str, out: str, decoded: str | None = None) -> DataFrame:
    """``df`` with the ids of ``text_col`` in place of it, and in ``decoded``, if named, the bytes that they stand for.

    Texts are encoded a megabyte at a time, since their ids take many times as much memory.
    """
    more = [T.StructField(out, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.BinaryType())] if decoded else [])
    schema = T.StructType([f for f in df.schema if f.name != text_col] + more)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        for batch in batches:
            for start, texts in slices(pa.chunked_array([batch.column(text_col)]), BATCH_BYTES):
                ids = [enc.encode_ordinary(t) for t in texts.to_pylist()]
                new = {out: pa.array(ids, pa.list_(pa.int32()))}
                if decoded:
                    new[decoded] = pa.array([enc.decode_bytes(x) for x in ids], pa.binary())
                yield _replaced(batch.slice(start, len(texts)), text_col, new)
            _release()

    return df.mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, ranks: bytes, text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS, decoded: str | None = None) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text) and ``ids``, the token ids of the whole text.

    ``decoded`` names a further column, for the bytes decoded from the ids.

    A null text counts as empty and has no ids. Special tokens are ordinary text. A long document in
    which some overlap holds no common boundary (one endless word) is encoded in one piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).cast("int").alias("none")]
    rows = docs.select(F.struct(*rest).alias("row"), text_of(text_col).alias("piece"))
    long = F.length("piece") > chunk_chars + overlap_chars
    short = _encode_column(rows.where(~long), shared, "piece", "ids", decoded)
    whole = _encode_long(rows.where(long), shared, chunk_chars, overlap_chars)
    return short.unionByName(decode_ids(whole, ranks, out=decoded, keep_ids=True) if decoded else whole)


def chunked(text: str, step: int, overlap: int) -> list[str]:
    """``text`` in chunks that start every ``step`` characters and share ``overlap`` characters."""
    return [text[at:at + step + overlap] for at in range(0, max(1, len(text) - overlap), step)]


def stitch(chunks: list[str], ends: list[list[int]], step: int, overlap: int) -> list[str]:
    """The text of ``chunks`` cut anew, at boundaries on which neighbouring chunks agree.

    ``ends`` holds :func:`boundaries` of each chunk. The last three characters of a chunk are left out:
    what follows may join them. Chunks whose overlap has no common boundary become one piece.
    """
    pieces, held, size, known = [], [chunks[0]], len(chunks[0]), ends[0]
    for chunk, fresh in zip(chunks[1:], ends[1:]):
        if fresh and known is None:  # until then no chunk could agree, so one look at all of them is enough
            held = ["".join(held)]
            known = boundaries(held[0])
        base = size - overlap
        agreed = {e - base for e in known or () if base < e <= size - 4}.intersection(fresh)
        if agreed:
            cut = min(agreed)
            pieces.append("".join(held)[:base + cut])
            held, size, known = [chunk[cut:]], len(chunk) - cut, [e - cut for e in fresh if e > cut]
        else:
            held.append(chunk[overlap:])
            size, known = size + len(chunk) - overlap, None
    return [*pieces, "".join(held)]


def _encode_long(docs: DataFrame, ranks, step: int, overlap: int) -> DataFrame:
    """``row`` and ``ids`` of documents of more than one chunk; equal texts are encoded once."""
    keyed = docs.withColumn("key", F.sha2("piece", 256))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts = chunked(text, step, overlap)
                yield pa.RecordBatch.from_pydict({"key": [key] * len(parts), "nth": pa.array(range(len(parts)), pa.int32()), "piece": parts})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.array([boundaries(t) for t in batch.column("piece").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ends], names=["key", "nth", "piece", "ends"])

    def join(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("nth")
        pieces = stitch(chunks["piece"].to_pylist(), chunks["ends"].to_pylist(), step, overlap)
        return pa.table({"key": [chunks["key"][0].as_py()] * len(pieces), "nth": pa.array(range(len(pieces)), pa.int32()), "piece": pieces})

    parts = "key string, nth int, piece string"
    chunks = keyed.select("key", "piece").dropDuplicates(["key"]).mapInArrow(cut, parts)
    ends = chunks.repartition("key", "nth").mapInArrow(find, parts + ", ends array<int>")
    pieces = ends.groupBy("key").applyInArrow(join, parts).repartition("key", "nth")
    whole = _encode_column(pieces, ranks, "piece", "ids").groupBy("key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("nth", "ids"))), lambda x: x["ids"])).alias("ids"))
    return keyed.select("key", "row").join(whole, "key").select("row", "ids")


def decode_ids(rows: DataFrame, ranks: bytes, ids_col: str = "ids", out: str = "decoded", keep_ids: bool = False) -> DataFrame:
    """``rows`` with the raw bytes of ``ids_col`` in the binary column ``out``, in place of ``ids_col`` or, with ``keep_ids``, beside it.

    No ids, or null, give no bytes. The bytes of a single id need not be whole characters; those of all
    ids of a text are its UTF-8 form.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([f for f in rows.schema if keep_ids or f.name != ids_col] + [T.StructField(out, T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(shared.value)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids_col)), 0).to_numpy(), dtype=np.int64)
            cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(BATCH_BYTES, ends[-1] if len(ends) else 0, BATCH_BYTES)) + 1, len(ends)])
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                new = {out: pa.array([enc.decode_bytes(ids or []) for ids in part.column(ids_col).to_pylist()], pa.binary())}
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], names=[*part.schema.names, *new]) if keep_ids else _replaced(part, ids_col, new)
            _release()

    return rows.mapInArrow(decode, schema)
