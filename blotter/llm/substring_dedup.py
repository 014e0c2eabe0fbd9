"""Removal of word passages that an earlier document has too, by fixed-block anchors.

Every document is cut into blocks of 25 words, which are indexed. Each rolling window of 25 words of every
document probes that index. A passage of 50 words always holds a whole block of the document it repeats, so
no repeat is missed. Hits are then extended: all windows of 50 words around a hit are compared with
those of other documents by 128-bit hashes, which gives the maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.exchange import (FLAGS, TWICE, Chunks, contains, joined, least_and_most, locate, merge_flags, pack, real_id,
                                  send, unpack, unpack_each)
from blotter.llm.hashing import BASES, Words, as_array, slices, words_of

WINDOW_WORDS = 50

#: Flag of a key that stands at a block.
BLOCK = np.uint64(1)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW_WORDS) -> DataFrame:
    """For every row: ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, joined by one blank.

    A word goes if a window of ``window`` consecutive words covers it whose words also start somewhere in a
    document with a smaller id. Windows are judged on the input. Words are split at blanks and the controls
    from tab to carriage return and compared unchanged. Null and empty texts have no words. Rows with the same
    id never remove words from each other; a null id counts as the largest and comes back as null.
    """
    half = window // 2
    chunks = Chunks(docs, id_col, text_col)
    buckets = chunks.n

    def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at = words.windows(half)
        return at, words.window_hashes(at, half) & ~FLAGS

    def probe(chunk: int, rows: pa.Table):
        found = []
        for _, texts in slices(rows["text"]):
            at, keys = anchors(words := words_of(texts))
            found.append(merge_flags(keys | ((at - words.first[words.owner[at]]) % half == 0).astype(np.uint64)))
        yield from send(buckets, chunk, merge_flags(np.concatenate(found)))

    def hits(rows: list[dict]):
        merged = merge_flags(joined(rows))
        shared = merged[(merged & BLOCK).astype(bool) & (merged & TWICE).astype(bool)] & ~FLAGS
        for r in rows:
            own = unpack(r["keys"]) & ~FLAGS
            if (some := own[contains(shared, own)]).size:
                yield {"chunk": r["chunk"], "bucket": r["bucket"], "keys": pack(some), "extra": []}

    def around(words: Words, shared: np.ndarray) -> np.ndarray:
        """Starts of windows that hold a hit."""
        at, keys = anchors(words)
        hit = np.zeros(len(words.starts) + 1, dtype=np.int64)
        hit[at[contains(shared, keys)] + 1] = 1
        before = np.cumsum(hit)
        full = words.windows(window)
        return full[before[full + window - half + 1] > before[full]]

    def extend(chunk: int, rows: pa.Table, returned: list[dict]):
        shared, ids = joined(returned), rows["id"].to_numpy()
        found = []
        for start, texts in slices(rows["text"]) if len(shared) else ():
            at = around(words := words_of(texts), shared)
            found.append([words.window_hashes(at, window), words.window_hashes(at, window, BASES[1]), ids[start + words.owner[at]]])
        if not found:
            return
        keys, checks, owner = map(np.concatenate, zip(*found))
        keys, checks, least, most = least_and_most(keys, checks, owner, owner)
        yield from send(buckets, chunk, keys, checks, least, most)

    def earliest(rows: list[dict]):
        parts = [(unpack(r["keys"]), *unpack_each(r["extra"])) for r in rows]
        keys, checks, least, _ = least_and_most(*map(np.concatenate, zip(*parts)))
        for r, (own, check, _, last) in zip(rows, parts):
            first = least[locate(keys, checks, own, check)]
            if (late := last > first).any():
                yield {"chunk": r["chunk"], "bucket": r["bucket"], "keys": pack(own[late]), "extra": [pack(check[late]), pack(first[late])]}

    def remove(chunk: int, rows: pa.Table, returned: list[dict]) -> pa.Table:
        ids = rows["id"].to_numpy()
        none = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        keys, checks, first = map(np.concatenate, zip(none, *((unpack(r["keys"]), *unpack_each(r["extra"])) for r in returned)))
        keys, checks, first, _ = least_and_most(keys, checks, first, first)
        out = []
        for start, texts in slices(rows["text"]):
            words = words_of(texts)
            gone = np.zeros(len(words.starts) + 1, dtype=np.int64)
            if len(keys):
                at = words.windows(window)
                own = words.window_hashes(at, window)
                at = at[some := contains(keys, own)]
                own, check = own[some], words.window_hashes(at, window, BASES[1])
                place = locate(keys, checks, own, check)
                at = at[(place >= 0) & (first[place] < ids[start + words.owner[at]])]
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
            removed = np.cumsum(gone)[:-1] > 0
            out.append(pa.table({
                "id": ids[start:start + len(texts)], "n_words": np.diff(words.first),
                "n_removed": np.diff(np.r_[0, np.cumsum(removed)][words.first]), "kept_text": rejoined(words, ~removed)}))
        return pa.concat_tables(out)

    shared = chunks.meet(chunks.map(probe), hits)
    first = chunks.meet(chunks.map_with(shared, extend), earliest)
    kept = chunks.finish(first, remove, "id long, n_words long, n_removed long, kept_text string")
    return kept.select(real_id(id_col), "n_words", "n_removed", "kept_text")


def rejoined(words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one blank."""
    data = words.texts.data.copy()
    starts, ends, owner = words.starts[kept], words.ends[kept], words.owner[kept]
    followed = np.r_[owner[1:] == owner[:-1], False][:len(owner)]
    data[ends[followed]] = 32
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends + followed] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    return as_array(data[stays], np.r_[0, np.cumsum(stays)][words.texts.offsets]).cast(pa.string())
