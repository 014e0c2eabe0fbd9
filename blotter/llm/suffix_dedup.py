"""Removal of byte strings that an earlier document has too, by merging Burrows-Wheeler transforms.

1. In every window of 50 bytes the piece of 24 bytes with the smallest hash is its anchor. Equal windows have
   equal anchors, so windows whose anchor no other place has are unique and leave the work here.
2. Neighbouring windows with one anchor make a short string, which goes to the bucket of that anchor. All
   places of a repeated window meet there. Equal strings become one, and one without another string beside it is done.
   An anchor with very many places can have as many different strings around it. Its windows go out one by one, each to
   the bucket of its own hash, so that no bucket grows with the documents that share a passage.
3. A bucket works on some anchors at a time, so that their strings fit the processor's cache. Strings of which no window
   has the hash of another one are done. The others form shards, in the order of their chunks. The rotations of a shard are
   sorted once, which gives the shard's transform. The shards are then merged without sorting their suffixes together: an
   interleaving of all shards is refined, from the order by the first k bytes to that by the first k + s, by dealing it out
   by the symbols of the merged transform. Rows that are never parted have a common prefix of 50 bytes: a repeated interval.
4. Each interval gives the earliest document that has the string, which goes back to the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.exchange import FLAGS, Chunks, bucket_edges, contains, joined, pack, real_id, send, unpack
from blotter.llm.hashing import Texts, as_array, as_texts, byte_values, mix, rolling_hashes, run_hashes, slices

WINDOW_BYTES, ANCHOR_BYTES = 50, 24
#: Buckets of strings for each bucket of anchors: a string takes some hundred bytes of memory for each of its own.
FINER = 2
#: Bytes of strings that are merged at once, and of a shard among them. More if a single anchor has more.
PART_BYTES, SHARD_BYTES = 1 << 18, 1 << 15
#: Places of an anchor from which its windows are dealt out one by one.
MOST_PLACES = 16_000
_MARK = np.uint64(1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchor_hashes(texts: Texts) -> np.ndarray:
    """A hash of the piece that starts at each byte, with free low bits."""
    return rolling_hashes(byte_values(texts), ANCHOR_BYTES) & ~FLAGS


def anchors(hashes: np.ndarray, per_window: int) -> np.ndarray:
    """The hashes of pieces that are the smallest of some window."""
    if len(hashes) < per_window:
        return hashes[:0]
    least = sliding(hashes, per_window, np.minimum)
    padded = np.r_[np.zeros(per_window - 1, np.uint64), least, np.zeros(per_window - 1, np.uint64)]
    return hashes[sliding(padded, per_window, np.maximum) == hashes]


def add_places(keys: np.ndarray) -> np.ndarray:
    """``keys`` sorted and distinct. Their low bits hold numbers of places, which are added up as far as the bits reach."""
    keys = np.sort(keys)
    if not len(keys):
        return keys
    first = np.flatnonzero(np.r_[True, (keys[1:] | FLAGS) != (keys[:-1] | FLAGS)])
    return (keys[first] & ~FLAGS) | np.minimum(np.add.reduceat(keys & FLAGS, first), FLAGS)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]``, ``starts[i] + 1``, ... of each range, one range after another."""
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum()) if len(sizes) else np.zeros(0, np.int64)


def strings(texts: Texts, least: np.ndarray, window: int, marked: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first byte, end, text and anchor of each string they cover.

    ``least`` holds the anchor of each window. With ``marked``, only windows count whose anchor has its lowest bit set.
    """
    at = np.flatnonzero(least & _MARK) if marked else np.arange(len(least))
    owner = texts.owner(at) if marked else np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[:len(at)]
    inside = at + window <= texts.offsets[owner + 1]
    at, owner = at[inside], owner[inside]
    if not len(at):
        return at, at, owner, least[:0]
    anchor = least[at]
    first = np.flatnonzero(np.r_[True, (at[1:] - at[:-1] != 1) | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
    return at[first], at[np.r_[first[1:], len(at)] - 1] + window, owner[first], anchor[first]


def strings_to_send(texts: Texts, shared: np.ndarray, busy: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """First byte, end, text and key of each string around a ``shared`` anchor. Windows of a ``busy`` one are strings of their own."""
    hashes, per_window = anchor_hashes(texts), window - ANCHOR_BYTES + 1
    if len(hashes) < per_window:
        return (np.zeros(0, np.int64),) * 3 + (hashes[:0],)
    least = sliding(hashes, per_window, np.minimum)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])  # neighbouring windows mostly have one anchor
    size, crowded = np.diff(np.r_[first, len(least)]), contains(busy, least[first])
    at = np.flatnonzero(np.repeat(crowded, size))
    least |= np.repeat(contains(shared, least[first]) & ~crowded, size)
    found = strings(texts, least, window, marked=True)
    if not len(at):
        return found
    at, owner = whole_windows(texts, at, window)
    return tuple(map(np.concatenate, zip(found, (at, at + window, owner, rolling_hashes(byte_values(texts), window)[at]))))


def whole_windows(texts: Texts, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the windows that start ``at`` which lie in one text, and that text."""
    owner = texts.owner(at)
    inside = at + window <= texts.offsets[owner + 1]
    return at[inside], owner[inside]


def string_digests(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, most_bytes: int = 1 << 20) -> np.ndarray:
    """Hashes of strings that lie one after another in ``data``, worked out a megabyte at a time."""
    cuts = np.unique(np.searchsorted(begins, np.arange(0, len(data), most_bytes)))
    found = []
    for a, b in zip(cuts, np.r_[cuts[1:], len(begins)]):
        if a < b:
            low, high = begins[a], ends[b - 1]
            found.append(run_hashes(byte_values(Texts(data[low:high], np.array([0, high - low]))), begins[a:b] - low, ends[a:b] - low))
    return np.concatenate(found)


class Rotations:
    """All rotations of some strings. Rotation i starts at byte i of their concatenation."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.data, self.sizes = data, np.repeat(sizes.astype(np.int32), sizes)
        self.starts = np.repeat(np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int32), sizes)

    def shifted(self, at: np.ndarray, by: int) -> np.ndarray:
        """The rotations ``by`` bytes further on in the same string."""
        return self.starts[at] + (at - self.starts[at] + by) % self.sizes[at]

    def symbols(self, width: int) -> np.ndarray:
        """The first ``width`` bytes of each rotation, as a number."""
        at = np.arange(len(self.data), dtype=np.int32)
        code = self.data.astype(np.uint32)
        for k in range(1, width):
            code = (code << np.uint32(8)) | self.data[self.shifted(at, k)]
        return code

    def sort(self, width: int) -> np.ndarray:
        """The rotations in the order of their first ``width`` bytes, by doubling ranks."""
        at = np.arange(len(self.data), dtype=np.int32)
        rank, done = np.unique(self.symbols(2), return_inverse=True)[1].astype(np.uint64), 2
        while done < width:
            step = min(done, width - done)
            rank = np.unique((rank << np.uint64(32)) | rank[self.shifted(at, step)], return_inverse=True)[1].astype(np.uint64)
            done += step
        return np.argsort(rank, kind="stable").astype(np.int32)


def merge_transforms(rotations: Rotations, shards: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All rotations in the order of their first ``width`` bytes, and for each the number of its repeated interval.

    ``shards`` hold the sorted rotations of each shard. Only the interleaving of shards is refined; symbols are as
    wide as fits 16 bits, so that each turn is a radix sort.
    """
    rows = np.concatenate(shards)
    for step in (4, 3, 2):
        names, codes = np.unique(rotations.symbols(step), return_inverse=True)
        if len(names) <= 1 << 16:
            break
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s in shards])
    interval = np.zeros(len(rows), dtype=np.int32)
    turns = [(width % step, rotations.symbols(width % step).astype(np.uint16))] if width % step else []
    turns += [(step, codes.astype(np.uint16))] * (width // step)
    last = None
    for by, symbols in turns:
        if by != last:
            transform, last = symbols[rotations.shifted(rows, -by)], by
        merged = np.empty(len(rows), dtype=np.uint16)
        merged[np.argsort(source, kind="stable")] = transform
        order = np.argsort(merged, kind="stable")
        source, merged, interval = source[order], merged[order], interval[order]
        interval = np.cumsum(np.r_[False, (merged[1:] != merged[:-1]) | (interval[1:] != interval[:-1])], dtype=np.int32)
    placed = np.empty(len(rows), dtype=np.int32)
    placed[np.argsort(source, kind="stable")] = rows
    return placed, interval


def earliest_owners(data: np.ndarray, sizes: np.ndarray, shard: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` bytes in each string, the smallest ``owner`` of a string that has it too.

    Strings are sorted by ``shard``. Values come in the order of strings and windows.
    """
    rotations = Rotations(data, sizes)
    edges = np.r_[0, np.cumsum(sizes)]
    limits = edges[np.searchsorted(shard, np.unique(shard), side="left")].tolist() + [len(data)]
    shards = []
    for a, b in zip(limits, limits[1:]):
        some = slice(np.searchsorted(edges, a), np.searchsorted(edges, b))
        shards.append(np.int32(a) + Rotations(data[a:b], sizes[some]).sort(width))
    rows, interval = merge_transforms(rotations, shards, width)
    whole = rows - rotations.starts[rows] + width <= rotations.sizes[rows]
    rows, interval = rows[whole], interval[whole]
    first = np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]])
    owners = np.repeat(owner, sizes)
    least = np.repeat(np.minimum.reduceat(owners[rows], first), np.diff(np.r_[first, len(rows)]))
    out = np.zeros(len(data), dtype=np.int64)
    out[rows] = least
    return out[ranges(edges[:-1], sizes - width + 1)]


def by_anchor(anchor: np.ndarray, sizes: np.ndarray, most_bytes: int = PART_BYTES) -> Iterator[np.ndarray]:
    """Numbers of the strings whose ``anchor`` other strings have too, in parts of about ``most_bytes`` that split no anchor."""
    _, place, beside = np.unique(anchor, return_inverse=True, return_counts=True)
    some = np.flatnonzero(beside[place] > 1)
    if len(some):
        total = np.cumsum(np.bincount(place[some], weights=sizes[some]))
        part = (total // most_bytes)[place[some]]
        order = np.argsort(part, kind="stable")
        yield from np.split(some[order], np.flatnonzero(np.diff(part[order])) + 1)


def with_repeats(data: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Whether each string may share a window of ``width`` bytes with another one, or have one twice: it does if hashes tell windows apart."""
    begins, count = np.r_[0, np.cumsum(sizes)[:-1]], sizes - width + 1
    hashes = rolling_hashes(byte_values(Texts(data, np.array([0, len(data)]))), width)[ranges(begins, count)]
    ordered = np.sort(hashes)
    found = contains(ordered[1:][ordered[1:] == ordered[:-1]], hashes)
    return np.logical_or.reduceat(found, np.r_[0, np.cumsum(count)[:-1]])


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES,
                          most_places: int = MOST_PLACES) -> DataFrame:
    """For every row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that stay.

    A byte of the UTF-8 text goes if a string of ``window`` bytes covers it that also starts somewhere in a document with
    a smaller id. Strings may overlap and are judged on the input; none reaches into another document. Null and empty texts
    have no bytes. Ids are whole numbers. Rows with the same id never remove bytes from each other; a null id counts as the largest.
    ``most_places`` bounds the strings that meet around one anchor; it does not change the result.
    """
    chunks = Chunks(docs, id_col, text_col)
    buckets, per_window = chunks.n, window - ANCHOR_BYTES + 1

    def offer(chunk: int, rows: pa.Table):
        found = [add_places(anchors(anchor_hashes(as_texts(texts)), per_window) | _MARK) for _, texts in slices(rows["text"])]
        yield from send(buckets, chunk, add_places(np.concatenate(found)))

    def answer(rows: list[dict]):
        merged = add_places(joined(rows))
        places, merged = merged & FLAGS, merged & ~FLAGS
        shared, busy = merged[places > 1], merged[places > most_places]
        for r in rows:
            own = unpack(r["keys"]) & ~FLAGS
            if (some := own[contains(shared, own)]).size:
                yield {"chunk": r["chunk"], "bucket": r["bucket"], "keys": pack(some | contains(busy, some)), "extra": []}

    def cut(chunk: int, rows: pa.Table, returned: list[dict]):
        """The strings around shared anchors, distinct within the chunk, with their first and last owner."""
        shared, ids, parts = joined(returned), rows["id"].to_numpy(), []
        busy, shared = shared[(shared & _MARK) > 0] & ~FLAGS, shared & ~FLAGS
        for start, column in slices(rows["text"]) if len(shared) else ():
            texts = as_texts(column)
            begins, ends, owner, anchor = strings_to_send(texts, shared, busy, window)
            if not len(begins):
                continue
            digests, holder = run_hashes(byte_values(texts), begins, ends), ids[start + owner]
            _, one, group = np.unique(digests, return_index=True, return_inverse=True)
            low, high = np.full(len(one), np.iinfo(np.int64).max), np.full(len(one), np.iinfo(np.int64).min)
            np.minimum.at(low, group, holder)
            np.maximum.at(high, group, holder)
            sizes = (ends - begins)[one]
            parts.append((anchor[one], digests[one], low, high, as_array(texts.data[ranges(begins[one], sizes)], np.r_[0, np.cumsum(sizes)])))
        if not parts:
            return
        *numbers, pieces = zip(*parts)
        keys, digests, low, high = map(np.concatenate, numbers)
        keys = mix(keys)  # anchors are small hashes; mixed, they fill all buckets alike
        order = np.lexsort((digests, keys))
        keys, digests, low, high = keys[order], digests[order], low[order], high[order]
        one = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]) | (keys[1:] != keys[:-1])])
        keys, low, high, pieces = keys[one], np.minimum.reduceat(low, one), np.maximum.reduceat(high, one), pa.concat_arrays(pieces).take(pa.array(order[one]))
        for bucket, a, b in bucket_edges(buckets * FINER, keys):
            part = as_texts(pieces.slice(a, b - a))
            yield {"chunk": chunk, "bucket": bucket, "keys": part.data.tobytes(), "extra": [pack(np.diff(part.offsets)), pack(low[a:b]), pack(high[a:b]), pack(keys[a:b])]}

    def earliest(rows: list[dict]):
        data = np.frombuffer(b"".join(r["keys"] for r in rows), dtype=np.uint8)
        sizes, low, high, anchor = map(np.concatenate, zip(*([unpack(x, np.int64) for x in r["extra"]] for r in rows)))
        sender = np.repeat(np.arange(len(rows)), [len(r["extra"][0]) // 8 for r in rows])
        begins = np.r_[0, np.cumsum(sizes)[:-1]]
        digests = string_digests(data, begins, begins + sizes)
        _, one, same = np.unique(digests, return_index=True, return_inverse=True)
        order = np.argsort(one)  # equal strings count once, in the first shard that has them
        one, same = one[order], np.argsort(order)[same]
        owner = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(owner, same, low)

        count, alone, spans = sizes[one] - window + 1, np.ones(len(one), bool), []
        for some in by_anchor(anchor[one], sizes[one]):
            some = some[with_repeats(data[ranges(begins[one[some]], sizes[one[some]])], sizes[one[some]], window)]
            if not len(some):
                continue
            pieces, size = data[ranges(begins[one[some]], sizes[one[some]])], sizes[one[some]]
            shard = sender[one[some]] * min(len(rows), 1 + len(pieces) // SHARD_BYTES) // len(rows)
            first = earliest_owners(pieces, size, shard, owner[some], window)
            which, at = np.repeat(some, count[some]), ranges(np.zeros(len(some), np.int64), count[some])
            new = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (first[1:] != first[:-1])])
            spans.append((which[new], at[new], at[np.r_[new[1:], len(at)] - 1] + 1, first[new]))
            alone[some] = False
        alone = np.flatnonzero(alone)
        spans.append((alone, np.zeros(len(alone), np.int64), count[alone], owner[alone]))
        which, start, stop, first = map(np.concatenate, zip(*spans))
        order = np.argsort(which, kind="stable")
        start, stop, first = start[order], stop[order], first[order]
        edges = np.searchsorted(which[order], np.arange(len(one) + 1))

        found = np.diff(edges)[same]
        span, string = ranges(edges[same], found), np.repeat(np.arange(len(same)), found)
        late = first[span] < high[string]
        span, string = span[late], string[late]
        limits = np.searchsorted(sender[string], np.arange(len(rows) + 1))
        for r, a, b in zip(rows, limits, limits[1:]):
            if a < b:
                yield {"chunk": r["chunk"], "bucket": r["bucket"], "keys": pack(digests[string[a:b]]), "extra": [pack(x[span[a:b]]) for x in (start, stop, first)]}

    def remove(chunk: int, rows: pa.Table, returned: list[dict]) -> pa.Table:
        none = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
        keys, start, stop, first = map(np.concatenate, zip(none, *((unpack(r["keys"]), *(unpack(x, np.int64) for x in r["extra"])) for r in returned)))
        order = np.argsort(keys, kind="stable")
        keys, start, stop, first = keys[order], start[order], stop[order], first[order]
        single = keys[(start == 0) & (stop == 1)]  # all strings of one window are among them
        ids, out = rows["id"].to_numpy(), []
        for row, column in slices(rows["text"]):
            texts = as_texts(column)
            change = np.zeros(len(texts.data) + 1, dtype=np.int64)
            if len(keys) and len(texts.data) >= window:
                begins, ends, owner, _ = strings(texts, sliding(anchor_hashes(texts), per_window, np.minimum), window)
                values = byte_values(texts)
                own, windows = run_hashes(values, begins, ends), rolling_hashes(values, window)
                some = contains(keys, own)
                at, holder = whole_windows(texts, np.flatnonzero(contains(single, windows)), window)
                begins, owner, own = np.r_[begins[some], at], np.r_[owner[some], holder], np.r_[own[some], windows[at]]
                low = np.searchsorted(keys, own)
                count = np.searchsorted(keys, own, side="right") - low
                span, string = ranges(low, count), np.repeat(np.arange(len(own)), count)
                span, string = (x[first[span] < ids[row + owner[string]]] for x in (span, string))
                np.add.at(change, begins[string] + start[span], 1)
                np.add.at(change, begins[string] + stop[span] - 1 + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone & ~np.r_[False, gone[:-1]]
            edge = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            begins[edge] = gone[edge]
            total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][texts.offsets])
            out.append(pa.table({
                "id": ids[row:row + len(column)], "n_bytes": np.diff(texts.offsets), "n_removed": total(gone), "n_spans": total(begins),
                "kept": as_array(texts.data[~gone], np.r_[0, np.cumsum(~gone)][texts.offsets]).cast(pa.binary())}))
        return pa.concat_tables(out)

    shared = chunks.meet(chunks.map(offer), answer)
    first = chunks.meet(chunks.map_with(shared, cut), earliest)
    kept = chunks.finish(first, remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(real_id(id_col), "n_bytes", "n_removed", "n_spans", "kept")
