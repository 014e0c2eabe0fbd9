"""The prefix trie of conversations: every opening that conversations share, and what storing it once would save.

A turn becomes an id: the digest of its role and text, and the size of the text. A conversation is the string of its
turns' ids, and equal conversations are one row with their number. The trie is then built by bursting:

1. All conversations lie in one container below the root. A container of more than ``capacity`` different
   conversations bursts: it becomes a head of the trie, and its rows are dealt to containers by their next turn id.
2. The containers that remain are sorted, and a sweep over neighbours makes their nodes. It only holds the openings
   of the conversation at hand, so neither a container nor a task has to fit in memory.
3. What the nodes below a head add up to goes to that head and to all heads above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import broadcast_if_small, stored, text_of

#: Hexadecimal digits of a turn id: those of the digest, then those of the size of the text in bytes.
DIGEST_DIGITS, SIZE_DIGITS = 32, 8
ID_DIGITS = DIGEST_DIGITS + SIZE_DIGITS
#: Different conversations in a container before it bursts.
CAPACITY = 10_000
#: Ids of members are written in blocks of neighbouring ids, of at most so many bits.
BLOCK_BITS = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"


def turn_id(role_col: str, text_col: str) -> Column:
    """The id of a turn. Turns have the same one if their roles and texts are equal; null counts as empty."""
    role, text = text_of(role_col), text_of(text_col)
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, DIGEST_DIGITS), F.lpad(F.hex(F.octet_length(text)), SIZE_DIGITS, "0"))


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted blocks of its members, with the digest of all their ids."""
    path, first, n, digest = None, 0, 0, None
    for batch in batches:
        done = []
        for own, least, members, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if own != path:
                if path is not None:
                    done.append((path, first, n, digest.hexdigest()))
                path, first, n, digest = own, least, 0, hashlib.sha256()
            elif n:
                digest.update(b",")
            digest.update(ids.encode())
            n += members
        yield _batch(("path", "first", "n", "ends"), done)
    if path is not None:
        yield _batch(("path", "first", "n", "ends"), [(path, first, n, digest.hexdigest())])


def _batch(names: tuple[str, ...], rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"path": pa.string(), "ends": pa.string(), "ends_sha256": pa.string(), "chain": pa.list_(pa.int64())}
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(name, pa.int64())) for name, c in zip(names, columns)], names=list(names))


def distinct_conversations(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, is_turn_col: str | None) -> DataFrame:
    """``path`` (the turn ids), ``first`` (smallest member), ``n`` (members) and ``ends`` (digest of their ids)."""
    turn = F.struct(F.col(turn_col).isNotNull().alias("known"), F.col(turn_col).alias("turn"), turn_id(role_col, text_col).alias("id"))
    turn = F.when(F.col(is_turn_col), turn) if is_turn_col else turn
    whole = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"), turn.alias("turn")).groupBy("conv").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"]), "").alias("path"))
    blocks = whole.groupBy("path", F.shiftright("conv", BLOCK_BITS).alias("block")).agg(
        F.min("conv").alias("first"), F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return blocks.select("path", "first", "n", "ids").repartition("path").sortWithinPartitions("path", "first").mapInArrow(
        digest_members, "path string, first long, n long, ends string")


def burst(rows: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Conversations with the heads above them, and the heads.

    ``chain`` lists the smallest members of the heads from the root on. ``next`` is the turn id after the last head,
    empty where the conversation ends there.
    """
    root = rows.agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    least = root.first()["first"]
    heads = [root.where("n > 0").select(F.array("first").alias("chain"), "n", F.lit("").alias("next"))]
    held, done = rows.withColumn("chain", F.array(F.lit(least).cast("long"))), []
    while True:
        held = stored(held.withColumn("next", F.substring("path", ID_DIGITS * F.size("chain") - (ID_DIGITS - 1), F.lit(ID_DIGITS))))
        large = stored(held.where("next != ''").groupBy(F.element_at("chain", -1).alias("head"), "next").agg(
            F.count("*").alias("size"), F.min("first").alias("least"), F.sum("n").alias("members"), F.min("chain").alias("above")).where(F.col("size") > capacity))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*done, held]), reduce(DataFrame.unionByName, heads)
        heads.append(large.select(F.concat("above", F.array("least")).alias("chain"), F.col("members").alias("n"), "next"))
        found = large.select("head", F.col("next").alias("next_id"), "least")
        dealt = held.join(broadcast_if_small(found), (F.element_at("chain", -1) == F.col("head")) & (F.col("next") == F.col("next_id")), "left")
        done.append(dealt.where("least is null").select(held.columns))
        held = dealt.where("least is not null").withColumn("chain", F.concat("chain", F.array("least"))).select(rows.columns + ["chain"])


@dataclass(slots=True)
class Node:
    """An opening that the sweep is still inside of."""

    first: int
    size: int = 0
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    waiting: list[tuple] = field(default_factory=list)  # children, until the smallest member of this node is known


def _close(nodes: list[Node], depth: int, done: list[tuple]) -> None:
    """Ends the last node, whose head is at ``depth``, and adds it to the node above."""
    node = nodes.pop()
    done += [(conv, below, node.first, *rest) for conv, below, *rest in node.waiting]
    leaves, saved, above = node.leaves or 1, node.saved + (node.n - 1) * node.size, nodes[-1]
    above.waiting.append((node.first, depth + len(nodes), node.n, node.children, leaves, saved, node.ends, None))
    above.first, above.n, above.children = min(above.first, node.first), above.n + node.n, above.children + 1
    above.leaves, above.saved = above.leaves + leaves, above.saved + saved


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes below each head, from conversations sorted by head and turn ids. A row with ``chain`` sums up a head's nodes."""
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256", "chain")
    chain, nodes, turns, done = None, [], [], []

    def leave() -> None:
        while len(nodes) > 1:
            _close(nodes, len(chain) - 1, done)
        release()
        done.append((chain[-1], len(chain) - 1, None, 0, nodes[0].children, nodes[0].leaves, nodes[0].saved, None, chain))

    def release() -> None:
        done.extend((conv, depth, chain[-1], *rest) for conv, depth, *rest in nodes[0].waiting)
        nodes[0].waiting.clear()

    for batch in batches:
        for path, first, n, ends, above in zip(*(batch.column(c).to_pylist() for c in ("path", "first", "n", "ends", "chain"))):
            if above != chain:
                if chain:
                    leave()
                chain, nodes, turns = above, [Node(above[-1])], []
            own = [path[at:at + ID_DIGITS] for at in range(ID_DIGITS * (len(chain) - 1), len(path), ID_DIGITS)]
            same = next((k for k, (a, b) in enumerate(zip(turns, own)) if a != b), min(len(turns), len(own)))
            while len(nodes) > same + 1:
                _close(nodes, len(chain) - 1, done)
            nodes += [Node(first, int(turn[DIGEST_DIGITS:], 16)) for turn in own[same:]]
            nodes[-1].n, nodes[-1].ends, turns = n, ends, own
        if chain:
            release()
        yield _batch(names, done)
        done.clear()
    if chain:
        leave()
        yield _batch(names, done)


def add_up_heads(heads: DataFrame, parts: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of the heads: their own members, and the sums of all that lies below them."""
    size = F.coalesce(F.conv(F.substring("next", DIGEST_DIGITS + 1, SIZE_DIGITS), 16, 10).cast("long"), F.lit(0))
    above = F.when(F.size("chain") > 1, F.element_at("chain", F.greatest(F.size("chain") - 1, F.lit(1))))
    rows = heads.select("chain", "n", above.alias("parent"), F.lit(0).cast("long").alias("children"), F.lit(0).cast("long").alias("leaves"),
                        ((F.col("n") - 1) * size).alias("saved"), F.lit(None).cast("string").alias("ends"), F.lit(1).alias("is_head"))
    rows = rows.unionByName(parts.select(
        "chain", F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("parent"), F.col("n_children").alias("children"),
        F.col("n_leaves").alias("leaves"), F.col("saved_bytes").alias("saved"), F.lit(None).cast("string").alias("ends"), F.lit(0).alias("is_head")))
    rows = rows.unionByName(ends.select(
        "chain", F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("parent"), F.lit(0).cast("long").alias("children"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), "ends", F.lit(0).alias("is_head")))
    last = F.size("chain") - 1
    each = rows.select("*", last.alias("last"), F.posexplode("chain").alias("depth", "conv_id"))
    own, child = F.col("depth") == F.col("last"), F.col("depth") == F.col("last") - 1
    return each.groupBy("conv_id", F.col("depth").cast("long").alias("depth")).agg(
        F.max(F.when(own, F.col("parent"))).alias("parent_conv_id"), F.max(F.when(own, F.col("n"))).alias("n_convs"),
        F.sum(F.when(own, F.col("children")).when(child, F.col("is_head")).otherwise(0)).alias("n_children"),
        F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved_bytes"),
        F.coalesce(F.max(F.when(own, F.col("ends"))), F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_nodes(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                       is_turn_col: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns``, the empty one included.

    ``conv_id`` is the smallest conversation that begins so (its member) and, with ``depth``, names the node;
    ``parent_conv_id`` is that of the node one turn shorter. ``n_convs`` counts members, ``n_children`` nodes one turn
    longer and ``n_leaves`` nodes without children from here on. ``saved_bytes`` is what this node and those below it
    save if the text of each last turn is stored once, not for every member. ``ends_sha256`` is the digest of the
    ids of the members that have no further turn, in ascending order, joined by commas.

    Turns are ordered by ``turn_col``, null first, equal ones by their ids. A null role or text is empty. Rows without a conversation
    id belong to no conversation. Where ``is_turn_col`` is false, a row only names a conversation, which may have no
    turns. An empty table has no nodes. Ids are whole numbers. A conversation takes 40 bytes of memory for each of its turns.
    """
    whole = stored(distinct_conversations(turns, id_col, turn_col, role_col, text_col, is_turn_col))
    rows, heads = burst(whole, capacity)
    container = [F.element_at("chain", -1), F.size("chain"), F.col("next")]
    swept = stored(rows.where("next != ''").repartition(*container).sortWithinPartitions("chain", "path").mapInArrow(sweep, NODE + ", chain array<long>"))
    names = [c.split(" ")[0] for c in NODE.split(", ")]
    top = add_up_heads(heads, swept.where("chain is not null"), rows.where("next = ''"))
    return swept.where("chain is null").select(names).unionByName(top.select(names))
