"""Near copies by the Jaccard similarity of their word n-grams: an exact prefix-tree join.

1. Documents exchange the hashes of their n-grams. An n-gram that no other document has cannot be in an
   intersection, so a document with too few shared ones has no partner and is done.
2. Equal sets become one. The sets that remain are ordered by how rare an n-gram is. Two similar sets share
   one of their first few n-grams, their prefixes.
3. Of many sets that share a prefix n-gram, the one with the most common n-grams is the centre: for copies of one
   original that is the original. Each set is first compared with the centre it meets most often. Groups whose
   members are then all linked to one centre are done.
4. What is left, joined where groups have a set in common, goes through prefix trees that hold the sets with frequent
   n-grams first. A walk down a tree counts the overlap with all members at once, so sets with a common beginning share
   that work, and leaves a path once no member can reach the similarity with the n-grams that remain.

Groups of more than :data:`GROUP_SETS` sets are dealt into blocks, and every two blocks meet in a task of
their own, unless all of their sets are linked already; so no task holds an unbounded group and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import stored, without_names
from blotter.llm.components import connected_components
from blotter.llm.exchange import FLAGS, Chunks, contains, pack, real_id, send, unpack
from blotter.llm.hashing import BASES, run_hashes, slices, words_of

GROUP_SETS = 1000
#: Sets that share a prefix n-gram, from which they are first compared with a centre. Smaller groups go straight to their tree.
CENTRE_FROM = 50


def gram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of each text, sorted and distinct, one text after another, and where each text begins.

    Letters A-Z count as lower case. A text of fewer than ``width`` words has its whole sequence as one n-gram.
    """
    words = words_of(texts, lower=True)
    at = words.windows(width)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    owner = np.r_[words.owner[at], short]
    grams = np.r_[words.window_hashes(at, width), run_hashes(words.hashes, words.first[short], words.first[short + 1])]
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])][:len(grams)]
    owner, grams = owner[new], grams[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def _counted(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, sorted, and how many documents hold each. Without ``counts`` each stands for one document.

    Their low bits are dropped for the count; two that then fall together only look more common than they are.
    """
    if counts is None:
        grams = np.sort(grams & ~FLAGS)
        counts = np.ones(len(grams), dtype=np.int64)
    else:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
    if not len(grams):
        return grams, counts
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.add.reduceat(counts, first)


def _shared_sets(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``id``, set size ``n``, and for documents that can have a partner ``set`` (a digest of the set), ``weight``, in how many
    documents an n-gram of the set is on average, and ``grams``, those n-grams that other documents have, the rarest first.
    The first ``rare`` of them are in fewer than :data:`CENTRE_FROM` documents.
    Of equal sets in one chunk only the first has its ``grams``."""
    chunks = Chunks(docs, id_col, text_col)
    buckets = chunks.n

    def offer(chunk: int, rows: pa.Table):
        found = [_counted(gram_sets(texts, width)[0]) for _, texts in slices(rows["text"])]
        yield from send(buckets, chunk, *_counted(*map(np.concatenate, zip(*found))))

    def answer(rows: list[dict]):
        keys, holders = _counted(*map(np.concatenate, zip(*((unpack(r["keys"]), unpack(r["extra"][0], np.int64)) for r in rows))))
        keys, holders = keys[holders > 1], holders[holders > 1]
        for r in rows:
            own = unpack(r["keys"])
            if (own := own[contains(keys, own)]).size:
                yield {"chunk": r["chunk"], "bucket": r["bucket"], "keys": pack(own), "extra": [pack(holders[np.searchsorted(keys, own)])]}

    def select(chunk: int, rows: pa.Table, returned: list[dict]) -> pa.Table:
        none = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        keys, holders = map(np.concatenate, zip(none, *((unpack(r["keys"]), unpack(r["extra"][0], np.int64)) for r in returned)))
        order = np.argsort(keys)
        keys, holders = keys[order], holders[order]
        ids, out, seen = rows["id"].to_numpy(), [], np.zeros(0, np.uint64)
        for start, texts in slices(rows["text"]):
            grams, first = gram_sets(texts, width)
            n = np.diff(first)
            digest = run_hashes(grams, first[:-1], first[1:], BASES[1])
            some = contains(keys, grams & ~FLAGS)
            held = np.diff(np.r_[0, np.cumsum(some)][first])
            alive = (n > 0) & (100 * held >= percent * n)
            keep = some & np.repeat(alive, n)
            owner, grams = np.repeat(np.arange(len(n)), n)[keep], grams[keep]
            common = holders[np.searchsorted(keys, grams & ~FLAGS)]
            grams = grams[np.lexsort((grams, common, owner))]
            weight = np.bincount(owner, common, minlength=len(n)) / np.maximum(n, 1)
            rare = np.bincount(owner[common < CENTRE_FROM], minlength=len(n))
            new = np.zeros(len(n), dtype=bool)
            new[np.unique(digest, return_index=True)[1]] = True
            new &= ~np.isin(digest, seen)
            seen = np.r_[seen, digest[new]]
            new &= alive
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.where(new, held, 0))], pa.int32()),
                                             pa.array(grams[np.repeat(new, np.where(alive, held, 0))].view(np.int64)), mask=pa.array(~new))
            out.append(pa.table({"id": ids[start:start + len(texts)], "n": n, "set": pa.array(digest.view(np.int64), mask=~alive), "weight": weight, "rare": pa.array(rare, pa.int32()), "grams": lists}))
        return pa.concat_tables(out)

    return chunks.finish(chunks.meet(chunks.map(offer), answer), select, "id long, n long, set long, weight double, rare int, grams array<long>")


def similar(overlap, n, m, percent: int):
    """Whether two sets of ``n`` and ``m`` n-grams with that ``overlap`` are similar."""
    return 100 * overlap >= percent * (n + m - overlap)


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect similar sets of different ``groups``; those that a chain of other links implies may be left out.

    ``sets`` hold numbers of n-grams, ascending. Sorted, the sets are the paths of a prefix tree in the order of a
    walk through it: what two neighbours have in common at the start is walked once.
    """
    holders: dict[int, np.ndarray] = {}
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(tokens[order]) > 0])
    for t, held in zip(tokens[order][edges], np.split(owners[order], edges[1:])):
        holders[int(t)] = held
    groups, links = groups.copy(), []
    overlap, path = np.zeros(len(sets), dtype=np.int64), []
    for x in sorted(range(len(sets)), key=lambda i: sets[i].tolist()):
        tree = sets[x].tolist()
        common = 0
        while common < len(path) and common < len(tree) and path[common] == tree[common]:
            common += 1
        while len(path) > common:
            overlap[holders[path.pop()]] -= 1
        others = groups != groups[x]
        for depth in range(common, len(tree)):
            if depth % 32 == 0 and not (others & similar(overlap + len(tree) - depth, sizes[x], sizes, percent)).any():
                break
            path.append(tree[depth])
            overlap[holders[tree[depth]]] += 1
        else:
            for y in np.flatnonzero(others & similar(overlap, sizes[x], sizes, percent)):
                if groups[y] != groups[x]:
                    links.append((x, int(y)))
                    groups[groups == groups[y]] = groups[x]
    return links


def _tree_join(percent: int):
    def join(rows: pa.Table) -> pa.Table:
        names, grams = rows["set"].to_numpy(), rows["grams"].combine_chunks()
        _, number, members = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        rank = np.empty(len(members), dtype=np.int64)
        rank[np.argsort(-members, kind="stable")] = np.arange(len(members))
        sets = [np.sort(s) for s in np.split(rank[number], np.cumsum(np.diff(grams.offsets.to_numpy()))[:-1])]
        links = tree_links(sets, rows["n"].to_numpy(), np.unique(rows["component"].to_numpy(), return_inverse=True)[1], percent)
        return pa.table({"a": pa.array([names[a] for a, _ in links], pa.int64()), "b": pa.array([names[b] for _, b in links], pa.int64())})

    return join


def _linked_centres(links: DataFrame) -> DataFrame:
    """``set`` and ``component`` of the sets that are linked to a centre (``b``), where linked centres count as one component."""
    centres = links.select(F.col("b").alias("a")).distinct()
    merged = stored(connected_components(links.join(centres, "a", "left_semi")).toDF("b", "component"))
    named = links.join(merged, "b", "left").select(F.col("a").alias("set"), F.coalesce("component", "b").alias("component"))
    return named.unionByName(merged.withColumnRenamed("b", "set")).distinct()


def meetings(members: DataFrame, group_sets: int) -> DataFrame:
    """``members`` (``set``, ``cluster``, ``component``), once for each task they take part in, with its ``blocks``.

    A cluster is dealt into blocks of about ``group_sets``, and every two of them meet. Components of at least that size have
    blocks of their own, which don't meet one another: their sets are linked already. So the copies of a set grow with the
    number of sets outside its component, not with the cluster.
    """
    blocks = lambda n: F.ceil(n / group_sets).cast("int")
    sizes = members.groupBy("cluster", "component").agg(F.count("set").alias("n"))
    large = sizes.where(F.col("n") >= group_sets).select("cluster", "component", blocks(F.col("n")).alias("own"))
    mixed = sizes.groupBy("cluster").agg(blocks(F.coalesce(F.sum(F.when(F.col("n") < group_sets, F.col("n"))), F.lit(0))).alias("mixed"))
    order = Window.partitionBy("cluster").orderBy("component")
    ranges = large.withColumns({"before": F.sum("own").over(order) - F.col("own"), "pure": F.sum("own").over(Window.partitionBy("cluster"))})
    totals = mixed.join(ranges.groupBy("cluster").agg(F.first("pure").alias("pure")), "cluster", "left").select("cluster", "mixed", F.coalesce("pure", F.lit(0)).alias("pure"))
    dealt = members.join(totals, "cluster").join(ranges.drop("pure"), ["cluster", "component"], "left")
    first = F.when(F.col("own").isNotNull(), F.col("mixed") + F.col("before")).otherwise(0)
    block = (first + F.pmod(F.xxhash64("set", F.lit(1)), F.coalesce("own", "mixed"))).cast("int")
    others = F.filter(F.sequence(F.lit(0), (F.col("mixed") + F.col("pure") - 1).cast("int")),
                      lambda k: F.col("own").isNull() | (k < F.col("first")) | (k >= F.col("first") + F.col("own")))
    met = F.transform(others, lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    return dealt.withColumns({"first": first, "block": block}).select("set", "cluster", "component", F.explode(met).alias("blocks"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80, group_sets: int = GROUP_SETS) -> DataFrame:
    """For every row: ``id_col``, ``n_shingles`` (different n-grams of ``width`` words) and ``component_id``.

    Two documents are linked if their sets have at least ``percent`` per cent of their union in common. The component is the
    smallest id that links reach. Null and empty texts have no n-grams and no links. Rows that repeat an id
    take part one by one. Ids are whole numbers; a null id counts as the largest, and comes back as null.
    """
    docs_sets = stored(_shared_sets(docs, id_col, text_col, width, percent))
    need = F.ceil(F.col("n") * percent / 100).cast("int")
    sets = stored(docs_sets.where("set is not null").groupBy("set", "n").agg(
        F.min("id").alias("least_id"), F.first("weight").alias("weight"), F.first("rare").alias("rare"), F.first("grams", ignorenulls=True).alias("grams")))

    heads = stored(sets.select("set", "n", "weight", "rare", F.posexplode(F.slice("grams", F.lit(1), F.size("grams") - need + 1)).alias("place", "gram")))
    common = heads.where("place >= rare").select("set", "n", "weight", "gram")
    centres = common.groupBy("gram").agg(F.max_by(F.struct("set", "n"), F.struct("weight", "set")).alias("centre"), F.count("set").alias("members")).where(F.col("members") >= CENTRE_FROM)
    pairs = common.join(centres, "gram").where((F.col("set") != F.col("centre.set")) & similar(F.least("n", "centre.n"), F.col("n"), F.col("centre.n"), percent)).groupBy(
        F.col("set").alias("a")).agg(F.mode("centre.set").alias("b"))
    plain = sets.select("set", "n", "grams")
    sides = pairs.join(plain.toDF("a", "n_a", "grams_a"), "a").join(plain.toDF("b", "n_b", "grams_b"), "b")
    links = stored(sides.where(similar(F.size(F.array_intersect("grams_a", "grams_b")), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))

    known = heads.select("set", "gram").join(_linked_centres(links), "set", "left").withColumn("component", F.coalesce("component", "set"))
    open_groups = known.groupBy("gram").agg(F.min("set").alias("first"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    clusters = connected_components(known.join(open_groups, "gram").select(F.col("set").alias("a"), F.col("first").alias("b"))).toDF("set", "cluster")
    members = stored(clusters.join(known.select("set", "component").distinct(), "set"))
    rest = meetings(members, group_sets).join(plain, "set").groupBy("cluster", "blocks").applyInArrow(_tree_join(percent), "a long, b long")

    parts = connected_components(links.unionByName(rest)).withColumnRenamed("node", "set")
    named = sets.select("set", "n", "least_id").join(parts, "set")
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = named.join(smallest, "component").select("set", "n", "component_id").unionByName(
        sets.join(parts, "set", "left_anti").select("set", "n", F.col("least_id").alias("component_id")))
    joined_up = docs_sets.where("set is not null").select("id", "n", "set").join(found, ["set", "n"]).select("id", "n", "component_id")
    alone = docs_sets.where("set is null").select("id", "n", F.col("id").alias("component_id"))
    return joined_up.unionByName(alone).select(real_id(id_col), F.col("n").alias("n_shingles"), real_id("component_id", "component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id. Rows without an id all stay."""
    groups = near_copy_groups(docs, id_col, text_col, width, percent)
    return without_names(docs, groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).cast("string")), id_col, text_col)
