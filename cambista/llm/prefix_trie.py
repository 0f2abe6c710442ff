"""The prefix tree of conversations, and what sharing their common beginnings saves.

Every distinct beginning of a conversation, a sequence of turns, is a node. A node's key is
the exclusive or of 128-bit digests of its turns and their places, so a row knows its own
node and its parent without any join, and a conversation of any length is numbered and
digested in pieces that lie in different tasks.

Totals over subtrees come from a centroid decomposition of the parent edges. Subtrees of at
most ``PIECE`` turns are split off first and each is solved inside one task: its centroid
is removed, the pieces around it are solved alike, and the centroid's total is added along
its path to the top. A node lies on at most log2(PIECE) such paths, whatever the tree's
shape. What stays above is a much smaller forest, which is solved in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista.llm.storage import staged

PIECE = 1 << 16
KEY = ["ka", "kb"]


def turn_rows(conversations: DataFrame) -> DataFrame:
    """``conv_id, pos, ta, tb, chars``: every turn's place in its conversation (from 1), the digest
    of its role and text, and the code points of its text.

    Turns are ordered by ``turn``, null first; equal ones by their content. Null roles and
    texts are empty, and rows without ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    part = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", part(1).alias("ta"), part(17).alias("tb"), F.length(text).cast("long").alias("chars"))
    order = [F.asc_nulls_first("turn"), "ta", "tb"]
    # A long conversation spans several ranges: number each range, then add the ranges before it.
    ranges = staged(turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    inside = ranges.withColumn("pos", F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order)))
    return inside.join(_earlier(ranges, F.count("*").alias("before")), ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("pos") + F.col("before")).alias("pos"), "ta", "tb", "chars")


def _earlier(rows: DataFrame, *totals: Column) -> DataFrame:
    """Totals of each conversation over the parts before each of its parts: one row per conversation and part."""
    parts = rows.groupBy("conv_id", "part").agg(*totals)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    names = [c for c in parts.columns if c not in ("conv_id", "part")]
    total = lambda c: F.sum(c) if c == "before" else F.bit_xor(c)
    return parts.select("conv_id", "part", *[F.coalesce(total(c).over(before), F.lit(0)).alias(c) for c in names])


def prefixes(turns: DataFrame, every: DataFrame) -> DataFrame:
    """One row per conversation and depth: its node's and parent's keys, and the conversation's ``length``.

    ``turns`` has ``conv_id, part, pos, ta, tb, chars``, ``every`` all ``conv_id`` with their
    ``length``; each conversation also has a row for the root, whose key is zero.
    """
    place = lambda seed, c: F.xxhash64(F.lit(seed), "pos", c)
    hashed = turns.withColumns({"ha": place(1, "ta"), "hb": place(2, "tb")})
    sofar = Window.partitionBy("conv_id", "part").orderBy("pos")
    inside = hashed.withColumns({"xa": F.bit_xor("ha").over(sofar), "xb": F.bit_xor("hb").over(sofar)})
    before = _earlier(hashed, F.bit_xor("ha").alias("ba"), F.bit_xor("hb").alias("bb"))
    rows = (inside.join(before, ["conv_id", "part"]).join(every, "conv_id")
            .withColumns({"ka": F.col("xa").bitwiseXOR(F.col("ba")), "kb": F.col("xb").bitwiseXOR(F.col("bb"))}))
    deeper = rows.select("conv_id", F.col("pos").cast("long").alias("depth"), "ka", "kb", F.col("ka").bitwiseXOR(F.col("ha")).alias("pa"),
                         F.col("kb").bitwiseXOR(F.col("hb")).alias("pb"), "chars", "length")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return deeper.union(every.select("conv_id", zero, zero, zero, none, none, zero, "length"))


def centroid_rollup(parent: list[int], weights: list[list[int]]) -> None:
    """Turn every node's weights into the sums over its subtree, in place.

    ``parent`` gives each node's parent by position, -1 for the top of a tree; parents come
    before their children. ``weights`` holds one list of numbers per quantity.
    """
    size, children = [1] * len(parent), [[] for _ in parent]
    for node in range(len(parent) - 1, -1, -1):
        if parent[node] >= 0:
            size[parent[node]] += size[node]
            children[parent[node]].append(node)

    def solve(top: int) -> None:
        whole = size[top]
        if whole == 1:
            return
        centroid = top
        while (heavy := next((c for c in children[centroid] if 2 * size[c] > whole), None)) is not None:
            centroid = heavy
        below = [c for c in children[centroid] if size[c]]
        for child in below:
            solve(child)
        for weight in weights:
            weight[centroid] += sum(weight[c] for c in below)
        if centroid == top:
            return
        path, node, cut = [], centroid, size[centroid]
        while node != top:
            node = parent[node]
            path.append(node)
            size[node] -= cut
        size[centroid] = 0  # no longer part of what hangs from its parent
        solve(top)
        for weight in weights:
            total = weight[centroid]
            for node in path:
                weight[node] += total

    for node, above in enumerate(parent):
        if above < 0:
            solve(node)


NODE = "ta long, tb long, ka long, kb long, pa long, pb long, depth long, leaves long, saved long"


def _solve_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roll up whole trees, sorted by tree and depth, several at a time."""
    names = [x.split()[0] for x in NODE.split(", ")]
    held: list[tuple] = []

    def solved(rows: list[tuple]) -> pa.RecordBatch:
        at = {(r[0], r[1], r[2], r[3]): i for i, r in enumerate(rows)}
        leaves, saved = [r[7] for r in rows], [r[8] for r in rows]
        centroid_rollup([at.get((r[0], r[1], r[4], r[5]), -1) for r in rows], [leaves, saved])
        columns = [*list(zip(*rows))[:7], leaves, saved]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        held += zip(*(c.to_pylist() for c in batch.columns))
        last = next((i for i in range(len(held) - 1, 0, -1) if held[i][:2] != held[i - 1][:2]), 0)
        if last >= PIECE:
            yield solved(held[:last])
            held = held[last:]
    if held:
        yield solved(held)


def subtree_totals(nodes: DataFrame, rows: DataFrame, piece: int = PIECE) -> DataFrame:
    """``ka, kb, n_leaves, saved_tokens``: every node's ``leaves`` and ``saved`` summed over its subtree.

    ``nodes`` has each node once, with its parent's key, ``conv_id`` (a conversation through
    it), ``depth`` and ``below`` (an upper bound of the turns below it); ``rows`` the nodes of
    those conversations.
    """
    nodes, rows, done = staged(nodes, "nodes"), rows.select("conv_id", "depth", *KEY), None
    while True:
        high = nodes.where(F.col("below") > piece)
        # A light node belongs to the highest light node above it, the one below its conversation's last heavy node.
        deepest = rows.join(high.select(*KEY), KEY, "left_semi").groupBy("conv_id").agg((F.max("depth") + 1).alias("top"))
        light = nodes.where(F.col("below") <= piece).join(deepest, "conv_id", "left").withColumn("top", F.coalesce("top", F.lit(0)))
        tops = rows.select("conv_id", F.col("depth").alias("top"), F.col("ka").alias("ta"), F.col("kb").alias("tb"))
        trees = light.join(tops, ["conv_id", "top"]).select(*[x.split()[0] for x in NODE.split(", ")])
        solved = staged(trees.repartition("ta", "tb").sortWithinPartitions("ta", "tb", "depth").mapInArrow(_solve_trees, NODE), "trees")
        found = solved.select(*KEY, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
        done = found if done is None else done.union(found)
        if high.isEmpty():
            return done
        hanging = (solved.where("ka = ta and kb = tb").groupBy(F.col("pa").alias("ka"), F.col("pb").alias("kb"))
                   .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        more = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
        # Of the upper forest, one conversation through each of its lowest nodes reaches every node.
        lowest = high.join(high.select(F.col("pa").alias("ka"), F.col("pb").alias("kb")), KEY, "left_anti")
        rows = staged(rows.join(lowest.select("conv_id", F.col("depth").alias("length")), "conv_id").where("depth <= length"), "upper")
        sizes = rows.groupBy(*KEY).agg(F.sum(F.col("length") - F.col("depth") + 1).alias("below"), F.min("conv_id").alias("conv_id"))
        nodes = staged(high.drop("below", "conv_id").join(hanging, KEY, "left").join(sizes, KEY)
                       .select("conv_id", "depth", *KEY, "pa", "pb", more("leaves"), more("saved"), "below"), "upper-nodes")
        rows = rows.drop("length")


def member_digests(ends: DataFrame) -> DataFrame:
    """``ka, kb, ends_sha256``: the SHA-256 of each node's ``conv_id``, ascending and joined by commas.

    A node may hold most conversations. Their ids are joined in pieces by many tasks; one task
    then feeds the pieces to the hash one by one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, last = [], None
            for ka, kb, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if last != (ka, kb):
                    last = ka, kb
                    out.append((ka, kb, conv, []))
                out[-1][3].append(str(conv))
            if out:
                ka, kb, first, ids = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(ka), pa.array(kb), pa.array(first), pa.array(map(",".join, ids))],
                                                 ["ka", "kb", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            out = []
            for ka, kb, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if last == (ka, kb):
                    sha.update(b",")
                else:
                    if last is not None:
                        out.append((*last, sha.hexdigest()))
                    last, sha = (ka, kb), hashlib.sha256()
                sha.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["ka", "kb", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, sha.hexdigest())], ["ka", "kb", "ends_sha256"])

    ordered = ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    pieces = ordered.mapInArrow(join, "ka long, kb long, first long, ids string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digest, "ka long, kb long, ends_sha256 string")


def shared_beginnings(conversations: DataFrame, group: int = 100, most: int = 6) -> tuple[DataFrame, DataFrame]:
    """The turns and lengths of conversations that begin like the first of their group.

    Conversation ``c`` takes the first ``h`` turns of ``c - c % group`` (fewer if that has
    fewer) in the place of its own first ``h``; ``h`` is its id's CRC-32 modulo ``most``.
    """
    turns = staged(turn_rows(conversations), "numbered")
    lengths = turns.groupBy("conv_id").agg(F.max("pos").alias("own"))
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    first = lengths.select(F.col("conv_id").alias("first"), F.col("own").alias("lent"))
    plan = (lengths.select("conv_id", "own", head.alias("h"), (F.col("conv_id") - F.col("conv_id") % group).alias("first"))
            .join(first, "first", "left").withColumn("taken", F.least("h", F.coalesce("lent", F.lit(0)))))
    plan = staged(plan.withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("h"), F.lit(0))), "plan")
    own = turns.join(plan.select("conv_id", "h", "taken"), "conv_id").where("pos > h").select(
        "conv_id", "part", (F.col("pos") - F.col("h") + F.col("taken")).alias("pos"), "ta", "tb", "chars")
    lent = turns.where(F.col("pos") < most).select(F.col("conv_id").alias("first"), "pos", "ta", "tb", "chars")
    begun = plan.select("conv_id", "first", "h").join(lent, "first").where("pos <= h").select(
        "conv_id", F.lit(-1).alias("part"), "pos", "ta", "tb", "chars")
    return own.union(begun), plan.select("conv_id", "length")


def prefix_trie(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the textless root.

    ``turns`` and ``lengths`` are those of :func:`shared_beginnings`. ``conv_id`` is a node's
    smallest member, ``parent_conv_id`` its parent's (null for the root), ``n_convs`` counts
    the members and ``n_children`` the nodes one turn longer. ``n_leaves`` counts childless
    nodes in the subtree with the node itself, and ``saved_tokens`` adds up there how many
    code points of last turns need not be stored again. ``ends_sha256`` is the digest of the
    members that end at the node. No conversations give no nodes.
    """
    rows = staged(prefixes(turns, lengths), "prefixes")
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("pa").alias("pa"), F.max("pb").alias("pb"),
        F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    children = nodes.where("pa is not null").groupBy(F.col("pa").alias("ka"), F.col("pb").alias("kb")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "trie")
    weighted = nodes.select("conv_id", "depth", *KEY, "pa", "pb", (F.col("n_children") == 0).cast("long").alias("leaves"),
                            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), "below")
    above = nodes.select(F.col("ka").alias("pa"), F.col("kb").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    ends = member_digests(rows.where("depth = length"))
    return (nodes.join(subtree_totals(weighted, rows), KEY).join(ends, KEY, "left").join(above, ["pa", "pb"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
