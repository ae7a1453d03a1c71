"""The trie of conversations that begin alike, measured by an Euler tour.

A node is a sequence of turns with which one or more conversations begin. The tour
walks around the tree and passes each node twice, once on entering and once on
leaving it. It is held as a linked list of arcs, which is ranked by contraction:
every task joins the pieces of the list that it holds to chains, and the few
chains that are left are joined again, until one task can hold them all. The sums
up to a node's two arcs then give the figures of its subtree, however deep
or uneven the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package
from tripstar.session import shared_dir

# Chains that one task joins at last: 40 MB.
LAST_CHAINS = 1 << 20
END = -1


def steps(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: digests of its turns up to there, and up to the one before.

    A digest has two halves of 64 bits. ``last`` marks a conversation's whole length.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
                          F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.select("*", F.row_number().over(order).cast("bigint").alias("depth"),
                           F.lead("a").over(order).isNull().alias("last"))
    own = {"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "a", "depth")}
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.select("*", *[h.alias(f"own_{k}") for k, h in own.items()])
            .select("conv_id", "depth", "words", "last", *[F.bit_xor(f"own_{k}").over(so_far).alias(k) for k in own],
                    *[f"own_{k}" for k in own])
            .select("*", *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"above_{k}") for k in own]))


def hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    Sorted ids are joined a batch of rows at a time, so a node at which very many
    conversations end is spread over tasks up to the hash itself.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x, y, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
            joined = [",".join(map(str, part)) for part in map(np.ndarray.tolist, np.split(ids, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(x[cuts]), pa.array(y[cuts]), pa.array(ids[cuts]), pa.array(joined)],
                                             ["x", "y", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (x, y) == at:
                    running.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, running.hexdigest()))
                at, running = (x, y), hashlib.sha256(ids.encode())
            yield from table(done)
        yield from table([(*at, running.hexdigest())] if at else [])

    def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["x", "y", "ends_sha256"])

    parts = (ends.select("x", "y", "conv_id").repartitionByRange("x", "y", "conv_id").sortWithinPartitions("x", "y", "conv_id")
             .mapInArrow(join, "x bigint, y bigint, first bigint, ids string"))
    return (parts.repartition("x", "y").sortWithinPartitions("x", "y", "first").select("x", "y", "ids")
            .mapInArrow(digest, "x bigint, y bigint, ends_sha256 string"))


def euler_tour(nodes: DataFrame) -> DataFrame:
    """The arcs of a tour around the tree, each with the arc after it.

    ``nodes`` has ``id``, the digests ``x`` and ``y``, those of the parent (``above_x``,
    ``above_y``), ``depth``, ``conv_id`` and ``worth``. Node n is entered on arc 2n, which
    carries the node's figures, and left on arc 2n + 1, which names its parent.

    Each parent is sorted before its children, so every row's arc leads to the row
    after it, or back out of the parent. A parent with very many children is spread
    over tasks, which only need to know the rows at each other's borders.
    """
    parents = nodes.select("x", "y", F.lit(0).alias("child"), "conv_id", "id", "worth")
    children = nodes.where("depth > 0").select("above_x", "above_y", F.lit(1), "conv_id", "id", F.lit(0).cast("bigint"))
    family = "x", "y", "child", "conv_id"
    rows = (parents.union(children).repartitionByRange(*family).sortWithinPartitions(*family)
            .select("child", "conv_id", "id", "worth").checkpoint())

    def read(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        held = [b for b in batches if b.num_rows]
        return [c.to_numpy() for c in pa.Table.from_batches(held).columns] if held else []

    def border(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = read(batches)
        if found:
            child, conv, ids, _ = found
            parent = np.flatnonzero(child == 0)[-1:].tolist()
            last = (conv[parent[0]], ids[parent[0]]) if parent else (None, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], pa.int64()) for v in (TaskContext.get().partitionId(), child[0], ids[0], *last)],
                ["part", "child", "id", "parent_conv", "parent_id"])

    # One row per partition: its first row, and the last parent in it.
    borders = sorted(map(tuple, rows.mapInArrow(
        border, "part bigint, child bigint, id bigint, parent_conv bigint, parent_id bigint").collect()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = read(batches)
        if not found:
            return
        child, conv, ids, worth = found
        part = TaskContext.get().partitionId()
        conv_before, id_before = next((b[3:] for b in reversed(borders) if b[0] < part and b[4] is not None), (0, 0))
        child_after, id_after = next((b[1:3] for b in borders if b[0] > part), (0, 0))
        follows = np.r_[child[1:], child_after] == 1
        parent = np.maximum.accumulate(np.where(child == 0, np.arange(len(ids)), -1))
        parent_id = np.where(parent < 0, id_before, ids[parent])
        parent_conv = np.where(parent < 0, conv_before, conv[parent])
        yield pa.RecordBatch.from_arrays(
            [pa.array(2 * ids + child), pa.array(np.where(follows, 2 * np.r_[ids[1:], id_after], 2 * parent_id + 1)),
             pa.array(((child == 0) & ~follows).astype(np.int64)), pa.array(worth),
             *(pa.array(v, mask=child == 0) for v in (parent_id, parent_conv))],
            ["arc", "next", "leaves", "saved", "parent_id", "parent_conv_id"])

    arcs = "arc bigint, next bigint, leaves bigint, saved bigint, parent_id bigint, parent_conv_id bigint"
    way_out = nodes.where("depth = 0").selectExpr("2 * id + 1", f"bigint({END})", "0L", "0L", "bigint(NULL)", "bigint(NULL)")
    return rows.mapInArrow(link, arcs).union(way_out)


def _join_chains(arcs: DataFrame) -> DataFrame:
    """Join the arcs that a partition holds to chains.

    Returns for each arc the ``head`` of its chain and the sums over the chain before
    it; a head also gets the arc ``next`` after the whole chain, and the chain's sums.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        arc, following, *values = (c.to_numpy() for c in pa.Table.from_batches(held).sort_by("arc").columns)
        values = np.array(values)
        at = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
        inside = arc[at] == following
        jump = np.arange(len(arc))
        jump[at[inside]] = np.flatnonzero(inside)
        heads = jump == np.arange(len(arc))
        before = np.where(heads, 0, values[:, jump])
        # Each round doubles how far an arc looks back.
        while not heads[jump].all():
            before += before[:, jump]
            jump = jump[jump]
        tails = np.flatnonzero(~inside)
        after, sums = np.zeros(len(arc), np.int64), np.zeros_like(before)
        after[jump[tails]] = following[tails]
        sums[:, jump[tails]] = before[:, tails] + values[:, tails]
        yield pa.RecordBatch.from_arrays(
            [pa.array(arc), pa.array(arc[jump]), *map(pa.array, before),
             *(pa.array(v, mask=~heads) for v in (after, *sums))],
            ["arc", "head", "leaves_before", "saved_before", "next", "leaves", "saved"])

    return arcs.select("arc", "next", "leaves", "saved").mapInArrow(
        run, "arc bigint, head bigint, leaves_before bigint, saved_before bigint, next bigint, leaves bigint, saved bigint")


def rank_list(arcs: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over all arcs before each arc of a linked list.

    At first, arcs of nearby nodes are joined to chains. Then a coin is thrown for
    each chain: one that shows heads meets the chain after it if that shows tails, so a
    quarter of the chains goes each round, whatever the list looks like.
    """
    # Ids of nodes that were numbered together share their upper bits.
    joined = _join_chains(arcs.repartition(F.shiftright("arc", 34))).checkpoint()
    rounds = [joined]
    while True:
        chains = joined.where("next IS NOT NULL").select(F.col("arc"), "next", "leaves", "saved")
        few = chains.limit(LAST_CHAINS + 1).count() <= LAST_CHAINS
        tails = F.xxhash64("arc", F.lit(len(rounds))) % 2 == 0
        heads_next = F.when(tails, F.col("arc")).otherwise(F.col("next"))
        joined = _join_chains(chains.repartition(1) if few else chains.repartition(heads_next)).checkpoint()
        rounds.append(joined)
        if few:
            break
    known = rounds.pop().select("arc", "leaves_before", "saved_before")
    while rounds:
        head = known.toDF("head", "leaves_head", "saved_head")
        known = rounds.pop().join(head, "head").select(
            "arc", *[(F.col(f"{c}_before") + F.col(f"{c}_head")).alias(f"{c}_before") for c in ("leaves", "saved")])
    return known


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every sequence of turns with which conversations begin, and what sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    number, a NULL first, and those of the same number by a digest of role and text. A NULL role
    or text is an empty one. ``members`` lists conversations (``conv_id``) that may
    have no turn at all. Rows without a conversation are left out; repeated rows are
    turns of their own; other columns are not read; without conversations the result is empty.

    Returns one row per node, from the root with no turn at depth 0: ``conv_id`` (smallest
    conversation that begins with it), ``depth``, ``parent_conv_id`` (its parent's; NULL at
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included), ``saved_tokens`` (words that needn't be processed again if each
    node of the subtree is processed once) and ``ends_sha256`` (SHA-256 of the ascending ids of
    the conversations that end there, joined by commas).
    """
    shared_dir(turns.sparkSession)
    share_package(turns.sparkSession)
    steps_of = steps(turns.where("conv_id IS NOT NULL")).checkpoint()
    talks = steps_of.select("conv_id").distinct()
    empty = talks.limit(0)
    if members is not None:
        empty = members.where("conv_id IS NOT NULL").select("conv_id").distinct().join(talks, "conv_id", "left_anti")
        talks = talks.union(empty)
    zero: Column = F.lit(0).cast("bigint")
    grouped = steps_of.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.first("words").alias("words"), F.first("above_x").alias("above_x"), F.first("above_y").alias("above_y"))
    root = talks.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        "conv_id", "n_convs", *[zero.alias(c) for c in ("x", "y", "depth", "words", "above_x", "above_y")])
    nodes = (grouped.unionByName(root).withColumn("worth", (F.col("n_convs") - 1) * F.col("words"))
             .repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())

    tour = euler_tour(nodes).checkpoint()
    way_out = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    subtrees = (rank_list(tour).groupBy(F.shiftright("arc", 1).alias("id"))
                .agg(F.sum(F.col("leaves_before") * way_out).alias("n_leaves"),
                     F.sum(F.col("saved_before") * way_out).alias("saved_tokens")))
    parents = tour.where("parent_id IS NOT NULL").select(F.shiftright("arc", 1).alias("id"), "parent_conv_id")
    children = tour.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = hash_ends(steps_of.where("last").select("x", "y", "conv_id").union(empty.select(zero, zero, "conv_id")))
    return (nodes.join(subtrees, "id").join(parents, "id", "left").join(children, "id", "left").join(ends, ["x", "y"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
