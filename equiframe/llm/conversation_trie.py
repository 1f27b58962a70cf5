"""Prefix tree of conversations: shared openings, and what sharing them would save, summed over every subtree.

Subtree sums come from a centroid decomposition. A component of the tree is cut
at a node that leaves only parts of at most half its weight; the sum of what
hangs below the cut is added to every node on the path from there to the top.
So even a conversation of millions of turns needs few steps. A component that
fits one task is summed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiframe.llm.ordering import in_order, place_in_group
from equiframe.session import materialize

NODE = ["conv_id", "depth"]
IDS_PER_PIECE = 4096
RESULT = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def ordered_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """Turns with their place in their conversation; ``columns`` are kept beside ``conv_id``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by number, null
    first, then by role and text; texts that share their first 32 characters
    are told apart by a hash.
    """
    cleaned = turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    ties = cleaned.withColumns({"_start": F.left("text", F.lit(32)), "_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id(), "_turn": F.col("turn")})
    kept = ties.select("conv_id", *columns, "_turn", F.col("role").alias("_role"), "_start", "_hash", "_row")
    order = [F.col("_turn").asc_nulls_first(), F.col("_role"), F.col("_start"), F.col("_hash"), F.col("_row")]
    return place_in_group(kept, "conv_id", *order, name="turns").drop("_turn", "_role", "_start", "_hash", "_row")


def prefix_steps(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth, n_turns, bytes`` and 128-bit names of the turns up to here and up to the one before.

    The name is the exclusive or of hashes of each turn with its place, so it can
    be put together from separately summed pieces of a conversation.
    """
    hashed = turns.withColumns({
        "bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
        "a": F.xxhash64(F.lit(1), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))),
        "b": F.xxhash64(F.lit(2), F.coalesce("text", F.lit("")), F.coalesce("role", F.lit("")))})
    steps = ordered_turns(hashed, "bytes", "a", "b").withColumns({"a": F.xxhash64("place", "a"), "b": F.xxhash64("b", "place")})
    steps = materialize(steps, "turn-steps")

    def before(frame) -> list:
        return [F.coalesce(F.bit_xor(c).over(frame), F.lit(0)) for c in ("a", "b")]

    pieces = steps.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = before(Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("conv_id", "slice", earlier[0].alias("a0"), earlier[1].alias("b0"))
    here = before(Window.partitionBy("conv_id", "slice").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1))
    joined = steps.withColumns({"up_a": here[0], "up_b": here[1]}).join(pieces, ["conv_id", "slice"])
    joined = joined.withColumns({"up_a": F.col("up_a").bitwiseXOR(F.col("a0")), "up_b": F.col("up_b").bitwiseXOR(F.col("b0"))})
    return joined.select("conv_id", F.col("place").alias("depth"), F.col("group_size").alias("n_turns"), "bytes", "up_a", "up_b",
                         F.col("up_a").bitwiseXOR(F.col("a")).alias("a"), F.col("up_b").bitwiseXOR(F.col("b")).alias("b"))


def id_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: the digest of the comma-joined ids that end at each node, in ascending order.

    Ids are sorted across the cluster and joined in pieces of bounded size. One
    digest takes its bytes in turn, so the pieces of a node are then read one
    after another, never held together.
    """
    ordered = in_order(ends, F.col("conv_id"), F.col("depth"), F.col("end_id"), name="conversation-ends")
    piece = F.floor(F.col("spot") / IDS_PER_PIECE).alias("piece")
    ids = F.transform(F.array_sort(F.collect_list("end_id")), lambda i: i.cast("string"))
    pieces = ordered.groupBy(*NODE, "slice", piece).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ids"], strict=True):
                if (conv, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    together = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "slice", "piece").select(*NODE, "ids")
    return together.mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")


def sum_small_components(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add every node's leaves and savings to its parent, deepest first, within whole components."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    places = pd.Series(nodes.index, index=pd.MultiIndex.from_frame(nodes[["conv_id", "depth"]]))
    inner = nodes.index[nodes["depth"] > nodes["top_depth"]].to_numpy()
    above = nodes.loc[inner]
    parents = places.reindex(pd.MultiIndex.from_arrays([above["up_id"], above["depth"] - 1])).to_numpy(dtype=np.int64)
    sums = nodes[["leaves", "saved"]].to_numpy()
    for level in reversed(np.split(np.arange(len(inner)), np.flatnonzero(np.diff(above["depth"])) + 1)):
        np.add.at(sums, parents[level], sums[inner[level]])
    return nodes.assign(leaves=sums[:, 0], saved=sums[:, 1])


def subtree_sums(tree: DataFrame, paths: DataFrame, nodes_per_task: int) -> DataFrame:
    """``tree`` with ``leaves`` and ``saved`` summed over each node's subtree.

    ``paths`` tells for every conversation which node it passes at each depth.
    ``weight`` is the number of turns of all conversations at or below a node,
    which halves with every cut.
    """
    top = ["top_id", "top_depth"]
    columns = [*tree.columns, *top, "more_leaves", "more_saved"]
    zero = F.lit(0).cast("long")
    root = tree.where("depth = 0").select("conv_id").first()[0]
    left = tree.withColumns({"top_id": F.lit(root).cast("long"), "top_depth": zero, "more_leaves": zero, "more_saved": zero})
    finished = []
    while True:
        sizes = materialize(left.groupBy(*top).agg(F.count("*").alias("nodes"), F.max("weight").alias("total")), "component-sizes")
        large = sizes.where(F.col("nodes") > nodes_per_task)
        small = left.join(large, top, "left_anti")
        if large.isEmpty():
            break
        finished.append(materialize(small.select(*columns), "small-components"))
        # Nodes with over half the weight form a chain from the top; the deepest one is the cut.
        inside = left.join(large, top)
        cuts = inside.where("2 * weight > total").groupBy(*top).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("cut"))
        cuts = materialize(cuts.select(*top, F.col("cut.conv_id").alias("cut_id"), F.col("cut.depth").alias("cut_depth"), F.col("cut.weight").alias("cut_weight")), "cuts")

        upwards = cuts.join(paths, F.col("cut_id") == F.col("path_id")).where("path_depth < cut_depth and path_depth >= top_depth")
        upwards = upwards.select(F.col("node_id").alias("conv_id"), F.col("path_depth").alias("depth"), F.lit(True).alias("above"))
        upwards = upwards.unionByName(cuts.where("top_depth = 0 and cut_depth > 0").select(F.col("top_id").alias("conv_id"), zero.alias("depth"), F.lit(True).alias("above")))
        below = paths.select(F.col("path_id").alias("conv_id"), (F.col("path_depth") - 1).alias("cut_depth"), F.col("node_id").alias("child"), F.col("up_id").alias("cut_id"), F.lit(True).alias("below"))
        marked = left.join(cuts, top).join(upwards, NODE, "left").join(below, ["conv_id", "cut_depth", "cut_id"], "left")
        marked = marked.withColumns({"below": F.expr("below is not null and depth > cut_depth"), "is_cut": F.expr("depth = cut_depth and conv_id = cut_id")})
        marked = materialize(marked, "cut-components")

        sums = marked.where("below or is_cut").groupBy(*top).agg(F.sum("leaves").alias("cut_leaves"), F.sum("saved").alias("cut_saved"))
        joined = marked.join(sums, top)
        # The cut node's own values are part of the sum, so it leaves with the sum alone.
        gone = joined.where("is_cut").withColumns({"leaves": F.col("cut_leaves"), "saved": F.col("cut_saved"), "top_depth": F.col("depth"), "top_id": F.col("conv_id")})
        finished.append(gone.select(*columns))
        above = F.col("above").isNotNull()
        left = joined.where("not is_cut").withColumns({
            "weight": F.col("weight") - F.when(above, F.col("cut_weight")).otherwise(0),
            "more_leaves": F.col("more_leaves") + F.when(above, F.col("cut_leaves")).otherwise(0),
            "more_saved": F.col("more_saved") + F.when(above, F.col("cut_saved")).otherwise(0),
            "top_id": F.when(F.col("below"), F.col("child")).otherwise(F.col("top_id")),
            "top_depth": F.when(F.col("below"), F.col("cut_depth") + 1).otherwise(F.col("top_depth"))}).select(*columns)
    parts = reduce(DataFrame.unionByName, [*finished, small.select(*columns)])
    # Whole components share a task; each holds at most nodes_per_task nodes.
    tasks = max(1, tree.count() // nodes_per_task)
    grouped = parts.groupBy(F.pmod(F.xxhash64(*top), F.lit(tasks)))
    summed = grouped.applyInPandas(sum_small_components, parts.schema)
    return summed.withColumns({"leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")}).select(*tree.columns)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, nodes_per_task: int = 20_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for the first ``depth`` turns that its ``n_convs`` conversations
    share; ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node
    above (null for the root, the empty opening). ``n_children`` counts the nodes
    right below, ``n_leaves`` the nodes without children in the subtree, and
    ``saved_tokens`` the bytes of text that need not be processed again if every
    opening in the subtree is kept once. ``ends_sha256`` is a digest of the ids of
    the conversations that end here.

    ``conversations`` may name further ids (``conv_id``), which have no turns. Null
    roles and texts are empty, repeated turns count as often as they stand, and
    turns without a conversation id are left out. Without conversations there
    are no nodes. Conversation ids are whole numbers.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select(F.col("conv_id").cast("long")))
    ids = materialize(ids.where("conv_id is not null").distinct(), "conversation-ids")
    steps = materialize(prefix_steps(turns), "openings")

    first = ids.agg(F.min("conv_id").alias("root"), F.count("*").alias("n_convs")).first()
    if not first.n_convs:
        return turns.sparkSession.createDataFrame([], RESULT)
    root = F.lit(first.root).cast("long")

    name = ["depth", "a", "b"]
    nodes = steps.groupBy(*name).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"))
    nodes = materialize(nodes, "distinct-openings")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("up_id"))
    inner = nodes.where("depth > 1").join(parents, ["depth", "up_a", "up_b"])
    nodes = materialize(inner.unionByName(nodes.where("depth = 1").withColumn("up_id", root)), "openings-with-parents")

    children = nodes.groupBy(F.col("up_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    top = ids.limit(1).select(root.alias("conv_id"), F.lit(0).cast("long").alias("depth"), root.alias("up_id"), F.lit(first.n_convs).cast("long").alias("n_convs"),
                              F.lit(0).cast("long").alias("bytes"), F.lit(steps.count() + first.n_convs).cast("long").alias("weight"))
    tree = nodes.select(*top.columns).unionByName(top).join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")), "leaves": F.col("n_children").isNull().cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    tree = materialize(tree.drop("bytes"), "opening-tree")

    paths = steps.join(nodes.select(*name, F.col("conv_id").alias("node_id"), "up_id"), name)
    paths = materialize(paths.select(F.col("conv_id").alias("path_id"), F.col("depth").alias("path_depth"), "node_id", "up_id", (F.col("depth") == F.col("n_turns")).alias("ends")), "paths")
    ends = paths.where("ends").select(F.col("node_id").alias("conv_id"), F.col("path_depth").alias("depth"), F.col("path_id").alias("end_id"))
    silent = ids.join(ends.select(F.col("end_id").alias("conv_id")), "conv_id", "left_anti")
    ends = ends.unionByName(silent.select(root.alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("end_id")))

    summed = subtree_sums(tree, paths, nodes_per_task).join(id_digests(ends), NODE, "left")
    return summed.select(
        *NODE, F.when(F.col("depth") > 0, F.col("up_id")).alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
