"""Audit replicas of archived web records with Merkle trees over ordered offset ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiframe.session import materialize

# Children of a tree node.
FANOUT = 64
# At this level a node covers all 64-bit offsets.
DEEPEST = 11


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record; a length before each field tells null, empty and shifted fields apart."""
    parts = [F.concat(F.coalesce(F.octet_length(f.cast("string")), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(f.cast("string"), F.lit(""))) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def record_offset(offset: str) -> Column:
    """Null offsets count as -1."""
    return F.coalesce(F.col(offset).cast("long"), F.lit(-1))


def tree_depth(replicas: list[DataFrame], offset: str) -> int:
    """Levels above the leaves until one node covers the offsets of all replicas."""
    place = record_offset(offset)
    ends = [replica.agg(F.min(place), F.max(place)).first() for replica in replicas]
    known = [end for pair in ends for end in pair if end is not None]
    low, high, depth = min(known, default=0), max(known, default=0), 0
    while low != high:
        # Offsets on both sides of 0 never share a node by division alone; the root takes them all.
        low, high, depth = (low // FANOUT, high // FANOUT, depth + 1) if depth < DEEPEST - 1 else (0, 0, DEEPEST)
    return depth


def parent_node(depth: int) -> Column:
    """The node of level ``depth`` above a node."""
    return F.shiftright("node", FANOUT.bit_length() - 1) if depth < DEEPEST else F.lit(0).cast("long")


def merkle_tree(records: DataFrame, offset: str, fields: list[str], depth: int) -> DataFrame:
    """``level, node, digest, records`` of the tree over all records, up to level ``depth``.

    A leaf (level 0) covers one offset; a node of level n covers the offsets of
    ``FANOUT ** n`` in a row, so replicas that lack records still line up. Each
    digest is taken over the ordered digests below. Records that share an offset
    are summed up by exact sums of their digests' parts, so any number of them
    fits one leaf.
    """
    digest = record_digest(*[F.col(f) for f in fields])
    rows = records.select(record_offset(offset).alias("node"), digest.alias("digest"))
    sums = [F.sum(F.conv(F.substring("digest", 1 + 15 * k, 15), 16, 10).cast("decimal(38,0)")).cast("string") for k in range(4)]
    level = rows.groupBy("node").agg(F.sha2(F.concat_ws(",", *sums), 256).alias("digest"), F.count("*").alias("records"))
    level = materialize(level.select(F.lit(0).alias("level"), "node", "digest", "records"), "fixity-leaves")
    tree = level
    for height in range(1, depth + 1):
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        level = level.groupBy(parent_node(height).alias("parent")).agg(F.sha2(F.to_json(children), 256).alias("digest"), F.sum("records").alias("records"))
        level = materialize(level.select(F.lit(height).alias("level"), F.col("parent").alias("node"), "digest", "records"), "fixity-nodes")
        tree = tree.unionByName(level)
    return tree


def audit_replicas(first: DataFrame, second: DataFrame, offset: str, fields: list[str]) -> DataFrame:
    """``offset, state`` of every record that differs: ``changed``, ``missing`` or ``added`` in the second replica.

    Roots are compared first, then only the children of nodes that differ, so
    equal replicas end after one comparison and a damaged record costs one
    branch. Equal or empty replicas give an empty result. Offsets of several
    records are reported once.
    """
    top = tree_depth([first, second], offset)
    trees = [merkle_tree(replica, offset, fields, top) for replica in (first, second)]
    suspects = None
    for level in range(top, -1, -1):
        a, b = (t.where(F.col("level") == level).select("node", F.col("digest").alias(name)) for t, name in zip(trees, ("a", "b"), strict=True))
        if suspects is not None:
            a, b = (side.withColumn("parent", parent_node(level + 1)).join(suspects, "parent", "left_semi").drop("parent") for side in (a, b))
        differing = a.join(b, "node", "full").where(~F.col("a").eqNullSafe(F.col("b")))
        differing = materialize(differing, "fixity-differences")
        suspects = differing.select(F.col("node").alias("parent"))
        if differing.isEmpty():
            break
    state = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return differing.select(F.col("node").alias("offset"), state.alias("state"))
