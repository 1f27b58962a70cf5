"""Order rows across the cluster, so that ranks and running values never need one task for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiframe.session import materialize


def in_order(df: DataFrame, *order: Column, name: str = "in-order") -> DataFrame:
    """A written copy of ``df`` sorted by ``order``, with ``slice`` and ``spot``.

    Slices are ranges of the order, numbered upwards; ``spot`` counts the rows of
    a slice from 0. Rows with equal keys share a slice, so the order should
    end in something that tells repeated rows apart.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    # Spark numbers rows by partition in the upper bits and by place in the partition in the lower 33.
    spot = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return materialize(placed.select(*df.columns, F.shiftright("_place", 33).cast("int").alias("slice"), spot.alias("spot")), name)


def rank_in_order(ordered: DataFrame) -> DataFrame:
    """``ordered`` from :func:`in_order` with each row's ``rank`` from 1, instead of its slice and spot."""
    sizes = ordered.groupBy("slice").agg(F.count("*").alias("rows"))
    # One row per slice, so this window and the broadcast stay small at any size.
    before = F.sum("rows").over(Window.orderBy("slice")) - F.col("rows")
    joined = ordered.join(F.broadcast(sizes.select("slice", before.alias("before"))), "slice")
    return joined.withColumn("rank", F.col("before") + F.col("spot") + 1).drop("slice", "spot", "before")


def place_in_group(df: DataFrame, group: str, *order: Column, name: str = "in-groups") -> DataFrame:
    """Rows sorted as by :func:`in_order`, with their ``place`` in their group from 1 and the ``group_size``.

    A group may span many slices; only the first place of each piece is added
    up over the group, so a very large group is never sorted in one task. Rows
    without a group are left out.
    """
    ordered = in_order(df.where(F.col(group).isNotNull()), F.col(group), *order, name=name)
    pieces = ordered.groupBy(group, "slice").agg(F.min("spot").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("slice")) - F.col("rows") - F.col("first")
    pieces = pieces.select(group, "slice", before.alias("before"), F.sum("rows").over(whole).alias("group_size"))
    return ordered.join(pieces, [group, "slice"]).withColumn("place", F.col("before") + F.col("spot") + 1).drop("before")
