"""Mix sources to target weights by hash-random order, distributed prefix sums and exact cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiframe.llm.rows import SPACE, without
from equiframe.session import materialize

ADDED = ("size", "source_size", "target", "copies", "taken")
ROWS_PER_RANGE = 8192


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^" + SPACE[1:-1] + "]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Each source's target, from one row ``source, source_size`` per source.

    Sources in code-point order (null last) take ``weights`` in turn and share
    the total size by weight. No target passes ``max_repeats`` times its source;
    what is cut off goes to the others by weight. That fixed point is
    ``min(cap, weight * level)``, and the level is the greatest of the levels
    found when the sources that fill up first are taken out one after another.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fills.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    levelled = ranked.withColumn("level", left / weight_left)
    return levelled.select("source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def plan_mix(keyed: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """What to take from each source: whole epochs, and the key up to which one more epoch runs.

    ``keyed`` has ``source, size, order_key``. The keys are hashes, so equal key
    ranges hold about equal numbers of rows. Prefix sums run over the ranges of
    a source first; only the range that holds the cut is then sorted by row, so
    no task ever orders a whole source. A row is taken if most of it lies before
    the cut.
    """
    per_source = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    per_source = materialize(per_source, "mix-sources")
    largest = per_source.agg(F.max("rows")).first()[0] or 0
    bits = max(1, (largest // ROWS_PER_RANGE).bit_length())
    targets = source_targets(per_source.drop("rows"), weights, max_repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("long"))
    targets = materialize(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    ranged = keyed.withColumn("key_range", F.shiftright("order_key", 64 - bits))
    along = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("before", F.sum("range_size").over(along) - F.col("range_size"))
    t = targets.select(F.col("source").alias("t_source"), "rest")
    cut = ranges.join(t, F.col("source").eqNullSafe(F.col("t_source")))
    cut = cut.where("before < rest and rest <= before + range_size").select("t_source", F.col("key_range").alias("t_range"), "before", "rest")

    rows = ranged.join(cut, F.col("source").eqNullSafe(F.col("t_source")) & (F.col("key_range") == F.col("t_range")))
    in_range = Window.partitionBy("source").orderBy("order_key").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("middle", F.col("before") + F.sum("size").over(in_range) - F.col("size") / 2)
    rows = rows.groupBy("t_source").agg(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("order_key"))).alias("in_key"), F.min("order_key").alias("first_key"))
    # Where no row of the range is taken, the cut lies just before its first row.
    rows = rows.select("t_source", F.coalesce("in_key", F.col("first_key") - 1).alias("cut_key"))
    plan = targets.join(rows, F.col("source").eqNullSafe(F.col("t_source")), "left")
    return materialize(plan.select("source", "source_size", "target", "epochs", "cut_key"), "mix-plan")


def with_order(docs: DataFrame, text: str, row_id: str, source: str, seed: int) -> DataFrame:
    return without(docs, "size", "order_key").withColumns({
        "size": word_count(F.col(text)), "order_key": F.xxhash64(F.lit(seed), F.col(row_id), F.col(text))})


def apply_mix(keyed: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Add ``source_size, target, copies, taken`` to keyed rows; no row leaves its partition for it."""
    plan = plan.withColumnRenamed("source", "_mix_source")
    joined = without(keyed, *ADDED[1:]).join(plan, F.col(source).eqNullSafe(F.col("_mix_source")), "left")
    copies = F.col("epochs") + F.coalesce(F.col("order_key") <= F.col("cut_key"), F.lit(False)).cast("long")
    joined = joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    return joined.drop("_mix_source", "epochs", "cut_key", "order_key")


def mix_sources(docs: DataFrame, text: str = "text", row_id: str = "doc_id", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Every document with the number of copies that the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (words times copies); columns of these names are replaced. Null and empty
    texts have size 0. Rows without a source form a source of their own. Rows
    repeated in full share a key and are taken or left together. The order
    depends only on the seed, the id and the text, so reruns agree. An empty
    table gives an empty result.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *[F.col(c).alias(n) for c, n in ((row_id, "id"), (text, "text"), (source, "source"))])
    keyed = with_order(rows, "text", "id", "source", seed).drop("id", "text")
    mixed = apply_mix(keyed, plan_mix(materialize(keyed.drop("doc"), "mix-keys"), weights, max_repeats))
    return mixed.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ADDED], *ADDED)
