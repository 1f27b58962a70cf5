"""Percentile ranks: (rank - 1) / (n - 1), ascending, NULL lowest.

Ties share the lowest rank, NULL rows count in n, and a lone row gets 0, as in
SQL ``percent_rank`` with NULLS FIRST.

A window over a whole load date, or over all history, would sort each ranked
group in one task. Here the distinct values of all metrics are counted and
sorted across the cluster instead, so no group has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiframe.session import materialize


def percentile_rank(df: DataFrame, metrics: Mapping[str, str], by: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every row and one exact percentile rank per entry of ``metrics``.

    ``metrics`` maps an output column to the SQL expression to rank; ``by`` is
    the ranking scope (``[]`` ranks all rows together, NULL is a group of its
    own). Rank all metrics of a table in one call: its rows are written once, with
    only the columns asked for, and read for all of them.

    Each distinct value is counted first, so a value that a third of all rows
    hold costs one row. Counts are then sorted by range partitioning; a value's
    rank is the count before it in its partition plus the totals of earlier ones.

    The joins name their method. Spark judges a written table by its file size, but
    here each row becomes one row per metric, so tables that only look small would
    be broadcast, and pass whole through the driver.
    """
    values = F.array(*[F.expr(value).cast("double") for value in metrics.values()])
    scope = F.struct(*by) if by else F.struct(F.lit(0))
    rows = df.select(*keep, scope.alias("_scope"), values.alias("_values"), F.monotonically_increasing_id().alias("_row"))
    rows = materialize(rows, "rank-values")
    long = rows.select("_row", "_scope", F.posexplode("_values").alias("_metric", "_value"))

    group, place = ["_scope", "_metric"], ["_scope", "_metric", "_part"]
    counts = long.groupBy(*group, "_value").agg(F.count("*").alias("_count"))
    counts = counts.repartitionByRange(*group, "_value").withColumn("_part", F.spark_partition_id())
    counts = materialize(counts, "rank-counts")

    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    parts = counts.groupBy(*place).agg(F.sum("_count").alias("_held"))
    parts = parts.select(
        *place, F.sum("_held").over(Window.partitionBy(*group)).alias("_all"),
        F.coalesce(F.sum("_held").over(before(Window.partitionBy(*group).orderBy("_part"))), F.lit(0)).alias("_earlier"))
    below = F.coalesce(F.sum("_count").over(before(Window.partitionBy(*place).orderBy("_value"))), F.lit(0))
    ranks = counts.withColumn("_below", below).join(parts.hint("merge"), place).select(
        *group, "_value", (F.col("_earlier") + F.col("_below")).alias("_lower"), "_all")

    # NULL is lowest, so its rank is 0 and needs no lookup. Whole numbers go back to the rows, one metric at a time: they
    # take less room than fractions, and no task holds half-filled rows of all metrics. All metrics of a scope share
    # one row count, as NULL counts.
    found = long.where("_value is not null").join(ranks.hint("merge"), [*group, "_value"]).select("_row", "_metric", "_lower", "_all")
    ranked = found.repartition("_row").groupBy("_row").agg(
        F.max("_all").alias("_all"), *[F.max(F.when(F.col("_metric") == i, F.col("_lower"))).alias(name) for i, name in enumerate(metrics)])
    others = F.greatest(ranked["_all"] - 1, F.lit(1))
    return rows.join(ranked.hint("merge"), "_row", "left").select(*keep, *[F.coalesce(ranked[name] / others, F.lit(0.0)).alias(name) for name in metrics])


def pooled_rank_approx(df: DataFrame, value: str, out: str,
                       max_error: float = 0.001) -> DataFrame:
    """Percentile rank over all rows, within ``max_error`` of the exact value.

    A quantile summary of the non-NULL values (about 2 / max_error entries,
    whatever the row count) is built with ``approxQuantile``; each value is
    then located among the summary's distinct values by a binary search
    (``Bucketizer``) to estimate how many rows lie strictly below it. NULL rows
    get exactly 0, equal values get equal ranks, and results lie in [0, 1].
    """
    from pyspark.ml.feature import Bucketizer

    with_v = df.withColumn("_v", F.col(value).cast("double"))
    totals = with_v.agg(F.count(F.lit(1)).alias("n"), F.count("_v").alias("nn")).first()
    n, nn = int(totals["n"]), int(totals["nn"])
    steps = max(int(round(2.0 / max_error)), 2)
    probs = [i / steps for i in range(steps + 1)]
    quantiles = with_v.stat.approxQuantile("_v", probs, max_error / 10.0) if nn else []
    splits = sorted(set(quantiles))
    # For each distinct quantile value: how many quantiles lie strictly below
    # it, and how many lie at or below it.
    below = [sum(1 for q in quantiles if q < s) for s in splits]
    at_or_below = [sum(1 for q in quantiles if q <= s) for s in splits]
    if not splits or n <= 1:
        return with_v.withColumn(out, F.lit(0.0)).drop("_v")
    edges = [float("-inf")] + splits + [float("inf")]
    located = Bucketizer(splits=edges, inputCol="_v", outputCol="_k",
                         handleInvalid="keep").transform(with_v)
    k = F.col("_k").cast("int")
    split_at = F.element_at(F.lit(splits), k)
    lt = F.element_at(F.lit(below), k)
    le = F.element_at(F.lit(at_or_below), k)
    quantiles_below = F.when(k == 0, F.lit(0)).when(F.col("_v") == split_at, lt).otherwise(le)
    frac_below = F.greatest(F.lit(0.0), (quantiles_below - 1).cast("double") / F.lit(float(steps)))
    est = (F.lit(float(n - nn)) + frac_below * F.lit(float(nn))) / F.lit(float(n - 1))
    rank = F.when(F.col("_v").isNull(), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), est)))
    return located.withColumn(out, rank).drop("_v", "_k")
