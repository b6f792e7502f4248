"""Descriptive statistics of numeric columns, optionally per group.

All statistics are population forms: the standard deviation and covariance divide by the
count, kurtosis is Pearson's (not excess), and the median is the true median (the mean of the
two middle values for an even count). Every column becomes one output row, so the profile of
many columns is one unpivot and one aggregation; medians need a second pass over the values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetally.session import materialize


def _join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality (a null group is a group), keeping the left keys."""
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)], F.lit(True))
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def exact_median(df: DataFrame, value: str, group_by=()) -> DataFrame:
    """The true median of ``value`` per group, computed without gathering a group in one task.

    Values are first counted per (group, distinct value). That table is range-partitioned by
    (group, value), so one large group is split over many tasks by value; each task sums its
    counts in value order, the per-task totals (one row per task and group) give each task's
    starting rank, and the rows holding the middle rank or ranks give the median (the mean of
    the two middle values for an even count). Nulls are ignored; a group without values gets
    no row. Memory per task is bounded by its range partition, not by the group.

    The ranges are sampled and could differ if computed twice, so the partitioned counts are
    written once and all ranks are taken from the stored rows.
    """
    keys = list(group_by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(*keys, value).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "median-counts")
    local = ranged.withColumn(
        "_cum",
        F.sum("_c").over(Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = local.groupBy("_pid", *keys).agg(F.sum("_c").alias("_ptotal"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *keys,
        F.coalesce(F.sum("_ptotal").over(before), F.lit(0)).alias("_offset"),
        F.sum("_ptotal").over(Window.partitionBy(*keys)).alias("_n"),
    )
    joined = _join_on_keys(local, offsets, ["_pid", *keys])
    ranked = joined.select(
        *keys, F.col(value).alias("_v"), (F.col("_offset") + F.col("_cum")).alias("_hi"), "_c", "_n",
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.ceil((F.col("_n") + 1) / 2)

    def holds(rank: Column) -> Column:
        return (F.col("_hi") - F.col("_c") < rank) & (rank <= F.col("_hi"))

    middle = ranked.where(holds(lo_rank) | holds(hi_rank))
    return middle.groupBy(*keys).agg(
        ((F.max(F.when(holds(lo_rank), F.col("_v").cast("double"))) + F.max(F.when(holds(hi_rank), F.col("_v").cast("double"))))
         / F.lit(2.0)).alias("median")
    )


def column_profile(
    df: DataFrame, columns, group_by=(), column_name: str = "column"
) -> DataFrame:
    """count, mean, median, stddev (population) and kurtosis (Pearson) per column and group.

    Nulls are ignored. Kurtosis is null when the deviation is 0; all but ``count`` are null
    when there are no values. ``median`` is exact and distributed (:func:`exact_median`);
    the other statistics are combined map-side in one aggregate.
    """
    group_by = list(group_by)
    long = df.select(
        *group_by,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias(column_name), F.col(c).cast("double").alias("_x"))
                    for c in columns
                ]
            )
        ),
    )
    sd = F.stddev_pop("_x")
    agg = long.groupBy(*group_by, column_name).agg(
        F.count("_x").alias("count"),
        F.avg("_x").alias("mean"),
        sd.alias("stddev"),
        F.kurtosis("_x").alias("_excess"),
    )
    keys = [*group_by, column_name]
    joined = _join_on_keys(agg, exact_median(long, "_x", keys), keys, "left")
    return joined.select(
        *keys,
        "count",
        "mean",
        "median",
        "stddev",
        F.when(F.col("stddev") != 0, F.col("_excess") + F.lit(3.0)).alias("kurtosis"),
    )


def pair_profile(df: DataFrame, x: str, ys, group_by=(), y_name: str = "y_column") -> DataFrame:
    """Paired statistics of ``x`` against each of ``ys`` over rows where both are non-null.

    count, mean_x, mean_y, stddev_x, stddev_y (population), covariance (population) and
    correlation = covariance / (stddev_x * stddev_y), null when either deviation is 0.
    With a single ``ys`` column given as a string, no ``y_name`` column is added.
    """
    single = isinstance(ys, str)
    ys = [ys] if single else list(ys)
    group_by = list(group_by)
    pairs = F.array(
        *[
            F.struct(F.lit(y).alias(y_name), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
            for y in ys
        ]
    )
    long = df.select(*group_by, F.inline(pairs)).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    keys = group_by if single else group_by + [y_name]
    agg = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("_x").alias("mean_x"),
        F.avg("_y").alias("mean_y"),
        F.stddev_pop("_x").alias("stddev_x"),
        F.stddev_pop("_y").alias("stddev_y"),
        F.covar_pop("_x", "_y").alias("covariance"),
    )
    corr = F.when(
        (F.col("stddev_x") != 0) & (F.col("stddev_y") != 0),
        F.col("covariance") / (F.col("stddev_x") * F.col("stddev_y")),
    )
    return agg.select(*keys, "count", "mean_x", "mean_y", "stddev_x", "stddev_y", "covariance", corr.alias("correlation"))


def sorted_values(df: DataFrame, column: str) -> DataFrame:
    """Every non-null value of ``column`` in ascending order, duplicates kept.

    A range-partitioned global sort: Spark samples the column to pick partition bounds, so
    the sort spreads over all tasks instead of one.
    """
    return df.select(column).where(F.col(column).isNotNull()).orderBy(F.col(column).asc())
