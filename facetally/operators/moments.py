"""Statistics that are kept up to date batch by batch, without reading earlier rows again.

A column's moments are its count, mean and sums of powers of the distances from the mean. The moments
of two sets of rows give those of both together, so a stored profile and a new batch's moments make
the new profile. Unlike sums of powers of the values, they lose no digits where the mean is far from 0.

A median has no such form; :func:`facetally.operators.stats.column_profile` reads all rows for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.sinks.writers import write_batch


def spread(x: str | Column, n: Column) -> Column:
    """The sum of squared distances from the mean; 0 without values."""
    return F.coalesce(F.var_pop(x) * n, F.lit(0.0))


def batch_moments(rows: DataFrame, columns: list[str], against: str) -> DataFrame:
    """One row for each column: its own moments, and those of its pairs with ``against``.

    Nulls are ignored; a pair needs both values. All columns are aggregated in one pass.
    """
    aggs = []
    for name in columns:
        x, y = F.col(against).cast("double"), F.col(name).cast("double")
        x, paired = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        n, pairs = F.count(y).cast("double"), F.count(paired).cast("double")
        m2 = spread(y, n)
        aggs.append(
            F.struct(
                F.lit(name).alias("column"), n.alias("n"), F.coalesce(F.avg(y), F.lit(0.0)).alias("mean"), m2.alias("m2"),
                # Both are null or NaN where all values are equal.
                F.when(m2 > 0, F.skewness(y) * F.pow(m2, 1.5) / F.sqrt(n)).otherwise(0.0).alias("m3"),
                F.when(m2 > 0, (F.kurtosis(y) + 3) * m2 * m2 / n).otherwise(0.0).alias("m4"),
                F.min(y).alias("low"), F.max(y).alias("high"),
                pairs.alias("pairs"), F.coalesce(F.avg(x), F.lit(0.0)).alias("x_mean"),
                F.coalesce(F.avg(paired), F.lit(0.0)).alias("y_mean"), spread(x, pairs).alias("xx"),
                spread(paired, pairs).alias("yy"), F.coalesce(F.covar_pop(x, paired) * pairs, F.lit(0.0)).alias("xy"),
                F.min(x).alias("x_low"), F.max(x).alias("x_high"), F.min(paired).alias("y_low"), F.max(paired).alias("y_high"),
            )
        )
    return rows.agg(F.array(*aggs).alias("moments")).select(F.inline("moments"))


def merge_moments(a: DataFrame, b: DataFrame) -> DataFrame:
    """The moments of both sets of rows together."""
    both = a.select("column", F.struct(*a.columns).alias("a")).join(b.select("column", F.struct(*b.columns).alias("b")), "column")

    def of(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    def mean(name: str, count: str) -> tuple[Column, Column]:
        """The common mean, and how far apart the two means are."""
        (n, m), (p, q) = of(count), of(name)
        return F.when(n + m > 0, p + (q - p) * m / (n + m)).otherwise(0.0), q - p

    def product(name: str, d: Column, e: Column, count: str) -> Column:
        (n, m), (p, q) = of(count), of(name)
        return p + q + F.when(n + m > 0, d * e * n * m / (n + m)).otherwise(0.0)

    (n, m), (p2, q2), (p3, q3), (p4, q4) = of("n"), of("m2"), of("m3"), of("m4")
    total, (middle, d) = n + m, mean("mean", "n")
    third = p3 + q3 + d**3 * n * m * (n - m) / total**2 + 3 * d * (n * q2 - m * p2) / total
    fourth = (
        p4 + q4 + d**4 * n * m * (n * n - n * m + m * m) / total**3
        + 6 * d**2 * (n * n * q2 + m * m * p2) / total**2 + 4 * d * (n * q3 - m * p3) / total
    )
    (x_mean, dx), (y_mean, dy) = mean("x_mean", "pairs"), mean("y_mean", "pairs")
    pairs = of("pairs")
    merged = {
        "n": total, "mean": middle, "m2": product("m2", d, d, "n"),
        "m3": F.when(total > 0, third).otherwise(0.0), "m4": F.when(total > 0, fourth).otherwise(0.0),
        "low": F.least(*of("low")), "high": F.greatest(*of("high")), "pairs": pairs[0] + pairs[1],
        "x_mean": x_mean, "y_mean": y_mean, "xx": product("xx", dx, dx, "pairs"), "yy": product("yy", dy, dy, "pairs"),
        "xy": product("xy", dx, dy, "pairs"), "x_low": F.least(*of("x_low")), "x_high": F.greatest(*of("x_high")),
        "y_low": F.least(*of("y_low")), "y_high": F.greatest(*of("y_high")),
    }
    return both.select("column", *[value.alias(name) for name, value in merged.items()])


def update_profile(
    batch: DataFrame, table: str, batch_id: int, previous: int | None, columns: list[str], against: str
) -> DataFrame:
    """Store the moments of all rows up to this batch, from those stored for the ``previous`` one.

    A batch that runs again replaces its own profile and counts once.
    """
    moments = batch_moments(batch, columns, against)
    if previous is not None:
        stored = batch.sparkSession.read.schema(moments.schema).parquet(f"{table}/batch_id={previous}")
        moments = merge_moments(stored, moments)
    return batch.sparkSession.read.schema(moments.schema).parquet(write_batch(moments.coalesce(1), table, batch_id))


def describe() -> list[Column]:
    """The statistics that moments stand for.

    All are null without values. Kurtosis is Pearson's; it and the correlation are null where all
    values are equal.
    """
    n, pairs = F.col("n"), F.col("pairs")
    varies = F.col("low") < F.col("high")
    both_vary = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    return [
        n.cast("long").alias("count"),
        F.when(n > 0, F.col("mean")).alias("mean"),
        F.when(n > 0, F.when(varies, F.sqrt(F.col("m2") / n)).otherwise(0.0)).alias("stddev"),
        F.when(varies & (F.col("m2") > 0), n * F.col("m4") / (F.col("m2") * F.col("m2"))).alias("kurtosis"),
        F.when(pairs > 0, F.col("xy") / pairs).alias("covariance"),
        F.when(both_vary, F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"),
    ]
