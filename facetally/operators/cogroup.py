"""Co-grouping: gather several keyed tables into one row per key with one list per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup(inputs: dict[str, tuple[DataFrame, str, str]], key: str = "key") -> DataFrame:
    """One row per key found in any input; one sorted list per input, empty where absent.

    ``inputs`` maps an output list name to ``(df, key_column, value_column)``. The inputs are
    tagged and unioned, then grouped once: a single shuffle on the key, whatever the number
    of inputs, and no join. A null key forms one group of its own; null values are left out.
    The key keeps its exact value, so keys differing in case or spaces stay apart.
    """
    tagged = None
    names = list(inputs)
    for i, name in enumerate(names):
        df, key_col, value_col = inputs[name]
        part = df.select(
            F.col(key_col).alias(key),
            F.lit(i).alias("_tag"),
            F.col(value_col).alias("_value"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    lists = [
        F.sort_array(
            F.collect_list(F.when(F.col("_tag") == i, F.col("_value")))
        ).alias(name)
        for i, name in enumerate(names)
    ]
    return tagged.groupBy(key).agg(*lists)
