"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    count,
    lit,
    shiftright,
    when,
)

type Rank = Callable[[Column], Column]

BIN_BITS = 16


def percent_rank(percent: int) -> Rank:
    """Return the 0-based rank function ``floor(n * percent / 100)``; 50 gives the upper median."""
    return lambda n: call_function("div", n * percent, lit(100))


def lower_median_rank(n: Column) -> Column:
    return call_function("div", n - 1, lit(2))


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each integer ``value`` per group, as ``weight``."""
    return df.groupBy(*keys, "value").agg(count("*").alias("weight"))


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per ``histogram`` group, with the value at each named ascending rank.

    Values are grouped into bins of width 2**BIN_BITS. Cumulative bin counts locate the target
    ranks, and only those bins are sorted. No task sorts more than one bin or one list of bins.
    ``counts`` is read twice, so materialize it.
    """
    binned = counts.withColumn("bin", shiftright("value", BIN_BITS))
    group_window = Window.partitionBy(*keys)
    bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("bin")) - col("size")
        )
        .withColumn("n", F.sum("size").over(group_window))
    )
    targets = {name: rank(col("n")) for name, rank in ranks.items()}
    in_bin = [
        (rank - col("before")).between(0, col("size") - 1) for rank in targets.values()
    ]
    candidates = binned.join(
        bins.filter(array_contains(array(*in_bin), True)), [*keys, "bin"]
    )
    running_count = F.sum("weight").over(
        Window.partitionBy(*keys, "bin").orderBy("value")
    )
    return (
        candidates.withColumn("reached", col("before") + running_count)
        .groupBy(*keys)
        .agg(
            *[
                F.min(when(col("reached") > rank, col("value"))).alias(name)
                for name, rank in targets.items()
            ]
        )
    )
