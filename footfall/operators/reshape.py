"""Helpers to union, unpivot, explode and repartition DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    posexplode_outer,
    struct,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_dimensions(
    df: DataFrame, members: Mapping[str, Column], *keep_cols: str | Column
) -> DataFrame:
    """Explode each row into one row per ``dimension`` with its ``member``, in a single scan."""
    pairs = [
        struct(lit(dimension).alias("dimension"), member.alias("member"))
        for dimension, member in members.items()
    ]
    return df.select(inline(array(*pairs)), *keep_cols)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive parsing if there are fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= parallelism else df.repartition(parallelism)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from evaluating it again."""
    return df.select("*", explode(array(expr)).alias(name))


def explode_positions(
    df: DataFrame, array_col: Column, name: str, *keep_cols: str
) -> DataFrame:
    """Explode an expensive array into one row per element, with a 0-based ``pos``.

    A plain explode makes Spark filter out empty arrays first, which evaluates each array twice.
    """
    exploded = df.select(*keep_cols, posexplode_outer(array_col).alias("pos", name))
    return exploded.filter(col("pos").isNotNull())
