"""Mix data sources to target weights by allocating a token budget hierarchically.

Each level of the tree is a column, such as domain, language or source. A node's capacity is the
number of tokens its leaves can supply, so a shortfall is redistributed to siblings first and
propagates to an ancestor only when they are also at capacity. Each leaf then samples its documents
in epochs, each with its own seeded order, until its budget is exhausted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.documents import document_key, pack_columns, unpack_columns
from footfall.llm.runtime import materialize

# With typical name lengths, this many leaves make a broadcast of about 20 MB.
MAX_BROADCAST_LEAVES = 100_000

# A leaf's last epoch is aggregated into 256 hash buckets, and the bucket containing the cutoff into
# 256 more. Only the documents in one such sub-bucket need to be sorted.
STRATUM_BITS = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` has one entry per level, in top-down order, keyed by column name. Each entry sets
    node weights relative to siblings, by node name or by full path tuple, which takes precedence.
    Unlisted nodes get ``default_weight``, null names are treated as empty strings, and a weight of
    0 excludes a node. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all
    input tokens.
    """

    weights: Mapping[str, Mapping[str | tuple[str, ...], float]]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def path(self) -> Column:
        names = (coalesce(col(level).cast("string"), lit("")) for level in self.weights)
        return array(*names)

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node at the given 1-based depth of ``path``."""
        level_weights = list(self.weights.values())[depth - 1]
        lookups = []
        for key_type, node in (
            (tuple, F.slice("path", 1, depth)),
            (str, col("path")[depth - 1]),
        ):
            entries = [
                lit(item)
                for key, weight in level_weights.items()
                if isinstance(key, key_type)
                for item in (list(key) if key_type is tuple else key, float(weight))
            ]
            if entries:
                lookups.append(create_map(*entries)[node])
        return coalesce(*lookups, lit(float(self.default_weight)))


def allocate_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's token ``supply`` and ``budget`` from rows of ``path`` and ``tokens``.

    Budgets are integers that sum to the total budget, unless it exceeds the combined capacity.
    """
    leaf_totals = materialize(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("supply"))
    )
    total = config.total_tokens
    if total is None:
        total = round(
            config.corpus_share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)
        )
    depths = range(1, len(config.weights) + 1)
    leaves = leaf_totals.filter(
        least(col("supply"), *map(config.weight_at, depths)) > 0
    )

    budgets = None
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", config.weight_at(depth))
        )
        if budgets is None:
            nodes = nodes.withColumn("pool", lit(total).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "pool"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``pool`` by weight, capping each node at its ``capacity``.

    Uses water-filling: nodes saturate in order of capacity / weight. Assuming that all earlier
    nodes are saturated gives a candidate level (tokens per unit weight) for the rest, and the
    highest candidate is the actual level.
    """
    capacity, weight, pool, full = map(col, ("capacity", "weight", "pool", "full"))
    siblings = Window.partitionBy("parent")
    fill_order = siblings.orderBy(capacity / weight, "path")
    cumulative = fill_order.rowsBetween(Window.unboundedPreceding, 0)
    reverse_order = siblings.orderBy((capacity / weight).desc(), desc("path"))
    level = (pool - F.sum(capacity).over(cumulative) + capacity) / F.sum(weight).over(
        reverse_order
    )

    # Round the running total instead of each share so that no tokens are lost to rounding.
    remaining_budget = pool - F.sum(when(full, capacity).otherwise(0)).over(siblings)
    cumulative_fraction = try_divide("open_weight", F.max("open_weight").over(siblings))
    share = col("handed_out") - lag("handed_out", default=0).over(fill_order)
    return (
        nodes.withColumn("level", level)
        .withColumn("full", capacity <= weight * F.max("level").over(siblings))
        .withColumn(
            "open_weight", F.sum(when(full, 0).otherwise(weight)).over(cumulative)
        )
        .withColumn(
            "handed_out", F.round(remaining_budget * cumulative_fraction).cast("long")
        )
        .select(
            "path",
            when(full, capacity).otherwise(least(share, capacity)).alias("budget"),
        )
    )


def sample_mixture(
    docs: DataFrame, tokens: Column | str, config: MixtureConfig
) -> DataFrame:
    """Return one row per document for each 0-based ``epoch`` in which it is sampled.

    A leaf includes every document that starts within its budget, so it overshoots by less than one
    document. Duplicate rows share a sort key and count as one long document. Rows with null or
    non-positive ``tokens`` are never sampled. The sample depends on IDs, texts and the seed, not on
    partitioning. The documents are shuffled only if there are too many leaves to broadcast.
    """
    num_tokens = coalesce(tokens, lit(0)).cast("long")
    packed = pack_columns(
        docs, key=document_key(), path=config.path(), tokens=num_tokens
    )
    packed = packed.filter(col("tokens") > 0)
    token_counts = materialize(packed.select("key", "path", "tokens"))
    budget, supply = col("budget"), col("supply")
    epoch_plan = materialize(
        allocate_leaf_budgets(token_counts, config).select(
            "path",
            call_function("div", budget, supply).alias("whole_epochs"),
            (budget % supply).alias("rest"),
        )
    )
    maybe_broadcast = (
        broadcast if epoch_plan.count() <= MAX_BROADCAST_LEAVES else lambda df: df
    )

    sort_key = xxhash64(lit(config.seed), "whole_epochs", "key")
    hashed = token_counts.join(maybe_broadcast(epoch_plan), "path").withColumn(
        "lot", sort_key
    )
    for bits in (STRATUM_BITS, 2 * STRATUM_BITS):
        hashed = hashed.withColumn("stratum", shiftright("lot", 64 - bits))
        hashed = materialize(
            hashed.drop("rest").join(
                maybe_broadcast(_find_budget_cutoff(hashed, "stratum")),
                ["path", "stratum"],
            )
        )
    cutoffs = epoch_plan.join(
        _find_budget_cutoff(hashed, "lot").drop("rest"), "path", "left"
    )

    num_epochs = col("whole_epochs") + when(sort_key <= col("lot"), 1).otherwise(0)
    sampled = packed.join(maybe_broadcast(cutoffs), "path").filter(num_epochs > 0)
    exploded = sampled.withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
    return unpack_columns(exploded, epoch=col("epoch").cast("int"))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf exhausts its remaining budget, ``rest``.

    In the output, ``rest`` is the budget left just before that value.
    """
    consumed = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    return (
        df.groupBy("path", "rest", order_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("rest", col("rest") - consumed)
        .filter(col("rest").between(1, col("tokens")))
        .drop("tokens")
    )
