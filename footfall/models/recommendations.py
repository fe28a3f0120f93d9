"""Item-to-item page recommendations based on co-views.

Each item in a user's history is paired with the few items first viewed just before it. This uses
every view of every user while staying linear in the number of views. Users are recommended the
items most similar to those they have viewed, with overall popularity as the fallback.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from footfall.functions.measures import row_count
from footfall.operators.joins import join_summary
from footfall.operators.ranking import top_rows_per_key
from footfall.operators.sequences import with_position
from footfall.session import snapshot

ITEM_PREFIX = "/item/"
RECOMMENDATIONS = 5

# Number of preceding items that each item in a history is paired with, and number of nearest
# neighbours kept per item after aggregating over all users.
CONTEXT_ITEMS = 4
NEIGHBOURS = 20

# A robot may have viewed nearly every item, so limit skew with blocks of about this many rows.
ROWS_PER_BLOCK = 10_000


def item_views(events: DataFrame) -> DataFrame:
    """Return the time of the first view for each user and item page."""
    is_item_view = (col("event_type") == "view") & col("page_path").startswith(
        ITEM_PREFIX
    )
    first_view = F.min("event_time").alias("first_view")
    return events.filter(is_item_view).groupBy("user_id", "page_path").agg(first_view)


def compute_item_neighbours(
    views: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each item's top ``NEIGHBOURS`` items (``other``) and their similarity (``strength``).

    Long histories and popular items are weaker evidence for any one pair, so both are downweighted.
    """
    salt = pmod(xxhash64("page_path"), ceil(col("seen") / ROWS_PER_BLOCK))
    history_window = Window.partitionBy("user_id", salt).orderBy(
        "first_view", "page_path"
    )
    prior_items = collect_list("page_path").over(
        history_window.rowsBetween(-CONTEXT_ITEMS, -1)
    )
    pair_cols = ("page_path", "other")
    reversed_pair = struct(
        col("other").alias("page_path"), col("page_path").alias("other")
    )
    pair_weights = (
        join_summary(views, users, ["user_id"])
        .withColumn("earlier", prior_items)
        .withColumn("other", explode("earlier"))
        .select("seen", inline(array(struct(*pair_cols), reversed_pair)))
        .groupBy(*pair_cols)
        .agg(F.sum(_to_decimal(1 / sqrt("seen"))).alias("tie"))
    )
    nearest = top_rows_per_key(
        pair_weights, ["page_path"], [desc("tie"), "other"], NEIGHBOURS
    )
    strength = _to_decimal(col("tie") / sqrt("viewers")).alias("strength")
    return nearest.join(items, "page_path").select(*pair_cols, strength)


def _to_decimal(weight: Column) -> Column:
    """Cast to decimal so that sums are order-independent and rankings are deterministic."""
    return weight.cast("decimal(18, 8)")


def _candidate_ranks(users: DataFrame, top_n: int) -> DataFrame:
    """Generate the first ``seen + top_n`` ranks per user, of which at least ``top_n`` are unseen."""
    max_rank = col("seen") + top_n
    start = col("start")
    end = least(start + ROWS_PER_BLOCK - 1, max_rank)
    return (
        users.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(ROWS_PER_BLOCK)))
        )
        .repartition(users.sparkSession.sparkContext.defaultParallelism)
        .withColumn("rank", explode(sequence(start, end)))
    )


def recommend(views: DataFrame, top_n: int = RECOMMENDATIONS) -> DataFrame:
    """Recommend ``top_n`` unseen items to each user in ``item_views``, or all if fewer remain."""
    views = snapshot(views)
    users = views.groupBy("user_id").agg(row_count("seen"))
    items = views.groupBy("page_path").agg(row_count("viewers"))
    related = join_summary(
        views, compute_item_neighbours(views, users, items), ["page_path"]
    )

    sort_keys = items.select(
        lit(0).alias("list"), (-col("viewers")).alias("grade"), "page_path"
    )
    ranking = with_position(sort_keys, ["list"], ["grade", "page_path"])
    popular = _candidate_ranks(users, top_n).join(
        ranking.withColumnRenamed("position", "rank"), "rank"
    )
    candidates = (
        related.select("user_id", col("other").alias("page_path"), "strength")
        .unionByName(
            popular.select("user_id", "page_path", "rank"), allowMissingColumns=True
        )
        .groupBy("user_id", "page_path")
        .agg(F.sum("strength").alias("strength"), F.min("rank").alias("rank"))
        .join(views, ["user_id", "page_path"], "left_anti")
    )
    order = [desc_nulls_last("strength"), asc_nulls_last("rank"), "page_path"]
    recommendations = top_rows_per_key(candidates, ["user_id"], order, top_n)
    return recommendations.select("user_id", "position", "page_path")
