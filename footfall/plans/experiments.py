"""Analysis of A/B tests randomized by user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    sha2,
    sqrt,
    struct,
    try_divide,
    when,
)

from footfall.functions.measures import (
    distinct_sessions,
    safe_divide,
    row_count,
    type_counts,
)
from footfall.session import materialize

ARMS = ("control", "treatment")
CRITICAL_VALUE = 1.96


def arm(user_id: Column | str, salt: str) -> Column:
    """Assign users 50/50 to control or treatment by hash. Each salt gives a new assignment."""
    return when(sha2(concat(lit(salt), user_id), 256) < "8", ARMS[0]).otherwise(ARMS[1])


def _metrics() -> dict[str, tuple[Column, Column]]:
    """Return the per-user numerator and denominator of each metric."""
    return {
        "ctr": (col("clicks"), col("views")),
        "conversion": (col("purchases"), col("views")),
        "events_per_session": (col("events"), col("sessions")),
        "buyer_share": ((col("purchases") > 0).cast("long"), lit(1).cast("long")),
    }


def compute_ab_test_results(events: DataFrame, salt: str) -> DataFrame:
    """Compute each metric per arm and test the difference at the 5% significance level.

    The randomization unit is the user, not the event, so standard errors use the delta method
    over users. They are null if an arm has fewer than two users or a zero denominator.
    """
    metrics = _metrics()
    agg_exprs = (
        row_count(),
        distinct_sessions(),
        *type_counts("view", "click", "purchase"),
    )
    user_totals = materialize(events.groupBy("user_id").agg(*agg_exprs))
    metric_structs = [
        struct(lit(name).alias("metric"), y.alias("y"), x.alias("x"))
        for name, (y, x) in metrics.items()
    ]
    user_metrics = user_totals.select(
        arm("user_id", salt).alias("arm"), inline(array(*metric_structs))
    )
    keys, user_count = ["metric", "arm"], count("*")
    arm_values = user_metrics.groupBy(*keys).agg(
        safe_divide(F.sum("y"), F.sum("x")).alias("value")
    )
    sum_sq_residuals = F.sum((col("y") - col("value") * col("x")) ** 2)
    variance = try_divide(
        user_count * sum_sq_residuals, (user_count - 1) * F.sum("x") ** 2
    )
    arm_stats = (
        user_metrics.join(broadcast(arm_values), keys)
        .groupBy(*keys, "value")
        .agg(user_count.alias("users"), variance.alias("variance"))
    )

    metric_names = events.sparkSession.range(1).select(
        explode(lit(list(metrics))).alias("metric")
    )
    pivot_cols = [
        coalesce(F.max(when(col("arm") == name, col(stat))), lit(0)).alias(
            f"{name}_{stat}"
        )
        for stat in ("users", "value")
        for name in ARMS
    ]
    std_error = when(count("variance") == len(ARMS), sqrt(F.sum("variance")))
    by_metric = metric_names.join(arm_stats, "metric", "left").groupBy("metric")
    comparison = by_metric.agg(*pivot_cols, std_error.alias("error"))
    difference = col("treatment_value") - col("control_value")
    is_significant = coalesce(
        F.abs(difference) > CRITICAL_VALUE * col("error"), lit(False)
    )
    result_cols = {
        "difference": difference,
        "std_error": col("error"),
        "significant": is_significant,
    }
    return comparison.withColumns(result_cols).drop("error")
