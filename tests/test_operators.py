"""Compare the operators with window function and pure Python references on skewed data."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from footfall.operators import graph, quantiles
from footfall.operators.ranking import latest_per_key
from footfall.session import configure
from tests import brute_force
from tests.support import NOW, assert_same_rows

KEYS, ORDER = ["key"], ["time", "seq"]
FULL_KEY_WINDOW = "partition by key order by time, seq"


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with tied timestamps and mostly null values, about ten per shuffle partition."""
    test_spark = configure(spark.newSession())
    test_spark.conf.set("spark.sql.shuffle.partitions", 40)
    test_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(7)
    values = [
        (
            rng.choice(["hot"] * 5 + ["a", "b", f"alone-{seq}"]),
            NOW + timedelta(minutes=20 * rng.randrange(90)),
            seq,
            rng.choice(
                [None] * 12 + [0, 1, -70_000, 65_535, 65_536, rng.randrange(10**12)]
            ),
        )
        for seq in range(400)
    ]
    return test_spark.createDataFrame(
        values, "key string, time timestamp, seq long, value long"
    )


def test_keeps_latest_row_per_key(rows):
    latest = rows.withColumn(
        "top", F.max("seq").over(Window.partitionBy("key"))
    ).filter("seq = top")
    assert_same_rows(latest_per_key(rows, KEYS, "seq"), latest.drop("top").collect())


def test_percentiles_are_exact_across_bins(rows):
    non_null_df = rows.dropna()
    values_by_key = defaultdict(list)
    for row in non_null_df.orderBy("value").collect():
        values_by_key[row.key].append(row.value)
    percentiles = (0, 50, 95, 99)
    ranks = {
        f"p{percentile}": quantiles.percent_rank(percentile)
        for percentile in percentiles
    }
    expected = [
        (key, *[values[len(values) * percentile // 100] for percentile in percentiles])
        for key, values in values_by_key.items()
    ]
    counts = quantiles.histogram(non_null_df, KEYS)
    assert_same_rows(quantiles.values_at_ranks(counts, KEYS, ranks), expected)


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = [f"chain-{i}" for i in random.Random(3).sample(range(600), 600)]
    star = ["hub", *(f"ray-{i}" for i in range(300))]
    edges = [
        *zip(chain, chain[1:]),
        *((node, "hub") for node in star),
        ("x", "y"),
        ("y", "x"),
    ]
    labels = graph.connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    components = (
        labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]


def test_page_rank_converges_with_cycles_dangling_and_isolated_nodes(spark):
    weights = {("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 1, ("c", "end"): 9}
    weights |= {(f"n{step}", f"n{step + 1}"): 1 for step in range(25)}
    nodes = sorted({"island", *(node for edge in weights for node in edge)})
    scores = graph.page_rank(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(
            [(*edge, weight) for edge, weight in weights.items()],
            "source string, target string, weight long",
        ),
    )
    assert dict(scores.collect()) == pytest.approx(
        brute_force.page_rank(nodes, weights), rel=1e-3
    )
