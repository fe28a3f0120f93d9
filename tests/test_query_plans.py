"""Test query plan optimizations for large tables: scan pruning, early limits and parsing once."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from footfall.jobs.prepare import rebuild_prepared
from footfall.operators import graph, joins
from footfall.plans import dashboards
from footfall.queries import inputs
from footfall.session import configure
from footfall.sources.topic import messages_to_events
from tests.support import NOW


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dashboard_query_prunes_scan_and_pushes_down_filters(
    spark, warehouse, odd_dir, plan_of
):
    rebuild_prepared(warehouse, inputs.valid(spark, odd_dir))
    plan = plan_of(dashboards.ctr_heatmap(warehouse["prepared_events"].read(), NOW))
    assert re.search(r"PartitionFilters: .*event_month#\d+ >= 202506", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time,2025-06-23", plan
    )
    assert "ReadSchema: struct<event_time:timestamp,event_type:string>" in plan


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir, plan_of):
    events = messages_to_events(inputs.table(spark, odd_dir, "kafka_messages"))
    assert (
        plan_of(events.filter("user_id != '' and page_url != ''")).count("from_json")
        == 1
    )


def test_prefilter_broadcasts_keys_only_up_to_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(joins.prefilter(df, spark.range(5)))
    assert "Join" not in plan_of(joins.prefilter(df, spark.range(6)))


def test_graph_propagation_does_not_broadcast(spark, plan_of):
    ring_edges = spark.range(50).selectExpr(
        "id source", "(id + 1) % 50 target", "0.5d weight"
    )
    initial_values = spark.range(50).selectExpr("id node", "double(id) value")
    values = graph.propagate(ring_edges, initial_values, 3)
    assert dict(values.collect()) == {(node + 3) % 50: node / 8 for node in range(50)}
    assert "Broadcast" not in plan_of(values)


def test_group_total_join_splits_skewed_key(spark):
    # Low thresholds make a small dataset behave like a table that is too large to broadcast.
    test_spark = configure(spark.newSession())
    test_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    test_spark.conf.set("spark.sql.shuffle.partitions", 32)
    test_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    test_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    test_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = test_spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )
    totals = joins.with_group_total(
        df.withColumn("text", expr("uuid()")), ["key"], "id", "total"
    )
    rows = totals.withColumn("task", spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows if row.key == 0)
    assert rows_per_task.total() == 20_000 and max(rows_per_task.values()) <= 5_000
