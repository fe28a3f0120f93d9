"""Consume the event topic as a named consumer group, resuming from its committed offsets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, map_from_arrays
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.landing import land
from footfall.periods import MICROSECOND
from footfall.plans.monitoring import latest_commit
from footfall.session import snapshot
from footfall.sources.topic import messages_to_events
from footfall.storage.files import Folder, escape_glob
from footfall.storage.warehouse import Warehouse
from footfall.streaming.runner import MicroBatch, for_each_batch


@dataclass(frozen=True)
class ConsumerGroup:
    """A Kafka consumer group. ``start_offsets`` overrides its committed offsets per partition."""

    name: str
    topic: str
    start_offsets: Mapping[int, int] = field(default_factory=dict)


def lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    """Return the offset for a row's ``kafka_partition``, or null. Each partition has one entry."""
    arrays = [
        lit(list(values)).cast("array<long>") for values in (offsets, offsets.values())
    ]
    return map_from_arrays(*arrays)[col("kafka_partition")]


def get_committed_offsets(commits: DataFrame, group: ConsumerGroup) -> DataFrame:
    matches_group = (col("consumer_group") == group.name) & (
        col("topic") == group.topic
    )
    latest = (
        commits.filter(matches_group)
        .groupBy("kafka_partition")
        .agg(latest_commit().alias("latest"))
    )
    return latest.select("kafka_partition", "latest.*")


def _commit_offsets(
    warehouse: Warehouse,
    group: ConsumerGroup,
    partitions: DataFrame,
    offset: Column,
    load_id: str,
) -> None:
    """Commit offsets as the group's latest, even if clock skew future-dated an earlier commit."""
    commit_log = warehouse["offset_commits"]
    previous_commits = snapshot(
        get_committed_offsets(commit_log.read_others(load_id), group)
    )
    min_commit_time = col("commit_time") + lit(MICROSECOND)
    commits = partitions.join(previous_commits, "kafka_partition", "left").withColumns(
        {
            "consumer_group": lit(group.name),
            "topic": lit(group.topic),
            "committed_offset": offset,
            "commit_time": greatest(lit(warehouse.clock()), min_commit_time),
        }
    )
    commit_log.write_load(commits, load_id)


def resolve_start_offsets(
    warehouse: Warehouse, group: ConsumerGroup, checkpoint: str
) -> dict[int, int]:
    """Return this checkpoint's starting offset for each partition that has one.

    The offsets are resolved on the first run and saved in the checkpoint. Later runs must not start
    from offsets committed since then, because an archive is not necessarily ordered by offset.
    """
    spark = warehouse.spark
    offsets_dir = Folder(spark, checkpoint) / "start_offsets"
    if not (offsets_dir / "_SUCCESS").exists():
        if group.start_offsets:
            partition_ids = explode(lit(list(group.start_offsets)).cast("array<long>"))
            partitions = spark.range(1).select(partition_ids.alias("kafka_partition"))
            load_id = warehouse.loads.next_id("seek")
            _commit_offsets(
                warehouse,
                group,
                partitions,
                lookup_partition_offset(group.start_offsets),
                load_id,
            )
            warehouse.loads.complete(load_id)
        committed = get_committed_offsets(warehouse["offset_commits"].read(), group)
        committed.drop("commit_time").write.parquet(offsets_dir.uri, "append")
    return dict(spark.read.parquet(escape_glob(offsets_dir.uri)).collect())


def land_backlog(
    warehouse: Warehouse,
    group: ConsumerGroup,
    messages: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest and route messages from the group's starting offsets, and commit its next offsets.

    A partition without a starting offset is read from its earliest message. Offsets are committed
    to ``offset_commits`` only after their rows are written, and never decrease.
    """
    offset = col("kafka_offset")
    start = lookup_partition_offset(resolve_start_offsets(warehouse, group, checkpoint))
    is_backlog = (col("topic") == group.topic) & (offset >= coalesce(start, offset))

    def process_batch(batch: MicroBatch) -> None:
        if warehouse.loads.is_complete(batch.load_id):
            return
        land(warehouse, messages_to_events(batch.rows), batch.load_id)
        next_offsets = (
            warehouse["raw_events"]
            .read_load(batch.load_id)
            .groupBy(col("source_partition").alias("kafka_partition"))
            .agg((F.max("source_offset") + 1).alias("reached"))
        )
        _commit_offsets(
            warehouse,
            group,
            next_offsets,
            greatest("reached", "committed_offset"),
            batch.load_id,
        )
        warehouse.loads.complete(batch.load_id)

    return for_each_batch(messages.filter(is_backlog), process_batch, checkpoint, every)
