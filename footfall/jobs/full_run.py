"""Run the end-to-end pipeline: ingestion, validation, deduplication and marts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from footfall.jobs.intake import load_requests
from footfall.jobs.landing import next_cleaning_timestamp
from footfall.jobs.marts import fill_marts
from footfall.jobs.objects import load_new_objects
from footfall.jobs.prepare import prepare_increment
from footfall.plans.marts import MARTS
from footfall.session import releasing_scratch, run_concurrently
from footfall.sources.bucket import Bucket
from footfall.storage.warehouse import Warehouse
from footfall.streaming.landing import land_messages


@dataclass(frozen=True)
class Inlets:
    """The sources to ingest: HTTP requests, a message stream and buckets."""

    requests: DataFrame | None = None
    messages: DataFrame | None = None
    buckets: Sequence[Bucket] = ()


@releasing_scratch()
def run_all(
    warehouse: Warehouse,
    sources: Inlets,
    run_id: str,
    marts: Iterable[str] = tuple(MARTS),
) -> None:
    """Ingest new data from the sources and process it through to the marts.

    Each stage tracks its own progress and commits it after writing its data, so the run can be
    restarted after a failure at any point.
    """

    def load_messages() -> None:
        checkpoint = warehouse.checkpoint("land-messages")
        land_messages(warehouse, sources.messages, checkpoint).awaitTermination()

    def load_buckets() -> None:
        for bucket in sources.buckets:
            load_new_objects(warehouse, bucket, run_id)

    loads = [load_buckets]
    if sources.requests is not None:
        loads.append(partial(load_requests, warehouse, sources.requests))
    if sources.messages is not None:
        loads.append(load_messages)
    run_concurrently(warehouse.spark, loads)

    # The loads were timestamped by this run's own clock, so no safety lag is needed.
    prepare_increment(
        warehouse, next_cleaning_timestamp(warehouse), safety_lag=timedelta(0)
    )
    events = warehouse["prepared_events"].read()
    invalid = warehouse["invalid_events"].read()
    fill_marts(warehouse, events, invalid, warehouse.clock(), names=marts)
