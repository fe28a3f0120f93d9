"""Streaming ingestion of events into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.landing import land
from footfall.jobs.objects import land_objects
from footfall.sources.topic import messages_to_events
from footfall.storage.warehouse import Warehouse
from footfall.streaming.runner import MicroBatch, for_each_batch


def land_messages(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write all messages, even malformed or duplicate ones, to the raw table and route them."""

    def process_batch(batch: MicroBatch) -> None:
        if not warehouse.loads.is_complete(batch.load_id):
            land(warehouse, messages_to_events(batch.rows), batch.load_id)
            warehouse.loads.complete(batch.load_id)

    return for_each_batch(messages, process_batch, checkpoint, every)


def land_arriving_objects(
    warehouse: Warehouse, objects: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest and route each CSV object in a watched folder once, as tracked by the checkpoint."""

    def process_batch(batch: MicroBatch) -> None:
        if not warehouse.loads.is_complete(batch.load_id):
            land_objects(warehouse, batch.rows, batch.load_id, run_id=batch.load_id)
            warehouse.loads.complete(batch.load_id)

    return for_each_batch(objects, process_batch, checkpoint, every)


def store_first_copies(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated messages to ``unique_messages``, however late a duplicate arrives.

    Batches are deduplicated against the table itself, so no separate state accumulates. A duplicate
    has the same broker time as its original, so only keys in the batch's time range are checked.
    """
    table = warehouse["unique_messages"]

    def process_batch(batch: MicroBatch) -> None:
        batch.tidy(table)
        table.write_load(
            table.unseen(batch.rows, batch.load_id).distinct(), batch.load_id
        )

    return for_each_batch(messages, process_batch, checkpoint, every)
