"""Starting streams. Each keeps its progress in a checkpoint folder of its own.

No message is ever too late, so a state store could never forget one. The streams therefore have
none. What they must remember lies in logs that are partitioned by day, and a batch reads only the
days that it touches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from footfall.schemas import MESSAGE_KEY, SEEN_MESSAGES
from footfall.session import releasing_scratch, snapshot
from footfall.sources.topic import messages_to_events
from footfall.storage.compaction import compact
from footfall.storage.table import TableLayout, AppendTable, Table

# A stream is the only writer of its tables, so it merges their small files itself this often.
BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, an unfinished one comes again with the same rows and ids."""

    rows: DataFrame
    number: int
    load_id: str

    def tidy(self, *tables: Table) -> None:
        """Call this before the batch reads any of the tables."""
        if self.number and self.number % BATCHES_PER_COMPACTION == 0:
            for table in tables:
                if table.inner_partitions:
                    compact(table, is_settled=lambda load_id: load_id != self.load_id)

    def first_sightings(self, memory: AppendTable, rows: DataFrame) -> DataFrame:
        """The distinct rows whose key no earlier batch has had. They are added to ``memory``."""
        self.tidy(memory)
        new = snapshot(rows.distinct())
        if not memory.is_new():
            new = snapshot(memory.unseen(new, self.load_id))
        memory.write_load(new, self.load_id)
        return new


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[MicroBatch], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to ``handle``, which must be safe to repeat.

    A batch runs ``every`` so often, such as ``"30 seconds"``. With None, the stream catches up
    with what has arrived and then stops.
    """
    context = stream.sparkSession.sparkContext

    @releasing_scratch()
    def run(rows: DataFrame, number: int) -> None:
        # A new checkpoint counts its batches from 0 again. Its id keeps their loads apart.
        stream_id = context.getLocalProperty("sql.streaming.queryId")
        handle(MicroBatch(rows, number, f"stream-{stream_id}-{number:08d}"))

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def select_unseen_events(
    table: Table, batch: MicroBatch, wanted: Column, columns: Sequence[Column | str]
) -> MicroBatch:
    """The place and ``columns`` of a batch's wanted messages that ``table`` has not had yet."""
    layout = TableLayout(SEEN_MESSAGES, "broker_time", MESSAGE_KEY, daily=True)
    origin = ("source_topic", "source_partition", "source_offset", "received_time")
    place = [
        col(column).alias(name) for column, name in zip(origin, SEEN_MESSAGES.names)
    ]
    events = messages_to_events(batch.rows).filter(wanted).select(*place, *columns)
    memory = AppendTable(table.folder / "_messages", layout)
    return replace(batch, rows=batch.first_sightings(memory, events))
