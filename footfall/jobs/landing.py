"""Write a load of events to the raw table and route them to the valid and invalid tables.

Writes are idempotent: each overwrites the rows of its own load. Retrying a load after a failure
at any step leaves the raw, valid and invalid tables consistent and adds no duplicates.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from footfall.functions.events import is_invalid, is_valid
from footfall.jobs.prepare import PREPARE_JOB
from footfall.periods import EPOCH, FAR_FUTURE, MICROSECOND, get_time_range
from footfall.plans import routing
from footfall.session import materialize, run_concurrently, snapshot
from footfall.storage.bookkeeping import IMPORT_LOAD
from footfall.storage.compaction import COMPACTED
from footfall.storage.table import find_dense_periods
from footfall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Bit layout of ingest_seq, high to low: block number, row index within the write task, task ID.
BLOCK_BITS = 40
_TASK_BITS = 16
_SPARK_ROW_BITS = 33


@dataclass(frozen=True)
class RouteCounts:
    valid: int
    invalid: int


def _write_with_ingest_seq(
    warehouse: Warehouse, events: DataFrame, load_id: str
) -> None:
    """Write raw events with a unique, non-contiguous ``ingest_seq`` above all earlier loads.

    One block fits millions of rows in each of 65,536 tasks. A load that exceeds either limit is
    rewritten with as many blocks as it needs.
    """
    raw = warehouse["raw_events"]
    max_tasks = 1 << _TASK_BITS
    num_blocks = 1
    task_id = spark_partition_id()
    row_index = monotonically_increasing_id() % (1 << _SPARK_ROW_BITS)
    while True:
        base_seq = warehouse.loads.reserve_block(num_blocks) << BLOCK_BITS
        ingest_seq = when(
            task_id < max_tasks, base_seq + row_index * max_tasks + task_id
        )
        raw.write_load(events, load_id, numbered={"ingest_seq": ingest_seq})
        null_count_expr = count_if(col("ingest_seq").isNull())
        max_seq, null_count = (
            raw.read_load(load_id).agg(F.max("ingest_seq"), null_count_expr).first()
        )
        required_blocks = (((max_seq or base_seq) - base_seq) >> BLOCK_BITS) + 1
        if required_blocks <= num_blocks and not null_count:
            return
        max_tasks, num_blocks = (
            (16 * max_tasks, 16 * required_blocks)
            if null_count
            else (max_tasks, 2 * required_blocks)
        )


def next_cleaning_timestamp(warehouse: Warehouse) -> datetime:
    """Return the ``cleaned_time`` for new valid rows: now, but always after the prepare watermark."""
    watermark = warehouse.state.find(PREPARE_JOB)
    now = warehouse.clock()
    return max(now, watermark + MICROSECOND) if watermark else now


def _reserve_cleaning_timestamp(warehouse: Warehouse, load_id: str) -> Column:
    """Reserve a ``cleaned_time`` that the watermark will not pass until the load completes."""
    timestamp = next_cleaning_timestamp(warehouse)
    warehouse.loads.begin(load_id, timestamp)
    return lit(timestamp)


def route(
    warehouse: Warehouse,
    raw: DataFrame,
    load_id: str,
    bulk: Mapping[str, Column] | None = None,
) -> RouteCounts:
    """Write each raw row to the valid or quarantine table, and return both row counts.

    ``cleaned_time`` is the received time for imported rows and the current time otherwise.
    ``bulk`` optionally maps each table to a predicate for rows that need no shuffle before writing.
    """

    def write_and_count(name: str, df: DataFrame, repartition: bool = True) -> int:
        table = warehouse[name]
        table.write_load(
            df, load_id, repartition, bulk=bulk[name] if bulk else is_import
        )
        return table.read_load(load_id).count()

    is_import = load_id == IMPORT_LOAD
    cleaned_time = (
        None if is_import else _reserve_cleaning_timestamp(warehouse, load_id)
    )
    writes = [
        partial(
            write_and_count,
            "valid_events",
            routing.valid_events(raw, cleaned_time),
            repartition=is_import,
        ),
        partial(write_and_count, "invalid_events", routing.invalid_events(raw)),
    ]
    counts = RouteCounts(*run_concurrently(warehouse.spark, writes))
    log.info(
        "load %s: %d valid and %d invalid rows", load_id, counts.valid, counts.invalid
    )
    return counts


def land(warehouse: Warehouse, events: DataFrame, load_id: str) -> RouteCounts:
    """Write source events to the raw table and route them. The caller marks the load complete."""
    _write_with_ingest_seq(warehouse, events, load_id)
    return route(warehouse, warehouse["raw_events"].read_load(load_id), load_id)


def _dense_month_filters(warehouse: Warehouse, raw: DataFrame) -> dict[str, Column]:
    """Return a predicate per import target for rows in dense months, which need no shuffle."""
    filters = {
        "raw_events": lit(True),
        "valid_events": is_valid(),
        "invalid_events": is_invalid(),
    }
    layouts = {name: warehouse[name].layout for name in filters}
    months = {
        name: when(filters[name], layout.period()) for name, layout in layouts.items()
    }
    dense_months = find_dense_periods(raw, months)
    return {
        name: layout.lies_in(dense_months[name]) for name, layout in layouts.items()
    }


def import_raw(warehouse: Warehouse, raw: DataFrame) -> RouteCounts:
    """Bootstrap a warehouse from an existing raw table, preserving each row's ``ingest_seq``."""
    if warehouse["raw_events"].read_load(COMPACTED).inputFiles():
        raise ValueError(
            "the raw table has been compacted, so a second import would double it"
        )
    time_bounds = array(F.min("received_time"), F.max("received_time")).alias("stamps")
    stats = snapshot(raw.agg(F.max("ingest_seq").alias("highest"), time_bounds))
    (max_seq,) = stats.select("highest").first()
    # Later loads must get higher sequence numbers than the imported rows.
    warehouse.loads.reserve_block((max_seq or 0) >> BLOCK_BITS)
    # Imports span many timestamps: the min holds back the watermark, the max keeps the load visible.
    if time_range := get_time_range(
        stats.select(explode("stamps").alias("stamp")), "stamp"
    ):
        warehouse.loads.begin(IMPORT_LOAD, time_range.start or EPOCH)
        warehouse.loads.begin(IMPORT_LOAD, time_range.end or FAR_FUTURE)
    bulk = _dense_month_filters(warehouse, raw)
    writes = [
        partial(route, warehouse, raw, IMPORT_LOAD, bulk),
        partial(
            warehouse["raw_events"].write_load,
            raw,
            IMPORT_LOAD,
            bulk=bulk["raw_events"],
        ),
    ]
    counts, _ = run_concurrently(warehouse.spark, writes)
    warehouse.loads.complete(IMPORT_LOAD)
    return counts


def replay_invalid(warehouse: Warehouse) -> DataFrame:
    """Replay quarantined events into the valid table if their only error is a misspelled type.

    Returns the added rows with their ``original_type``. The original rows stay in quarantine.
    """
    load_id = warehouse.loads.next_id("replay")
    valid = warehouse["valid_events"]
    quarantined = warehouse["invalid_events"].read()
    recovered = materialize(
        routing.recoverable_events(quarantined, valid.read_others(load_id))
    )
    cleaned_time = _reserve_cleaning_timestamp(warehouse, load_id)
    valid.write_load(recovered.withColumn("cleaned_time", cleaned_time), load_id)
    warehouse.loads.complete(load_id)
    return recovered
