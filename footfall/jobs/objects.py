"""Ingest new CSV objects from a bucket."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from footfall.jobs.landing import land
from footfall.operators.sequences import with_position
from footfall.session import releasing_scratch, run_concurrently, snapshot
from footfall.sources import bucket as inlet
from footfall.storage.table import LOAD_COLUMN
from footfall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Larger backlogs are split into several loads to limit the work lost on failure.
OBJECTS_PER_LOAD = 1_000_000


@dataclass(frozen=True)
class ObjectReport:
    loaded_objects: int = 0
    malformed_objects: int = 0
    rows: int = 0

    def __add__(self, other: "ObjectReport") -> "ObjectReport":
        return ObjectReport(
            self.loaded_objects + other.loaded_objects,
            self.malformed_objects + other.malformed_objects,
            self.rows + other.rows,
        )


def land_objects(
    warehouse: Warehouse, objects: DataFrame, load_id: str, run_id: str
) -> tuple[DataFrame, ObjectReport]:
    """Ingest the valid objects and record the rest, with their error, in ``rejected_objects``.

    Reads and parses each object once. Returns the loaded objects' key, bucket and etag, and a report.
    """
    validated = snapshot(inlet.validate_objects(objects))
    now = warehouse.clock()
    events = inlet.records_to_events(inlet.explode_records(validated), now, run_id)
    is_malformed = col("problem").isNotNull()
    rejected = validated.filter(is_malformed).withColumn("rejected_at", lit(now))
    steps = [
        partial(land, warehouse, events, load_id),
        partial(warehouse["rejected_objects"].write_load, rejected, load_id),
        validated.agg(count_if(~is_malformed), count_if(is_malformed)).first,
    ]
    row_counts, _, object_counts = run_concurrently(warehouse.spark, steps)
    report = ObjectReport(*object_counts, row_counts.valid + row_counts.invalid)
    level = logging.WARNING if report.malformed_objects else logging.INFO
    log.log(level, "load %s: %s", load_id, report)
    return (
        validated.filter(~is_malformed).select("object_key", "bucket_name", "etag"),
        report,
    )


def _split_into_loads(objects: DataFrame, count: int) -> list[DataFrame]:
    if count <= OBJECTS_PER_LOAD:
        return [objects] if count else []
    numbered = snapshot(with_position(objects, ["bucket_name"], ["object_key"]))
    return [
        numbered.filter(col("position").between(start, start + OBJECTS_PER_LOAD - 1))
        for start in range(1, count + 1, OBJECTS_PER_LOAD)
    ]


@releasing_scratch()
def load_new_objects(
    warehouse: Warehouse, bucket: inlet.Bucket, run_id: str
) -> ObjectReport:
    """Load the bucket's objects that are not yet in the manifest, and add them to it.

    Empty, malformed and unreadable objects are not added, so the next run retries them.
    """
    manifest = warehouse["ingested_objects"]
    ingested = manifest.read_others(warehouse.loads.next_id("csv"))
    new_objects = snapshot(
        inlet.filter_new_objects(inlet.list_objects(warehouse.spark, bucket), ingested)
    )
    count, total = new_objects.count(), ObjectReport()
    for batch in _split_into_loads(new_objects, count):
        with releasing_scratch():
            load_id = warehouse.loads.next_id("csv")
            objects = inlet.read_objects(batch, bucket, min(count, OBJECTS_PER_LOAD))
            loaded, report = land_objects(warehouse, objects, load_id, run_id)
            audit_cols = {"source": lit("csv"), "ingested_at": lit(warehouse.clock())}
            manifest.write_load(loaded.withColumns(audit_cols), load_id)
            warehouse.loads.complete(load_id)
            total += report
    return total


def load_and_reconcile(
    warehouse: Warehouse, bucket: inlet.Bucket, run_id: str
) -> DataFrame:
    """Load new objects and return each listed object's outcome according to the stored tables."""
    first_load_id = warehouse.loads.next_id("csv")
    load_new_objects(warehouse, bucket, run_id)
    in_run = col(LOAD_COLUMN).between(first_load_id, warehouse.loads.last_id("csv"))
    ingested, rejected, raw = (
        warehouse[name].read().filter(in_run)
        for name in ("ingested_objects", "rejected_objects", "raw_events")
    )
    row_counts = raw.groupBy(col("source_object").alias("object_key")).count()
    join_keys = ["bucket_name", "object_key"]
    problem = col("problem")
    outcome = (
        when(col("etag").isNotNull(), "loaded")
        .when(problem == inlet.EMPTY, "empty")
        .when(problem.isNotNull(), "malformed")
        .otherwise("skipped")
    )
    return (
        inlet.list_objects(warehouse.spark, bucket)
        .select(*join_keys)
        .join(ingested.select(*join_keys, "etag"), join_keys, "left")
        .join(rejected.select(*join_keys, problem), join_keys, "left")
        .join(row_counts, "object_key", "left")
        .select(
            "object_key",
            outcome.alias("outcome"),
            coalesce("count", lit(0)).alias("rows_landed"),
            col("etag").alias("recorded_etag"),
        )
    )
