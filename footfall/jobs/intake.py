"""Ingest JSON batches posted over HTTP."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from footfall.jobs.landing import land
from footfall.session import releasing_scratch, run_concurrently, snapshot
from footfall.sources import intake
from footfall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IntakeReport:
    requests: int
    refused_requests: int
    total_events: int
    accepted_events: int


@releasing_scratch()
def load_requests(warehouse: Warehouse, requests: DataFrame) -> IntakeReport:
    """Validate unprocessed requests and ingest the events of those that pass.

    Every request gets a row in ``intake_verdicts``, which also stores the body and failure
    reason of rejected or malformed requests.
    """
    load_id = warehouse.loads.next_id("http")
    verdicts = warehouse["intake_verdicts"]
    validated = intake.validate_requests(verdicts.unseen(requests, load_id))
    validated = snapshot(intake.drop_accepted_bodies(validated))
    writes = [
        partial(land, warehouse, intake.accepted_events(validated), load_id),
        partial(verdicts.write_load, intake.build_responses(validated), load_id),
    ]
    run_concurrently(warehouse.spark, writes)
    warehouse.loads.complete(load_id)

    totals = verdicts.read_load(load_id).agg(
        F.count("*"), F.count("refusal"), F.sum("total"), F.sum("accepted")
    )
    report = IntakeReport(*(count or 0 for count in totals.first()))
    log.info("load %s: %s", load_id, report)
    return report


def read_intake_events(warehouse: Warehouse) -> DataFrame:
    """Return the raw HTTP events with their originating ``request_id`` and ``pos``."""
    positions = (
        warehouse["intake_verdicts"]
        .read()
        .filter(col("accepted") > 0)
        .select(
            "request_id", explode(sequence(lit(0), col("accepted") - 1)).alias("pos")
        )
    )
    http_events = warehouse["raw_events"].read().filter(col("source") == "http")
    return positions.withColumn("event_id", intake.posted_event_id()).join(
        http_events, "event_id"
    )
