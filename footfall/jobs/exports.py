"""Export prepared events for downstream systems and analysts, each time to a new directory."""

from pyspark.sql import DataFrame

from footfall.functions.times import month_of
from footfall.plans import exports
from footfall.sources.bucket import KEY_PREFIX
from footfall.storage.files import read_parquet

RECORDS_PER_FILE = 5_000


def export_csv(events: DataFrame, path: str) -> None:
    """Write events as CSV objects that the CSV source can ingest."""
    (
        events.select(*exports.build_export_fields())
        .write.options(
            header=True, maxRecordsPerFile=RECORDS_PER_FILE, **exports.CSV_DIALECT
        )
        .option("mapreduce.output.basename", f"{KEY_PREFIX}part")
        .csv(path)
    )


def export_masked(events: DataFrame, path: str, salt: str) -> DataFrame:
    """Write events with masked identifiers, partitioned by event month, and return them."""
    masked = exports.mask_events(events, salt)
    with_month = masked.withColumn("event_month", month_of("event_time"))
    with_month.write.partitionBy("event_month").parquet(path)
    return read_parquet(events.sparkSession, with_month.schema, path).drop(
        "event_month"
    )
