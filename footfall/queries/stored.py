"""Warehouse setup helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.marts import refresh_mart
from footfall.periods import Days
from footfall.queries import inputs
from footfall.queries.inputs import AS_OF, BACKFILL
from footfall.storage.table import TableLayout, Table
from footfall.storage.warehouse import Warehouse
from footfall.streaming.landing import land_messages


def build_warehouse_from_topic(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and stream the entire Kafka topic into it."""
    warehouse = inputs.create_scratch_warehouse(spark)
    messages = inputs.read_message_stream(spark, data_dir)
    land_messages(
        warehouse, messages, inputs.new_scratch_path(spark)
    ).awaitTermination()
    return warehouse


def events(warehouse: Warehouse, data_dir: str, *columns: str) -> DataFrame:
    """Write the selected ``columns`` of the prepared events and read them back.

    The data is laid out by month and event time, like the prepared table.
    """
    prepared = inputs.events(warehouse.spark, data_dir).select(*columns)
    table = Table(
        warehouse.folder / "prepared_columns",
        TableLayout(prepared.schema, "event_time"),
    )
    table.replace_all(prepared)
    return table.read()


def mart(
    spark: SparkSession, data_dir: str, name: str, days: Days = BACKFILL
) -> DataFrame:
    """Populate the named mart for ``days`` in a new warehouse and return its contents."""
    warehouse = inputs.create_scratch_warehouse(spark)
    prepared = inputs.events(spark, data_dir)
    invalid = inputs.invalid(spark, data_dir)
    refresh_mart(warehouse, name, prepared, invalid, days, AS_OF)
    return warehouse[name].contents()
