"""Purge expired rows from the raw and invalid event tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from footfall.operators.reshape import union_by_name
from footfall.session import materialize, run_concurrently
from footfall.storage.warehouse import Warehouse

RETENTION = timedelta(days=30)
EXPIRING_TABLES = ("raw_events", "invalid_events")


def _expire_table_rows(warehouse: Warehouse, name: str, cutoff: datetime) -> DataFrame:
    table = warehouse[name]
    table.finish_rewrite()
    time_col = col(table.layout.time_column)
    is_retained = time_col > cutoff
    report = materialize(
        table.read()
        .groupBy(col(table.layout.period_column).alias("stored_month"))
        .agg(
            count_if(is_retained).alias("rows_kept"),
            count_if(~is_retained).alias("rows_dropped"),
            F.min(when(is_retained, time_col)).alias("oldest_kept"),
        )
    )
    affected_months = (
        report.filter(col("rows_dropped") > 0)
        .select("stored_month", "rows_kept")
        .collect()
    )
    # Only the cutoff month has rows to retain; older partitions are cleared without being read.
    retained = table.read(
        [month for month, rows_kept in affected_months if rows_kept]
    ).filter(is_retained)
    table.replace_periods(retained, [month for month, _ in affected_months])
    return report.select(lit(name).alias("table_name"), "*")


def purge_expired_rows(
    warehouse: Warehouse, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Delete rows older than ``retention`` and return kept and dropped counts per table and month.

    Row age is based on the time column each table is partitioned by. Partitions without expired
    rows are not rewritten.
    """
    purges = [
        partial(_expire_table_rows, warehouse, name, now - retention)
        for name in EXPIRING_TABLES
    ]
    return union_by_name(run_concurrently(warehouse.spark, purges))
