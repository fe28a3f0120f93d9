"""Catalog of warehouse tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from footfall import schemas
from footfall.periods import utc_now
from footfall.schemas import MESSAGE_KEY, WINDOW_KEY
from footfall.session import configure
from footfall.storage.bookkeeping import JobState, LoadLog
from footfall.storage.files import Folder
from footfall.storage.merge import MergedTable
from footfall.storage.table import TableLayout, AppendTable, Table

# Tables that each load appends to.
APPEND_TABLES = {
    "raw_events": TableLayout(schemas.RAW_EVENTS, "event_time"),
    "valid_events": TableLayout(schemas.VALID_EVENTS, "event_time"),
    "invalid_events": TableLayout(schemas.INVALID_EVENTS, "received_time"),
    "intake_verdicts": TableLayout(
        schemas.INTAKE_VERDICTS, "received_time", ("request_id",)
    ),
    "ingested_objects": TableLayout(schemas.INGESTED_OBJECTS, "ingested_at"),
    "rejected_objects": TableLayout(schemas.REJECTED_OBJECTS, "rejected_at"),
    "offset_commits": TableLayout(schemas.OFFSET_COMMITS, "commit_time"),
    "unique_messages": TableLayout(
        schemas.KAFKA_MESSAGES, "broker_time", MESSAGE_KEY, daily=True
    ),
    "visit_pieces": TableLayout(schemas.PARTIAL_VISITS, "visit_start", daily=True),
    "session_actions": TableLayout(schemas.SESSION_ACTIONS, "event_time", daily=True),
}

# Keyed tables that grow with traffic and are updated every few minutes.
MERGED_TABLES = {
    "prepared_events": TableLayout(
        schemas.PREPARED_EVENTS, "event_time", ("dedup_key",)
    ),
    "session_metrics_5m": TableLayout(
        schemas.SESSION_METRICS, "window_start", WINDOW_KEY
    ),
    "session_counters_5m": TableLayout(
        schemas.SESSION_COUNTERS, "window_start", WINDOW_KEY
    ),
    "live_session_metrics_5m": TableLayout(
        schemas.LIVE_SESSION_METRICS, "window_start", WINDOW_KEY
    ),
    "visits": TableLayout(schemas.VISITS, "visit_end", ("user_id", "visit_start")),
    "purchase_clicks": TableLayout(
        schemas.PURCHASE_CLICKS, "purchase_time", MESSAGE_KEY
    ),
}

# Tables that are recomputed daily or have a bounded number of rows per period.
OVERWRITE_TABLES = {
    "kpi_daily": TableLayout(schemas.KPI_DAILY, "day", ("day",)),
    "pages_daily": TableLayout(schemas.PAGES_DAILY, "day", ("day", "page_url")),
    "session_quality_daily": TableLayout(
        schemas.SESSION_QUALITY_DAILY, "day", ("day",)
    ),
    "referrer_daily": TableLayout(schemas.REFERRER_DAILY, "day", ("day", "referrer")),
    "user_cohorts_daily": TableLayout(schemas.USER_COHORTS_DAILY, "day", ("day",)),
    "user_sketches_daily": TableLayout(schemas.USER_SKETCHES, "day", ("day",)),
    "live_kpi_daily": TableLayout(schemas.LIVE_KPI_DAILY, "day", ("day",)),
    "live_active_users": TableLayout(
        schemas.LIVE_ACTIVE_USERS, "window_end", ("window_end",)
    ),
    "invalid_alerts": TableLayout(
        schemas.INVALID_ALERTS, "hour_start", ("topic", "hour_start")
    ),
    "monitoring_points": TableLayout(schemas.MONITORING_POINTS, "window_start"),
}

TABLE_NAMES = (*APPEND_TABLES, *MERGED_TABLES, *OVERWRITE_TABLES)


class Warehouse:
    """A root directory with one subdirectory per table. Unwritten tables read as empty.

    ``clock`` supplies the timestamps that loads assign to their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = configure(spark)
        self.clock = clock
        self.folder = Folder(spark, location)
        self.state = JobState(self.folder / "etl_state")
        self.loads = LoadLog(self.folder / "_loads")

    def __getitem__(self, name: str) -> AppendTable | MergedTable | Table:
        if name in APPEND_TABLES:
            return AppendTable(self.folder / name, APPEND_TABLES[name])
        if name in MERGED_TABLES:
            return MergedTable(self.folder / name, MERGED_TABLES[name])
        return Table(self.folder / name, OVERWRITE_TABLES[name])

    def create(self, name: str) -> AppendTable | MergedTable | Table:
        """Return the table, creating its directory if it does not exist."""
        table = self[name]
        table.folder.make()
        return table

    def checkpoint(self, stream_name: str) -> str:
        """Return the default checkpoint location for the named stream."""
        return (self.folder / f"_checkpoints/{stream_name}").uri
