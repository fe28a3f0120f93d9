"""Helpers for building test inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.plans import prepare, routing
from footfall.queries import statements
from footfall.storage.warehouse import Warehouse

NOW = datetime(2025, 6, 30, 12, tzinfo=UTC)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(ts: datetime) -> datetime:
    return ts.astimezone(UTC).replace(tzinfo=None)


def create_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_raw_event(
    seq: int, time: str | datetime = "2025-06-20 10:00", **overrides
) -> dict:
    """Build a raw event, defaulting to a valid HTTP view received at its event time."""
    event_time = at(time) if isinstance(time, str) else time
    return {
        "ingest_seq": seq,
        "event_id": f"id-{seq}",
        "event_time": event_time,
        "received_time": event_time,
        "user_id": "u",
        "session_id": "s",
        "device_id": "d",
        "event_type": "view",
        "page_url": "/",
        "referrer": "",
        "user_agent": "Browser",
        "ip": "192.0.2.1",
        "props_json": "{}",
        "source": "http",
        "source_topic": "",
        "source_partition": -1,
        "source_offset": -1,
        "source_object": "",
        "source_row_number": 0,
        "ingest_run_id": "",
        "raw_payload": "{}",
    } | overrides


def create_raw_parquet_df(
    spark: SparkSession, directory: Path, rows: Sequence[Mapping]
) -> DataFrame:
    """Return raw events backed by one Parquet file, so every scan appears in the input metrics."""
    path = directory / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(rows, schemas.RAW_EVENTS), path)
    return spark.read.schema(schemas.RAW_EVENTS).parquet(str(path))


def create_valid_events_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return routing.valid_events(frame(spark, rows, schemas.RAW_EVENTS))


def create_prepared_events_df(
    spark: SparkSession, rows: Sequence[Mapping]
) -> DataFrame:
    return prepare.prepare_events(create_valid_events_df(spark, rows))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_messages(archive_dir: Path, messages: Sequence[Mapping]) -> str:
    """Append messages to a Kafka topic archive as a new Parquet file."""
    archive_dir.mkdir(exist_ok=True)
    path = archive_dir / f"{len(list(archive_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(messages, schemas.KAFKA_MESSAGES), path)
    return str(archive_dir)


def stored(warehouse: Warehouse, table: str, *columns: str) -> list[tuple]:
    """Collect the given columns of a warehouse table as sorted tuples."""
    return sorted(map(tuple, warehouse[table].read().select(*columns).collect()))


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    # Import locally: streaming threads keep this module alive at exit, so DuckDB would log a leak.
    import duckdb

    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with access to the statements' shared views, such as ``prepared``."""
    return connect_duckdb(data_dir).execute(statements.with_views(sql)).fetchall()


def run_statement(data_dir: str, name: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(statements.load_statement(name)).fetchall()


def _normalize_value(value):
    return naive(value) if isinstance(value, datetime) and value.tzinfo else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    msg = f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{msg}\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows), msg


def list_data_files(directory: Path) -> set[str]:
    """Recursively list Parquet files as relative paths. A rewrite always changes the file name."""
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its Spark jobs write."""
    return _sum_row_metric(spark, action, "shuffleWriteRecords")


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    return _sum_row_metric(spark, action, "inputRecords")


def _sum_row_metric(
    spark: SparkSession, action: Callable[[], object], metric_name: str
) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    row_count = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A long-running session evicts skipped stages from the status store immediately.
        with suppress(Py4JJavaError):
            row_count += getattr(store.lastStageAttempt(stage_id), metric_name)()
    return row_count


def submit_concurrently(tasks: Mapping[object, Callable]) -> dict[object, Future]:
    """Submit small Spark jobs concurrently, since a single one leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    futures = {key: pool.submit(task) for key, task in tasks.items()}
    pool.shutdown(wait=False)
    return futures


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(
    target: object, method: str, predicate: Callable[..., bool] = lambda *_: True
):
    """Inject and expect a crash at the first ``method`` call whose args satisfy ``predicate``."""
    original = getattr(target, method)

    def crash_or_call(*args, **kwargs):
        if predicate(*args):
            raise SimulatedCrash(method)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=method):
        patch.setattr(target, method, crash_or_call)
        yield


def make_table_matcher(name: str) -> Callable[..., bool]:
    return lambda table, *_: table.folder.uri.endswith(f"/{name}")
