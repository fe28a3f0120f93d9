"""Job watermarks and load completion tracking."""

import threading
from bisect import bisect_left
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from footfall import schemas
from footfall.periods import EPOCH, from_micros, to_micros
from footfall.storage.files import Folder, read_parquet
from footfall.storage.table import empty_dataframe

# Load ID of the warehouse's initial data import.
IMPORT_LOAD = "import"

# File creation is not atomic on every file system, so serialize reservations within a process.
_RESERVATION_LOCK = threading.Lock()


class JobState:
    """Watermark table. Each job has processed all data up to its ``last_ts``.

    The table is partitioned by job, so jobs never overwrite each other. If an interruption loses
    a job's row, the job reprocesses from the Unix epoch, which is slower but gives the same result.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.names_after("job_name="):
            return empty_dataframe(spark, schemas.ETL_STATE)
        state_df = read_parquet(spark, schemas.ETL_STATE, self.folder.uri)
        return state_df.select(*schemas.ETL_STATE.fieldNames())

    def put(self, rows: DataFrame) -> None:
        """Overwrite the partitions of the jobs present in ``rows``."""
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.uri, "overwrite", partitionBy="job_name")

    def find(self, job: str) -> datetime | None:
        """Return the job's watermark, if any. Use the earliest of several to avoid skipping data."""
        if not (self.folder / f"job_name={job}").exists():
            return None
        watermarks = (
            self.read().filter(col("job_name") == job).select(unix_micros("last_ts"))
        )
        return min(
            (from_micros(micros) for (micros,) in watermarks.collect()), default=None
        )

    def open(self, job: str) -> datetime:
        """Return the job's watermark, initializing it to the Unix epoch if missing."""
        watermark = self.find(job)
        if watermark is None:
            self.set(job, EPOCH)
        return watermark or EPOCH

    def set(self, job: str, watermark: datetime) -> None:
        row = self.folder.spark.range(0, 1, 1, 1)
        self.put(
            row.select(lit(job).alias("job_name"), lit(watermark).alias("last_ts"))
        )


class LoadLog:
    """Tracks load start and completion with marker files. Loads are numbered from 1 per kind."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def completed(self, kind: str) -> int:
        """Count completed loads of ``kind`` by binary search, as their numbers are contiguous."""

        def is_incomplete(number: int) -> bool:
            return not self.is_complete(_load_id(kind, number))

        upper_bound = 1
        while not is_incomplete(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_incomplete)

    def last_id(self, kind: str) -> str:
        """Return the latest completed load ID of ``kind``, or the ID numbered 0 if there is none."""
        return _load_id(kind, self.completed(kind))

    def next_id(self, kind: str) -> str:
        """Return the next load ID of ``kind``. Retries get the same ID until the load completes."""
        return _load_id(kind, self.completed(kind) + 1)

    def begin(self, load_id: str, timestamp: datetime) -> None:
        """Record that a load is about to write rows with the given ``timestamp``."""
        (self._folder / f"begun/{timestamp:%Y%m%d}").mark(
            f"{to_micros(timestamp)}_{load_id}"
        )

    def complete(self, load_id: str) -> None:
        self._folder.mark(load_id)

    def is_complete(self, load_id: str) -> bool:
        return (self._folder / load_id).exists()

    def begun_after(self, since: datetime) -> list[tuple[datetime, str]]:
        """Return ``(timestamp, load_id)`` for each start marker after ``since``, earliest first."""
        begun_dir = self._folder / "begun"
        days = [day for day in begun_dir.names() if day >= f"{since:%Y%m%d}"]
        markers = [
            name.split("_", 1) for day in days for name in (begun_dir / day).names()
        ]
        entries = [(from_micros(int(micros)), load_id) for micros, load_id in markers]
        return sorted(entry for entry in entries if entry[0] > since)

    def reserve_block(self, count: int = 1) -> int:
        """Reserve ``count`` consecutive numbers above all earlier reservations; return the first.

        This guarantee also holds when another ingestion job runs concurrently.
        """
        with _RESERVATION_LOCK:
            start = end = self.completed("block") + 1
            while end < start + count:
                end += 1
                if not self._folder.mark(_load_id("block", end - 1)):
                    start = end
        return start


def _load_id(kind: str, number: int) -> str:
    return f"{kind}-{number:08d}"
