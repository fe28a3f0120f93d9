"""Plain Parquet tables partitioned by period: monthly by default, or daily if configured."""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.times import day_of, month_of
from footfall.operators.joins import semi_join_many_keys, prefilter
from footfall.operators.reshape import explode_dimensions
from footfall.periods import (
    between,
    is_on_days,
    month_column,
    month_key,
    get_time_range,
)
from footfall.session import run_concurrently, small_splits
from footfall.storage.files import Folder, escape_glob
from footfall.storage.marks import RowBitmap, with_row_position

LOAD_COLUMN = "load_id"

# Bulk writes rebalance only the periods that would otherwise average fewer rows per file than this.
MIN_ROWS_PER_FILE = 10_000

# Rewrites are staged under _staging, which Spark's readers ignore. Marker files track progress.
_STAGING = "_staging"
_REPLACES = "_replaces_"
_READY = "_ready"
_CLEARED = "_cleared"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    nulls = [
        f"cast(null as {field.dataType.simpleString()}) {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def find_dense_periods(
    rows: DataFrame, periods: Mapping[str, Column]
) -> dict[str, dict[str, float]]:
    """Find periods that average at least ``MIN_ROWS_PER_FILE`` rows per task they appear in.

    One scan covers multiple tables: ``periods`` maps each table to its period expression (null
    to exclude a row). Returns, per table, each dense period's fraction of that table's rows.
    """
    exploded_df = explode_dimensions(rows, periods, spark_partition_id().alias("task"))
    task_counts = (
        exploded_df.groupBy("dimension", "member", "task")
        .count()
        .groupBy("dimension", "member")
    )
    with small_splits(rows.sparkSession):
        period_stats = task_counts.agg(
            F.sum("count").alias("rows"), avg("count").alias("mean")
        ).collect()

    def get_dense_fractions(table: str) -> dict[str, float]:
        table_stats = [
            stat for stat in period_stats if stat.dimension == table and stat.member
        ]
        total = sum(stat.rows for stat in table_stats)
        return {
            stat.member: stat.rows / total
            for stat in table_stats
            if stat.mean >= MIN_ROWS_PER_FILE
        }

    return {table: get_dense_fractions(table) for table in periods}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, time partitioning and optional key columns."""

    schema: StructType
    time_column: str
    key: tuple[str, ...] = ()
    daily: bool = False

    @property
    def period_column(self) -> str:
        return "stored_day" if self.daily else month_column(self.time_column)

    def period(self, timestamp: Column | None = None) -> Column:
        return (day_of if self.daily else month_of)(
            self.time_column if timestamp is None else timestamp
        )

    def lies_in(self, periods: Collection[str]) -> Column:
        """Return a predicate matching rows in ``periods``; false when the time column is null."""
        return self.period().isin(list(periods)).eqNullSafe(True)


class Table:
    """A table updated by partition overwrite. Supports only one writer at a time.

    Partitions are identified by their relative path, such as ``month=202506``.
    """

    inner_partitions: tuple[str, ...] = ()

    def __init__(self, folder: Folder, layout: TableLayout):
        self.spark = folder.spark
        self.folder = folder
        self.layout = layout
        self.columns = layout.schema.fieldNames()
        self._partition_columns = [layout.period_column, *self.inner_partitions]

    def periods(self) -> list[str]:
        """List the table's periods, including any still staged by an interrupted rewrite."""
        stage = self._unfinished_stage()
        return sorted(
            {
                *self._periods_in(self.folder),
                *(self._periods_in(stage) if stage else ()),
            }
        )

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self.periods()

    def periods_of(self, rows: DataFrame, *time_columns: Column) -> list[str]:
        """List the distinct periods in ``rows``, using ``time_columns`` or the table's time column."""
        periods = array(*map(self.layout.period, time_columns or [None]))
        return sorted(
            period for (period,) in rows.select(explode(periods)).distinct().collect()
        )

    def dense_periods_of(self, rows: DataFrame) -> dict[str, float]:
        """Run ``find_dense_periods`` on ``rows`` for this table only."""
        name = self.folder.name
        return find_dense_periods(rows, {name: self.layout.period()})[name]

    def partition(self, period: str) -> str:
        return f"{self.layout.period_column}={period}"

    def partitions_of(self, scan_df: DataFrame) -> list[str]:
        """List the leaf partitions that the rows were read from (at most one per file)."""
        paths_df = scan_df.select(
            self._partition_path(self._partition_columns)
        ).distinct()
        return sorted(path for (path,) in paths_df.collect())

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table with its partition columns, optionally restricted to ``periods``."""

        def scan_periods(base: Folder) -> DataFrame:
            selected = [
                name
                for name in self._periods_in(base)
                if periods is None or name in periods
            ]
            return self.scan([self.partition(name) for name in selected], base)

        stage = self._unfinished_stage()
        if stage is None:
            return scan_periods(self.folder)
        staged_df = scan_periods(stage)
        live_df = scan_periods(self.folder)
        if not self._is_cleared(stage):
            for columns in (self._partition_columns[:1], self._partition_columns):
                live_df = live_df.filter(
                    ~self._partition_path(columns).isin(self._replaced_by(stage))
                )
        return live_df.union(staged_df)

    def contents(self) -> DataFrame:
        """Read the table without its partition columns."""
        return self.read().select(*self.columns)

    def scan(
        self, partitions: Collection[str], base: Folder | None = None
    ) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        base = base or self.folder
        partition_fields = [
            StructField(name, StringType()) for name in self._partition_columns
        ]
        schema = StructType(self.layout.schema.fields + partition_fields)
        if not partitions:
            return empty_dataframe(self.spark, schema)
        paths = [escape_glob(f"{base.uri}/{partition}") for partition in partitions]
        return (
            self.spark.read.schema(schema).option("basePath", base.uri).parquet(*paths)
        )

    def replace_all(self, rows: DataFrame, bulk: bool | Column = False) -> None:
        """Overwrite the entire table with ``rows``.

        Use ``bulk`` for large, deterministic inputs that are cheap to rescan. It skips the shuffle
        wherever that would not produce small files. Detecting this takes an extra scan, unless
        ``bulk`` is a non-null predicate selecting the rows that can skip the shuffle.
        """
        output_df = self._gathered(rows, bulk=bulk)
        self.rewrite(output_df, [self.partition(period) for period in self.periods()])

    def replace_periods(self, rows: DataFrame, periods: Collection[str]) -> None:
        """Overwrite ``periods`` with ``rows``. Fails if a row belongs to any other period."""
        if not periods:
            self.finish_rewrite()
            return
        period = self.layout.period()
        period_error = raise_error("a row lies in a period that is not being replaced")
        validated_period = when(period.isin(list(periods)), period).otherwise(
            period_error
        )
        replaced_partitions = [
            self.partition(name) for name in self.periods() if name in periods
        ]
        self.rewrite(self._gathered(rows, validated_period), replaced_partitions)

    def replace_days(
        self, rows: DataFrame, days: Iterable[date], only: Column | None = None
    ) -> None:
        """Overwrite ``days`` with ``rows``, which must fall on those days.

        If ``only`` is given, existing rows are replaced only where they match that predicate.
        """
        self.finish_rewrite()
        days = list(days)
        months = {month_key(day) for day in days}
        output_df = rows.select(*self.columns)
        if months.intersection(self.periods()):
            is_replaced = is_on_days(self.layout.time_column, days) & (
                True if only is None else only
            )
            output_df = (
                self.read(months)
                .filter(~is_replaced)
                .select(*self.columns)
                .union(output_df)
            )
        self.replace_periods(output_df, months)

    def find(
        self,
        keys: DataFrame,
        on: Sequence[Column | str] = (),
        periods: Collection[str] | None = None,
        partitions: Collection[str] | None = None,
    ) -> RowBitmap:
        """Build a bitmap of rows matching ``keys``, reading only the join keys. For the writer only.

        ``on`` gives the table-side join keys and defaults to the column names of ``keys``.
        ``periods`` and leaf ``partitions`` each restrict the scan.
        """
        self.finish_rewrite()
        scan_df = with_row_position(self.read(periods))
        path = self._partition_path(self._partition_columns)
        if partitions is not None:
            scan_df = scan_df.filter(path.isin(list(partitions)))
        return RowBitmap(semi_join_many_keys(scan_df, keys, on), path)

    def remove(self, keys: DataFrame, on: Sequence[Column | str] = ()) -> None:
        """Delete the rows that match ``keys``. See ``find`` for ``on``."""
        self.remove_marked(self.find(keys, on))

    def remove_marked(self, bitmap: RowBitmap) -> None:
        """Delete marked rows by rewriting their partitions. ``bitmap`` must postdate the last write."""
        if bitmap.partitions:
            self.rewrite(
                self._without(bitmap, gather=not bitmap.is_broadcast), bitmap.partitions
            )

    def rewrite(
        self,
        output_df: DataFrame,
        replaced_partitions: Collection[str],
        sort_keys: Sequence[Column] = (),
    ) -> None:
        """Replace the given partitions with ``output_df``, which must include partition columns.

        Rows are written once to a staging directory, then moved into the cleared partitions.
        If interrupted, readers get the missing files from staging and the next writer completes
        the move. ``output_df`` may read from this table if ``finish_rewrite`` was called first.
        """
        self.finish_rewrite()
        with (self.folder / _STAGING).work_folder(uuid.uuid4().hex) as stage:
            self._write(output_df, stage, "append", sort_keys)
            for partition in replaced_partitions:
                stage.mark(_REPLACES + quote(partition, safe="="))
            stage.mark(_READY)
            self._apply(stage)

    def finish_rewrite(self) -> None:
        if stage := self._unfinished_stage():
            self._apply(stage)

    def _without(self, bitmap: RowBitmap, gather: bool = True) -> DataFrame:
        """Return the unmarked rows from the partitions covered by ``bitmap``."""
        _, retained_df = bitmap.split(self.scan(bitmap.partitions))
        return (
            retained_df.hint("rebalance", *self._partition_columns)
            if gather
            else retained_df
        )

    def _periods_in(self, base: Folder) -> list[str]:
        return base.names_after(self.partition(""))

    @staticmethod
    def _partition_path(columns: Sequence[str]) -> Column:
        return concat_ws("/", *(concat(lit(f"{name}="), name) for name in columns))

    def _placed(self, rows: DataFrame, period: Column | None = None) -> DataFrame:
        """Cast ``rows`` to the table schema and include the partition columns."""
        cast_exprs = [
            f"cast({f.name} as {f.dataType.simpleString()})" for f in self.layout.schema
        ]
        typed_df = rows.selectExpr(
            *cast_exprs, *set(self.inner_partitions).intersection(rows.columns)
        )
        period = self.layout.period() if period is None else period
        return typed_df.withColumn(self.layout.period_column, period)

    def _gathered(
        self, rows: DataFrame, period: Column | None = None, bulk: bool | Column = False
    ) -> DataFrame:
        """Apply the table schema and rebalance by partition columns to avoid small files."""
        output_df = self._placed(rows, period)
        partition_columns = output_df.columns[len(self.columns) :]
        if bulk is False:
            return output_df.hint("rebalance", *partition_columns)
        is_dense = (
            self.layout.lies_in(self.dense_periods_of(output_df))
            if bulk is True
            else bulk
        )
        dense_df, sparse_df = (
            self._placed(rows.filter(predicate), period)
            for predicate in (is_dense, ~is_dense)
        )
        return dense_df.union(sparse_df.hint("rebalance", *partition_columns))

    def _write(
        self, output_df: DataFrame, base: Folder, mode: str, sort_keys: Sequence[Column]
    ) -> None:
        """Write Parquet files sorted by time to enable data skipping."""
        columns = self._partition_columns
        sorted_df = output_df.sortWithinPartitions(
            *columns, self.layout.time_column, *sort_keys
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        with small_splits(output_df.sparkSession):
            writer.parquet(base.uri, mode, partitionBy=columns, compression="zstd")

    def _replaced_by(self, stage: Folder) -> list[str]:
        return [unquote(name) for name in stage.names_after(_REPLACES)]

    def _is_cleared(self, stage: Folder) -> bool:
        return (self.folder / _CLEARED / stage.name).exists()

    def _staged_files(self, stage: Folder) -> list[str]:
        return stage.matching("*=*/" * len(self._partition_columns) + "*.parquet")

    def _unfinished_stage(self) -> Folder | None:
        staging_root = self.folder / _STAGING
        for stage in (staging_root / name for name in staging_root.names()):
            if (stage / _READY).exists():
                if not self._is_cleared(stage) or self._staged_files(stage):
                    return stage
        return None

    def _clear(self, partitions: Iterable[str]) -> None:
        """Truncate partitions with an empty overwrite, partitioned so that it creates no data files."""
        empty_df = empty_dataframe(self.spark, self.layout.schema)

        def truncate_partition(partition: str) -> None:
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(
                (self.folder / partition).uri, "overwrite", self.layout.time_column
            )

        run_concurrently(
            self.spark,
            [partial(truncate_partition, partition) for partition in partitions],
        )

    def _apply(self, stage: Folder) -> None:
        if not self._is_cleared(stage):
            self._clear(self._replaced_by(stage))
            # Keep this marker outside staging so that a partial cleanup cannot trigger a second clear.
            (self.folder / _CLEARED).mark(stage.name)
        for path in self._staged_files(stage):
            stage.move(path, self.folder)


class AppendTable(Table):
    """An incrementally loaded table. Loads may run concurrently, but not during a rewrite.

    Each period is subpartitioned by load ID, so a retried load overwrites only its own rows.
    """

    inner_partitions = (LOAD_COLUMN,)

    def read_load(self, *load_ids: str) -> DataFrame:
        """Read the given loads without listing the files of any others."""
        return self.scan(self._load_partitions(*load_ids))

    def read_others(
        self, load_id: str, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, excluding rows left by an interrupted attempt of ``load_id``."""
        return self.read(periods).filter(col(LOAD_COLUMN) != load_id)

    def unseen(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Deduplicate ``rows`` against the keys already written by other loads.

        Duplicates share a timestamp, so only the input's periods and time range are scanned.
        """
        time_column = self.layout.time_column
        key_columns = list(self.layout.key)
        self.finish_rewrite()
        if self.is_new() or not (time_range := get_time_range(rows, time_column)):
            return rows
        existing_df = between(
            self.read_others(load_id, self.periods_of(rows)), time_column, *time_range
        )
        return rows.join(
            prefilter(existing_df, rows.select(*key_columns)), key_columns, "left_anti"
        )

    def write_load(
        self,
        rows: DataFrame,
        load_id: str,
        gather: bool = True,
        numbered: Mapping[str, Column] | None = None,
        bulk: bool | Column = False,
    ) -> None:
        """Write ``rows``, overwriting any previous attempt of the same load.

        Use ``gather=False`` to skip rebalancing rows just read from a load with the same layout.
        ``numbered`` columns are evaluated in the write tasks, which are retried as a unit.
        See ``replace_all`` for ``bulk``.
        """
        self.finish_rewrite()
        self._clear(self._load_partitions(load_id))
        placeholders = dict.fromkeys(numbered or (), lit(None))
        rows = rows.withColumns({LOAD_COLUMN: lit(load_id), **placeholders})
        output_df = self._gathered(rows, bulk=bulk) if gather else self._placed(rows)
        self._write(
            output_df.withColumns(dict(numbered or {})), self.folder, "overwrite", ()
        )

    def _load_partitions(self, *load_ids: str) -> list[str]:
        patterns = [
            f"{self.partition('*')}/{LOAD_COLUMN}={load_id}" for load_id in load_ids
        ]
        return [
            partition
            for pattern in patterns
            for partition in self.folder.matching(pattern)
        ]
