"""Frequently updated keyed tables and version-based upserts."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from footfall.operators.joins import matching, prefilter
from footfall.session import snapshot
from footfall.storage.table import Table

PART_COLUMN = "part"


def generate_part_name(prefix: str = "") -> Column:
    """Generate a part name that is unique per write and task."""
    return concat(lit(f"{prefix}{uuid.uuid4().hex[:16]}-"), spark_partition_id())


class MergedTable(Table):
    """Copy-on-write table with one row per key, readable by any Parquet reader.

    Each month is split into single-file parts. Small updates are cheap because only the parts
    containing replaced rows are rewritten.
    """

    inner_partitions = (PART_COLUMN,)

    def read_for(
        self,
        keys: DataFrame,
        months: Collection[str] | None = None,
        on: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Like ``read``, but may prune rows that cannot match ``keys``. For the writer only."""
        self.finish_rewrite()
        rows = self.read(months)
        return rows if self.is_new() else prefilter(rows, keys, on)

    def change(
        self,
        rows: DataFrame,
        retired: DataFrame | None = None,
        parts: Collection[str] | None = None,
        months: Collection[str] | None = None,
    ) -> None:
        """Delete the existing rows whose key and time are in ``retired``, and insert ``rows``.

        Pass the ``parts`` or ``months`` of the rows to delete, if known, to reduce lookup work.
        """
        retained_df = self.scan([])
        replaced_partitions = []
        if retired is not None and not self.is_new():
            months = self.periods_of(retired) if months is None else months
            if months:
                keys = retired.select(*self.layout.key)
                bitmap = self.find(keys, periods=months, partitions=parts)
                retained_df = self._without(bitmap)
                replaced_partitions = bitmap.partitions
        self.rewrite(self._gathered(rows).unionByName(retained_df), replaced_partitions)

    def _gathered(
        self, rows: DataFrame, period: Column | None = None, bulk: bool | Column = False
    ) -> DataFrame:
        rebalanced_df = super()._gathered(rows.drop(PART_COLUMN), period, bulk)
        return rebalanced_df.withColumn(PART_COLUMN, generate_part_name())


class VersionMerge:
    """Upsert that keeps the highest version per key, even if the row moves to another month.

    The constructor compares ``changes`` (one row per key) with the table without applying them,
    so callers can inspect the rows to be replaced. Only key columns are read from the full table.
    Parts with matching keys are also scanned for the merge columns: key, version, time and
    the extra columns in ``remembered``.
    """

    def __init__(
        self,
        table: MergedTable,
        changes: DataFrame,
        version_column: str,
        remembered: Sequence[str] = (),
    ):
        self._table = table
        self._rows = snapshot(changes)
        self._key = list(table.layout.key)
        self._outline = [
            *self._key,
            version_column,
            table.layout.time_column,
            *remembered,
        ]
        self.offered = self._rows.select(*self._outline)
        self._parts: list[str] = []
        table.finish_rewrite()
        if not table.is_new():
            key_locations = table.read().select(
                *self._key, table.layout.period_column, PART_COLUMN
            )
            # Most keys are new, so restrict later steps to the few that already exist.
            matched_keys = snapshot(
                matching(key_locations, self._rows.select(*self._key))
            )
            self._parts = table.partitions_of(matched_keys)
        source_df = self._rows.select(
            *self._key, col(version_column).alias("offered_version")
        )
        target_df = table.scan(self._parts).select(*self._outline)
        self._rivals = target_df.join(source_df, self._key)
        if self._parts:
            pruned_target, pruned_source = (
                prefilter(df, matched_keys.select(*self._key))
                for df in (target_df, source_df)
            )
            self._rivals = snapshot(pruned_target.join(pruned_source, self._key))
        self._stored_version = col(version_column)
        self._is_outdated = col(version_column) < col("offered_version")

    @property
    def changes(self) -> DataFrame:
        """Merge columns of the incoming rows, plus ``stored_version`` (null for new keys)."""
        stored_versions = self._rivals.select(
            *self._key, self._stored_version.alias("stored_version")
        )
        return self.offered.join(stored_versions, self._key, "left")

    @property
    def displaced(self) -> DataFrame:
        """Merge columns of the existing rows that a newer version supersedes."""
        return self._rivals.filter(self._is_outdated).select(*self._outline)

    def preview(self, target_df: DataFrame) -> DataFrame:
        """Return merge columns for the rows retained from ``target_df`` and all rows to upsert."""
        retained_df = target_df.select(*self._outline).join(
            self.displaced, self._key, "left_anti"
        )
        return retained_df.union(self._winners(self.offered))

    def apply(self) -> None:
        self._table.change(self._winners(self._rows), self.displaced, self._parts)

    def _winners(self, changes: DataFrame) -> DataFrame:
        return changes.join(
            self._rivals.filter(~self._is_outdated), self._key, "left_anti"
        )
