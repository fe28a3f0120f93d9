"""Compaction of the small files left by frequent writes into larger, sorted files."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.functions.text import or_empty
from footfall.operators.reshape import union_by_name
from footfall.storage.merge import MergedTable, generate_part_name
from footfall.storage.table import AppendTable

TARGET_FILE_BYTES = 128 * 1024**2

# Load ID (append tables) or part name prefix (merged tables) for compacted data.
COMPACTED = "compacted"

# Cleared loads leave empty directories until the whole period is rewritten. Trigger that rewrite
# once listing the directories costs more than listing the files.
FOLDERS_PER_FILE = 4


def _parse_writer_id(path: str) -> str:
    """Extract the load ID or part name from a path like ``load_id=csv-00000001/part-0.parquet``."""
    return path.partition("/")[0].partition("=")[2]


def _select_files_to_compact(
    files: dict[str, int],
    num_folders: int,
    target_bytes: int,
    is_settled: Callable[[str], bool],
) -> dict[str, int]:
    """Select a period's uncompacted files, or all files if it has too many files or directories."""
    compacted = {
        f: n for f, n in files.items() if _parse_writer_id(f).startswith(COMPACTED)
    }
    uncompacted = {
        f: n
        for f, n in files.items()
        if f not in compacted and is_settled(_parse_writer_id(f))
    }
    max_files = 1 + 2 * sum(compacted.values()) / target_bytes
    if uncompacted:
        too_many_folders = num_folders > FOLDERS_PER_FILE * max_files
        return (
            files
            if too_many_folders and uncompacted | compacted == files
            else uncompacted
        )
    return compacted if len(compacted) > max_files else {}


def compact(
    table: AppendTable | MergedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    sort_columns: Sequence[str] = (),
    is_settled: Callable[[str], bool] = lambda _: True,
) -> None:
    """Compact each period into files near the target size without changing any rows.

    Rows are sorted by time, then by the string ``sort_columns``. Loads that fail ``is_settled``
    may be retried and are skipped. So are large files from earlier runs, making a rerun a no-op.
    """
    table.finish_rewrite()
    [inner_column] = table.inner_partitions
    sort_keys = [or_empty(name) for name in sort_columns]

    def repartition_by_range(partitions: list[str], total_bytes: int) -> DataFrame:
        num_files = ceil(total_bytes / target_bytes)
        rows = table.scan(partitions).repartitionByRange(
            num_files, table.layout.time_column, *sort_keys
        )
        writer_id = (
            generate_part_name(f"{COMPACTED}-")
            if isinstance(table, MergedTable)
            else lit(COMPACTED)
        )
        return rows.withColumn(inner_column, writer_id)

    # Small files are mostly overhead, so the first pass may overestimate the output file count.
    while True:
        compacted_dfs, replaced_partitions = [], []
        for period in map(table.partition, table.periods()):
            folder = table.folder / period
            files = folder.sizes("*=*/*.parquet")
            if to_compact := _select_files_to_compact(
                files, len(folder.names()), target_bytes, is_settled
            ):
                leaf_partitions = sorted(
                    {
                        f"{period}/{inner_column}={_parse_writer_id(file)}"
                        for file in to_compact
                    }
                )
                partitions = [period] if to_compact == files else leaf_partitions
                compacted_dfs.append(
                    repartition_by_range(partitions, sum(to_compact.values()))
                )
                replaced_partitions += partitions
        if not replaced_partitions:
            return
        table.rewrite(union_by_name(compacted_dfs), replaced_partitions, sort_keys)
