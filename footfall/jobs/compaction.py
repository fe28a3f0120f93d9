"""Warehouse table compaction that leaves in-progress loads untouched."""

from functools import cache

from footfall.jobs.prepare import PREPARE_JOB
from footfall.periods import EPOCH
from footfall.storage.compaction import TARGET_FILE_BYTES, compact
from footfall.storage.warehouse import MERGED_TABLES, Warehouse

_LOADED_TABLES = (
    "raw_events",
    "valid_events",
    "invalid_events",
    "intake_verdicts",
    "ingested_objects",
    "rejected_objects",
    "offset_commits",
)
COMPACTABLE_TABLES = (*_LOADED_TABLES, *MERGED_TABLES)


def compact_table(
    warehouse: Warehouse, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table's small files, sorting rows by time, user and session.

    A load's files are skipped until the load is complete and, for ``valid_events``, until the
    prepare job has processed it.
    """
    table, pending_load_ids = warehouse[name], set()
    if name == "valid_events":
        watermark = warehouse.state.find(PREPARE_JOB) or EPOCH
        pending_load_ids = {
            load_id for _, load_id in warehouse.loads.begun_after(watermark)
        }

    @cache
    def is_compactable(load_id: str) -> bool:
        return name in MERGED_TABLES or (
            warehouse.loads.is_complete(load_id) and load_id not in pending_load_ids
        )

    secondary_sort_keys = [
        column for column in ("user_id", "session_id") if column in table.columns
    ]
    compact(table, target_bytes, secondary_sort_keys, is_compactable)
