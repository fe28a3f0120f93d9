"""Table writes are idempotent and lose no data when interrupted."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from footfall import schemas, session
from footfall.operators import joins
from footfall.periods import EPOCH, Days
from footfall.storage import marks
from footfall.storage.bookkeeping import LoadLog
from footfall.storage.compaction import compact
from footfall.storage.files import Folder, escape_glob
from footfall.storage.merge import MergedTable, VersionMerge
from footfall.storage.table import TableLayout, AppendTable, Table
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    list_data_files,
    frame,
    count_scanned_rows,
    count_shuffled_rows,
    stopping,
)

SCHEMA = StructType().add("name", "string").add("day", "date").add("version", "long")
LAYOUT = TableLayout(SCHEMA, "day", ("name",))
APRIL = date(2025, 4, 9)
MAY = date(2025, 5, 9)
JUNE = date(2025, 6, 9)
LATE_JUNE = NOW.date()


@pytest.fixture
def path(tmp_path):
    return tmp_path / "a [table]"


@pytest.fixture
def folder(spark, path):
    return Folder(spark, str(path))


@pytest.fixture
def rows(spark):
    return lambda *values: frame(
        spark, [dict(zip(SCHEMA.names, row)) for row in values], SCHEMA
    )


@pytest.mark.parametrize("kind", [Table, AppendTable, MergedTable])
def test_table_is_empty_before_first_write(folder, kind):
    df = kind(folder, LAYOUT).contents()
    assert (df.columns, df.collect()) == (SCHEMA.names, [])


def test_replace_days_overwrites_entire_range_and_preserves_other_days(
    folder, path, rows
):
    table = Table(folder, LAYOUT)
    table.replace_all(
        rows(("a", APRIL, 1), ("b", MAY, 1), ("c", JUNE, 1), ("d", LATE_JUNE, 1))
    )
    april_files = list_data_files(path / "month=202504")
    table.replace_days(rows(("c", JUNE, 2)), Days(MAY, JUNE))
    assert_same_rows(
        table.contents(), [("a", APRIL, 1), ("c", JUNE, 2), ("d", LATE_JUNE, 1)]
    )
    assert list_data_files(path / "month=202504") == april_files


def test_replace_periods_rejects_rows_outside_target_partitions(folder, rows):
    table = Table(folder, LAYOUT)
    table.replace_all(rows(("a", MAY, 1), ("b", JUNE, 1)))
    with pytest.raises(Exception, match="not being replaced"):
        table.replace_periods(rows(("c", MAY, 2)), ["202506"])
    assert_same_rows(table.contents(), [("a", MAY, 1), ("b", JUNE, 1)])


def test_overwrite_interrupted_after_clearing_partition_loses_no_data(
    folder, path, rows
):
    table = Table(folder, LAYOUT)
    table.replace_all(rows(("a", JUNE, 1), ("b", LATE_JUNE, 1)))
    with stopping(Table, "_apply"):
        table.replace_days(rows(("a", JUNE, 2)), [JUNE])
    for file in (path / "month=202506").glob("*.parquet"):
        file.unlink()
    expected = [("a", JUNE, 2), ("b", LATE_JUNE, 1)]
    assert_same_rows(table.contents(), expected)

    table.replace_days(rows(("c", MAY, 1)), [MAY])
    assert_same_rows(table.contents(), [*expected, ("c", MAY, 1)])
    assert list_data_files(path / "month=202506")


def test_repeated_load_overwrites_only_its_own_rows(folder, rows):
    table = AppendTable(folder, LAYOUT)
    table.write_load(rows(("a", MAY, 1)), "first")
    table.write_load(rows(("b", MAY, 1), ("c", JUNE, 1)), "second")
    table.write_load(rows(("b", MAY, 2)), "second")
    assert_same_rows(table.contents(), [("a", MAY, 1), ("b", MAY, 2)])
    assert_same_rows(table.read_load("second").select("name"), [("b",)])
    assert_same_rows(table.read_others("second").select("name"), [("a",)])


def read_as_plain_parquet(spark, path: Path):
    """Read the table directly as Parquet, as an external reader would."""
    return spark.read.parquet(escape_glob(str(path))).select(*SCHEMA.names)


def test_merge_keeps_highest_version_across_partitions(spark, folder, path, rows):
    table = MergedTable(folder, LAYOUT)
    table.replace_all(rows(("moved", MAY, 1), ("stays", MAY, 5), ("apart", APRIL, 1)))
    april_files = list_data_files(path / "month=202504")
    changes = rows(("moved", JUNE, 2), ("stays", JUNE, 4), ("new", JUNE, 1))
    expected = [
        ("moved", JUNE, 2),
        ("stays", MAY, 5),
        ("apart", APRIL, 1),
        ("new", JUNE, 1),
    ]

    VersionMerge(table, changes, "version").apply()
    files_after_merge = list_data_files(path)
    assert_same_rows(read_as_plain_parquet(spark, path), expected)
    assert_same_rows(table.read(["202505"]).select("name"), [("stays",)])
    assert list_data_files(path / "month=202504") == april_files

    VersionMerge(table, changes, "version").apply()
    assert_same_rows(table.contents(), expected)
    assert list_data_files(path) == files_after_merge


def test_small_merge_rewrites_and_shuffles_only_affected_file(
    spark, folder, path, rows
):
    table = MergedTable(folder, LAYOUT)
    for prefix in "abcdef":
        table.change(rows(*((f"{prefix}{i}", MAY, 1) for i in range(500))))
    original_files = list_data_files(path)
    changes = rows(("c7", MAY, 2))
    shuffled = count_shuffled_rows(
        spark, lambda: VersionMerge(table, changes, "version").apply()
    )
    assert 500 <= shuffled < 550
    assert len(original_files - list_data_files(path)) == 1
    assert_same_rows(
        read_as_plain_parquet(spark, path).groupBy("version").count(),
        [(1, 2_999), (2, 1)],
    )


def test_merge_scans_unaffected_files_once(spark, folder, rows):
    table = MergedTable(folder, LAYOUT)
    unaffected_rows = [(str(i), MAY, 1) for i in range(2_000)]
    table.change(rows(*unaffected_rows))
    table.change(
        rows(("twice", MAY, 1), ("twice", MAY, 1), (None, MAY, 1), ("tie", MAY, 2))
    )
    changes = rows(("twice", JUNE, 2), (None, JUNE, 2), ("tie", JUNE, 2))
    assert (
        count_scanned_rows(
            spark, lambda: VersionMerge(table, changes, "version").apply()
        )
        < 2_100
    )
    merged_rows = [("twice", JUNE, 2), (None, MAY, 1), (None, JUNE, 2), ("tie", MAY, 2)]
    assert_same_rows(table.contents(), unaffected_rows + merged_rows)


@pytest.mark.parametrize(
    "owner, step, when, is_done",
    [
        (Folder, "mark", lambda _, name: name == "_ready", False),
        (Table, "_clear", lambda *_: True, True),
        (Folder, "mark", lambda folder, _: folder.name == "_cleared", True),
        (Folder, "move", lambda _, path, __: "202505" in path, True),
        (Folder, "move", lambda _, path, __: "202506" in path, True),
    ],
)
def test_interrupted_change_is_atomic(
    spark, folder, path, rows, owner, step, when, is_done
):
    table = MergedTable(folder, LAYOUT)
    table.change(rows(("a", MAY, 1), ("beside", MAY, 1)))
    with stopping(owner, step, when):
        table.change(rows(("a", JUNE, 2)), retired=rows(("a", MAY, 1)))
    expected = [("a", JUNE, 2) if is_done else ("a", MAY, 1), ("beside", MAY, 1)]
    assert_same_rows(table.contents(), expected)
    table.change(rows(("b", APRIL, 1)))
    assert_same_rows(read_as_plain_parquet(spark, path), [*expected, ("b", APRIL, 1)])


def test_load_from_many_tasks_writes_one_file_per_month(folder, path, rows):
    df = rows(*((str(n), (MAY, JUNE)[n % 2], n) for n in range(400))).repartition(40)
    AppendTable(folder, LAYOUT).write_load(df, "load")
    assert len(list_data_files(path)) == 2


@pytest.mark.parametrize("blocks, words", [(1_000, 2**19), (0, 1)])
def test_remove_is_exact_regardless_of_broadcast_limits(
    folder, rows, monkeypatch, blocks, words
):
    monkeypatch.setattr(marks, "MAX_BROADCAST_BLOCKS", blocks)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    values = [
        (str(n % 7) if n % 11 else None, (MAY, JUNE)[n % 2], n) for n in range(10_000)
    ]
    table = AppendTable(folder, LAYOUT)
    table.write_load(rows(*values), "load")
    table.remove(rows(("3", MAY, 0), ("3", MAY, 0), (None, MAY, 0)).select("name"))
    assert_same_rows(table.contents(), [row for row in values if row[0] != "3"])


def test_small_splits_resets_on_outermost_exit_and_respects_explicit_config(spark):
    test_spark = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    with session.small_splits(test_spark):
        with session.small_splits(test_spark):
            assert int(test_spark.conf.get(conf_key)) == session.SORTED_SPLIT_BYTES
        assert int(test_spark.conf.get(conf_key)) == session.SORTED_SPLIT_BYTES
    assert test_spark.conf.get(conf_key, None) is None
    test_spark.conf.set(conf_key, "1g")
    with session.small_splits(test_spark):
        assert test_spark.conf.get(conf_key) == "1g"
    assert test_spark.conf.get(conf_key) == "1g"


def test_compaction_preserves_current_rows_of_merged_table(spark, folder, path, rows):
    table = MergedTable(folder, LAYOUT)
    table.change(rows(("a", MAY, 1), ("b", MAY, 1)))
    for version in (2, 3):
        table.change(rows(("a", MAY, version)), retired=rows(("a", MAY, version - 1)))
    compact(table)
    assert_same_rows(read_as_plain_parquet(spark, path), [("a", MAY, 3), ("b", MAY, 1)])
    assert len(list_data_files(path)) == 1


def test_load_id_is_reused_until_load_completes(folder):
    load_log = LoadLog(folder)
    for i in range(1, 7):
        assert load_log.next_id("csv") == load_log.next_id("csv") == f"csv-{i:08d}"
        load_log.complete(load_log.next_id("csv"))
    assert (load_log.completed("csv"), load_log.completed("http")) == (6, 0)
    assert [load_log.reserve_block(count) for count in (1, 1, 3, 1)] == [1, 2, 3, 6]


def test_uses_earliest_watermark_when_job_has_several(spark, warehouse):
    watermarks = [
        {"job_name": "one", "last_ts": at(day)} for day in ("2025-06-02", "2025-06-01")
    ]
    state = warehouse.state
    state.put(frame(spark, watermarks, schemas.ETL_STATE))
    assert (state.open("one"), state.find("two")) == (at("2025-06-01"), None)
    assert state.open("two") == state.find("two") == EPOCH
    state.set("one", NOW)
    assert_same_rows(state.read(), [("one", NOW), ("two", EPOCH)])


def test_lineage_truncation_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir")).as_posix()
    assert all(
        checkpoint_dir in file for file in session.snapshot(spark.range(3)).inputFiles()
    )
    assert session.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_small_snapshot_writes_few_files_without_aqe_coalescing(spark):
    test_spark = spark.newSession()
    test_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    test_spark.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    df = session.snapshot(
        test_spark.range(2_000).selectExpr("id % 1000 as key").distinct()
    )
    assert (
        df.count() == 1_000
        and len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )


def test_scratch_files_are_deleted_even_if_job_fails(spark):
    with pytest.raises(ZeroDivisionError), session.releasing_scratch():
        tasks = [
            partial(func, spark.range(3))
            for func in (session.snapshot, session.materialize)
        ]
        files = [
            urlparse(df.inputFiles()[0]).path
            for df in session.run_concurrently(spark, tasks)
        ]
        assert all(Path(file).exists() for file in files)
        raise ZeroDivisionError
    assert not any(Path(file).exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
