"""Tests for folders, stored tables and incremental load tracking."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweir.sources import folders, loads
from tallyweir.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    ScratchSpace,
    materialize,
    resolve_work_folder,
)
from tallyweir.sources.loads import Journal, Source, iter_pending_loads, plan_loads
from tallyweir.sources.stored import AppendTable, KeyedTable
from tests.support import add_file, assert_rows, at, make_df

SCHEMA = "key bigint, total bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "a table")


def get_totals_table(folder, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return KeyedTable(folder, SCHEMA, sum_by_key, **options)


def make_arrivals_df(spark, hours):
    rows = [(hour, 1, at(hours=hour)) for hour in hours]
    return make_df(spark, f"{SCHEMA}, received_at timestamp_ntz", rows)


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert_rows(materialized_df, [(number,) for number in range(5)])
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        resolve_work_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_session_uses_fallback_folder_without_setting_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(folders, "CHECKPOINT_SETTING", "spark.tallyweir.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    first = resolve_work_folder(spark, "job")
    second = resolve_work_folder(spark, "job")
    assert (
        first.path != second.path
        and Path(first.path).parent == Path(second.path).parent
    )


def test_scratch_space_cleans_up_only_its_own_tables_on_failure(spark):
    root = Path(spark.conf.get(CHECKPOINT_SETTING))
    external_df = materialize(spark.range(3), "passing")
    with pytest.raises(RuntimeError), ScratchSpace("passing") as scratch:
        scratch_df = scratch.keep(spark.range(1))
        _ = scratch.keep(spark.range(2))
        scratch.discard(scratch_df, external_df)
        assert len(list(root.glob("passing-*"))) == 2
        raise RuntimeError
    assert len(list(root.glob("passing-*"))) == 1 and external_df.count() == 3


def test_new_table_is_empty_with_declared_schema(folder):
    empty_df = get_totals_table(folder).read()
    assert empty_df.dtypes == [("key", "bigint"), ("total", "bigint")]
    assert empty_df.isEmpty()


def test_upserts_and_progress_persist_after_reopening(spark, folder):
    get_totals_table(folder).upsert(
        make_df(spark, SCHEMA, [(1, 1), (1, 2), (None, 4)]), step=1, kind="a"
    )
    get_totals_table(folder).upsert(
        make_df(spark, SCHEMA, [(2, 8), (None, 16)]), step=2
    )
    table = get_totals_table(folder)
    assert_rows(table.read(), [(1, 3), (2, 8), (None, 20)])
    assert table.progress == {"step": 2, "kind": "a"}
    assert len(table.parts) == len(table.stale_paths()) == 1


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = get_totals_table(folder)
    table.upsert(make_df(spark, SCHEMA, [(1, 1)]), step=1)
    failing_df = spark.range(9).selectExpr(
        "id AS key", "raise_error('disk full') AS total"
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df, step=2)
    assert_rows(get_totals_table(folder).read(), [(1, 1)])
    assert get_totals_table(folder).progress == {"step": 1}


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(spark, folder):
    update_df = make_df(spark, SCHEMA, [(1, 1)])
    get_totals_table(folder).upsert(update_df)
    stale_table = get_totals_table(folder)
    get_totals_table(folder).upsert(update_df)
    assert_rows(stale_table.read(), [(1, 1)])
    with pytest.raises(FileExistsError):
        stale_table.upsert(update_df)
    assert_rows(get_totals_table(folder).read(), [(1, 2)])


def test_small_upserts_do_not_rewrite_large_part(spark, folder):
    table = get_totals_table(folder, small_part_bytes=0)
    table.upsert(spark.range(50_000).selectExpr("id AS key", "1 AS total"))
    large_part = table.parts[0]
    for _ in range(10):
        table.upsert(make_df(spark, SCHEMA, [(7, 1)]))
        assert table.parts[0] == large_part and len(table.parts) <= 5
    assert_rows(table.read().filter("key IN (6, 7)"), [(6, 1), (7, 11)])

    table.compact()
    assert len(table.parts) == 1
    assert_rows(table.read().agg(count("*"), F.sum("total")), [(50_000, 50_010)])


def test_append_replaces_only_provisional_rows(spark, folder):
    for final, provisional in ([(1, 1)], [(2, 2)]), ([(3, 3)], [(4, 4)]):
        table = AppendTable(folder, SCHEMA)
        table.append(make_df(spark, SCHEMA, final), make_df(spark, SCHEMA, provisional))
    table = AppendTable(folder, SCHEMA)
    assert_rows(table.read(), [(1, 1), (3, 3), (4, 4)])
    assert_rows(table.read_provisional(), [(4, 4)])
    assert [Path(path).is_dir() for path in table.stale_paths()] == [True]

    table.compact()
    assert len(table.parts) == 2
    assert_rows(table.read(), [(1, 1), (3, 3), (4, 4)])
    assert_rows(table.read_provisional(), [(4, 4)])


@pytest.mark.parametrize("hours", [range(90), [5] * 60 + [1, 9], [5], []])
def test_planned_loads_cover_each_row_exactly_once(spark, hours):
    df = make_arrivals_df(spark, hours)
    loads = plan_loads(df, 3)
    loaded_keys = [
        row.key for load in loads for row in df.filter(load.holds_row()).collect()
    ]
    assert sorted(loaded_keys) == sorted(hours)
    assert len(loads) <= 3


def test_large_source_is_split_into_more_loads_than_requested(spark, monkeypatch):
    monkeypatch.setattr(loads, "MAX_PARTITION_ROWS", 50)
    df = make_arrivals_df(spark, range(2000))
    row_counts = [df.filter(load.holds_row()).count() for load in plan_loads(df, 2)]
    assert sum(row_counts) == 2000 and max(row_counts) < 1.1 * 50 * 8


def events(*event_ids):
    return [
        {"event_id": event_id, "received_at": at(hours=event_id // 10)}
        for event_id in event_ids
    ]


def test_incremental_loads_read_all_new_rows_and_skip_processed_files(
    spark, folder, tmp_path
):
    data_dir = tmp_path / "with space"
    table = get_totals_table(folder)

    def run_pending_loads():
        source = Source.open(spark, str(data_dir), "activity_log")
        loaded_ids = []
        for batch_df, progress in iter_pending_loads(source, table, 2):
            loaded_ids += [row.event_id for row in batch_df.collect()]
            table.upsert(
                batch_df.selectExpr("event_id AS key", "1 AS total"), **progress
            )
        return sorted(loaded_ids)

    first_file = add_file(data_dir, "activity_log", events(10, 20, 30))
    assert run_pending_loads() == [10, 20, 30]
    # Corrupt the file, preserving its size and mtime, so any attempt to reread it fails.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_pending_loads() == []
    add_file(data_dir, "activity_log", events(0, 21, 31, 40))
    assert run_pending_loads() == [0, 21, 31, 40]


def test_journal_deduplicates_across_loads_regardless_of_arrival_order(
    spark, folder, tmp_path
):
    for event_ids in ((60, 90), (0, 20), (0, 20), (10, 20, 21, 21, 60, 70), (91, 90)):
        add_file(tmp_path, "activity_log", events(*event_ids))
        source = Source.open(spark, str(tmp_path), "activity_log")
        journal = Journal(folder, source, ["event_id", "received_at"], "event_id")
        list(journal.take_in(2))
    journal_df = journal.read(*journal.folder.names()).select("event_id")
    assert_rows(
        journal_df, [(event_id,) for event_id in (0, 10, 20, 21, 60, 70, 90, 91)]
    )
