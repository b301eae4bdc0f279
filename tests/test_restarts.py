"""Check that stateful jobs stay correct across failures, reruns and different batch boundaries."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyweir.jobs import JOBS
from tallyweir.plans.accounts import erasure
from tallyweir.plans.ingest import usage
from tallyweir.plans.orders import facts
from tallyweir.sources.folders import CHECKPOINT_SETTING, Folder
from tallyweir.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    assert_rows,
    at,
    write_tables,
)

LOADING_JOBS = ["intake_load", "profile_merge", "daily_usage_refresh"]
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def inject_rename_failure(monkeypatch, folder_name, fail_at, done):
    """Raise on rename number `fail_at` into `folder_name`: after it if `done`, else before it."""
    original_move = Folder.move
    rename_counter = count(1)

    def failing_move(folder, name, destination):
        should_fail = (
            f"/{folder_name}/" in destination and next(rename_counter) == fail_at
        )
        if done or not should_fail:
            original_move(folder, name, destination)
        if should_fail:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Folder, "move", failing_move)


def test_pairs_resume_when_a_batch_was_written_but_not_checkpointed(
    spark, awkward_dir, tmp_path
):
    job = JOBS["stream_view_purchase_pairs"]
    options = {"work_dir": str(tmp_path), "loads": 6}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for"
    ):
        inject_rename_failure(patch, "journal", 3, done=False)
        job(spark, awkward_dir, **options)
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    assert_matches_reference_sql(job(spark, awkward_dir, **options), job, awkward_dir)


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory):
    """Write a snapshot of the edge-case tables taken partway through their busiest day."""
    tables = {
        name: [
            row for row in rows if row.get("received_at", at()) <= at(days=6, hours=1)
        ]
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("earlier"), **tables)


def make_arrival_tables(*hours):
    """Build a synthetic event, intake line and profile update for each arrival hour."""
    tables = {"activity_log": [], "intake_lines": [], "profile_updates": []}
    for row_id, hour in enumerate(hours):
        row = dict.fromkeys(["event_id", "line_id", "update_id", "plan_id"], row_id)
        row |= dict.fromkeys(
            ["received_at", "event_time", "changed_at"], at(hours=hour)
        )
        row |= {"user_id": 1, "device_id": 1, "change_kind": "upsert"}
        row["event_type"] = "purchase" if row_id else "view"
        row["raw_line"] = (
            f'{{"event_id": {row_id}, "event_time": "2024-03-04T05:06:07Z"}}'
        )
        for rows in tables.values():
            rows.append(row)
    return tables


def test_late_event_rewrites_only_its_date_partition(spark, tmp_path):
    work = Folder(spark, tmp_path / "work")

    def refresh(*events):
        columns = ("event_id", "user_id", "event_time", "received_at")
        add_file(
            tmp_path, "activity_log", [dict(zip(columns, event)) for event in events]
        )
        usage.daily_usage_refresh(spark, str(tmp_path), work_dir=work.path, loads=1)
        return set(usage.usage_table(work).parts)

    parts_before = refresh(*((day, 1, at(days=day), at(days=day)) for day in range(4)))
    parts_after = refresh((9, 1, at(days=1), at(days=8)))
    assert [part.label for part in parts_after ^ parts_before] == [
        str(at(days=1).date())
    ] * 2
    assert_rows(
        usage.usage_table(work).read_date(at(days=1).date()).select("event_count"),
        [(2,)],
    )


def test_sales_load_recovers_from_failure_and_prunes_by_month(
    spark, awkward_dir, tmp_path
):
    job = facts.sales_fact_load
    work = Folder(spark, tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for"
    ):
        inject_rename_failure(patch, "commits", 2, done=False)
        job(spark, awkward_dir, work_dir=work.path)
    for _ in range(2):
        assert_matches_reference_sql(
            job(spark, awkward_dir, work_dir=work.path), job, awkward_dir
        )
    sales = facts.sales_table(work)
    month_df = sales.read_date(date(1995, 12, 1))
    assert_rows(month_df, sales.read().filter("order_month = '1995-12-01'").collect())
    assert 0 < len(month_df.inputFiles()) < len(sales.read().inputFiles())


def test_erased_events_are_purged_from_disk_after_failure_and_rerun(
    spark, awkward_dir, tmp_path
):
    job = erasure.user_erasure
    work = Folder(spark, tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for"
    ):
        inject_rename_failure(patch, "commits", 1, done=True)
        job(spark, awkward_dir, work_dir=work.path)
    for _ in range(2):
        assert_matches_reference_sql(
            remaining_df := job(spark, awkward_dir, work_dir=work.path),
            job,
            awkward_dir,
        )

    stored_counts = [
        pq.read_table(path).num_rows for path in tmp_path.glob("events/**/*.parquet")
    ]
    erased_counts = [
        row.erased_events for row in erasure.erasure_audit_table(work).read().collect()
    ]
    total_count = read_table(spark, awkward_dir, "activity_log").distinct().count()
    assert (
        sum(stored_counts)
        == remaining_df.count()
        == total_count - sum(erased_counts)
        < total_count
    )
    assert not list(
        Path(spark.conf.get(CHECKPOINT_SETTING)).glob("user_erasure-*/*.parquet")
    )
