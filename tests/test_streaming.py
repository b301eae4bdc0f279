"""Tests for streaming job behavior across micro-batches, including state eviction."""

import re
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallyweir.session import settings
from tallyweir.sources.folders import Folder
from tallyweir.sources.loads import Journal, Source
from tallyweir.sources.tables import SCHEMAS
from tallyweir.streaming import (
    daily_counts,
    drop_repeats,
    replay,
    steps,
    user_sessions,
    user_state,
    view_purchase_pairs,
)
from tests.support import add_file, assert_rows, at, write_table


@pytest.fixture
def work(spark, tmp_path):
    return Folder(spark, tmp_path / "work")


@pytest.fixture
def live(spark, tmp_path, work):
    """Yield a factory that starts a file-source query and returns a function to send it a batch."""
    input_dir, queries = tmp_path / "inbox", []
    input_dir.mkdir()

    def start_query(writer, table="activity_log"):
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = writer(stream_df, work).start()
        queries.append(query)

        def send_batch(*rows):
            write_table(tmp_path / "next.parquet", table, list(rows))
            (tmp_path / "next.parquet").rename(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
            query.processAllAvailable()

        return send_batch

    yield start_query
    for query in queries:
        query.stop()


def make_event(event_id, event_minute, arrived=None, kind="view"):
    """Build an event for a fixed user and device. Times are offsets in minutes."""
    return {
        "event_id": event_id,
        "event_time": at(minutes=event_minute),
        "received_at": at(minutes=event_minute if arrived is None else arrived),
        "user_id": 1,
        "device_id": 9,
        "event_type": kind,
        "amount": 1,
    }


def make_intake_line(line_id, text, **offset):
    return {"line_id": line_id, "raw_line": text, "received_at": at(**offset)}


def get_retained_event_ids(work, retention=steps.ID_ONLY_RETENTION):
    return sorted(
        row.event_id
        for row in steps.get_recent_events_table(work, retention).read().collect()
    )


MINUTES_PER_DAY = 24 * 60


def test_daily_counts_accept_late_event_after_future_dated_event(live, work):
    send_batch = live(daily_counts.daily_counts_writer)
    send_batch(
        make_event(1, 0), make_event(2, 2 * MINUTES_PER_DAY, arrived=MINUTES_PER_DAY)
    )
    send_batch(make_event(2, 2 * MINUTES_PER_DAY, arrived=MINUTES_PER_DAY))
    send_batch(
        make_event(3, 0, arrived=MINUTES_PER_DAY),
        make_event(4, -1, arrived=MINUTES_PER_DAY),
    )
    send_batch(
        make_event(6, 0, arrived=MINUTES_PER_DAY),
        make_event(7, 9 * MINUTES_PER_DAY, arrived=MINUTES_PER_DAY + 61),
        make_event(8, MINUTES_PER_DAY + 61),
    )
    assert get_retained_event_ids(work) == [8]
    send_batch(make_event(5, 9 * MINUTES_PER_DAY))
    assert_rows(
        daily_counts.get_daily_counts_table(work)
        .read()
        .select("event_day", "event_count"),
        [(at().date(), 3), *((at(days=day).date(), 1) for day in (1, 2, 9))],
    )


def test_user_state_deduplicates_across_batches_and_keeps_latest_action(live, work):
    send_batch = live(user_state.user_state_writer)
    send_batch(make_event(1, 0, kind="purchase"), make_event(3, 0, kind=None))
    send_batch(make_event(1, 0, kind="purchase"), make_event(2, 0, kind="click"))
    send_batch(make_event(4, -400 * MINUTES_PER_DAY, arrived=MINUTES_PER_DAY))
    assert get_retained_event_ids(work) == [4]
    assert_rows(
        user_state.get_user_state_table(work).read(),
        [(1, 4, at(days=-400), at(), None, Decimal("1.00"), 3)],
    )


def test_late_event_merges_two_sessions_before_they_are_finalized(live, work):
    send_batch = live(user_sessions.sessions_writer)
    send_batch(make_event(1, 0), make_event(2, 60), make_event(3, MINUTES_PER_DAY + 30))
    assert user_sessions.get_sessions_table(work).read().count() == 3
    send_batch(make_event(4, 30, arrived=MINUTES_PER_DAY + 30))
    send_batch(make_event(5, 9 * MINUTES_PER_DAY))

    table = user_sessions.get_sessions_table(work)
    open_session = (1, at(days=9), at(days=9), 1)
    second_session = (1, at(days=1, minutes=30), at(days=1, minutes=30), 1)
    assert_rows(
        table.read(), [(1, at(), at(minutes=60), 3), second_session, open_session]
    )
    assert_rows(table.read_provisional(), [open_session])


def test_pairs_match_in_either_arrival_order_and_expired_state_is_evicted(live, work):
    send_batch = live(view_purchase_pairs.pairs_writer)
    send_batch(make_event(1, 9), make_event(2, 10), make_event(3, 40, kind="purchase"))
    send_batch(
        make_event(4, 2 * MINUTES_PER_DAY, arrived=MINUTES_PER_DAY),
        make_event(
            5, 2 * MINUTES_PER_DAY - 60, arrived=MINUTES_PER_DAY, kind="purchase"
        ),
    )
    send_batch(
        make_event(6, 40, arrived=MINUTES_PER_DAY),
        make_event(7, 41, arrived=MINUTES_PER_DAY),
        make_event(8, 9, MINUTES_PER_DAY, kind="purchase"),
    )
    send_batch(
        make_event(9, 9 * MINUTES_PER_DAY, kind="purchase"),
        make_event(10, 9 * MINUTES_PER_DAY + 1),
    )
    assert get_retained_event_ids(work, view_purchase_pairs.RETENTION_POLICY) == [9, 10]
    pairs_df = view_purchase_pairs.get_pairs_table(work).read()
    assert_rows(
        pairs_df.select("purchase_event_id", "view_event_id"), [(3, 2), (3, 6), (8, 1)]
    )


def test_retries_extend_deduplication_window_and_expired_state_is_evicted(live, work):
    send_batch = live(drop_repeats.drop_repeats_writer, "intake_lines")
    send_batch(make_intake_line(1, "a"), make_intake_line(2, "A"))
    send_batch(make_intake_line(3, "a"), make_intake_line(4, "b", hours=1))
    send_batch(make_intake_line(5, "a", hours=1))
    send_batch(
        make_intake_line(6, "a", hours=2),
        make_intake_line(7, "b", hours=2, microseconds=1),
    )
    deduplicated_df = drop_repeats.get_deduplicated_lines_table(work).read()
    assert_rows(deduplicated_df.select("line_id"), [(1,), (2,), (4,), (7,)])
    assert_rows(
        drop_repeats.get_recent_texts_table(work).read().select("raw_line"),
        [("a",), ("b",)],
    )


@pytest.mark.parametrize("hours", [0, 5])
def test_out_of_order_lines_fail_the_query(live, hours):
    send_batch = live(drop_repeats.drop_repeats_writer, "intake_lines")
    send_batch(make_intake_line(2, "a", hours=5))
    with pytest.raises(StreamingQueryException, match="came after later ones"):
        send_batch(make_intake_line(1, "a", hours=hours))


@pytest.mark.parametrize(
    "writer",
    [
        daily_counts.daily_counts_writer,
        user_sessions.sessions_writer,
        user_state.user_state_writer,
        view_purchase_pairs.pairs_writer,
    ],
)
def test_events_over_an_hour_out_of_order_fail_the_query(live, writer):
    send_batch = live(writer)
    send_batch(make_event(1, 61))
    send_batch(make_event(2, 1))
    with pytest.raises(StreamingQueryException, match="came after later ones"):
        send_batch(make_event(3, 0))


def test_replay_delivers_all_rows_in_order_in_several_batches(spark, given_dir, work):
    source = Source.open(spark, given_dir, "activity_log")
    batches, original_conf = [], spark.conf.getAll

    def record_batch(batch_df, _):
        batches.append(sorted(row.received_at for row in batch_df.collect()))

    journal = Journal(work, source, ["event_id", "received_at"], "event_id")
    replay.replay(
        journal,
        4,
        lambda df: steps.create_checkpointed_writer(df, work).foreachBatch(
            record_batch
        ),
    )
    assert len(batches) == 4
    assert sum(batches, []) == sorted(
        time for (time,) in source.rows.select("received_at").collect()
    )
    assert spark.conf.getAll == original_conf


def test_spike_after_small_run_is_deduplicated_and_spread_across_tasks(
    spark, tmp_path, work, monkeypatch
):
    plans = []
    original_new_pairs = view_purchase_pairs.new_pairs

    def new_pairs_spy(new_df, retained_df):
        plans.append(new_df._jdf.queryExecution().executedPlan().toString())
        return original_new_pairs(new_df, retained_df)

    def run_job(*events):
        add_file(tmp_path, "activity_log", list(events))
        job = view_purchase_pairs.stream_view_purchase_pairs
        return job(spark, str(tmp_path), work_dir=work.path, loads=1)

    run_job(make_event(-1, 0))
    monkeypatch.setattr(view_purchase_pairs, "new_pairs", new_pairs_spy)
    view_events = [
        make_event(index, MINUTES_PER_DAY + index % 20) for index in range(2000)
    ]
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        pairs_df = run_job(
            *view_events,
            *[make_event(-2, MINUTES_PER_DAY + 20, kind="purchase")] * 2000,
        )
    assert_rows(pairs_df, [(-2, index, 9, None) for index in range(2000)])
    # Each task writes one file, and duplicates are pre-aggregated before the shuffle.
    assert (
        pairs_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0] < 700
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate", plans[0])
