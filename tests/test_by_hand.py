"""Small synthetic cases with hand-computed results, independent of the jobs' reference SQL."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyweir.jobs import JOBS
from tests.support import assert_matches_reference_sql, assert_rows, at, write_tables

DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_activity_log(columns, *rows):
    """Build events with sequential IDs from 0, plus a duplicate of the first event."""
    events = make_rows(columns, *rows)
    events = [
        {"event_id": i, "received_at": at()} | event for i, event in enumerate(events)
    ]
    return [*events, events[0]]


def day(offset):
    return at(days=offset).date()


def make_intake_lines(*raw_lines):
    rows = (
        (index, f"file {index % 2}", at(), line) for index, line in enumerate(raw_lines)
    )
    return make_rows("line_id file_name received_at raw_line", *rows)


def make_json_line(event_id, extra_fields=""):
    return (
        f'{{"event_id":{event_id},"event_time":"2024-03-04T00:00:00Z"{extra_fields}}}'
    )


def test_intake_file_report(run):
    lines = make_intake_lines(
        make_json_line(1),
        make_json_line('"2"'),
        make_json_line(1),
        '{"event_id":3}',
        "",
        make_json_line(4, ',"user_id":1.0'),
    )
    expected = [("file 0", 3, 1, 1, 0, 0, 0), ("file 1", 3, 0, 0, 1, 1, 1)]
    assert_rows(run("intake_file_report", intake_lines=lines), expected)


def test_intake_handles_long_field_names_and_deeply_nested_values(run):
    long_field = f',"{"n" * 50_000}":0'
    nested_user_id = f',"user_id":{DEEPLY_NESTED_JSON}'
    lines = make_intake_lines(
        make_json_line(1, long_field),
        make_json_line(2, nested_user_id),
        make_json_line(3, f'{nested_user_id},"user_id":5'),
    )
    loaded = run("intake_load", intake_lines=lines).select("event_id", "user_id")
    assert_rows(loaded, [(1, None), (3, 5)])
    rejected = run("intake_rejects", intake_lines=lines).select("line_id", "reason")
    assert_rows(rejected, [(1, "bad_field")])


def test_properties_with_deeply_nested_values(run):
    props = f'{{"tags":["a",{DEEPLY_NESTED_JSON},"b"],"client":{{"build":{DEEPLY_NESTED_JSON},"os":"x"}},"campaign":"c","k":7}}'
    assert_rows(
        run("event_tags", activity_log=make_activity_log("props", (props,))),
        [(0, 0, "a"), (0, 2, "b")],
    )
    assert_rows(
        run("props_totals", activity_log=make_activity_log("props", (props,))),
        [("c", "x", 1, 1, 7)],
    )


def test_plan_subscribers_and_history(run):
    tables = {
        "user_profiles": make_rows(
            "user_id plan_id updated_at", (1, 1, at()), (2, 1, at())
        ),
        "profile_updates": make_rows(
            "update_id user_id changed_at change_kind plan_id",
            (1, 1, at(), "upsert", 2),
            (2, 1, at(days=1), "upsert", 1),
            (3, 1, at(days=2), "delete", None),
            (4, 1, at(days=2), "upsert", 2),
            (5, 2, at(days=3), "delete", None),
        ),
        "service_plans": make_rows(
            "plan_id plan_name monthly_fee", (1, "Small", Decimal("2.50"))
        ),
    }
    periods = [
        (1, at(), at(days=2), 1),
        (1, at(days=2), None, 2),
        (2, at(), at(days=3), 1),
    ]
    assert_rows(run("plan_history", **tables), periods)
    expected = [
        (day(0), 1, "Small", 2, 0, 2, Decimal("5.00")),
        (day(2), 1, "Small", 0, 1, 1, Decimal("2.50")),
        (day(3), 1, "Small", 0, 1, 0, 0),
        (day(2), 2, None, 1, 0, 1, None),
    ]
    assert_rows(run("plan_subscribers", **tables), expected)


VISIT_EVENTS = make_activity_log(
    "user_id event_time event_type page_path",
    (1, at(), "view", "/a/1"),
    (1, at(), " VIEW", "/b?x"),
    (1, at(minutes=30), "view", "/A/22/"),
    (1, at(minutes=45), "click", "/c"),
    (1, at(minutes=60, microseconds=1), "view", "/b"),
    (2, at(), "view", "/a/1#top"),
    (2, at(minutes=1), "view", "/a/1"),
    (2, at(minutes=2), "view", ""),
    (2, at(minutes=32, microseconds=1), "view", None),
    (None, at(), "view", "/d"),
)


def test_route_transitions(run):
    expected = [
        (None, "/a/:id", 2),
        ("/a/:id", "/b", 1),
        ("/b", "/a/:id", 1),
        (None, "/b", 1),
    ]
    expected += [("/a/:id", "/a/:id", 1), ("/a/:id", "/", 1)]
    assert_rows(run("route_transitions", activity_log=VISIT_EVENTS), expected)


def test_user_sessions(run):
    sessions = run("user_sessions", activity_log=VISIT_EVENTS)
    expected = [(1, at(), 5), (2, at(), 3), (2, at(minutes=32, microseconds=1), 1)]
    assert_rows(sessions.select("user_id", "session_start", "event_count"), expected)


def test_page_importance(run):
    pages = ["/a/1", "/b", "/A/22/", ""]
    transitions = np.zeros((4, 4))
    transitions[0, 1], transitions[0, 3], transitions[1, 2] = 0.5, 0.5, 1
    exact = np.linalg.solve(np.eye(4) - 0.85 * transitions.T, np.ones(4))
    actual = dict(run("page_importance", activity_log=VISIT_EVENTS).collect())
    assert actual == pytest.approx(dict(zip(pages, exact / exact.sum())), rel=0.001)
    assert run("page_importance").isEmpty()


def test_campaign_revenue(run):
    events = make_activity_log(
        "user_id event_time event_type amount props",
        (1, at(), "purchase", 1, '{"campaign":"a"}'),
        (1, at(), "view", 99, '{"campaign":"b"}'),
        (1, at(days=1), "view", None, '{"campaign":""}'),
        (1, at(days=7), "purchase", 2, '{"campaign":7}'),
        (1, at(days=7, microseconds=1), "purchase", -4, None),
        (None, at(days=7), "purchase", None, '{"campaign":"a"}'),
    )
    expected = [(day(0), "b", 1, 1), (day(7), "b", 1, 2), (day(7), None, 2, -4)]
    assert_rows(run("campaign_revenue", activity_log=events), expected)


def test_anonymous_event_owners(run):
    events = make_activity_log(
        "user_id device_id event_time",
        (None, 1, at(hours=1)),
        (8, 1, at(hours=1)),
        (7, 1, at(hours=1)),
        (None, 1, at(hours=1, microseconds=-1)),
        (9, None, at()),
        (None, None, at(hours=2)),
    )
    owners = run("anonymous_event_owners", activity_log=events)
    expected = [(0, 7, at(hours=1)), (3, None, None), (5, None, None)]
    assert_rows(owners.select("event_id", "likely_user_id", "last_seen"), expected)


def test_user_erasure(run):
    events = make_activity_log(
        "user_id device_id",
        (1, 10),
        (None, 10),
        (1, 11),
        (2, 11),
        (None, 11),
        (None, 12),
    )
    remaining = run(
        "user_erasure",
        activity_log=events,
        user_profiles=make_rows("user_id updated_at", (2, at())),
        profile_updates=make_rows(
            "update_id user_id changed_at change_kind",
            (1, 1, at(), "upsert"),
            (2, 1, at(), "delete"),
            (3, 1, at(days=1), "touch"),
            (4, 2, at(), "delete"),
        ),
    )
    assert_rows(remaining.select("event_id"), [(3,), (4,), (5,)])


def test_traffic_anomalies(run):
    counts = {
        at(days=offset, hours=hour): 6 for offset in range(14) for hour in range(3)
    }
    counts |= {at(days=14, hours=1): 11, at(days=14, hours=2): 12}
    events = make_activity_log(
        "received_at", *((time,) for time, n in counts.items() for _ in range(n))
    )
    hourly_df = run("traffic_anomalies", activity_log=events)
    cases = enumerate([(0, "drop"), (11, "normal"), (12, "spike")])
    expected = [
        (None, at(days=14, hours=hour), n, 6.0, 0.0, label)
        for hour, (n, label) in cases
    ]
    assert_rows(hourly_df.filter("usual_count IS NOT NULL"), expected)
    assert hourly_df.count() == 14 * 24 + 3


def test_sales_fact_load(run):
    month_end = datetime(1995, 3, 31, 23)
    loaded = run(
        "sales_fact_load",
        lineitem=make_rows(
            "l_orderkey l_partkey l_suppkey l_quantity l_extendedprice l_discount",
            *[(1, 1, 1, 2.0, 10.0, 0.25)] * 2,
            *[(order, None, None, None, None, None) for order in (9, 2, 3, 1)],
            (1, 1, 9, 2.0, 10.0, 0.0),
            *[(1, 1, 1, 2.0, price, 0.0) for price in (None, math.nan, -math.inf)],
        ),
        orders=make_rows(
            "o_orderkey o_custkey o_orderdate",
            (1, 1, month_end),
            (2, 9, None),
            (3, 9, month_end),
        ),
        customer=make_rows("c_custkey", (1,)),
        part=make_rows("p_partkey", (1,)),
        supplier=make_rows("s_suppkey", (1,)),
    )
    failures = ["no_customer", "no_part", "no_supplier", *["bad_measure"] * 3]
    expected = [("loaded", date(1995, 3, 1), 7.5)] * 2 + [("no_order", None, None)]
    expected += [
        ("no_date", None, None),
        *((reason, date(1995, 3, 1), None) for reason in failures),
    ]
    assert_rows(loaded.select("outcome", "order_month", "revenue"), expected)


def test_parts_bought_together(run):
    items = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 2), (3, None), (4, 4)]
    expected = [(1, 1, 3, 1, 1.0, 3.0), (1, 2, 2, 1, 1.0, 1.5), (2, 1, 1, 1, 0.5, 1.5)]
    expected += [(2, 2, 3, 1, 0.5, 1.5), (3, 1, 1, 1, 1.0, 3.0), (3, 2, 2, 1, 1.0, 1.5)]
    result = run(
        "parts_bought_together", lineitem=make_rows("l_orderkey l_partkey", *items)
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("large_basket", [0, 2])
def test_large_basket_threshold_does_not_affect_result(
    spark, awkward_dir, large_basket
):
    job = JOBS["parts_bought_together"]
    assert_matches_reference_sql(
        job(spark, awkward_dir, large_basket=large_basket), job, awkward_dir
    )


def test_top_lines_per_part(run):
    prices = [(5, 1.0), (4, 1.0), (4, 1.0), (3, math.nan), (2, None), (9, math.inf)]
    items = make_rows(
        "l_orderkey l_extendedprice l_partkey", *((*row, 1) for row in prices)
    )
    top_lines = run("top_lines_per_part", lineitem=items)
    assert_rows(top_lines.select("place", "l_orderkey"), [(1, 9), (2, 4), (3, 4)])


def test_activity_audit(run):
    events = make_activity_log(
        "event_time user_id event_type amount latency_ms",
        (None, None, None, None, None),
        (at(microseconds=1), 1, " Purchase", None, -1),
        (at(days=-1), 2, "purchase", 0, 0),
        (at(days=-1, microseconds=-1), 3, "", None, 5),
    )
    user_tables = {
        "user_profiles": make_rows("user_id", (1,)),
        "profile_updates": make_rows("user_id", (2,)),
    }
    expected = [(day(0), 5, 4, 1, 1, 1, 1, 1, 2, 1, 1)]
    assert_rows(run("activity_audit", activity_log=events, **user_tables), expected)


def test_lateness_profile(run):
    events = make_activity_log(
        "received_at event_time",
        (at(), at()),
        (at(), at(days=-9)),
        (at(), at(days=1)),
        (at(seconds=1), at(seconds=-60)),
        (at(seconds=1), at(seconds=-600, microseconds=-1)),
    )
    expected = [(60, 4, 1), (600, 4, 1), (3600, 4, 0), (86400, 4, 0), (259200, 4, 0)]
    assert_rows(run("lateness_profile", activity_log=events), expected)


def test_revenue_by_plan_in_force(run):
    purchases = ((1, at(hours=hour), "purchase", 2**hour) for hour in range(4))
    revenue = run(
        "revenue_by_plan_in_force",
        activity_log=make_activity_log(
            "user_id event_time event_type amount", *purchases
        ),
        user_profiles=make_rows("user_id plan_id updated_at", (1, 1, at(hours=1))),
        profile_updates=make_rows(
            "update_id user_id changed_at change_kind plan_id",
            (1, 1, at(), "upsert", 9),
            (3, 1, at(hours=2), "upsert", 2),
            (2, 1, at(hours=2), "upsert", 9),
            (4, 1, at(hours=3), "delete", 9),
        ),
        service_plans=make_rows("plan_id plan_name", (1, "Small")),
    )
    expected = [(None, None, 2, 9), (1, "Small", 1, 2), (2, None, 1, 4)]
    assert_rows(revenue, [(day(0), *row) for row in expected])


def test_invitation_roots(run):
    invitations = [(1, None), (2, 1), (3, 2), (4, 99), (5, 5), (6, 5)]
    roots = run(
        "invitation_roots", user_profiles=make_rows("user_id invited_by", *invitations)
    )
    cyclic = [(5, None, None), (6, None, None)]
    assert_rows(roots, [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 4, 0), *cyclic])


def test_linked_user_groups(run):
    logins = [
        (3, 10),
        (2, 10),
        (2, 11),
        (1, 11),
        (4, None),
        (5, None),
        (None, 11),
        (None, 12),
    ]
    groups = run(
        "linked_user_groups",
        activity_log=make_activity_log("user_id device_id", *logins, (5, 12)),
    )
    assert_rows(groups, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])


def test_funnel_and_retention(run):
    events = make_activity_log(
        "user_id event_time event_type",
        *[(user, at(), "view") for user in (1, 2, 3)],
        *[(1, at(days=6), "click"), (1, at(days=7), "purchase")],
        *[(2, at(days=7), "click"), (2, at(days=7), "purchase")],
        (2, at(days=7, microseconds=1), "purchase"),
        *[
            (3, at(), "click"),
            (3, at(days=14), "purchase"),
            (4, at(microseconds=-1), "click"),
        ],
    )
    assert_rows(run("purchase_funnel", activity_log=events), [(day(0), 3, 2, 1)])
    expected = [
        (day(0), 0, 3, 3),
        (day(0), 1, 2, 3),
        (day(0), 2, 1, 3),
        (day(-7), 0, 1, 1),
    ]
    assert_rows(run("weekly_retention", activity_log=events), expected)


MIXED_EVENTS = make_activity_log(
    "user_id event_time event_type page_path amount latency_ms",
    (1, at(), "view", "//Catalog/12/?a=/b", None, 100),
    (1, at(), " VIEW ", None, -3, 200),
    (1, at(minutes=15), "error", "/catalog/7#x", None, -1),
    (None, at(minutes=15, microseconds=-1), "", "", 2, 0),
    (1, None, None, "/catalog/7#x", None, 50),
)


def test_last_view_and_smoothed_latency(run):
    matches = run("last_view_before_event", activity_log=MIXED_EVENTS).drop(
        "user_id", "event_time"
    )
    assert_rows(
        matches, [(2, 1, at(), None), *((i, None, None, None) for i in (0, 1, 3, 4))]
    )
    expected = [(0, 1, 100, 100.0), (1, 1, 200, 120.0)]
    assert_rows(run("smoothed_latency", activity_log=MIXED_EVENTS), expected)


def test_event_counts(run):
    counts = {"view": 2, "click": 0, "purchase": 0, "signup": 0, "error": 1, "other": 1}
    assert_rows(
        run("event_counts_wide", activity_log=MIXED_EVENTS), [(1, *counts.values())]
    )
    assert_rows(
        run("event_counts_long", activity_log=MIXED_EVENTS),
        [(1, *row) for row in counts.items()],
    )


def test_activity_by_day_window_and_route(run):
    daily_rows = [
        ("view", 2, 1, -3, 150.0),
        ("error", 1, 1, 0, None),
        ("", 1, 0, 2, 0.0),
    ]
    assert_rows(
        run("daily_activity", activity_log=MIXED_EVENTS),
        [(day(0), *row) for row in daily_rows],
    )
    windows = [(at(minutes=start), 4, 1, 1) for start in (-30, -15, 0)]
    windows += [(at(minutes=-45), 3, 0, 1), (at(minutes=15), 1, 1, 1)]
    assert_rows(run("sliding_activity", activity_log=MIXED_EVENTS), windows)
    assert_rows(
        run("route_traffic", activity_log=MIXED_EVENTS),
        [("/catalog/:id", 3, 2), ("/", 1, 1)],
    )


def test_activity_cube(run):
    cube = run(
        "activity_cube",
        activity_log=make_activity_log(
            "user_id event_type", (1, "View"), (None, "view")
        ),
        user_profiles=make_rows("user_id market plan_id", (1, "North", 9)),
    )
    markets = [("North", 1, 1), (None, 1, 0)]
    expected = [
        (level, market, None, None if level % 2 else "view", event_count, user_count)
        for level in range(8)
        for market, event_count, user_count in (
            markets if level < 4 else [(None, 2, 1)]
        )
    ]
    assert_rows(cube, expected)


ORDER_TABLES = {
    "region": make_rows("r_regionkey r_name", (0, "R")),
    "nation": make_rows("n_nationkey n_name n_regionkey", (0, "N", 0)),
    "supplier": make_rows("s_suppkey s_nationkey", (1, 0)),
    "customer": make_rows(
        "c_custkey c_nationkey c_acctbal c_mktsegment",
        (1, 0, None, "A"),
        (2, 9, math.nan, None),
    ),
    "orders": make_rows(
        "o_orderkey o_custkey o_orderdate o_totalprice",
        (2, 1, datetime(1995, 12, 31, 23), None),
        (1, 1, datetime(1995, 12, 31, 23), 5.0),
        (3, 1, datetime(1996, 1, 1), math.nan),
        (4, 2, None, 1.0),
    ),
    "lineitem": make_rows(
        "l_orderkey l_suppkey l_quantity l_extendedprice l_discount l_returnflag l_shipdate",
        *[(1, 1, 2.0, 8.0, 0.5, "R", datetime(1998, 9, 2))] * 2,
        (2, None, math.nan, 3.0, None, "r", datetime(1998, 9, 1)),
        (2, 9, 1.0, 3.0, 0.0, None, datetime(1998, 9, 2, microsecond=1)),
        (4, 1, 1.0, 3.0, 0.0, "R ", None),
    ),
}


def test_order_reports(run):
    assert_rows(
        run("orders_without_lines", **ORDER_TABLES),
        [(3, 1, datetime(1996, 1, 1), math.nan)],
    )
    assert_rows(
        run("orders_with_returns", **ORDER_TABLES),
        [(1, 1, datetime(1995, 12, 31, 23), 5.0)],
    )
    pricing = [("R", None, 4.0, 0.5, 2), ("r", None, math.nan, None, 1)]
    assert_rows(run("pricing_summary", **ORDER_TABLES), pricing)
    assert_rows(run("revenue_by_nation", **ORDER_TABLES), [(0, "N", "R", 4, 11.0, 8.0)])
