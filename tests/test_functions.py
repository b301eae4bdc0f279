"""Check column functions against their plain Python equivalents."""

from datetime import datetime, timedelta
from decimal import Decimal

from tallyweir.functions.events import event_type, is_on_time, sum_money
from tallyweir.functions.routes import normalize_route
from tallyweir.functions.times import epoch_micros, to_micros, time_bucket, time_literal
from tests.support import assert_rows, at, make_df

EPOCH = datetime(1970, 1, 1)
TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    EPOCH,
    # DST transitions in the session time zone: the first does not exist, the second is ambiguous.
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
]


def test_time_arithmetic_ignores_session_time_zone(spark):
    width = timedelta(minutes=30)
    times = make_df(spark, "t timestamp_ntz", [(t,) for t in TIMES])
    result = times.select(epoch_micros("t"), time_bucket("t", width))
    assert_rows(
        result, [(to_micros(t - EPOCH), t - (t - EPOCH) % width) for t in TIMES]
    )


def test_time_literals_round_trip(spark):
    assert_rows(spark.range(1).select(*map(time_literal, TIMES)), [TIMES])


def test_normalize_route(spark):
    routes = {
        "//Boards/7/?tab=/2": "/boards/:id",
        "": "/",
        "#a?b/c": "/",
        "1/22//333": "/:id/:id/:id",
        "/1a/a1/-1/1.0/ 1/1\n": "/1a/a1/-1/1.0/ 1/1\n",
        "/CAFÉ/１２/%41": "/café/１２/%41",
        "/ΟΔΟΣ/İ": "/ΟΔΟΣ/İ".lower(),
        "/5" * 20_000: "/:id" * 20_000,
        None: None,
    }
    paths = make_df(spark, "path string", [(path,) for path in routes])
    assert_rows(paths.select("path", normalize_route("path")), routes.items())


def test_event_type_trims_only_spaces(spark):
    cases = {"  VIEW ": "view", "\tview": "\tview", "A B": "a b", " ": "", None: None}
    events = make_df(spark, "event_type string", [(raw,) for raw in cases])
    assert_rows(events.select("event_type", event_type()), cases.items())


def test_is_on_time_has_inclusive_one_day_bounds(spark):
    cases = {
        at(days=-1, microseconds=-1): False,
        at(days=-1): True,
        at(days=1): True,
        at(days=1, microseconds=1): False,
        None: None,
    }
    schema = "event_time timestamp_ntz, received_at timestamp_ntz"
    events = make_df(spark, schema, [(time, at()) for time in cases])
    assert_rows(events.select("event_time", is_on_time()), cases.items())


def test_sum_money_is_exact_and_never_null(spark):
    max_amount = Decimal("9999999999.99")
    rows = [
        (1, None),
        (2, max_amount),
        (2, max_amount),
        (2, None),
        (2, Decimal("-0.01")),
    ]
    amounts = make_df(spark, "key int, amount decimal(12,2)", rows)
    sums = amounts.groupBy("key").agg(sum_money("amount"))
    assert_rows(sums, [(1, Decimal("0.00")), (2, Decimal("19999999999.97"))])
