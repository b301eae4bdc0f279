"""Generators for small tables that cover the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed JSON. One hot key accounts for about a
third of each table. Timestamps fall on a coarse grid with one microsecond of jitter, so ties and
exact boundary values are common.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import at

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1
USERS = [*range(-3, 40), LONG_MAX, -LONG_MAX - 1]
PLANS = [1, 2, 3, 99, None]

_TYPES = [
    *["view"] * 6,
    *["click", "purchase"] * 3,
    *[
        " View  ",
        "PURCHASE ",
        "signup",
        "error",
        "Error",
        "\tview",
        "view\N{NO-BREAK SPACE}",
    ],
    *["other", "ÄRGER", "", " ", None],
]
_PATHS = [
    *[
        "/",
        "",
        "//",
        "?a=/b",
        "#top?x",
        "/a/1",
        "/A/22/",
        "a//3/4?q#f",
        "/12a/a12/-1/1.5",
        "/ 7",
    ],
    *[
        "/7\n",
        "/a\n/8",
        "/CAFÉ/MENÜ",
        "/ヘルプ/１２",
        "/%41",
        "/:id",
        "/long" * 3000,
        None,
    ],
]
_JSON_VALUES = [
    *[
        "0",
        "-0",
        "17",
        "-4",
        str(LONG_MAX),
        str(-LONG_MAX - 1),
        str(LONG_MAX + 1),
        "1" * 30,
    ],
    *[
        "1.0",
        "1e2",
        "true",
        "null",
        '"17"',
        '""',
        '" x "',
        '"null"',
        r'"a\"b\\"',
        r'"\t\/ é"',
    ],
    *[
        "[]",
        '["a", 1, null, "", ["b"], "a", {"c": "d"}, true, " e"]',
        r'"[\"a\"]"',
        "{}",
    ],
    *[
        '{"os": "tern"}',
        '{"os": "a", "os": "b"}',
        '{"os": "a", "os": 3}',
        r'"{\"os\":\"x\"}"',
    ],
]
_JSON_TIMES = [
    *["2024-02-29T23:59:59Z", "2024-03-10T02:30:00Z", "0001-01-01T00:00:00Z"],
    *["9999-12-31T23:59:59Z", "1582-10-10T00:00:00Z", "2023-02-29T00:00:00Z"],
    *[
        "2024-03-04T24:00:00Z",
        "2024-03-04T05:06:60Z",
        "2024-03-04 05:06:07",
        "2024-3-4T5:6:7Z",
    ],
    *["2024-03-04T05:06:07.0Z", "2024-03-04T05:06:07Z\\n", "2024-03-04t05:06:07z"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "activity_log": _generate_activity_log(rng),
        "intake_lines": _generate_intake_lines(rng),
        **_generate_account_tables(rng),
        **_generate_order_tables(rng),
    }


def generate_extreme_date_tables() -> dict[str, list[dict]]:
    """Generate edge-case tables with service dates remapped to the epoch and calendar limits."""
    date_map = {
        at(days=1).date(): date.min,
        at(days=5).date(): date(1969, 12, 31),
        at(days=6).date(): date(1970, 1, 1),
        at(days=7).date(): date(1582, 10, 10),
        at(days=8).date(): date.max,
    }

    def remap_date(value):
        if not isinstance(value, datetime) or value.date() not in date_map:
            return value
        # Clamp to an hour after datetime.min, since Python cannot represent a window before that.
        return max(
            datetime.combine(date_map[value.date()], value.time()), datetime(1, 1, 1, 1)
        )

    tables = generate_edge_case_tables(seed=3)
    tables["activity_log"].append(
        {"event_id": LONG_MAX, "received_at": datetime.max, "user_id": 1}
    )
    return {
        name: [
            {column: remap_date(value) for column, value in row.items()} for row in rows
        ]
        for name, rows in tables.items()
    }


def _sample_skewed(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _sample_timestamp(
    rng, days=(0, 1, 5, 6, 6, 7, 8, 15, 27, 28, 41, 42, 50)
) -> datetime:
    return at(
        days=rng.choice(days),
        minutes=15 * rng.randrange(16),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_json_text(rng, fields: list[tuple[str, str]]) -> str:
    rng.shuffle(fields)
    text = "{" + rng.choice([",", " , "]).join(f'"{k}": {v}' for k, v in fields) + "}"
    malformed = [
        text[: rng.randrange(len(text))],
        *[text + text, f"{text},{text}", text + " x", text + "]}"],
        *[
            f"[{text}]",
            text.replace('"', "'"),
            text[:-1] + ",}",
            text[:-1] + ',"z":NaN}',
            "null",
        ],
    ]
    return rng.choices([text, f" \n{text}\t\r", rng.choice(malformed)], [7, 1, 2])[0]


def _generate_activity_log(rng):
    lag_hours = [*[0] * 8, 0.25, 0.5, 1, 2, -0.25, 24, -24, 25, 72, 200]
    outliers = [
        None,
        datetime(1969, 12, 31, 23, 50),
        datetime(1970, 1, 1),
        datetime(2999, 1, 1),
    ]
    rows = []
    for event_id in rng.sample(range(-500, 5000), 2000):
        received_at = _sample_timestamp(rng)
        delay = timedelta(
            hours=rng.choice(lag_hours), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        user_id = _sample_skewed(rng, 7, [*USERS, *[None] * 5, rng.randrange(100, 900)])
        prop_keys = rng.choices(
            ["k", "K", "campaign", "client", "tags"], k=rng.randrange(7)
        )
        props = _generate_json_text(
            rng, [(key, rng.choice(_JSON_VALUES)) for key in prop_keys]
        )
        device_id = (user_id or 0) % 1000 // 2 + (rng.random() < 0.01)
        rows.append(
            {
                "event_id": event_id,
                "received_at": received_at,
                "event_time": rng.choice(
                    [*[received_at - delay] * 200, None, None, *outliers]
                ),
                "user_id": user_id,
                "device_id": rng.choice([*[device_id] * 9, None]),
                "event_type": rng.choice(_TYPES),
                "page_path": rng.choice(_PATHS),
                "amount": rng.choice(
                    [None, Decimal("9999999999.99"), Decimal("-0.01"), 5]
                ),
                "latency_ms": rng.choice(
                    [None, -1, -7, 0, INT_MAX, *rng.sample(range(900), 5)]
                ),
                "props": rng.choice([*[props] * 19, None]),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_intake_lines(rng):
    texts = []
    for _ in range(700):
        base_fields = {
            "event_id": str(rng.randrange(120)),
            "event_time": f'"{rng.choice([*_JSON_TIMES, *["2024-03-04T05:06:07Z"] * 20])}"',
            "user_id": str(rng.choice(USERS)),
            "event_type": rng.choice(['"view"', '" View "', r'"a\"b"', '""']),
            "amount_cents": str(rng.randrange(-50, 50)),
        }
        fields = [field for field in base_fields.items() if rng.random() < 0.95]
        extra_keys = rng.choices(
            [*base_fields, "Event_ID", "end", "corrupt"], k=rng.randrange(3)
        )
        texts.append(
            _generate_json_text(
                rng, fields + [(k, rng.choice(_JSON_VALUES)) for k in extra_keys]
            )
        )
    return [
        {
            "line_id": line_id,
            "file_name": _sample_skewed(
                rng, "big/day.jsonl", ["a/day.jsonl", "b/day.jsonl", ""]
            ),
            "received_at": _sample_timestamp(rng, days=(5, 6)),
            "raw_line": _sample_skewed(rng, "", texts),
        }
        for line_id in rng.sample(range(-50, 5000), 2400)
    ]


def _generate_account_tables(rng):
    def make_profile(user_id):
        return {
            "user_id": user_id,
            "display_name": rng.choice(
                ["", " Zoë ", f"user {rng.randrange(99)}", None]
            ),
            "plan_id": rng.choice(PLANS),
            "market": rng.choice(["North", "north", "", None]),
            "invited_by": _sample_skewed(rng, 7, [*USERS, *[None] * 9, user_id, 5000]),
        }

    profiles = [make_profile(user_id) for user_id in rng.sample(USERS, 30)]
    chain = [
        {"user_id": user_id, "invited_by": user_id + 1} for user_id in range(1000, 1070)
    ]
    cycle = [{"user_id": 2000 + i, "invited_by": 2000 + (i + 1) % 5} for i in range(9)]
    change_kinds = [*["upsert"] * 6, "delete", "delete", "Upsert", " delete", "touch"]
    updates = [
        {
            **make_profile(_sample_skewed(rng, 7, USERS[5:])),
            "update_id": update_id,
            "changed_at": _sample_timestamp(rng, days=(1, 6, 7)),
            "received_at": _sample_timestamp(rng),
            "change_kind": rng.choice(change_kinds),
        }
        for update_id in rng.sample(range(-50, 900), 500)
    ]
    return {
        "user_profiles": [
            row | {"updated_at": _sample_timestamp(rng, days=(0, 6, 7, 8))}
            for row in profiles + chain + cycle
        ],
        "profile_updates": _add_duplicates(rng, updates),
        "service_plans": [
            {"plan_id": 1, "plan_name": "Small", "tier": "free", "monthly_fee": 0},
            {
                "plan_id": 2,
                "plan_name": "Large",
                "tier": "team",
                "monthly_fee": Decimal("9.50"),
            },
            {"plan_id": 3, "plan_name": "Retired"},
            {"plan_id": 4, "plan_name": "Unused", "tier": "team", "monthly_fee": 99},
        ],
    }


def _generate_order_tables(rng):
    def sample_number():
        # Multiples of 0.25 sum exactly as floats, so sums near zero do not depend on row order.
        return rng.choices([rng.randrange(-8, 40) / 4, None, math.nan], [400, 40, 1])[0]

    def sample_date():
        near_cutoff = datetime(1998, 9, 2) + timedelta(
            microseconds=rng.choice([-1, 0, 1])
        )
        year_end = datetime(
            rng.choice([1969, 1995, 1996, 2001]), 12, 31, rng.choice([0, 23])
        )
        return rng.choice(
            [near_cutoff, near_cutoff, year_end, year_end, year_end, None]
        )

    nation_keys = [0, 1, 2, 3, 4, 77, None]
    line_items = [
        {
            "l_orderkey": _sample_skewed(rng, 3, range(700)),
            "l_partkey": _sample_skewed(rng, 1, [*range(300), None]),
            "l_suppkey": _sample_skewed(rng, 2, [*range(12), None]),
            "l_linenumber": rng.choice([1, 2, None]),
            "l_quantity": sample_number(),
            "l_extendedprice": sample_number(),
            "l_discount": sample_number(),
            "l_returnflag": rng.choice(["R", "r", "R ", "A", None]),
            "l_linestatus": rng.choice(["F", "O", None]),
            "l_shipdate": sample_date(),
        }
        for _ in range(1200)
    ]
    return {
        "region": [{"r_regionkey": key, "r_name": f"R{key}"} for key in range(2)],
        "nation": [
            {"n_nationkey": key, "n_name": f"N{key}", "n_regionkey": key % 3}
            for key in range(6)
        ],
        "supplier": [
            {"s_suppkey": key, "s_nationkey": rng.choice(nation_keys)}
            for key in range(10)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_nationkey": rng.choice(nation_keys),
                "c_acctbal": math.nan if key == 9 else sample_number(),
                "c_mktsegment": rng.choice(["CARS", "cars", "", None]),
            }
            for key in range(100)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": _sample_skewed(rng, 5, [*range(110), None]),
                "o_totalprice": sample_number(),
                "o_orderdate": sample_date(),
            }
            for key in range(600)
        ],
        "lineitem": _add_duplicates(rng, line_items),
        "part": [
            {"p_partkey": key, "p_brand": rng.choice(["B", None])} for key in range(280)
        ],
    }
