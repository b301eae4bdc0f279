"""Compare strict JSON parsing with Python's parser. All malformed inputs are synthetic."""

import json
import random
import sys
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, transform

from tallyweir.functions import strict_json as strict
from tests.support import assert_rows, make_df


def read_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_if_type(value, expected_type):
        return value if type(value) is expected_type else None

    try:
        document = get_if_type(json.loads(text, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        document = None
    value = (document or {}).get("a")
    return (
        text,
        document is not None,
        value is not None,
        get_if_type(value, str),
        value if type(value) is int and -(2**63) <= value < 2**63 else None,
        get_if_type(value.get("b"), str) if type(value) is dict else None,
        [get_if_type(item, str) for item in value] if type(value) is list else None,
    )


def assert_matches_python_parser(spark, texts):
    value = col("a")
    parsed_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", strict.parse_object("text", ["a"])
    )
    result_df = parsed_df.select(
        "text",
        isnotnull("is_object"),
        value.isNotNull(),
        strict.as_string(value),
        strict.as_integer(value),
        strict.as_string(strict.get_member(value, "b")),
        transform(strict.get_elements(value), strict.as_string),
    )
    assert_rows(result_df, map(read_in_python, texts))


def escape_unicode(text):
    return "".join(f"\\u{ord(character):04x}" for character in text)


def test_known_edge_cases_match_python_parser(spark):
    values = [
        *[
            "17",
            '"17"',
            "-0",
            "017",
            "+1",
            "1.",
            "1.0",
            "1e2",
            "1e999",
            "NaN",
            "-Infinity",
            "tru",
        ],
        *[str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), "9" * 2000],
        *[
            '""',
            '" "',
            '"\t"',
            r'"\q"',
            r'"\\"',
            r'"\\\" "',
            r"'x'",
            f'"{escape_unicode(chr(34))} "',
        ],
        *[
            '{"b":"x","b":"y"}',
            '{"b":"x","b":null}',
            r'"{\"b\":\"x\"}"',
            '[{"b":"x"}]',
            "[1,]",
        ],
        *[
            '["x",1,null,["y"],{"b":"z"},""]',
            '1,"a":null',
            f'1,"{escape_unicode("a")}":2',
            '1," a":2',
        ],
    ]
    documents = [
        *[
            None,
            "",
            " ",
            "{}",
            "null",
            "7",
            '"{}"',
            "[]",
            '[{"a":1}]',
            '{"A":1}',
            "{a:1}",
        ],
        *[
            '\r\n\t {"a":1} \n',
            '\f{"a":1}',
            '\N{ZERO WIDTH NO-BREAK SPACE}{"a":1}',
            '{"a":1,}',
        ],
        *[
            '{"a":1}{"a":2}',
            '{"a":1},{"a":2}',
            '{"a":1}]}',
            '{"a":1}],"x":[1',
            '{"a":1} // c',
        ],
        *[
            '{"a":1},{"end":true}]}',
            '{"end":true},{"end":true}',
            '{"end":"x","corrupt":1,"a":1}',
        ],
    ]
    assert_matches_python_parser(
        spark, documents + [f'{{"a":{value}}}' for value in values]
    )


def test_large_documents_are_parsed_in_full(spark):
    padding = json.dumps('say "x\\y"\n' * 200_000)
    nested_array = "[" * 2000 + "]" * 2000
    texts = [
        f'{{"z":{padding},"a":1}}',
        f'{{"z":{padding},"a":1}}}}',
        f'{{"z":{nested_array},"a":2}}',
    ]
    assert_matches_python_parser(spark, texts)


def test_long_keys_and_deeply_nested_values_match_python_parser(spark):
    key = "n" * 50_000
    nested = '[{"x":' * 550 + '"]"' + "}]" * 550
    keys = [
        key,
        "😀" * 30_000,
        rf"{key}\"\u00e9",
        f"{key}\t",
        rf"{key}\q",
        rf"{key}\u12",
    ]
    values = [
        nested,
        f'{nested},"a":5',
        f'["p",{nested},"q",{nested}]',
        f'{{"c":{nested},"b":"{key}"}}',
    ]
    values += [nested.replace('"]"', bad_token) for bad_token in ("", "01", '"\t"')] + [
        nested[:-1],
        f"{nested}]",
    ]
    texts = [f'{{"{key}"\n:0,"a":{{"{key}":1,"b":":"}}}}' for key in keys]
    texts += [f'{{"{key}":0,"a":{value}}}' for value in values] + [
        f'{{"a":{nested}}} x',
        nested,
    ]
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(5000)
    try:
        assert_matches_python_parser(spark, texts)
    finally:
        sys.setrecursionlimit(original_limit)


def test_fuzzed_documents_match_python_parser(spark):
    rng = random.Random(0)
    seed_corpus = [
        r'{"a": {"b": "x\\\"y"}, "c": [1, 2.5e3]}',
        r'{"c":"\n","a":["p",-12,"\""]}',
        '{"a":10}',
    ]
    texts = set()
    for _ in range(20_000):
        text = rng.choice(seed_corpus)
        for _ in range(rng.randrange(1, 3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice([*'{}[]",:\\ 0-ae.u', ""])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        texts.add(text)
    assert_matches_python_parser(spark, texts)


_STRINGS = st.text(st.sampled_from('ab "\\/\n{[é😀\0'), max_size=6)
_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | _STRINGS,
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(st.just("b") | _STRINGS, inner),
    max_leaves=6,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(_VALUES, min_size=40, max_size=40), only_ascii=st.booleans())
def test_round_trip_of_arbitrary_values_matches_python_parser(
    spark, values, only_ascii
):
    assert_matches_python_parser(
        spark, [json.dumps({"a": v}, ensure_ascii=only_ascii) for v in values]
    )


def test_timestamps_require_exact_format_and_valid_datetime(spark):
    valid_timestamps = [
        "2024-02-29T23:59:59Z",
        "2024-03-10T02:30:00Z",
        "0001-01-01T00:00:00Z",
    ]
    invalid_timestamps = [
        *["2023-02-29T00:00:00Z", "2024-13-01T00:00:00Z", "2024-03-04T24:00:00Z"],
        *["2024-03-04T05:06:60Z", "0000-01-01T00:00:00Z", "2024-03-04T05:06:07"],
        *[
            "2024-03-04T05:06:07Z\n",
            " 2024-03-04T05:06:07Z",
            "2024-03-04T05:06:07+00:00",
        ],
        1709528767,
    ]
    expected = [
        (json.dumps({"a": text}), datetime.fromisoformat(text[:-1]))
        for text in valid_timestamps
    ]
    expected += [(json.dumps({"a": value}), None) for value in invalid_timestamps]
    parsed_df = make_df(spark, "text string", [row[:1] for row in expected]).select(
        "text", strict.parse_object("text", ["a"])
    )
    assert_rows(parsed_df.select("text", strict.as_utc_time(col("a"))), expected)
