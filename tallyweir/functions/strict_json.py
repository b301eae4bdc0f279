"""Strict JSON object parsing with Spark's built-in parser.

`from_json` alone is too permissive for validation: it ignores trailing content after the first
value, and it parses both 17 and "17" into a string field as 17. Two preprocessing steps fix this
without leaving the JVM:

* Every string is prefixed with a space, so a value parsed as text starts with a space if and only
  if it was a JSON string. This module calls such text a *marked value*.
* The input is wrapped in an array and followed by a sentinel whose key has no space prefix and so
  cannot come from the input. The sentinel is the second element only if exactly one value
  precedes it.

Call `parse_object` first, then convert its marked values to typed columns with the `as_...`
functions. For duplicate keys, the last value is used.

The parser rejects very long keys and cannot return very deeply nested values. Long inputs that
fail to parse are therefore retried with both replaced by small placeholders of the same kind.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tallyweir.functions.columns import let

_STRING_MARKER = " "
# Key lengths and nesting depths up to this size are safely within the parser's limits.
_SAFE_SIZE = 900
# Values nested beyond _SAFE_SIZE are pruned at this depth, far deeper than any member we read.
_PRUNE_DEPTH = 64
_TOKEN_PATTERN = r'"[^"]*"?(?:[ \t\r\n]*:)?|[\[\]{}]|[^"\[\]{}]+'
_INVALID_STRING_PATTERN = r"[\x00-\x1f]|\\(?![/bfnrt]|u\p{XDigit}{4})"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_INTEGER_PATTERN = r"\A-?[0-9]{1,19}\z"
_UTC_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def _normalize_escapes(text: Column) -> Column:
    """Convert escaped backslashes and quotes to Unicode escapes, leaving only delimiter quotes."""
    for char in ("\\", '"'):
        text = replace(text, lit("\\" + char), lit(f"\\u{ord(char):04x}"))
    return text


def parse_object(json_col: str, members: Sequence[str]) -> Column:
    """Parse `json_col` into `is_object` and one marked value per name in `members`.

    `is_object` is true if the input is exactly one valid JSON object; otherwise it and all
    members are null. Missing members and JSON nulls are also returned as null.

    Returns a generator expression that emits one row per input row; use it once per `select`.
    Predicates on its columns cannot be pushed below it, so Spark does not reparse for each filter.
    """

    def parse_with_fallback(normalized: Column) -> Column:
        may_hit_limit = octet_length(normalized) > _SAFE_SIZE
        return coalesce(
            _parse(normalized, members),
            when(may_hit_limit, _parse_oversized(normalized, members)),
        )

    return inline_outer(
        transform(array(_normalize_escapes(col(json_col))), parse_with_fallback)
    )


def _parse(normalized: Column, members: Sequence[str]) -> Column:
    # The marker is also added after closing quotes, where it is insignificant whitespace.
    marked = replace(normalized, lit('"'), lit('"' + _STRING_MARKER))
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":true}]}'))
    fields = "".join(f", `{_STRING_MARKER}{name}` string" for name in members)
    schema = f"items array<struct<end boolean{fields}>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        value = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        member_cols = [value[_STRING_MARKER + name].alias(name) for name in members]
        is_object = parsed["corrupt"].isNull() & value.isNotNull() & sentinel["end"]
        return when(is_object, struct(lit(True).alias("is_object"), *member_cols))

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _parse_oversized(normalized: Column, members: Sequence[str]) -> Column:
    """Shorten long keys and validate, then prune deeply nested values and extract the members."""

    def shorten_key(token: Column) -> Column:
        is_key = token.startswith('"') & token.rlike(r'"[ \t\r\n]*:\z')
        is_long = octet_length(token) > _SAFE_SIZE
        is_malformed = substring_index(token, '"', 2).rlike(_INVALID_STRING_PATTERN)
        return when(is_long & is_key & ~is_malformed, '"":').otherwise(token)

    def parse_tokens(tokens: Column) -> Column:
        is_valid = _parse(array_join(tokens, ""), []).isNotNull()
        return when(is_valid, _parse(_prune_deep_values(tokens), members))

    return let(
        transform(regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0), shorten_key),
        parse_tokens,
    )


def _prune_deep_values(tokens: Column) -> Column:
    """Reassemble valid JSON from its tokens, replacing values that are nested too deeply with []."""

    def consume_token(state: Column, index: Column) -> Column:
        is_opening = tokens[index].isin("[", "{")
        is_closing = tokens[index].isin("]", "}")
        depth = state["depth"] + is_opening.cast("int") - is_closing.cast("int")
        in_prunable_value = depth >= _PRUNE_DEPTH
        pending_tokens = F.slice(
            tokens, state["copied"] + 1, state["start"] - state["copied"]
        )
        pruned_text = concat(state["text"], array_join(pending_tokens, ""), lit("[]"))
        ends_deep_value = state["is_deep"] & ~in_prunable_value
        return build_state(
            depth,
            when(is_opening & (depth == _PRUNE_DEPTH), index).otherwise(state["start"]),
            in_prunable_value & (state["is_deep"] | (depth > _SAFE_SIZE)),
            when(ends_deep_value, index + 1).otherwise(state["copied"]),
            when(ends_deep_value, pruned_text).otherwise(state["text"]),
        )

    def build_state(*values: Column) -> Column:
        names = ("depth", "start", "is_deep", "copied", "text")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def finish(state: Column) -> Column:
        remaining_tokens = F.slice(tokens, state["copied"] + 1, size(tokens))
        return concat(state["text"], array_join(remaining_tokens, ""))

    initial_state = build_state(*map(lit, (0, 0, False, 0, "")))
    return aggregate(
        sequence(lit(0), size(tokens) - 1), initial_state, consume_token, finish
    )


def get_member(value: Column, name: str) -> Column:
    """Return a nested object's member as a marked value, or null if `value` is not an object."""
    parsed = from_json(value, f"`{_STRING_MARKER}{name}` string", _STRICT_JSON_OPTIONS)
    return when(value.startswith("{"), parsed[_STRING_MARKER + name])


def get_elements(value: Column) -> Column:
    """Return a nested array's elements as marked values, or null if `value` is not an array."""
    return when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other value."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_integer(value: Column) -> Column:
    """Parse a 64-bit integer with no fraction or exponent; return null for any other value."""
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))


def as_utc_time(value: Column) -> Column:
    """A string like 2024-03-04T05:06:07Z that names a real time; null for any other value."""
    text = as_string(value)
    return when(text.rlike(_UTC_TIME_PATTERN), text.try_cast("timestamp_ntz"))
