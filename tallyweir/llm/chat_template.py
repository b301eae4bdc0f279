"""Chat template for serializing conversation turns to training text and parsing them back.

A turn is formatted as `<s>` role `<|text|>` text `</s>`. Control strings inside a role or text are
escaped by inserting a backslash after their first character. If backslashes are already present
there, one more is added, so escaping is fully reversible. All other text is left unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"

# This template's delimiters, plus strings that common chat tokenizers treat as special tokens.
CONTROL_STRINGS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


def _build_control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex for a control string's first character when `backslash_pattern` follows it."""
    alternatives = (
        f"{re.escape(control[0])}(?={backslash_pattern}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return f"(?=[<\\[])({'|'.join(alternatives)})"


def escape(text: Column) -> Column:
    """Escape all control strings in `text`."""
    return regexp_replace(text, _build_control_start_pattern(r"\\*+"), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return regexp_replace(text, _build_control_start_pattern(r"\\++") + r"\\", "$1")


def format_turn_header(role: Column) -> Column:
    """Format the role header that precedes a turn's text."""
    return concat(lit(TURN_START), escape(role), lit(TEXT_START))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        header, text = (substring_index(turn, TEXT_START, side) for side in (1, -1))
        role = substring_index(header, TURN_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the (start, end) `spans` of formatted text."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(spans, extract_span), "")
