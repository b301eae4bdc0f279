"""Helpers for building complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, and the optimizer may
    inline a named column there. Binding the value to a lambda variable avoids both.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return coalesce(text, lit(""))
