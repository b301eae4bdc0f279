"""Normalize URL paths to route templates so requests for the same page can be grouped."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
)


def normalize_route(path: Column | str) -> Column:
    """Normalize a request path to its route: '//Boards/7/?tab=2' becomes '/boards/:id'.

    Strips the query string and fragment, lowercases the path, drops empty segments and replaces
    segments of ASCII digits with ':id'. Nothing else is trimmed or decoded.
    """
    base_path = lower(substring_index(substring_index(path, "?", 1), "#", 1))
    segments = array_remove(split(base_path, "/"), "")
    normalized_path = concat(lit("/"), array_join(segments, "/"))
    return regexp_replace(normalized_path, r"/[0-9]++(?=/|\z)", "/:id")
