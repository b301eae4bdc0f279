"""Reference SQL that defines each job's expected output.

Most jobs have a `.sql` file of the same name next to their code, written in the DuckDB dialect.
The query specifies the result without regard for scale, and tests validate the job against it.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for `job`, or None for approximate and model-based jobs."""
    package = sys.modules[job.__module__].__package__
    if not package:
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
