"""SparkSession creation and configuration helpers, with defaults tuned for the jobs.

Results do not depend on these settings or on the session time zone, so every job can also run in
an externally created session.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Incremental and batched jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds JARs to a session, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyweir").config(
        map=_DEFAULTS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scoped_parallelism(
    spark: SparkSession, n_rows: int, task_rows: int
) -> AbstractContextManager:
    """Temporarily size scans and shuffles to `n_rows / task_rows` tasks, at least one per core.

    Applies to actions run inside the `with` block. AQE partition coalescing is disabled because it
    relies on compressed bytes, which are a poor predictor of how many rows a task will produce.
    """
    n_partitions = str(
        max(math.ceil(n_rows / task_rows), spark.sparkContext.defaultParallelism)
    )
    return settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": n_partitions,
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
