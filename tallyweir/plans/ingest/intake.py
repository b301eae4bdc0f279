"""Parse partners' raw JSON lines into typed events and quarantine invalid lines."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, when

from tallyweir.functions.strict_json import (
    as_integer,
    as_string,
    as_utc_time,
    parse_object,
)
from tallyweir.operators.ranking import latest_per_key
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Source, iter_pending_loads
from tallyweir.sources.stored import KeyedTable
from tallyweir.sources.tables import read_table

# Maps each supported JSON field to its parser. Other fields are ignored.
LINE_SCHEMA = {
    "event_id": as_integer,
    "event_time": as_utc_time,
    "user_id": as_integer,
    "event_type": as_string,
    "amount_cents": as_integer,
}
REJECTION_REASONS = ("malformed", "bad_id", "bad_time", "bad_field")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into typed columns and add a rejection `reason`, null for valid lines.

    The reason is the first of these that applies:

    * malformed: the line is not exactly one standard JSON object;
    * bad_id: `event_id` is missing or not a 64-bit integer;
    * bad_time: `event_time` is missing or not a valid timestamp of the form 2024-03-04T05:06:07Z;
    * bad_field: an optional field has a value of the wrong type.
    """

    def has_bad_type(name: str) -> Column:
        return expr(f"{name} IS NOT NULL AND typed.{name} IS NULL")

    typed = struct(
        *(parser(col(name)).alias(name) for name, parser in LINE_SCHEMA.items())
    )
    reason = (
        when(isnull("is_object"), "malformed")
        .when(isnull("typed.event_id"), "bad_id")
        .when(isnull("typed.event_time"), "bad_time")
        .when(
            has_bad_type("user_id")
            | has_bad_type("event_type")
            | has_bad_type("amount_cents"),
            "bad_field",
        )
    )
    return (
        _repartition_for_parsing(lines)
        .select("*", parse_object("raw_line", list(LINE_SCHEMA)))
        .withColumn("typed", typed)
        .select(*lines.columns, "typed.*", reason.alias("reason"))
    )


def _repartition_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition if needed to use all cores, since parsing costs far more than a shuffle."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "line_id")
        if lines.rdd.getNumPartitions() < cores
        else lines
    )


def event_table(work_folder: Folder) -> KeyedTable:
    """Return the table that stores the latest valid version of each event."""
    return KeyedTable(
        work_folder / "events",
        "event_id bigint, event_time timestamp_ntz, user_id bigint, event_type string,"
        " amount_cents bigint, line_id bigint, received_at timestamp_ntz",
        lambda versions: latest_per_key(
            versions, ["event_id"], ["received_at", "line_id"]
        ),
    )


def quarantine_table(work_folder: Folder) -> KeyedTable:
    """Return the table of deduplicated invalid lines with their raw text and rejection reason."""
    return KeyedTable(
        work_folder / "quarantine",
        "line_id bigint, file_name string, raw_line string, reason string",
        lambda rejects: rejects.distinct(),
    )


def load_lines(
    lines: DataFrame, events: KeyedTable, quarantine: KeyedTable, **progress: Any
) -> None:
    """Upsert valid lines into `events` and invalid lines into `quarantine`.

    Loads are idempotent and may arrive in any order. Progress is committed with the events, which
    are written last, so a failure between the two writes causes the whole load to be reprocessed.
    """
    validated = validate_lines(lines)
    # Persist to parse only once for both tables. The raw text of valid lines is no longer needed.
    validated = validated.withColumn(
        "raw_line", expr("if(reason IS NULL, NULL, raw_line)")
    ).persist()
    try:
        quarantine.upsert(validated.filter("reason IS NOT NULL"))
        events.upsert(validated.filter("reason IS NULL"), **progress)
    finally:
        validated.unpersist()


def intake_load(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Load partners' lines into a typed table with the latest valid version of each event.

    A later line overwrites an earlier one with the same event id; invalid lines are quarantined
    and never overwrite an event. Rerun with the same `work_dir` to resume or to load new and
    changed files, regardless of the order in which their lines arrived.
    """
    work_folder = resolve_work_folder(spark, "intake_load", work_dir)
    events = event_table(work_folder)
    quarantine = quarantine_table(work_folder)
    source = Source.open(spark, data_dir, "intake_lines")
    for batch, progress in iter_pending_loads(source, events, loads):
        load_lines(batch, events, quarantine, **progress)
    return events.read().drop("received_at")


def intake_rejects(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line with its file name and reason, for the sender to fix.

    The quarantine table is keyed by line, so rerunning with the same `work_dir` adds no duplicates.
    """
    quarantine = quarantine_table(
        resolve_work_folder(spark, "intake_rejects", work_dir)
    )
    validated = validate_lines(read_table(spark, data_dir, "intake_lines"))
    quarantine.upsert(validated.filter("reason IS NOT NULL"))
    return quarantine.read()


def intake_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, distinct valid events and invalid lines by reason for each partner file.

    This shows what each sender needs to fix without inspecting individual quarantined lines.
    """
    return (
        validate_lines(read_table(spark, data_dir, "intake_lines"))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            expr("count(DISTINCT if(reason IS NULL, event_id, NULL)) AS event_count"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
        )
    )
