"""Erasure of deleted users' data from the event log."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallyweir.operators.ranking import latest_per_key
from tallyweir.plans.accounts.profiles import select_upserts_and_deletes
from tallyweir.sources.folders import Folder, ScratchSpace, resolve_work_folder
from tallyweir.sources.loads import Source
from tallyweir.sources.stored import StoredTable
from tallyweir.sources.tables import SCHEMAS

_INPUT_TABLES = ("activity_log", "user_profiles", "profile_updates")


def remaining_events_table(work_folder: Folder) -> StoredTable:
    """Return the table of events retained after erasure, with all columns."""
    return StoredTable(work_folder / "events", SCHEMAS["activity_log"])


def erasure_audit_table(work_folder: Folder) -> StoredTable:
    """Return the table of erased event counts per user. Anonymous events have a null `user_id`."""
    return StoredTable(work_folder / "receipt", "user_id bigint, erased_events bigint")


def find_deleted_users(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return users whose latest change is a delete newer than their stored profile, if any."""
    latest_changes = latest_per_key(
        select_upserts_and_deletes(updates), ["user_id"], ["changed_at", "update_id"]
    )
    return (
        latest_changes.filter("deleted")
        .join(profiles.select("user_id", "updated_at"), "user_id", "left")
        .filter("updated_at IS NULL OR changed_at > updated_at")
        .select("user_id")
    )


def user_erasure(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the event log without deleted users' events, along with an audit table.

    Anonymous events are also erased if only deleted users ever logged in on their device. The full
    log is stored only for the duration of the run, even on failure, and never in the output table.

    A run on unchanged input is a no-op. Otherwise it replaces the output and audit tables. Files
    from earlier runs are not removed and may contain users who have since been deleted. They are
    listed in a warning and by `remaining_events_table(work_folder).stale_paths()`.
    """
    work_folder = resolve_work_folder(spark, "user_erasure", work_dir)
    output = remaining_events_table(work_folder)
    audit = erasure_audit_table(work_folder)
    log, profiles, updates = sources = [
        Source.open(spark, data_dir, name) for name in _INPUT_TABLES
    ]
    files = [source.stamps for source in sources]
    if output.progress.get("files") != files or audit.progress.get("files") != files:
        with ScratchSpace("user_erasure") as scratch:
            events = scratch.keep(log.rows.distinct())
            deleted_users = scratch.keep(
                find_deleted_users(profiles.rows, updates.rows)
            )
            flagged_events = _flag_erased_events(events, deleted_users, scratch)
            erased_by_user = flagged_events.filter("erased").groupBy("user_id")
            audit.replace(
                erased_by_user.agg(count("*").alias("erased_events")), files=files
            )
            output.replace(flagged_events.filter("erased IS NULL"), files=files)
    if stale_paths := output.stale_paths():
        warnings.warn(
            f"erased events may remain in {', '.join(stale_paths)}", stacklevel=2
        )
    return output.read().drop("page_path", "latency_ms", "props")


def _flag_erased_events(
    events: DataFrame, deleted_users: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add an `erased` column that is true for events to erase and null otherwise."""
    deleted_users = deleted_users.withColumn("erased", lit(True))
    logins = scratch.keep(events.select("device_id", "user_id").dropna().distinct())
    erased_devices = (
        logins.join(deleted_users, "user_id", "left")
        .groupBy("device_id")
        .agg(expr("every(erased IS NOT NULL) AS erased"))
        .filter("erased")
    )
    erasure_keys = deleted_users.selectExpr(
        "'user' AS kind", "user_id AS owner", "erased"
    ).union(erased_devices.selectExpr("'device'", "device_id", "erased"))
    # One join covers both rules. The event_id fallback avoids skew when user and device are null.
    kind = "CASE WHEN user_id IS NOT NULL THEN 'user' WHEN device_id IS NOT NULL THEN 'device' END"
    owner = "coalesce(user_id, device_id, event_id)"
    keyed_events = events.selectExpr("*", f"{kind} AS kind", f"{owner} AS owner")
    return keyed_events.join(scratch.keep(erasure_keys), ["kind", "owner"], "left")
