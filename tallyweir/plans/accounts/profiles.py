"""Current user profiles, maintained incrementally from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.operators.ranking import latest_per_key
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Source, iter_pending_loads
from tallyweir.sources.stored import KeyedTable
from tallyweir.sources.tables import SCHEMAS

_PROFILE_COLUMNS = ("user_id", "display_name", "plan_id", "market", "invited_by")
# The original profile wins timestamp ties, so an update must be strictly newer to apply.
_VERSION_COLUMNS = ("updated_at", "is_original", "update_id")


def select_upserts_and_deletes(updates: DataFrame) -> DataFrame:
    """Filter the change feed to upserts and deletes, and add a `deleted` flag."""
    changes = updates.filter(col("change_kind").isin("upsert", "delete"))
    return changes.withColumn("deleted", col("change_kind") == "delete")


def profile_table(work_folder: Folder) -> KeyedTable:
    """Return the table that stores the latest version of each user's profile.

    Deleted users keep a tombstone row so that an older, late-arriving upsert cannot restore them.
    """
    return KeyedTable(
        work_folder / "profiles",
        f"{SCHEMAS['user_profiles']}, is_original boolean, update_id bigint, deleted boolean",
        lambda versions: latest_per_key(versions, ["user_id"], _VERSION_COLUMNS),
    )


def profile_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Apply the change feed's upserts and deletes and return the current user profiles.

    The profiles are copied to a stored table, and the feed is merged into it in `loads` batches.
    The latest change per user wins, with ties broken by highest update id, regardless of arrival
    order or duplicates. Rerun with the same `work_dir` to resume or to load new and changed files.
    """
    table = profile_table(resolve_work_folder(spark, "profile_merge", work_dir))
    profile_source = Source.open(spark, data_dir, "user_profiles")
    new_profiles = profile_source.new_rows(table.progress.get("profile_files", []))
    if new_profiles is not None:
        cdc_exprs = ("true AS is_original", "NULL AS update_id", "false AS deleted")
        table.upsert(
            new_profiles.selectExpr("*", *cdc_exprs),
            profile_files=profile_source.stamps,
        )
    update_source = Source.open(spark, data_dir, "profile_updates")
    for batch, progress in iter_pending_loads(update_source, table, loads):
        versions = select_upserts_and_deletes(batch).selectExpr(
            *_PROFILE_COLUMNS,
            "changed_at AS updated_at",
            "false AS is_original",
            "update_id",
            "deleted",
        )
        table.upsert(versions, **progress)
    return table.read().filter("NOT deleted").select(*_PROFILE_COLUMNS, "updated_at")
