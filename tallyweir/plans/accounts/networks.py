"""User graph jobs: invitation chains and shared-device groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweir.operators.graph import find_chain_roots, with_component
from tallyweir.operators.joins import salted_join
from tallyweir.operators.slices import Slices
from tallyweir.sources.folders import materialize
from tallyweir.sources.tables import read_table


def invitation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each user's invitation chain and the number of hops to it.

    A user without a known inviter is their own root. The root and hop count are null for users
    whose chain is a cycle or leads into one.
    """
    users = read_table(spark, data_dir, "user_profiles")
    chains = find_chain_roots(
        users.selectExpr("user_id AS node", "invited_by AS parent")
    )
    return chains.selectExpr(
        "node AS user_id", "top AS root_user_id", "int(hops) AS hops"
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared devices, directly or transitively.

    The group ID is the smallest user ID in the group. Each user of a device is linked only to the
    device's smallest user ID, which connects them all without generating every pair.
    """
    events = read_table(spark, data_dir, "activity_log").filter("user_id IS NOT NULL")
    logins = materialize(events.select("user_id", "device_id").distinct(), "logins")
    device_logins = logins.filter("device_id IS NOT NULL")
    shared_devices = (
        device_logins.groupBy("device_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter("users > 1")
    )
    device_slices = Slices.plan(logins, ["device_id"], where="device_id IS NOT NULL")
    edges = salted_join(device_logins, shared_devices, device_slices)

    users = logins.select("user_id").distinct()
    components = with_component(
        users, "user_id", edges.select("user_id", "first_user"), "group_id"
    )
    members = materialize(components, "groups")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    members_with_size = salted_join(
        members, group_sizes, Slices.plan(members, ["group_id"])
    )
    return members_with_size.select("user_id", "group_id", "group_size")
