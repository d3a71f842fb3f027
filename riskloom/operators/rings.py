"""Detection of rings: groups of accounts that are linked through shared devices.

To avoid pairing every user of a device, each user is mapped to the device's ``anchor`` (its minimum
user ID) and assigned a ``home`` (the minimum of their anchors). Only users with multiple anchors
create edges, so connected components runs on a graph far smaller than the purchases table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, struct

from riskloom.operators.components import connected_components
from riskloom.operators.groups import deduplicate_with_measures, least
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.scratch import materialize
from riskloom.settings import FRAUD, KEY, LABEL


def find_device_rings(purchases: DataFrame) -> DataFrame:
    """Return each user connected to another through shared devices, with their ring's totals.

    Duplicate purchases are counted once. Purchases without a user or device are ignored.
    """
    user_anchors = materialize(_map_users_to_anchors(purchases))
    users = materialize(
        user_anchors.groupBy("user_id").agg(
            F.min("anchor").alias("home"),
            (F.min("anchor") < F.max("anchor")).alias("is_bridge"),
            count_if("stands_for_device").alias("devices"),
            count("*").alias("transactions"),
            count_if(col(LABEL) == FRAUD).alias("frauds"),
        )
    )
    components = connected_components(
        _build_anchor_edges(user_anchors, users)
    ).withColumnRenamed("node", "home")
    joined_df = lookup_join(
        users,
        components,
        ["home"],
        estimate_table_bytes(components),
        spread_by="user_id",
    )
    return _ring_members(
        joined_df.withColumn("component", coalesce("component", "home"))
    )


def _map_users_to_anchors(purchases: DataFrame) -> DataFrame:
    """Add each purchase's anchor, and flag one purchase per device so the flags count devices."""
    valid_df = purchases.select(KEY, "user_id", "device_id", LABEL).dropna()
    anchor_purchase = least(struct("user_id", KEY), per=["device_id"])
    return deduplicate_with_measures(valid_df, {"first_use": anchor_purchase}).select(
        KEY,
        "user_id",
        LABEL,
        col("first_use.user_id").alias("anchor"),
        (col(f"first_use.{KEY}") == col(KEY)).alias("stands_for_device"),
    )


def _build_anchor_edges(user_anchors: DataFrame, users: DataFrame) -> DataFrame:
    """Build edges from each multi-anchor user's ``home`` to their other anchors."""
    bridge_users = users.filter("is_bridge").select("user_id", "home")
    joined_df = lookup_join(
        user_anchors, bridge_users, ["user_id"], estimate_table_bytes(bridge_users)
    )
    return joined_df.filter("home < anchor").selectExpr("home AS a", "anchor AS b")


def _ring_members(users: DataFrame) -> DataFrame:
    totals = users.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("devices").alias("ring_devices"),
        F.sum("transactions").alias("ring_transactions"),
        F.sum("frauds").alias("ring_frauds"),
    )
    rings = materialize(totals.filter("ring_users > 1"))
    members = users.select("user_id", "component")
    joined_df = lookup_join(
        members, rings, ["component"], estimate_table_bytes(rings), spread_by="user_id"
    )
    return joined_df.filter(isnotnull("ring_id")).drop("component")
