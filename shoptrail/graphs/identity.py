"""Identity resolution: group accounts that probably belong to the same person or device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize
from shoptrail.sessions.events import union_events


def linked_user_groups(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return ``user_id, group_id, group_size``, grouping users transitively by shared session id.

    ``group_id`` is the lowest user id in the connected component. Users sharing a session id are
    linked to the lowest of them rather than pairwise, so a widely shared id adds one edge per user.
    """
    sessions = materialize(union_events(views, trans).select(*SESSION_KEY).distinct())
    shared_ids = (
        sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("neighbour"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = lookup(sessions, shared_ids, ["session_id"])
    members = connected_components(
        edges.select(col("user_id").alias("node"), "neighbour")
    )
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_users = lookup(members, groups, ["label"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        sessions.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
