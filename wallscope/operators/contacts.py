"""Typed contact edges from the friend and follower lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import parse_id, sql_parse_id

FRIEND = "friend"
FOLLOWER = "follower"


def parsed_edges(edges: DataFrame, relation: str) -> DataFrame:
    """``(profile_id, contact_id, relation)`` with ids parsed; raw rows kept.

    ``profile`` is the list owner and ``follower`` the listed contact.
    Unparseable ids are NULL; nothing is filtered here.
    """
    return edges.select(
        parse_id("profile").alias("profile_id"),
        parse_id("follower").alias("contact_id"),
        F.lit(relation).alias("relation"),
    )


def both_relations(friends: DataFrame, followers: DataFrame) -> DataFrame:
    """Parsed edges of both lists, tagged with their relation."""
    return parsed_edges(friends, FRIEND).unionByName(parsed_edges(followers, FOLLOWER))


def contact_set(friends: DataFrame, followers: DataFrame) -> DataFrame:
    """Distinct ``(owner, contact, relation)`` with both ids greater than 0."""
    return (
        both_relations(friends, followers)
        .where((F.col("profile_id") > 0) & (F.col("contact_id") > 0))
        .select(
            F.col("profile_id").alias("owner"),
            F.col("contact_id").alias("contact"),
            "relation",
        )
        .distinct()
    )


def user_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed ``(a, b)`` between different positive user ids."""
    return (
        parsed_edges(edges, FRIEND)
        .where((F.col("profile_id") > 0) & (F.col("contact_id") > 0) & (F.col("profile_id") != F.col("contact_id")))
        .select(F.col("profile_id").alias("a"), F.col("contact_id").alias("b"))
        .distinct()
    )


USER_EDGES_SQL = f"""
SELECT DISTINCT {sql_parse_id('profile')} AS a, {sql_parse_id('follower')} AS b FROM friends
WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0
  AND {sql_parse_id('profile')} <> {sql_parse_id('follower')}
"""
