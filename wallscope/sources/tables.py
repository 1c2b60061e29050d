"""Declared schemas and readers for the input tables.

Tables are read with an explicit schema so that column types never depend
on what a particular file happens to contain, and so that the Parquet scan
only materialises the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every input table, by table name.
TABLE_SCHEMAS: dict[str, str] = {
    "wall_posts": (
        "owner_id BIGINT, id BIGINT, from_id BIGINT, date TIMESTAMP, text STRING, "
        "is_reposted BOOLEAN, "
        "repost_info STRUCT<orig_owner_id: BIGINT, orig_post_id: BIGINT>, geo STRING"
    ),
    "wall_comments": (
        "id BIGINT, from_id BIGINT, post_owner_id BIGINT, post_id BIGINT, "
        "date TIMESTAMP, text STRING"
    ),
    "wall_likes": "key STRING, likerId BIGINT, ownerId BIGINT, itemId BIGINT",
    "friends": "profile STRING, follower STRING",
    "followers": "profile STRING, follower STRING",
    "group_subs": "key STRING, user STRING, group STRING",
    "group_profiles": (
        "id BIGINT, name STRING, screen_name STRING, is_closed INT, type STRING"
    ),
    "friend_profiles": (
        "id BIGINT, first_name STRING, last_name STRING, sex INT, deactivated STRING"
    ),
    "follower_profiles": (
        "id BIGINT, first_name STRING, last_name STRING, deactivated STRING, "
        "counters STRUCT<videos: BIGINT, audios: BIGINT, photos: BIGINT, gifts: BIGINT>"
    ),
    "wall_feed": (
        "seq BIGINT, received_at TIMESTAMP, happened_at TIMESTAMP, actor_id BIGINT, action STRING, "
        "owner_id BIGINT, post_id BIGINT, repost_info STRUCT<orig_owner_id: BIGINT, orig_post_id: BIGINT>"
    ),
    "friend_links": "user_id BIGINT, friend_id BIGINT",
    "emoji_lexicon": "emoji STRING, sentiment STRING",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root`` (a string or path)."""
    return f"{str(root).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by its declared schema (nested columns included)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under one data folder.

    Each access builds a fresh scan; Spark prunes columns and pushes filters
    into it, so sharing a ``Tables`` object costs nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def posts(self) -> DataFrame:
        return self.read("wall_posts")

    @property
    def comments(self) -> DataFrame:
        return self.read("wall_comments")

    @property
    def likes(self) -> DataFrame:
        return self.read("wall_likes")

    @property
    def friends(self) -> DataFrame:
        return self.read("friends")

    @property
    def followers(self) -> DataFrame:
        return self.read("followers")

    @property
    def group_subs(self) -> DataFrame:
        return self.read("group_subs")

    @property
    def group_profiles(self) -> DataFrame:
        return self.read("group_profiles")

    @property
    def friend_profiles(self) -> DataFrame:
        return self.read("friend_profiles")

    @property
    def follower_profiles(self) -> DataFrame:
        return self.read("follower_profiles")

    @property
    def feed(self) -> DataFrame:
        return self.read("wall_feed")

    @property
    def friend_links(self) -> DataFrame:
        return self.read("friend_links")

    @property
    def lexicon(self) -> DataFrame:
        return self.read("emoji_lexicon")
