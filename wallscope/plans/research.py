"""A copy of the crawl for other researchers, without ids or names that point to people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import parse_id

#: How texts mention a user: the id, then the name shown.
MENTION = r"\[id([0-9]+)\|[^\]]*\]"
#: Columns that hold user ids, by table. Negative ids are groups and stay.
USER_COLUMNS: dict[str, list[str]] = {
    "wall_posts": ["owner_id", "from_id", "repost_info.orig_owner_id"],
    "wall_comments": ["from_id", "post_owner_id"],
    "wall_likes": ["likerId", "ownerId"],
    "friends": ["profile", "follower"],
    "followers": ["profile", "follower"],
    "group_subs": ["user"],
    "group_profiles": [],
    "friend_profiles": ["id"],
    "follower_profiles": ["id"],
    "wall_feed": ["actor_id", "owner_id", "repost_info.orig_owner_id"],
    "friend_links": ["user_id", "friend_id"],
}


#: Rounds of the cipher behind the pseudonyms.
ROUNDS = 4


def _turn(x: Column, i: int, secret: str) -> Column:
    """Round ``i`` of the cipher: one half of ``x`` changed by a keyed SHA-256 of the other."""
    half = x.bitwiseAND(0xFFFFFFFF) if i % 2 else F.shiftright(x, 32)
    mask = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(secret), F.lit(str(i)), half, F.lit(secret)), 256), 1, 8), 16, 10).cast("bigint")
    return x.bitwiseXOR(F.shiftleft(mask.bitwiseAND(0x7FFFFFFF), 32) if i % 2 else mask)


def _encrypt(x: Column, secret: str) -> Column:
    for i in range(ROUNDS):
        x = F.get(F.transform(F.array(x), lambda x: _turn(x, i, secret)), F.lit(0))
    return x


def _finish(made: Column, user_id: Column, secret: str) -> Column:
    """The pseudonym, given what the rounds made of ``user_id``."""
    # Zero is no user: the id that would become zero gets what zero would become.
    return F.when(user_id > 0, F.when(made == 0, _encrypt(F.lit(0).cast("bigint"), secret)).otherwise(made)).otherwise(user_id)


def pseudonym(user_id: Column, secret: str) -> Column:
    """Another positive BIGINT for each positive id, one to one; other ids stay.

    A Feistel cipher over 63 bits: in four rounds, each half in turn is
    changed by a keyed SHA-256 of the other. Whoever has the secret could turn
    it back, nobody else can.
    """
    return F.get(F.transform(F.array(_encrypt(user_id, secret)), lambda made: _finish(made, user_id, secret)), F.lit(0))


def _with_pseudonyms(df: DataFrame, ids: dict[str, Column], secret: str) -> DataFrame:
    """``df`` and, for each name in ``ids``, a column with the :func:`pseudonym` of its id.

    Each round is a projection of its own, so Spark compiles them all and works out each hash once.
    """
    df = df.select("*", *[x.alias(f"{name} id") for name, x in ids.items()])
    df = df.select("*", *[F.when(F.col(f"`{name} id`") > 0, F.col(f"`{name} id`")).alias(name) for name in ids])
    for i in range(ROUNDS):
        df = df.withColumns({name: _turn(F.col(f"`{name}`"), i, secret) for name in ids})
    return df.withColumns({name: _finish(F.col(f"`{name}`"), F.col(f"`{name} id`"), secret) for name in ids})


def without_names(text: Column, secret: str) -> Column:
    """``text`` with pseudonyms in its mentions, and without the names there."""
    ids = F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)), lambda x: F.concat(F.lit("[id"), F.coalesce(pseudonym(x.try_cast("bigint"), secret).cast("string"), F.lit("")), F.lit("|]")))
    parts = F.zip_with(F.split(text, MENTION, -1), ids, lambda part, mention: F.concat(part, F.coalesce(mention, F.lit(""))))
    return F.when(F.contains(text, F.lit("[id")), F.array_join(parts, "")).otherwise(text)


#: Composite keys by table: their number of parts, and which of these are user ids.
KEYS: dict[str, tuple[int, tuple[int, ...]]] = {"wall_likes": (3, (0, 2)), "group_subs": (2, (0,))}


def _key(key: Column, made: dict[int, Column], parts: int) -> Column:
    """A composite key with the pseudonyms ``made`` in their places; NULL unless all ids there are plain."""
    split = F.split(key, "_", -1)
    plain = [F.get(split, F.lit(i)).rlike("^(-?[1-9][0-9]*|0)$") for i in made]
    new = [made[i].cast("string") if i in made else F.get(split, F.lit(i)) for i in range(parts)]
    return F.when(reduce(Column.__and__, plain) & (F.size(split) == parts), F.concat(*[x for n in new for x in (F.lit("_"), n)][1:]))


def research_copy(table: str, df: DataFrame, secret: str) -> DataFrame:
    """``df``, the input table named ``table``, with pseudonyms for users and without their names; all else stays.

    The columns and their types stay too. String ids that don't parse become NULL.
    """
    types = dict(df.dtypes)
    parts, users = KEYS.get(table, (0, ()))
    ids = {f"new {c}": parse_id(c) if types.get(c) == "string" else F.col(c) for c in USER_COLUMNS[table]}
    ids |= {f"new key {i}": F.get(F.split("key", "_", -1), F.lit(i)).try_cast("bigint") for i in users}
    new: dict[str, Column] = {}
    for column in USER_COLUMNS[table]:
        name, _, field = column.partition(".")
        made = F.col(f"`new {column}`")
        if field:
            new[name] = F.when(F.col(name).isNotNull(), F.col(name).withField(field, made))
        else:
            new[name] = made.cast(types[name])
    if "text" in types:
        new["text"] = without_names(F.col("text"), secret)
    if users:
        new["key"] = _key(F.col("key"), {i: F.col(f"`new key {i}`") for i in users}, parts)
    if table in ("friend_profiles", "follower_profiles"):
        new |= {name: F.lit(None).cast("string") for name in ("first_name", "last_name")}
    return _with_pseudonyms(df, ids, secret).select(*[new.get(c, F.col(c)).alias(c) for c in df.columns])


def copy_summary(table: str, copy: DataFrame) -> DataFrame:
    """``(table_name, rows, users)`` of a written copy: its rows, and the distinct users in its id columns."""
    ids = [F.col(c).try_cast("bigint") if dict(copy.dtypes).get(c) == "string" else F.col(c) for c in USER_COLUMNS[table]]
    users = copy.select(F.explode(F.array(*ids)).alias("user")).where("user > 0").distinct() if ids else copy.select(F.lit(0)).limit(0)
    return users.agg(F.count(F.lit(1)).alias("users")).select(F.lit(table).alias("table_name"), F.lit(copy.count()).cast("bigint").alias("rows"), "users")
