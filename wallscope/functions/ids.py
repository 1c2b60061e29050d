"""Id parsing and the composite keys used by the wall tables.

Contact lists and subscriptions carry ids as strings, some of them
malformed (blanks, an ``id`` prefix, a ``.0`` suffix, empty, ``DELETED``).
They are read as 64-bit integers after trimming blanks; anything else
becomes NULL and therefore matches nothing in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id(col: str | Column) -> Column:
    """String id -> BIGINT, NULL unless the trimmed text is a plain integer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("bigint")


def group_id(col: str | Column) -> Column:
    """Signed group reference -> positive group id (as stored in group_profiles)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.abs(c)


def subscription_key(user: str | Column, group: str | Column) -> Column:
    """``<user>_<group>`` in decimal; NULL if either part is NULL."""
    u = F.col(user) if isinstance(user, str) else user
    g = F.col(group) if isinstance(group, str) else group
    return F.concat(u.cast("string"), F.lit("_"), g.cast("string"))


def sql_parse_id(column_sql: str) -> str:
    """The same parse as :func:`parse_id`, written for DuckDB test queries."""
    return (
        f"(CASE WHEN regexp_full_match(trim({column_sql}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({column_sql}) AS BIGINT) END)"
    )
