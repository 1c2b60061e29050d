"""wallscope: social-network wall analytics on Spark.

Turns crawled wall posts, comments, likes, contact lists, group
subscriptions and profiles into per-user and per-post feature tables.
Every query is a DataFrame plan built from Spark's own expressions; see
``wallscope.jobs`` for the runnable entry points.
"""

__all__ = ["jobs"]
