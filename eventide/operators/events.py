"""Selections over the raw clickstream and other event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_ts


def distinct_deliveries(df: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """Drop re-delivered copies: rows sharing the arrival offset are one event."""
    return df.dropDuplicates(list(key))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (case and spaces matter, null never)."""
    return df.filter(F.col(column) == F.lit(value))


def exclude_static_assets(df: DataFrame, url: str = "url", suffixes: Sequence[str] = (".css", ".js")) -> DataFrame:
    """Drop requests whose whole URL (query string included) ends in a static-asset suffix."""
    cond = None
    for s in suffixes:
        c = F.col(url).endswith(s)
        cond = c if cond is None else cond | c
    return df.filter(~cond) if cond is not None else df


def page_views(user_behavior: DataFrame, behavior: str = "pv", tasks: int | None = None) -> DataFrame:
    """Page-view events: behaviour exactly ``pv``, one row per ``seq``, epoch ``ts`` kept as ``t``.

    ``tasks`` is the number of tasks that drop copies; without it, Spark's setting holds for any size.

    Returns ``seq, user_id, item_id, category_id, t`` (epoch seconds). The filter and the column
    list reach the Parquet scan; the de-duplication is a shuffle on ``seq`` only.
    """
    views = filter_equals(user_behavior, "behavior", behavior).select(
        "seq", "user_id", "item_id", "category_id", F.col("ts").alias("t")
    )
    return distinct_deliveries(views.repartition(tasks, "seq") if tasks else views)


def page_view_events(user_behavior: DataFrame, tasks: int | None = None) -> DataFrame:
    """Page views with event time as a TIMESTAMP: ``seq, user_id, item_id, category_id, ts``."""
    return page_views(user_behavior, tasks=tasks).select("seq", "user_id", "item_id", "category_id", seconds_to_ts("t").alias("ts"))
