"""Click-fraud capping: pass the first N clicks per user, ad and local day; warn on the next one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import local_day, seconds_to_ts

DEFAULT_CAP = 100
UTC_PLUS_8 = 8 * 3600


def with_day(clicks: DataFrame, t: str = "t", utc_offset_seconds: int = UTC_PLUS_8) -> DataFrame:
    """Add ``day``, the calendar date of epoch-second ``t`` at a fixed UTC offset."""
    return clicks.withColumn("day", local_day(F.col(t), utc_offset_seconds))


def _numbered(clicks: DataFrame, key: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*key, "day").orderBy(*order)


def cap_clicks(
    clicks: DataFrame,
    max_clicks: int = DEFAULT_CAP,
    key: Sequence[str] = ("user_id", "ad_id"),
    order: Sequence[str] = ("t", "seq"),
) -> DataFrame:
    """Clicks numbered ``1..max_clicks`` per key and ``day`` in ``order``; later ones are dropped.

    ``clicks`` needs ``day`` (see :func:`with_day`). The filter on ``row_number`` becomes a
    per-task partial limit before the shuffle, so a click farm with millions of clicks on one pair
    ships at most ``max_clicks`` rows per task.
    """
    w = _numbered(clicks, key, order)
    return clicks.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= F.lit(max_clicks)).drop("_n")


def click_blacklist(
    clicks: DataFrame,
    max_clicks: int = DEFAULT_CAP,
    key: Sequence[str] = ("user_id", "ad_id"),
    order: Sequence[str] = ("t", "seq"),
) -> DataFrame:
    """One warning per key and day that reaches click ``max_clicks + 1``.

    Returns ``key..., day, warn_ts, warn_seq, clicks, message`` where ``clicks`` is the pair's total
    that day. The offending click comes from a bounded top-k, the total from a partial aggregate.
    """
    k = list(key)
    w = _numbered(clicks, key, order)
    nth = (
        clicks.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == F.lit(max_clicks + 1))
        .select(*k, "day", seconds_to_ts("t").alias("warn_ts"), F.col("seq").alias("warn_seq"))
    )
    totals = clicks.groupBy(*k, "day").agg(F.count(F.lit(1)).alias("clicks"))
    warned = nth.join(totals, on=[*k, "day"], how="inner")
    message = F.format_string(
        "user %s clicked ad %s more than %d times on %s", F.col(k[0]), F.col(k[-1]), F.lit(max_clicks), F.col("day").cast("string")
    )
    return warned.withColumn("message", message)


def click_blacklist_once(warnings: DataFrame, key: Sequence[str] = ("user_id", "ad_id")) -> DataFrame:
    """Keep only the earliest day's warning per key, as a flag that is never cleared would."""
    w = Window.partitionBy(*key).orderBy("day")
    return warnings.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")
