"""Visits: a user's events without a long pause between them.

A few users, such as crawlers, have a large share of all events. So events are ordered within blocks of a
user's time, and one short row for each block tells where the visit began that is going on at its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

IDLE_SECONDS = 1800
BLOCK_SECONDS = 6 * 3600


def with_visit_start(
    events: DataFrame,
    idle: int = IDLE_SECONDS,
    block_seconds: int = BLOCK_SECONDS,
    user: str = "user_id",
    t: str = "t",
    tasks: int | None = None,
) -> DataFrame:
    """Add ``visit_t``, the time of the first event of the visit that an event belongs to.

    An event less than ``idle`` seconds after the user's previous one belongs to the same visit. The blocks
    are dealt to ``tasks`` tasks, or to as many as Spark chooses.
    """
    rows = events.withColumn("_block", floor_div(t, block_seconds))
    if tasks:
        rows = rows.repartition(tasks, user, "_block")
    inside = Window.partitionBy(user, "_block").orderBy(t)
    rows = rows.withColumn("_start", F.when(F.col(t) - F.lag(t).over(inside) >= F.lit(idle), F.col(t)))
    rows = rows.withColumn("_start", F.max("_start").over(inside))

    blocks = rows.groupBy(user, "_block").agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.max("_start").alias("_latest"))
    of_user = Window.partitionBy(user).orderBy("_block")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(of_user) < F.lit(idle), F.lit(False))
    blocks = blocks.withColumn("_opens", F.when(~goes_on, F.col("_first")))
    # The visit at a block's start began with the block, or it is the latest one that began before.
    began = F.greatest("_opens", F.max(F.greatest("_opens", "_latest")).over(of_user.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = blocks.select(user, "_block", began.alias("_began"))
    found = rows.join(blocks, [user, "_block"])
    return found.withColumn("visit_t", F.coalesce("_start", "_began")).drop("_block", "_start", "_began")
