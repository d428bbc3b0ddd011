"""Shopper visits: when each shopper came, how long they stayed, and what they viewed and bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_ts
from eventide.operators import events, visits
from eventide.operators.scan import tasks_for
from eventide.sources.tables import read_table


def shopper_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit, which ends after 30 minutes without an event.

    Returns ``user_id, start_ts, end_ts, events, views, items, buys``; ``items`` are the different items
    viewed. Events are counted by item first, so a crawler's endless visit is not gathered in one task.
    """
    table = read_table(spark, tables_dir, "user_behavior")
    rows = events.distinct_deliveries(table.withColumnRenamed("ts", "t")).select("user_id", "item_id", "behavior", "t")
    tasks = tasks_for(spark, table.count())
    viewed, bought = (F.coalesce(F.col("behavior") == kind, F.lit(False)) for kind in ("pv", "buy"))
    rows = visits.with_visit_start(rows, tasks=tasks).withColumn("item", F.when(viewed, F.col("item_id")))
    by_item = rows.repartition(tasks, "user_id", "visit_t", "item").groupBy("user_id", "visit_t", "item").agg(
        F.max("t").alias("last"), F.count(F.lit(1)).alias("events"), F.count_if(viewed).alias("views"), F.count_if(bought).alias("buys")
    )
    found = by_item.groupBy("user_id", "visit_t").agg(
        F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("events", "views", "buys")), F.count("item").alias("items")
    )
    return found.select("user_id", seconds_to_ts("visit_t").alias("start_ts"), seconds_to_ts("last").alias("end_ts"), "events", "views", "items", "buys")


# Reference query (DuckDB) over views named after the raw tables.
SHOPPER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < 1800 THEN 0 ELSE 1 END AS opens FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM s)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS start_ts, make_timestamp(max(ts) * 1000000) AS end_ts, count(*) AS events,
  count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT item_id) FILTER (behavior = 'pv') AS items,
  count(*) FILTER (behavior = 'buy') AS buys
FROM v GROUP BY user_id, visit
"""
