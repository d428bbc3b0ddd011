"""Shop clickstream jobs: page views, item rankings, hourly views and visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import visitor_offset
from eventide.functions.time import floor_div, seconds_to_ts
from eventide.operators import events, ranking, visitors, windows
from eventide.operators.scan import tasks_for
from eventide.sources.csv_lines import parse_csv_lines
from eventide.sources.tables import read_table

HOUR, FIVE_MINUTES = 3600, 300
TOP_ITEMS = 5


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.page_views(read_table(spark, tables_dir, "user_behavior"), tasks=_tasks(spark, tables_dir))


def _tasks(spark: SparkSession, tables_dir: str) -> int:
    return tasks_for(spark, read_table(spark, tables_dir, "user_behavior").count())


def item_counts(views: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Views per item in sliding windows: ``window_end, item_id, cnt``."""
    counted = windows.sliding_counts(views, ["item_id"], "t", size, slide)
    return counted.select(seconds_to_ts(F.col("e") * F.lit(slide)).alias("window_end"), "item_id", "cnt")


def leading_item_counts(views: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """:func:`item_counts` for a ranking: without items that can't be among the top ``n`` of a window.

    Every window holds a whole half hour, so its ``n``-th item has at least as many views as the ``n``-th
    of that half hour. Views of an item that has fewer in all half hours around are left out before
    they are counted in 12 windows. The top ``n`` and their counts are those of all views.
    """
    slots = views.groupBy("item_id", floor_div("t", FIVE_MINUTES).alias("slot")).agg(F.count(F.lit(1)).alias("views"))
    slots = slots.withColumn("half", floor_div("slot", HOUR // FIVE_MINUTES // 2))
    halves = slots.groupBy("item_id", "half").agg(F.sum("views").alias("views")).where("views > 1")
    last = ranking.top_n_by_count(halves, "half", "item_id", n, "views").where(F.col("rank") == n)
    least = last.select(F.explode(F.sequence(F.col("half") - 1, F.col("half") + 1)).alias("half"), "views")
    least = least.groupBy("half").agg(F.min("views").alias("least"), F.count(F.lit(1)).alias("halves")).where("halves = 3")
    near = F.sum("views").over(Window.partitionBy("item_id").orderBy("half").rangeBetween(-2, 2))
    kept = slots.withColumn("near", near).join(F.broadcast(least), "half", "left").where("least is null or near >= least")
    first, size = F.col("slot") + 1, HOUR // FIVE_MINUTES
    counted = windows.count_index_ranges(kept, ["item_id"], first, first + size - 1, weight=F.col("views"), max_ratio=size)
    return counted.select(seconds_to_ts(F.col("e") * F.lit(FIVE_MINUTES)).alias("window_end"), "item_id", "cnt")


def rank_items(counts: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Top ``n`` items per window: ``window_end, rank, item_id, cnt``."""
    ranked = ranking.top_n_by_count(counts, "window_end", "item_id", n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def page_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view events, one per ``seq``: ``seq, user_id, item_id, category_id, ts``."""
    return events.page_view_events(read_table(spark, tables_dir, "user_behavior"), _tasks(spark, tables_dir))


def item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per item in every 1-hour window sliding by 5 minutes: ``window_end, item_id, cnt``.

    Views are dealt by item, so the 12 windows of each are counted where it is and not shuffled again.
    """
    return item_counts(_views(spark, tables_dir).repartition(_tasks(spark, tables_dir), "item_id"))


def hot_items_batch(spark: SparkSession, tables_dir: str, n: int = TOP_ITEMS) -> DataFrame:
    """Top ``n`` items per 1-hour window sliding by 5 minutes, computed in one batch."""
    return rank_items(item_view_counts(spark, tables_dir), n)


ITEM_COUNTS_VIEW = "page_view_log"

# Sliding-window counts as a SQL hop aggregate over the registered view of page views. An event is in 12
# windows, so the number of tasks follows the number of events.
ITEM_VIEW_COUNTS_STATEMENT = f"""
SELECT window_end, item_id, count(item_id) AS cnt FROM (
  SELECT /*+ REPARTITION({{tasks}}, window_end, item_id) */
         window(ts, '1 hour', '5 minutes').end AS window_end, item_id
  FROM {ITEM_COUNTS_VIEW}
)
GROUP BY window_end, item_id
"""

HOT_ITEMS_STATEMENT = f"""
SELECT item_id, window_end, cnt, row_num FROM (
  SELECT item_id, window_end, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
  FROM ({ITEM_VIEW_COUNTS_STATEMENT})
) WHERE row_num <= {TOP_ITEMS}
"""

ITEM_COUNTS_TABLE_VIEW = "item_window_counts"

RANK_ITEM_COUNTS_STATEMENT = f"""
SELECT item_id, window_end, cnt, row_num FROM (
  SELECT item_id, window_end, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
  FROM {ITEM_COUNTS_TABLE_VIEW}
) WHERE row_num <= {TOP_ITEMS}
"""


def register_page_view_log(spark: SparkSession, tables_dir: str, name: str = ITEM_COUNTS_VIEW) -> None:
    """Register page views (one per ``seq``, ``ts`` as a TIMESTAMP) as a temporary view."""
    page_view_events(spark, tables_dir).createOrReplaceTempView(name)


def item_view_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`item_view_counts` as a SQL statement over a registered view of page views."""
    register_page_view_log(spark, tables_dir)
    return spark.sql(ITEM_VIEW_COUNTS_STATEMENT.format(tasks=_tasks(spark, tables_dir)))


def hot_items_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-5 ranking as one SQL statement: ``item_id, window_end, cnt, row_num``."""
    register_page_view_log(spark, tables_dir)
    return spark.sql(HOT_ITEMS_STATEMENT.format(tasks=_tasks(spark, tables_dir)))


def hot_items_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL top-5 ranking over a registered aggregate of per-item sliding-window counts."""
    item_view_counts(spark, tables_dir).createOrReplaceTempView(ITEM_COUNTS_TABLE_VIEW)
    return spark.sql(RANK_ITEM_COUNTS_STATEMENT)


def hot_items_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 items straight from raw ``behavior`` lines; malformed lines are set aside."""
    lines = events.distinct_deliveries(read_table(spark, tables_dir, "csv_lines").filter(F.col("source") == "behavior"))
    parsed = parse_csv_lines(lines, "behavior").rows
    views = parsed.filter(F.col("behavior") == "pv").select("item_id", F.unix_seconds("ts").alias("t"))
    return rank_items(item_counts(views))


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text report per window of the top-5 ranking: ``window_end, report``."""
    return ranking.ranking_report(hot_items_batch(spark, tables_dir), "item_id")


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per tumbling UTC hour: ``window_end, cnt``."""
    return visitors.hourly_views(_views(spark, tables_dir))


def _all_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views without de-duplication, for distinct counts that copies cannot change."""
    ub = read_table(spark, tables_dir, "user_behavior")
    return events.filter_equals(ub, "behavior", "pv").select("user_id", F.col("ts").alias("t"))


def hourly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per tumbling UTC hour: ``window_end, uv``."""
    return visitors.hourly_unique_visitors(_all_views(spark, tables_dir))


def hourly_unique_visitors_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitor-bitmap offsets per hour, computed in one batch: ``window_end, uv``."""
    return visitors.hourly_unique_visitors_hashed(_all_views(spark, tables_dir))


def unique_visitors_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct page-viewing users per hour: ``window_end, uv_estimate``."""
    return visitors.hourly_visitors_sketch(_all_views(spark, tables_dir))


def visitor_bloom_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitmap offset of every shopper: ``user_id, offset``."""
    users = read_table(spark, tables_dir, "user_behavior").select("user_id").distinct()
    return users.select("user_id", visitor_offset(F.col("user_id")).alias("offset"))


def running_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed visitor count of the view's hour after each view arrives: ``seq, window_end, uv``."""
    return visitors.running_unique_visitors(_views(spark, tables_dir))


# Reference queries (DuckDB) over views named after the raw tables.
_PV = "(SELECT DISTINCT seq, user_id, item_id, category_id, ts FROM user_behavior WHERE behavior = 'pv')"
_OFFSET = (
    "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)), "
    "lambda h, c: (h * 61 + c) % 536870912, CAST(0 AS BIGINT))"
)

PAGE_VIEW_EVENTS_SQL = f"SELECT seq, user_id, item_id, category_id, make_timestamp(ts * 1000000) AS ts FROM {_PV}"

ITEM_VIEW_COUNTS_SQL = f"""
SELECT make_timestamp((ts // 300 + k) * 300 * 1000000) AS window_end, item_id, count(*) AS cnt
FROM {_PV} v, range(1, 13) r(k)
GROUP BY ALL
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, CAST(rn AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rn
  FROM ({ITEM_VIEW_COUNTS_SQL})) WHERE rn <= 5
"""

HOT_ITEMS_SQL_SQL = f"SELECT item_id, window_end, cnt, rank AS row_num FROM ({HOT_ITEMS_SQL})"

HOT_ITEMS_FROM_CSV_SQL = """
WITH l AS (SELECT DISTINCT seq, value FROM csv_lines WHERE source = 'behavior'),
f AS (SELECT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM l),
v AS (SELECT CAST(f[2] AS BIGINT) AS item_id, CAST(f[5] AS BIGINT) AS ts FROM f
      WHERE len(f) >= 5 AND f[4] = 'pv'
        AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[5], '[+-]?[0-9]+') AND try_cast(f[5] AS BIGINT) IS NOT NULL),
c AS (SELECT make_timestamp((ts // 300 + k) * 300 * 1000000) AS window_end, item_id, count(*) AS cnt
      FROM v, range(1, 13) r(k) GROUP BY ALL)
SELECT window_end, CAST(rn AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rn FROM c) WHERE rn <= 5
"""

HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end,
  'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('NO' || rank || ': item_id = ' || item_id || ' views = ' || cnt, chr(10) ORDER BY rank)
  || chr(10) || '==========' AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""

HOURLY_PAGE_VIEWS_SQL = f"""
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS cnt FROM {_PV} GROUP BY ALL
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

HOURLY_UNIQUE_VISITORS_BLOOM_SQL = f"""
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(DISTINCT {_OFFSET}) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

VISITOR_BLOOM_OFFSET_SQL = f"SELECT user_id, {_OFFSET} AS offset FROM (SELECT DISTINCT user_id FROM user_behavior)"

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH o AS (SELECT seq, (ts // 3600 + 1) * 3600 AS we, {_OFFSET} AS off FROM {_PV}),
f AS (SELECT we, off, min(seq) AS first_seq FROM o GROUP BY ALL)
SELECT o.seq, make_timestamp(o.we * 1000000) AS window_end,
       (SELECT count(*) FROM f WHERE f.we = o.we AND f.first_seq <= o.seq) AS uv
FROM o
"""
