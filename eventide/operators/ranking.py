"""Top-N per window and text reports of rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import utc_text


def top_n(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order``, numbered from 1 in ``rank_col``.

    ``row_number() <= n`` lets Spark insert a partial per-partition limit before the shuffle, so
    each map task ships at most ``n`` rows per window however many keys a window has.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(n))


def top_n_by_count(
    df: DataFrame,
    window_col: str,
    key: str,
    n: int,
    count_col: str = "cnt",
    rank_col: str = "rank",
) -> DataFrame:
    """Rank keys per window by count descending, ties to the smaller key (byte order for text)."""
    return top_n(df, [window_col], [F.col(count_col).desc(), F.col(key).asc()], n, rank_col)


def ranking_report(
    ranked: DataFrame,
    key: str,
    key_label: str | None = None,
    window_col: str = "window_end",
    rank_col: str = "rank",
    count_col: str = "cnt",
    count_label: str = "views",
    rule: str = "==========",
) -> DataFrame:
    """One text report per window: a ``time:`` header, one ``NO<rank>`` line per key, then a rule.

    Returns ``window_col, report``. Each window holds at most N ranked rows, so the per-window
    gather is bounded by the ranking size.
    """
    label = key_label or key
    line = F.concat(
        F.lit("NO"),
        F.col(rank_col).cast("string"),
        F.lit(f": {label} = "),
        F.col(key).cast("string"),
        F.lit(f" {count_label} = "),
        F.col(count_col).cast("string"),
    )
    grouped = ranked.groupBy(window_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines")
    )
    header = F.concat(F.lit("time: "), utc_text(F.unix_seconds(F.col(window_col))))
    body = F.array_join(F.transform("_lines", lambda x: x["l"]), "\n")
    return grouped.select(window_col, F.concat_ws("\n", header, body, F.lit(rule)).alias("report"))
