"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.streaming.tables import new_job_dir


def _clean(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = both.where("b > a").join(least, "a")
    return _clean(larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _clean(smaller.union(least.select("a", F.col("least").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of the edges (`a`, `b`) the smallest node that it is connected with.

    Returns `node` and `root`, without the roots themselves. Repeated edges and loops change
    nothing. Each round writes its edges below the session's checkpoint folder, so that a lost
    executor repeats one round at most; their number grows with the logarithm of the graph's size.
    """
    spark, path, before = edges.sparkSession, new_job_dir(edges.sparkSession, "components"), None
    edges = _clean(edges.select("a", "b"))
    for step in range(100):
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = state, _small_star(_large_star(edges))
    raise RuntimeError("the components did not settle")
