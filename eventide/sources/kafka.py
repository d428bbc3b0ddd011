"""Message-topic connectors: consume lines from a Kafka topic and publish lines to one.

Both need the Spark Kafka connector (``spark-sql-kafka``) on the classpath and a reachable broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream a topic's record values as text (``value``), from the latest offset when none is committed."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(F.col("value").cast("string").alias("value"))


def write_topic(lines: DataFrame, servers: str, topic: str) -> None:
    """Publish each row's ``value`` as one unkeyed record; every task writes its own partition."""
    (
        lines.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Every record a topic holds, as text ``value`` rows (a bounded batch read)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
        .select(F.col("value").cast("string").alias("value"))
    )
