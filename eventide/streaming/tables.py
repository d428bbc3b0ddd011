"""Logs written by streaming jobs, and where jobs keep their files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, job: str) -> DataFrame:
    """Write rows once below the checkpoint root, and read them from there."""
    path = new_job_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_numbered(rows: DataFrame, number: str, job: str) -> DataFrame:
    """Write rows once below the checkpoint root, with a rising number in the column `number`.

    Numbers made in each scan depend on how Spark splits the files, which changes with the number
    of cores. Stored ones stay with their rows.
    """
    path = new_job_dir(rows.sparkSession, job)
    rows.withColumn(number, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class AppendLog:
    """An append-only table written per micro-batch, idempotent per batch id."""

    def __init__(self, path: str, schema: T.StructType | str):
        self.path = path.rstrip("/")
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.schema.fields]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not _exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.parquet(self.path).select(*[f.name for f in self.schema.fields])


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Run a stream until all available input is processed, then stop (resumable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def land_events(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stream's rows to a table of its own, and return all rows that it has so far.

    A replayed micro-batch replaces its rows. Results derived from the table don't depend on the
    sizes of micro-batches, on the order of files or on how late an event arrives.
    """
    log = AppendLog(path, stream.schema)
    run_until_caught_up(stream.writeStream.foreachBatch(log.write), checkpoint)
    return log.read(stream.sparkSession)
