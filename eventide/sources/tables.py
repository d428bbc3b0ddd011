"""Fixed schemas of the raw event tables, and batch and streaming readers for them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw tables as they are stored: epoch times are integers, text is stored as received.
TABLE_SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint, seq bigint",
    "access_log": "seq bigint, value string",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, ts bigint, seq bigint",
    "app_events": "user_id string, behavior string, channel string, ts_ms bigint",
    "login_events": "user_id bigint, ip string, event_type string, ts bigint, seq bigint",
    "order_events": "order_id bigint, event_type string, tx_id string, ts bigint, seq bigint",
    "receipts": "tx_id string, pay_channel string, ts bigint, seq bigint",
    "csv_lines": "source string, seq bigint, value string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<tables_dir>/<name>.parquet``) with its fixed schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(tables_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path's own file system has a folder there; fails if nothing is there."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(where).isDirectory()


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream with its fixed schema.

    ``<tables_dir>/<name>.parquet`` may be one file or a folder of files. A file is streamed from
    its folder with a file-name filter, because the file source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(T._parse_datatype_string(TABLE_SCHEMAS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files into a ``value`` column, one row per line."""
    return spark.read.text(path)
