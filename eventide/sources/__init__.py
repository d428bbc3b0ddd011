"""Readers, parsers and sinks: Parquet tables, raw text lines, message topics and the console."""

from eventide.sources.access_log import parse_access_log
from eventide.sources.csv_lines import CSV_KINDS, parse_csv_lines, reject_csv_lines
from eventide.sources.tables import TABLE_SCHEMAS, read_lines, read_table, read_table_stream

__all__ = [
    "CSV_KINDS",
    "TABLE_SCHEMAS",
    "parse_csv_lines",
    "read_lines",
    "read_table",
    "read_table_stream",
    "reject_csv_lines",
]
