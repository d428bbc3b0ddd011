"""Streams printed to the console."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.sources.console import print_streams
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming.clickstream import console_report


def test_labelled_outputs_are_printed(spark, data_root, capsys):
    tables = f"{data_root}/odd"
    found = {row.label: row.events for row in console_report(spark, tables, rows=3).collect()}
    printed = capsys.readouterr().out
    assert printed.count("|views") == 3 and printed.count("|purchases") == 3
    events = read_table(spark, tables, "user_behavior")
    assert found == {"views": events.where("behavior = 'pv'").count(), "purchases": events.where("behavior = 'buy'").count()}


def test_a_failing_output_stops_the_others(spark, data_root):
    stream = read_table_stream(spark, f"{data_root}/odd", "user_behavior")
    broken = stream.select(F.raise_error(F.lit("made to fail")).alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        print_streams({"good": stream, "broken": broken})
    assert not spark.streams.active
