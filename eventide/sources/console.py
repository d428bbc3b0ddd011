"""Console output for watching a job: labelled streams or batch tables printed to stdout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Prefix rows with a ``label`` column naming the output they belong to."""
    return df.select(F.lit(label).alias("label"), "*")


def print_table(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    """Print the first rows of a batch result, optionally labelled."""
    (labelled(df, label) if label else df).show(rows, truncate=False)


def print_stream(
    df: DataFrame, label: str | None = None, output_mode: str = "append", rows: int = 20, to_the_end: bool = False
) -> StreamingQuery:
    """Start printing the first rows of each micro-batch. With ``to_the_end`` it stops when it has caught up."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(lambda batch, _: print_table(batch, label, rows))
    return (writer.trigger(availableNow=True) if to_the_end else writer).start()


def print_streams(outputs: Mapping[str, DataFrame], output_mode: str = "append", rows: int = 20) -> None:
    """Print several outputs of one job, each with its label, until all have caught up.

    If one fails, the others are stopped and its error is raised.
    """
    running = []
    try:
        for label, df in outputs.items():
            running.append(print_stream(df, label, output_mode, rows, to_the_end=True))
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()
