"""Web-server access-log lines: typed parsing with a quarantine of bad lines.

A line is split at every single space, with no quoting, so two spaces give an empty field. Field 0
is the client address, 1 the user, 3 the time as ``dd/MM/yyyy:HH:mm:ss`` in UTC, 5 the method and
6 the URL. Fields 2, 4 and any after 6 are ignored. Text fields are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.csv_lines import Parsed

# The time field: two-digit day, month, hour, minute and second and a four-digit year.
LOG_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ssX"
MIN_FIELDS = 7


def log_time(field: Column) -> Column:
    """Strictly parse the log time as UTC; null unless it is a real calendar date and time."""
    parsed = F.try_to_timestamp(F.concat(field, F.lit("Z")), F.lit(LOG_TIME_FORMAT))
    return F.when(field.rlike(LOG_TIME_PATTERN), parsed)


def parse_access_log(lines: DataFrame) -> Parsed:
    """Parse ``(seq, value)`` log lines into ``seq, ip, user_id, ts, method, url``.

    Invalid lines, empty ones included, go to ``rejects`` unchanged with their ``seq``.
    """
    df = lines.withColumn("_f", F.split(F.col("value"), " ", -1))
    df = df.withColumn("_ts", F.when(F.size("_f") >= MIN_FIELDS, log_time(F.get(F.col("_f"), 3))))
    valid = F.col("_ts").isNotNull()
    rows = df.filter(valid).select(
        "seq",
        F.get(F.col("_f"), 0).alias("ip"),
        F.get(F.col("_f"), 1).alias("user_id"),
        F.col("_ts").alias("ts"),
        F.get(F.col("_f"), 5).alias("method"),
        F.get(F.col("_f"), 6).alias("url"),
    )
    rejects = df.filter(~valid).select("seq", "value")
    return Parsed(rows, rejects)
