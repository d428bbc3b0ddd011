"""Burst detection equals a direct, row-by-row reading of the rules on whole tables and random data."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import logins
from eventide.plans.logins import login_events


def bursts_by_hand(events: pd.DataFrame, within: int = 2, min_fails: int = 2) -> list[tuple]:
    """Walk each user's events in (t, seq) order with one open burst at a time."""
    out = []
    for user, evs in events.sort_values(["user_id", "t", "seq"]).groupby("user_id", sort=False):
        burst = None
        for kind, t in zip(evs["event_type"], evs["t"]):
            if burst is not None and t > burst[0] + within:
                if burst[2] >= min_fails:
                    out.append((user, burst[0], burst[1], burst[2]))
                burst = None
            if kind == "fail":
                burst = [t, t, 1] if burst is None else [burst[0], t, burst[2] + 1]
            elif burst is not None:
                burst = None
        if burst is not None and burst[2] >= min_fails:
            out.append((user, burst[0], burst[1], burst[2]))
    return sorted(out)


def spark_bursts(df) -> list[tuple]:
    got = logins.login_fail_bursts(df).select(
        "user_id", F.unix_seconds("first_fail_ts").alias("f"), F.unix_seconds("last_fail_ts").alias("l"), "fail_count"
    )
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bursts_on_tables(spark, data_root, folder):
    df = login_events(spark, f"{data_root}/{folder}")
    assert spark_bursts(df) == bursts_by_hand(df.toPandas())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bursts_on_dense_random_attempts(spark, seed):
    rng = random.Random(seed)
    rows, t = [], 1_700_006_000
    for i in range(600):
        t += rng.choice([0, 0, 1, 1, 2, 3])
        rows.append((rng.choice([1, 1, 2]), rng.choice(["fail"] * 4 + ["success", "FAIL", None]), t, i))
    pdf = pd.DataFrame(rows, columns=["user_id", "event_type", "t", "seq"])
    df = spark.createDataFrame(pdf, "user_id bigint, event_type string, t bigint, seq bigint")
    assert spark_bursts(df) == bursts_by_hand(pdf)


@pytest.mark.parametrize("bucket_seconds", [4, 600])
def test_a_long_attack_is_followed_across_blocks(spark, bucket_seconds):
    rng = random.Random(8)
    rows, t = [], 1_700_006_000
    for i in range(900):
        t += rng.choice([0, 1, 1, 1, 2])
        rows.append((1, "fail" if i % 400 else "success", t, i))
    pdf = pd.DataFrame(rows, columns=["user_id", "event_type", "t", "seq"])
    df = spark.createDataFrame(pdf, "user_id bigint, event_type string, t bigint, seq bigint")
    got = logins.login_fail_bursts(df, bucket_seconds=bucket_seconds)
    times = got.select("user_id", F.unix_seconds("first_fail_ts"), F.unix_seconds("last_fail_ts"), "fail_count")
    assert sorted(map(tuple, times.collect())) == bursts_by_hand(pdf)
