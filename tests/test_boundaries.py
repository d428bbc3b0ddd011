"""Edge cases on small hand-built inputs: window edges, ties, caps, login and order timing, joins."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.functions.hashing import visitor_offset
from eventide.operators import fraud, lateness, logins, orders, ranking, reconcile, visitors, windows
from eventide.operators.scan import blocked_scan, previous_in_order
from eventide.sources.access_log import parse_access_log
from eventide.sources.csv_lines import parse_csv_lines, reject_csv_lines

T0 = 1_700_006_400  # 2023-11-15 00:00:00 UTC, aligned to the hour, the day and 5 s


def utc(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.UTC).replace(tzinfo=None)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tumbling_hour_edges(spark):
    views = spark.createDataFrame([(1, T0), (2, T0 + 3599), (3, T0 + 3600)], "user_id bigint, t bigint")
    got = collect(visitors.hourly_views(views), "window_end", "cnt")
    assert got == [(utc(T0 + 3600), 2), (utc(T0 + 7200), 1)]


def test_one_view_lies_in_twelve_windows(spark):
    views = spark.createDataFrame([(7, T0)], "item_id bigint, t bigint")
    for method in ("expand", "deltas"):
        got = collect(windows.sliding_counts(views, ["item_id"], "t", 3600, 300, method=method), "e", "cnt")
        assert [e * 300 - T0 for e, _ in got] == list(range(300, 3601, 300))
        assert all(c == 1 for _, c in got)


@pytest.mark.parametrize("size,slide", [(3600, 300), (600, 5), (700, 300), (10, 4)])
def test_window_strategies_agree_with_brute_force(spark, size, slide):
    rng = random.Random(size * 31 + slide)
    data = [(rng.choice(["a", "b", None]), T0 + rng.randrange(-5000, 5000)) for _ in range(300)]
    df = spark.createDataFrame(data, "k string, t bigint")
    want: dict = {}
    for k, t in data:
        e = t // slide + 1
        while e * slide <= t + size:
            if e * slide - size <= t:
                want[(k, e)] = want.get((k, e), 0) + 1
            e += 1
    for method in ("expand", "deltas"):
        got = {(r["k"], r["e"]): r["cnt"] for r in windows.sliding_counts(df, ["k"], "t", size, slide, method=method).collect()}
        assert got == want


def test_ties_go_to_smaller_ids(spark):
    counts = spark.createDataFrame([(utc(T0), i, 4) for i in (9, 3, 7, 1, 5, 2)], "window_end timestamp, item_id bigint, cnt bigint")
    got = collect(ranking.top_n_by_count(counts, "window_end", "item_id", 5), "rank", "item_id")
    assert got == [(1, 1), (2, 2), (3, 3), (4, 5), (5, 7)]


def test_report_layout(spark):
    ranked = spark.createDataFrame(
        [(utc(T0 + 3600), 1, "/a", 5), (utc(T0 + 3600), 2, "/b c", 3)], "window_end timestamp, rank int, url string, cnt bigint"
    )
    report = ranking.ranking_report(ranked, "url").collect()[0]["report"]
    assert report == "time: 2023-11-15 01:00:00.0\nNO1: url = /a views = 5\nNO2: url = /b c views = 3\n=========="


def python_offset(user_id: int, seed: int = 61, bits: int = 29) -> int:
    h = 0
    for ch in str(user_id):
        h = (h * seed + ord(ch)) & 0xFFFFFFFF
    if h >= 2**31:
        h -= 2**32
    return h & ((1 << bits) - 1)


def test_visitor_offset_matches_32_bit_hash(spark):
    ids = [0, 11, -5, 9, 123456789, 900000000000101, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = {r["user_id"]: r["o"] for r in df.select("user_id", visitor_offset(F.col("user_id")).alias("o")).collect()}
    assert got == {i: python_offset(i) for i in ids}
    assert got[11] == 3038


def test_hashed_count_never_exceeds_exact(spark):
    views = spark.createDataFrame([(u, T0 + u) for u in range(1, 10)], "user_id bigint, t bigint")
    hashed = visitors.hourly_unique_visitors_hashed(views, bits=4).collect()[0]["uv"]
    assert hashed == len({python_offset(u, bits=4) for u in range(1, 10)})
    assert hashed <= visitors.hourly_unique_visitors(views).collect()[0]["uv"]


def test_cap_resets_at_local_midnight(spark):
    midnight_local = T0 + 16 * 3600  # 00:00 at UTC+08:00
    rows = [(1, 9, midnight_local - 40 + i, i) for i in range(4)] + [(1, 9, midnight_local + i, 10 + i) for i in range(3)]
    clicks = fraud.with_day(spark.createDataFrame(rows, "user_id bigint, ad_id bigint, t bigint, seq bigint"))
    passed = fraud.cap_clicks(clicks, max_clicks=2)
    assert passed.count() == 4
    warnings = fraud.click_blacklist(clicks, max_clicks=2)
    assert collect(warnings, "warn_seq", "clicks") == [(2, 4), (12, 3)]
    once = fraud.click_blacklist_once(warnings)
    assert collect(once, "warn_seq") == [(2,)]


def logins_df(spark, events, user=1):
    rows = [(user, kind, T0 + t, i) for i, (kind, t) in enumerate(events)]
    return spark.createDataFrame(rows, "user_id bigint, event_type string, t bigint, seq bigint")


def rel(df, *cols):
    return sorted(tuple(int(r[c].timestamp()) - T0 if isinstance(r[c], dt.datetime) else r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize(
    "events,expected",
    [
        ([("fail", 0), ("fail", 2)], [(0, 2, 2)]),
        ([("fail", 0), ("fail", 1), ("success", 2)], []),
        ([("fail", 0), ("fail", 1), ("fail", 3), ("fail", 4)], [(0, 1, 2), (3, 4, 2)]),
        ([("fail", 0), ("FAIL", 1), ("fail", 5), ("fail", 6)], [(5, 6, 2)]),
        ([("fail", 598), ("fail", 600), ("fail", 601), ("fail", 602)], [(598, 600, 2), (601, 602, 2)]),
    ],
)
def test_login_fail_bursts(spark, events, expected):
    got = logins.login_fail_bursts(logins_df(spark, events))
    assert rel(got, "first_fail_ts", "last_fail_ts", "fail_count") == expected


def test_login_fail_pairs_are_strict_and_cross_buckets(spark):
    got = logins.login_fail_pairs(logins_df(spark, [("fail", 0), ("fail", 1), ("fail", 3), ("fail", 599), ("fail", 600)]))
    assert rel(got, "first_fail_ts", "last_fail_ts") == [(0, 1), (599, 600)]


def test_login_fail_sequence(spark):
    seq = logins.login_fail_sequence
    assert rel(seq(logins_df(spark, [("fail", t) for t in (0, 1, 2, 3)])), "first_fail_ts", "last_fail_ts") == [(0, 2), (1, 3)]
    assert rel(seq(logins_df(spark, [("fail", 0), ("fail", 1), ("fail", 5)])), "first_fail_ts") == []
    assert rel(seq(logins_df(spark, [("fail", 0), ("fail", 1), ("success", 2), ("fail", 3)])), "first_fail_ts") == []
    assert rel(seq(logins_df(spark, [("fail", 597), ("fail", 599), ("fail", 601)])), "first_fail_ts", "last_fail_ts") == [(597, 601)]


def test_arrival_order_pairs_reach_back_across_blocks(spark):
    # The second failure arrives much later (seq far away) but happened earlier in time.
    rows = [(1, "fail", T0 + 10, 5), (2, "success", T0, 6), (1, "fail", T0 + 3, 5_000_000)]
    df = spark.createDataFrame(rows, "user_id bigint, event_type string, t bigint, seq bigint")
    got = logins.login_fail_pairs_arrival_order(df, block_size=1000)
    assert rel(got, "first_fail_ts", "last_fail_ts", "last_seq") == [(10, 3, 5_000_000)]


def orders_df(spark, events):
    rows = [(1, kind, T0 + t, i) for i, (kind, t) in enumerate(events)]
    return spark.createDataFrame(rows, "order_id bigint, event_type string, t bigint, seq bigint")


def test_each_order_status_has_an_output(spark, tmp_path):
    rows = [(1, "create", 0, 1), (1, "pay", 5, 2), (2, "create", 0, 3), (2, "pay", 900, 4), (3, "create", 0, 5), (4, "pay", 0, 6)]
    tagged = orders.order_status(spark.createDataFrame(rows, "order_id bigint, event_type string, t bigint, seq bigint"))
    written = orders.write_outputs(tagged, f"{tmp_path}/orders")
    assert written.columns == tagged.columns
    assert sorted(written.collect()) == sorted(tagged.collect())
    for order, status in enumerate(["paid", "paid_late", "timeout", "pay_without_create"], 1):
        assert [r["order_id"] for r in spark.read.parquet(f"{tmp_path}/orders/status={status}").collect()] == [order]
    assert orders.write_outputs(tagged.where("false"), f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("pay_at,status,late", [(899, "paid", "paid"), (900, "timeout", "paid_late")])
def test_order_limit_is_strict(spark, pay_at, status, late):
    ev = orders_df(spark, [("create", 3500), ("pay", 3500 + pay_at)])
    assert [r["status"] for r in orders.order_timeout(ev).collect()] == [status]
    assert [r["status"] for r in orders.order_status(ev).collect()] == [late]


def test_two_creates_share_one_pay(spark):
    ev = orders_df(spark, [("create", 0), ("create", 10), ("pay", 20), ("PAY", 5)])
    got = rel(orders.order_timeout(ev), "create_ts", "status", "result_ts")
    assert got == [(0, "paid", 20), (10, "paid", 20)]


def test_order_status_outcomes(spark):
    rows = [(1, "pay", T0, 0), (1, "create", T0 + 5, 1), (2, "pay", T0, 2), (3, "create", T0, 3), (4, "refund", T0, 4)]
    ev = spark.createDataFrame(rows, "order_id bigint, event_type string, t bigint, seq bigint")
    got = collect(orders.order_status(ev), "order_id", "status")
    assert got == [(1, "paid"), (2, "pay_without_create"), (3, "timeout")]


def test_interval_join_bounds_are_inclusive(spark):
    pays = spark.createDataFrame([(1, 100, "t1", T0 + 10)], "pay_seq bigint, order_id bigint, tx_id string, pay_t bigint")
    recs = spark.createDataFrame(
        [(i, "t1", "wechat", T0 + t) for i, t in enumerate((6, 7, 15, 16))] + [(9, None, "alipay", T0 + 10)],
        "receipt_seq bigint, tx_id string, pay_channel string, receipt_t bigint",
    )
    got = rel(reconcile.interval_pairs(pays, recs), "receipt_ts")
    assert got == [(7,), (15,)]
    rec = reconcile.reconcile(pays, recs)
    assert collect(rec, "status", "receipt_seq") == [
        ("matched", 1),
        ("matched", 2),
        ("unmatched_receipt", 0),
        ("unmatched_receipt", 3),
        ("unmatched_receipt", 9),
    ]


def test_late_rows_and_lateness(spark):
    reqs = spark.createDataFrame(
        [(0, T0 + 1000, "/a"), (1, T0 + 900, "/a"), (2, T0 + 300, "/a")], "seq bigint, t bigint, url string"
    ).withColumn("method", F.lit("GET"))
    marked = lateness.with_high_water_mark(reqs, "t", "seq", "hwm", block_size=2)
    lo, hi = lateness.accepted_window_range("t", "hwm", 600, 5, 1, 60)
    got = {r["seq"]: (r["lo"], r["hi"]) for r in marked.select("seq", lo.alias("lo"), hi.alias("hi")).collect()}
    lo1, hi1 = got[1]
    assert lo1 * 5 == T0 + 940 and hi1 * 5 == T0 + 1500 and hi1 - lo1 + 1 == 113
    assert got[2][0] > got[2][1]
    assert got[0][1] - got[0][0] + 1 == 120


@pytest.mark.parametrize("kind", ["max", "sum", "last"])
def test_blocked_scan_equals_window(spark, kind):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3]), i, rng.choice([None, rng.randrange(100)])) for i in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    for inclusive in (True, False):
        got = blocked_scan(
            df, "v", ["o"], F.floor(F.col("o") / 10).cast("bigint"), "r", kind=kind, partition=["k"], inclusive=inclusive, fanout=3
        )
        w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        agg = {"max": F.max("v"), "sum": F.sum("v"), "last": F.last("v", ignorenulls=True)}[kind]
        want = df.withColumn("r", agg.over(w))
        norm = (lambda x: x or 0) if kind == "sum" else (lambda x: x)
        assert collect(got, "o", "r") == [(o, norm(r)) for o, r in collect(want, "o", "r")]


def test_previous_in_order_matches_lag(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2]), i * 7, rng.randrange(50)) for i in range(200)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    got = previous_in_order(df, ["k"], "o", ["v"], block_size=16)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert collect(got, "o", "prev_v") == collect(want, "o", "prev_v")


# Lines below are made up for the test, including deliberately broken ones.
CSV_LINES = [
    ("behavior", 0, "1,2,3,pv,1700000000"),
    ("behavior", 1, "1,2,3,pv,1700000000,,"),
    ("behavior", 2, "1,2,3,pv"),
    ("behavior", 3, "1,x,3,pv,1700000000"),
    ("behavior", 4, "1, 2,3,pv,1700000000"),
    ("behavior", 5, "1,2,99999999999,pv,1700000000"),
    ("behavior", 6, "+1,-2,3,,1700000000,extra"),
    ("behavior", 7, ""),
    ("order", 8, "5,create,,1700000000"),
    ("other", 9, "1,2,3"),
]


def test_csv_parse_and_quarantine(spark):
    lines = spark.createDataFrame(CSV_LINES, "source string, seq bigint, value string")
    parsed = parse_csv_lines(lines, "behavior")
    assert collect(parsed.rows, "seq", "user_id", "item_id", "behavior") == [(0, 1, 2, "pv"), (1, 1, 2, "pv"), (6, 1, -2, "")]
    assert collect(parsed.rejects, "seq") == [(2,), (3,), (4,), (5,), (7,)]
    order = parse_csv_lines(lines, "order").rows.collect()[0]
    assert order["tx_id"] == "" and order["order_id"] == 5
    assert collect(reject_csv_lines(lines), "seq") == [(2,), (3,), (4,), (5,), (7,), (9,)]


def test_access_log_parse_and_quarantine(spark):
    # Log lines made up for the test, including broken ones.
    lines = [
        (0, "192.0.2.1 - - 14/11/2023:22:13:20 +0000 GET /a?q=ü HTTP/1.1 200 5 curl/8 (x y)"),
        (1, "192.0.2.1 u1 - 30/02/2023:22:13:20 +0000 GET /a"),
        (2, "192.0.2.1  - 14/11/2023:22:13:20 +0000 GET /a"),
        (3, ""),
        (4, "192.0.2.1 - - 14/11/2023:22:13 +0000 get /b"),
        (5, "192.0.2.1 - - 4/11/2023:22:13:20 +0000 GET /b"),
        (6, "192.0.2.1 - - 14/11/2023:22:13:20 +0000 get /b"),
        (7, "192.0.2.1 - -  14/11/2023:22:13:20 +0000 GET /b"),
    ]
    parsed = parse_access_log(spark.createDataFrame(lines, "seq bigint, value string"))
    rows = {r["seq"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [0, 2, 6]
    assert rows[0]["url"] == "/a?q=ü" and rows[0]["ts"] == utc(1700000000) and rows[6]["method"] == "get"
    assert rows[2]["user_id"] == "" and rows[2]["method"] == "GET"
    assert collect(parsed.rejects, "seq") == [(1,), (3,), (4,), (5,), (7,)]


def test_hourly_sketch_is_close(spark):
    rows = [(u % 5000, T0 + (u % 7200)) for u in range(40000)]
    views = spark.createDataFrame(rows, "user_id bigint, t bigint")
    exact = {r["window_end"]: r["uv"] for r in visitors.hourly_unique_visitors(views).collect()}
    est = {r["window_end"]: r["uv_estimate"] for r in visitors.hourly_visitors_sketch(views).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_running_visitors_never_decrease(spark):
    rows = [(i, (i * 7) % 13, T0 + (i % 3) * 1800) for i in range(60)]
    views = spark.createDataFrame(rows, "seq bigint, user_id bigint, t bigint")
    got = visitors.running_unique_visitors(views, block_size=8).toPandas().sort_values("seq")
    for _, g in got.groupby("window_end"):
        assert g["uv"].is_monotonic_increasing
    final = got.groupby("window_end")["uv"].max().sort_index().tolist()
    frame = pd.DataFrame(rows, columns=["seq", "user_id", "t"])
    exact = frame.groupby(frame["t"] // 3600)["user_id"].nunique().sort_index().tolist()
    assert final == exact


def test_line_breaks_and_extreme_numbers_are_rejected(spark):
    lines = ["1,2,3,pv,1700000000", "1,2,3,pv,1700000000\r", "1,2,3,pv,1700000000,,\r", "1,2,3,pv,-9223372036854775808", "1\n,2,3,pv,5"]
    rows = spark.createDataFrame([("behavior", i, v) for i, v in enumerate(lines)], "source string, seq long, value string")
    parsed = parse_csv_lines(rows, "behavior")
    # Fields after the last known one don't count, so the third line is whole.
    assert sorted(row.seq for row in parsed.rows.collect()) == [0, 2]
    assert sorted(row.seq for row in parsed.rejects.collect()) == [1, 3, 4]
