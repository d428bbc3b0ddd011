"""Every job with an exact definition equals its DuckDB reference query on the test tables."""

from __future__ import annotations

import pytest

from eventide.plans import  marketing, payments
from tests.support import assert_same, duck


def test_app_channel_counts_equals_reference_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = marketing.app_channel_counts(spark, tables).toPandas()
    want = duck(tables).execute(marketing.APP_CHANNEL_COUNTS_SQL).df()
    assert_same(got, want)
