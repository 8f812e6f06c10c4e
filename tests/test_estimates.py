"""Approximate and learned queries against their stated error bounds, on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from encore.operators import  planning
from encore.sources.store import StoreTables
from fixture_store import frames

AS_OF = dt.datetime(2020, 12, 30)


@pytest.fixture(scope="module")
def s(spark):
    return StoreTables.load(spark, data_dir("sf0.01"))


def _auc(score, label):
    ranks = pd.Series(score).rank().values
    pos = label == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, scale):
    s = StoreTables.load(spark, data_dir(scale))
    start = dt.datetime(2020, 7, 1)
    got = planning.market_revenue_forecast(s, start).toPandas()
    month = F.date_trunc("month", "invoice_date").cast("timestamp_ntz")
    true = s.current_invoices().groupBy("billing_country", month.alias("revenue_month")).agg(F.sum("total").cast("double").alias("y")).toPandas()
    true = {(r.billing_country, r.revenue_month): r.y for r in true.itertuples() if r.y == r.y}
    at = lambda r, year: true.get((r.billing_country, r.revenue_month.replace(year=year)), 0.0)
    rows = list(got.itertuples())
    assert len(rows) % 6 == 0 and {r.revenue_month.month for r in rows} == {7, 8, 9, 10, 11, 12} and got.predicted_revenue.min() >= 0
    error = sum(abs(r.predicted_revenue - at(r, 2020)) for r in rows)
    assert error <= sum(abs(at(r, 2019) - at(r, 2020)) for r in rows)
