"""Relations that must hold between reports on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from encore.operators import products
from encore.operators.kernels import line_revenue, sold_lines
from encore.sources.store import StoreTables

AS_OF = "2020-12-30"


@pytest.fixture(scope="module")
def s(spark):
    return StoreTables.load(spark, data_dir("sf0.01"))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_abroad_and_in_market_split_all_known_country_revenue(s):
    split = _total(products.genre_sales_abroad(s, "USA"), "genre_sales") + _total(
        products.genre_sales_in_market(s, "USA"), "genre_sales")
    lines = sold_lines(s, ["billing_country"]).filter(F.col("billing_country").isNotNull()).join(
        s.track.select("track_id", "genre_id"), "track_id").join(s.genre.select("genre_id"), "genre_id")
    assert split == _total(lines.select(line_revenue().alias("r")), "r")
