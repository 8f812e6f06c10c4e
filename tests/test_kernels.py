"""Distributed kernels against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.kernels import basket_pairs, global_position, global_tiles, group_ranks


def test_global_position_equals_row_number(spark):
    rng = random.Random(3)
    data = [(rng.choice([None, 1, 2, 2, 2, 3]), i) for i in range(500)]
    df = spark.createDataFrame(data, "v int, id int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_position(df, order, partitions=7).collect()}
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_global_tiles_equal_ntile_for_every_size(spark):
    for n_rows in (0, 1, 2, 3, 4, 5, 10, 31):
        df = spark.createDataFrame([(i % 4, i) for i in range(n_rows)], "v int, id int")
        order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
        a = sorted(map(tuple, global_tiles(df, order, 3, "t").select("id", "t").collect()))
        b = sorted(map(tuple, df.select("id", F.ntile(3).over(Window.orderBy(*order)).alias("t")).collect()))
        assert a == b


def test_basket_pairs_match_brute_force(spark):
    rng = random.Random(5)
    # One large basket (all items) next to many small ones; nothing may be cut.
    rows = [(0, item) for item in range(40)] + [(b, rng.randrange(40)) for b in range(1, 300) for _ in range(4)]
    rows += [(7, None)]
    df = spark.createDataFrame(rows, "basket int, item int")
    for threshold in (1, 3):
        got = {(r["item1"], r["item2"]): r["baskets"] for r in basket_pairs(df, "basket", "item", threshold).collect()}
        baskets = {}
        for b, i in rows:
            if i is not None:
                baskets.setdefault(b, set()).add(i)
        want = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
        assert got == {p: n for p, n in want.items() if n >= threshold}


def test_basket_of_thousands_of_items(spark):
    pairs = basket_pairs(spark.range(3000).selectExpr("1 as basket", "id as item"), "basket", "item")
    assert pairs.agg(F.count("*"), F.max("baskets")).first()[:] == (3000 * 2999 // 2, 1)
    assert "flatten" not in pairs._jdf.queryExecution().toString()


def test_ranks_within_groups_equal_a_window(spark):
    rows = spark.createDataFrame([(n % 3 if n < 90 else 9, n % 7, n % 2, n) for n in range(200)], "g bigint, x bigint, y bigint, id bigint")
    window = Window.partitionBy("g").orderBy(F.desc("x"), F.desc("y"))
    want = rows.withColumn("rnk", F.rank().over(window))
    assert sorted(map(tuple, group_ranks(rows, "g", ["x", "y"], "id").select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
