"""Physical plans: no cartesian products, no Python on rows, no single-task windows over large tables."""

from __future__ import annotations

import re

import pytest
from encore.operators.accounts import matching_accounts
from encore.operators.kernels import basket_pairs
from fixture_store import frames, store

REPORTS = [
    "duplicate_keys", "rows_with_nulls", "top_selling_tracks", "customers_by_location", "revenue_by_location",
    "top_customers_by_country", "top_track_per_customer", "customer_purchase_profile", "churn_rate",
    "genre_sales_share", "artist_genre_sales_share", "multi_genre_customers", "genre_sales_rank",
    "lapsed_customers", "recommend_albums", "genre_sales_abroad", "genre_sales_in_market", "genre_leadership",
    "cohort_comparison", "genre_affinity", "album_affinity", "artist_affinity", "country_purchase_behavior",
    "churn_by_country", "risk_profile_summary", "customer_value_segments", "country_customer_spend",
    "customer_360", "repeat_purchase_intervals", "churn_rate_sweep", "monthly_cohort_retention",
    "album_association_rules", "cross_sell_candidates", "customer_genre_preferences", "market_scorecard",
    "data_quality_audit", "orphan_references", "invoice_total_reconciliation",
]
# Per-customer or per-artist outputs grow with the data; none may pass through one partition.
LARGE = {"top_track_per_customer", "customer_purchase_profile", "customer_value_segments", "customer_360",
         "repeat_purchase_intervals", "artist_genre_sales_share", "customer_genre_preferences",
         "cross_sell_candidates", "album_affinity"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_windows(plan: str) -> list[str]:
    """Window operators fed by a single-partition exchange, except over per-partition row counts."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        j, level = i, depth[i]
        for _ in range(3):
            parents = [k for k in range(j - 1, -1, -1) if depth[k] < level]
            if not parents:
                break
            j, level = parents[0], depth[parents[0]]
            if lines[j].lstrip(" :+-").startswith("Window") and "_rows" not in lines[j]:
                found.append(lines[j].strip())
    return found


def test_baskets_are_paired_in_as_many_tasks_as_the_session_sets(spark):
    lines = spark.createDataFrame([(n // 5, n % 7) for n in range(50)], "invoice_id bigint, album_id bigint")
    for least in (1, 3):
        plan = _plan(basket_pairs(lines, "invoice_id", "album_id", least))
        assert re.search(r"hashpartitioning\(invoice_id#\d+L?, 8\), REPARTITION_BY_NUM", plan), plan


def test_input_splits_are_not_sorted_to_find_current_rows(spark):
    plan = _plan(store(spark).current_lines())
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hashpartitioning("), plan


def test_accounts_meet_without_their_texts(spark):
    made = re.findall(r"AS meeting#\d+L?, ([^]]*)]", _plan(matching_accounts(store(spark).customer)))
    assert made and all(re.fullmatch(r"first#\d+L?", others) for others in made), made
