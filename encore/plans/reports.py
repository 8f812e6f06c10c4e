"""The store's standard reports, each a function of ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet`` (a ``StoreTables``
bundle may be passed in its place).  Every function loads the tables lazily and returns the report's DataFrame with the store's
standard parameters: market ``USA``, genre ``Rock``, reference date
2020-12-30 and cohort cutoff 2017-12-31.  Pass keyword arguments to change
them.  Nothing is computed until the caller runs an action or writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from encore.operators import (affinity, approx, artists, customers, geography, learned, planning, products, quality,
                              reporting_history, repurchase, retention, revenue_changes, segments)
from encore.session import scratch_table
from encore.sources.store import StoreTables

COUNTRY = "USA"
GENRE = "Rock"
AS_OF = dt.datetime(2020, 12, 30)
CUTOFF = dt.datetime(2017, 12, 31)


def _tables(spark: SparkSession, folder) -> StoreTables:
    """The tables of ``folder``; a ``StoreTables`` bundle passed instead is used as it is."""
    if isinstance(folder, StoreTables):
        return folder
    return StoreTables.load(spark, folder)


# Data quality -------------------------------------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_tables(spark, folder))


def rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.track_rows_with_nulls(_tables(spark, folder))


def billing_country_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.billing_country_mismatches(_tables(spark, folder))


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_audit(_tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, folder))


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.country_spelling_variants(_tables(spark, folder))


def invoice_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invoice_total_reconciliation(_tables(spark, folder))


def late_arrival_summary(spark: SparkSession, folder: str, threshold_days: float = 7) -> DataFrame:
    return quality.late_arrival_summary(_tables(spark, folder), threshold_days)


# Products and genres ------------------------------------------------------------------------------------------

def top_selling_tracks(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return products.top_selling_tracks(_tables(spark, folder), country)


def genre_sales_share(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return products.genre_sales_share(_tables(spark, folder), country)


def artist_genre_sales_share(spark: SparkSession, folder: str, denominator_country: str | None = COUNTRY) -> DataFrame:
    return products.artist_genre_sales_share(_tables(spark, folder), denominator_country)


def genre_sales_rank(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return products.genre_sales_rank(_tables(spark, folder), country)


def genre_sales_abroad(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return products.genre_sales_abroad(_tables(spark, folder), country)


def genre_sales_in_market(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return products.genre_sales_in_market(_tables(spark, folder), country)


def top_genres_by_country(spark: SparkSession, folder: str, exclude_country: str = COUNTRY, n: int = 2) -> DataFrame:
    return products.top_genres_by_country(_tables(spark, folder), exclude_country, n)


def genre_leadership(spark: SparkSession, folder: str, genre: str = GENRE, exclude_country: str = COUNTRY) -> DataFrame:
    return products.genre_leadership(_tables(spark, folder), genre, exclude_country)


def media_type_sales(spark: SparkSession, folder: str) -> DataFrame:
    return products.media_type_sales(_tables(spark, folder))


def top_artists_by_market(spark: SparkSession, folder: str, country: str = COUNTRY, n: int = 10) -> DataFrame:
    return products.top_artists_by_market(_tables(spark, folder), country, n)


def monthly_genre_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.monthly_genre_revenue(_tables(spark, folder))


def genre_revenue_by_media_type(spark: SparkSession, folder: str) -> DataFrame:
    return products.genre_revenue_by_media_type(_tables(spark, folder))


# Geography ----------------------------------------------------------------------------------------------------

def customers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return geography.customers_by_location(_tables(spark, folder))


def revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return geography.revenue_by_location(_tables(spark, folder))


def country_purchase_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return geography.country_purchase_behavior(_tables(spark, folder))


def country_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return geography.country_customer_spend(_tables(spark, folder))


def revenue_location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return geography.revenue_location_rollup(_tables(spark, folder))


def market_scorecard(spark: SparkSession, folder: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    return geography.market_scorecard(_tables(spark, folder), as_of, months)


def monthly_market_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return geography.monthly_market_revenue(_tables(spark, folder))


# Customers ----------------------------------------------------------------------------------------------------

def top_customers_by_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return customers.top_customers_by_country(_tables(spark, folder), n)


def top_track_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_track_per_customer(_tables(spark, folder))


def customer_purchase_profile(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return customers.customer_purchase_profile(_tables(spark, folder), as_of)


def multi_genre_customers(spark: SparkSession, folder: str, min_genres: int = 3) -> DataFrame:
    return customers.multi_genre_customers(_tables(spark, folder), min_genres)


def customer_genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_genre_preferences(_tables(spark, folder))


def customer_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_spend_trend(_tables(spark, folder))


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_intervals(_tables(spark, folder))


def customer_360(spark: SparkSession, folder: str, as_of=AS_OF, cutoff=CUTOFF) -> DataFrame:
    return customers.customer_360(_tables(spark, folder), as_of, cutoff)


# Churn, cohorts and segments ----------------------------------------------------------------------------------

def churn_rate(spark: SparkSession, folder: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    return retention.churn_rate(_tables(spark, folder), as_of, months)


def churn_by_country(spark: SparkSession, folder: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    return retention.churn_by_country(_tables(spark, folder), as_of, months)


def lapsed_customers(spark: SparkSession, folder: str, as_of=AS_OF, months: int = 3) -> DataFrame:
    return retention.lapsed_customers(_tables(spark, folder), as_of, months)


def customer_cohorts(spark: SparkSession, folder: str, cutoff=CUTOFF, min_span_days: int = 730) -> DataFrame:
    return retention.customer_cohorts(_tables(spark, folder), cutoff, min_span_days)


def cohort_comparison(spark: SparkSession, folder: str, cutoff=CUTOFF, min_span_days: int = 730) -> DataFrame:
    return retention.cohort_comparison(_tables(spark, folder), cutoff, min_span_days)


def churn_rate_sweep(spark: SparkSession, folder: str, start="2017-01-01", end="2021-01-01",
                     months: int = 6) -> DataFrame:
    return retention.churn_rate_sweep(_tables(spark, folder), start, end, months)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.monthly_cohort_retention(_tables(spark, folder))


def customer_risk_labels(spark: SparkSession, folder: str, as_of=AS_OF, inactive_days: int = 180) -> DataFrame:
    return segments.customer_risk_labels(_tables(spark, folder), as_of, inactive_days)


def risk_profile_summary(spark: SparkSession, folder: str, as_of=AS_OF, inactive_days: int = 180) -> DataFrame:
    return segments.risk_profile_summary(_tables(spark, folder), as_of, inactive_days)


def customer_value_segments(spark: SparkSession, folder: str, as_of=AS_OF, inactive_days: int = 180) -> DataFrame:
    return segments.customer_value_segments(_tables(spark, folder), as_of, inactive_days)


# Affinity and recommendation ----------------------------------------------------------------------------------

def genre_affinity(spark: SparkSession, folder: str, min_invoices: int = 1) -> DataFrame:
    return affinity.genre_affinity(_tables(spark, folder), min_invoices)


def album_affinity(spark: SparkSession, folder: str, min_invoices: int = 1) -> DataFrame:
    return affinity.album_affinity(_tables(spark, folder), min_invoices)


def artist_affinity(spark: SparkSession, folder: str, min_invoices: int = 10) -> DataFrame:
    return affinity.artist_affinity(_tables(spark, folder), min_invoices)


def unsold_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.unsold_tracks(_tables(spark, folder))


def recommend_albums(spark: SparkSession, folder: str, country: str = COUNTRY, k: int = 3) -> DataFrame:
    return affinity.recommend_albums(_tables(spark, folder), country, k)


def album_association_rules(spark: SparkSession, folder: str, min_invoices: int = 10) -> DataFrame:
    return affinity.album_association_rules(_tables(spark, folder), min_invoices)


def cross_sell_candidates(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return affinity.cross_sell_candidates(_tables(spark, folder), k)


def frequent_genre_itemsets(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    return affinity.frequent_genre_itemsets(_tables(spark, folder), min_support)


# Approximate dashboards ---------------------------------------------------------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(_tables(spark, folder))


def approx_customer_spend_percentiles(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return approx.approx_customer_spend_percentiles(_tables(spark, folder), as_of)


def approx_heavy_hitter_tracks(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    return approx.approx_heavy_hitter_tracks(_tables(spark, folder), phi, eps)


def market_basket_size_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    return approx.market_basket_size_sample(_tables(spark, folder), fraction, seed)


# Learned models -----------------------------------------------------------------------------------------------

def churn_prediction(spark: SparkSession, folder: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    return learned.churn_prediction(_tables(spark, folder), as_of, months)


def lifetime_value_prediction(spark: SparkSession, folder: str, as_of=AS_OF,
                              horizon_start=dt.datetime(2019, 12, 30)) -> DataFrame:
    return learned.lifetime_value_prediction(_tables(spark, folder), as_of, horizon_start)


def rfm_kmeans_segments(spark: SparkSession, folder: str, k: int = 4, as_of=AS_OF) -> DataFrame:
    return learned.rfm_kmeans_segments(_tables(spark, folder), k, as_of)


def album_recommendations_learned(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return learned.album_recommendations_learned(_tables(spark, folder), k)


# The store's reference report set, in its customary order.
REFERENCE_REPORTS = (
    "duplicate_keys", "rows_with_nulls", "top_selling_tracks", "customers_by_location", "revenue_by_location",
    "top_customers_by_country", "top_track_per_customer", "customer_purchase_profile", "churn_rate",
    "genre_sales_share", "artist_genre_sales_share", "multi_genre_customers", "genre_sales_rank",
    "lapsed_customers", "recommend_albums", "genre_sales_abroad", "genre_sales_in_market", "genre_leadership",
    "cohort_comparison", "genre_affinity", "album_affinity", "artist_affinity", "country_purchase_behavior",
    "churn_by_country", "risk_profile_summary", "customer_value_segments", "country_customer_spend",
)


# Planning -----------------------------------------------------------------------------------------------------

def genre_mix_comparison(spark: SparkSession, folder: str, country: str = COUNTRY) -> DataFrame:
    return planning.genre_mix_comparison(_tables(spark, folder), country)


def stopped_customer_traits(spark: SparkSession, folder: str, as_of=AS_OF, inactive_days: int = 180) -> DataFrame:
    return planning.stopped_customer_traits(_tables(spark, folder), as_of, inactive_days)


def top_artist_genres(spark: SparkSession, folder: str, country: str = COUNTRY, n: int = 10) -> DataFrame:
    return planning.top_artist_genres(_tables(spark, folder), country, n)


def composer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return planning.composer_revenue(_tables(spark, folder))


def retention_priorities(spark: SparkSession, folder: str, as_of=AS_OF, inactive_days: int = 180) -> DataFrame:
    return planning.retention_priorities(_tables(spark, folder), as_of, inactive_days)


def promotion_audience(spark: SparkSession, folder: str, country: str = COUNTRY, k: int = 3) -> DataFrame:
    return planning.promotion_audience(_tables(spark, folder), country, k)


def market_revenue_forecast(spark: SparkSession, folder: str, start=dt.datetime(2020, 7, 1), months: int = 6) -> DataFrame:
    return planning.market_revenue_forecast(_tables(spark, folder), start, months)


# History ------------------------------------------------------------------------------------------------------

def risk_label_migration(spark: SparkSession, folder: str, inactive_days: int = 180) -> DataFrame:
    return segments.risk_label_migration(_tables(spark, folder), inactive_days)


def genre_purchase_sequences(spark: SparkSession, folder: str, min_support: float = 0.05) -> DataFrame:
    return affinity.genre_purchase_sequences(_tables(spark, folder), min_support)


def active_customers_any_period(spark: SparkSession, folder: str, months=(1, 3, 12)) -> DataFrame:
    """Stores the daily summaries in the shared work folder and answers from them alone."""
    summaries = scratch_table(approx.daily_customer_sketches(_tables(spark, folder)))
    return approx.active_customers_by_period(summaries, months)


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_history.revenue_as_known(_tables(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_changes.revenue_bridge(_tables(spark, folder))


def revenue_anomalies(spark: SparkSession, folder: str, weeks: int = 25, factor: int = 8) -> DataFrame:
    return revenue_changes.revenue_anomalies(_tables(spark, folder), weeks, factor)


def customer_survival(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return repurchase.customer_survival(_tables(spark, folder), as_of)


def discount_impact(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 180) -> DataFrame:
    return repurchase.discount_impact(_tables(spark, folder), as_of, days)


def purchase_sprees(spark: SparkSession, folder: str, gap_days: int = 14) -> DataFrame:
    return repurchase.purchase_sprees(_tables(spark, folder).current_invoices(), gap_days)


# Artists ------------------------------------------------------------------------------------------------------

def similar_artists(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return artists.similar_artists(_tables(spark, folder), k)


def artist_influence(spark: SparkSession, folder: str) -> DataFrame:
    return artists.artist_influence(_tables(spark, folder))
