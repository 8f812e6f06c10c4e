"""Reports for planning: which segments to keep, what stopped customers share, and where genres, artists and writers earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.dates import as_datetime, day_span, months_before
from encore.functions.money import mean_of, percent, to_decimal
from encore.operators.affinity import recommend_albums, unsold_tracks
from encore.operators.customers import customer_purchase_profile
from encore.operators.kernels import group_ranks, line_revenue, market_lines, sold_lines
from encore.operators.products import genre_sales_abroad, genre_sales_in_market, top_artists_by_market
from encore.operators.segments import customer_risk_labels, customer_value_segments
from encore.session import scratch_table


def genre_mix_comparison(s, country: str) -> DataFrame:
    """Each genre's revenue, share and dense rank in one market beside those in all other known markets."""
    market = genre_sales_in_market(s, country).select("genre_id", "name", F.col("genre_sales").alias("market_sales"))
    abroad = genre_sales_abroad(s, country).select("genre_id", F.col("name").alias("_name"), F.col("genre_sales").alias("abroad_sales"))
    both = market.join(abroad, "genre_id", "full").select(
        "genre_id", F.coalesce("name", "_name").alias("name"),
        *(to_decimal(F.coalesce(side, F.lit(0))).alias(side) for side in ("market_sales", "abroad_sales")))
    everything = Window.partitionBy()  # one row for each genre
    share = lambda side: percent(F.col(side), F.sum(side).over(everything))
    rank = lambda side: F.dense_rank().over(Window.orderBy(F.col(side).desc())).cast("int")
    return both.select("*", share("market_sales").alias("market_share"), share("abroad_sales").alias("abroad_share"),
                       to_decimal(share("market_sales") - share("abroad_sales")).alias("share_difference"),
                       rank("market_sales").alias("market_rank"), rank("abroad_sales").alias("abroad_rank"))


def stopped_customer_traits(s, as_of, inactive_days: int = 180) -> DataFrame:
    """Mean spend, order value, purchases, basket, tenure and genres of customers who stopped buying, against active ones."""
    s = s.pinned(["invoice_id", "customer_id", "invoice_date", "total"], ["invoice_id", "track_id", "unit_price", "quantity"])
    status = F.when(F.col("days_since_last_purchase") <= inactive_days, "Active").otherwise("Inactive")
    # The profile and what customers spent on genres are read twice each, and far smaller than the feed.
    profile = scratch_table(customer_purchase_profile(s, as_of).withColumn("activity_status", status))
    tenure = s.current_invoices().groupBy("customer_id").agg(day_span(F.max("invoice_date"), F.min("invoice_date")).alias("_tenure"))
    spent = scratch_table(sold_lines(s, ["customer_id"]).join(s.track.select("track_id", "genre_id").filter("genre_id is not null"), "track_id")
                          .groupBy("customer_id", "genre_id").agg(F.sum(line_revenue()).alias("_spent")))
    genres = spent.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_genres"))
    people = (profile.join(tenure, "customer_id").join(genres, "customer_id", "left")
              .withColumn("_genres", F.coalesce("_genres", F.lit(0))))
    means = people.groupBy("activity_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), mean_of(F.col("total_spent")).alias("mean_total_spent"),
        mean_of(F.col("avg_order_value")).alias("mean_order_value"), mean_of(F.col("total_purchases"), scale=0).alias("mean_purchases"),
        mean_of(F.col("average_basket_size")).alias("mean_basket_size"), mean_of(F.col("_tenure"), scale=0).alias("mean_tenure_days"),
        mean_of(F.col("_genres"), scale=0).alias("mean_genres"))
    by_genre = (spent.join(profile.select("customer_id", "activity_status"), "customer_id").groupBy("activity_status", "genre_id")
                .agg(F.sum("_spent").alias("_spent")).join(s.genre.select("genre_id", F.col("name").alias("top_genre")), "genre_id"))
    best = by_genre.groupBy("activity_status").agg(
        F.max_by("top_genre", F.struct("_spent", -F.col("genre_id"))).alias("top_genre"))  # nulls come before any sum
    return means.join(best, "activity_status", "left")


def top_artist_genres(s, country: str, n: int = 10) -> DataFrame:
    """The leading genres, by revenue in one market, of that market's top artists; ties for the lead all appear."""
    top = top_artists_by_market(s, country, n)
    per_track = market_lines(s, country).groupBy("track_id").agg(F.sum(line_revenue()).alias("_revenue"))
    sold = (per_track.join(s.track.select("track_id", "album_id", "genre_id"), "track_id")
            .join(s.album.select("album_id", "artist_id"), "album_id")
            .join(s.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
            .groupBy("artist_id", "genre_id", "genre_name").agg(to_decimal(F.sum("_revenue")).alias("genre_rev")))
    place = F.rank().over(Window.partitionBy("artist_id").orderBy(F.col("genre_rev").desc_nulls_last()))
    leading = sold.withColumn("_place", place).filter("_place = 1")
    return top.join(leading, "artist_id", "left").select(
        "artist_id", "artist_name", "total_rev", "rnk", "genre_id", "genre_name", "genre_rev")


def composer_revenue(s) -> DataFrame:
    """Line revenue credited to the composers of the tracks sold, in equal parts between those of a track."""
    per_track = s.current_lines().groupBy("track_id").agg(F.sum(line_revenue()).alias("_revenue"))
    names = F.transform(F.split("composer", "[/,]"), lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""))
    tracks = s.track.select("track_id", F.array_distinct(F.filter(names, lambda name: name != "")).alias("_names"))
    part = F.col("_revenue").cast("double") / F.size("_names")
    return (per_track.join(tracks, "track_id").select("track_id", part.alias("_part"), F.explode("_names").alias("composer"))
            .groupBy("composer").agg(F.count(F.lit(1)).cast("bigint").alias("tracks_sold"), F.sum("_part").alias("revenue")))


def retention_priorities(s, as_of, inactive_days: int = 180) -> DataFrame:
    """Customers and spend in each combination of value segment and risk label, to see which to retain first."""
    key = ["customer_id", "billing_country"]
    value = customer_value_segments(s, as_of, inactive_days).select(*key, "cust_segment", "total_spent").alias("v")
    risk = customer_risk_labels(s, as_of, inactive_days).select(*key, "risk_profiling").alias("r")
    same = F.expr("v.customer_id = r.customer_id and v.billing_country <=> r.billing_country")
    groups = value.join(risk, same).groupBy("cust_segment", "risk_profiling").agg(
        F.count_distinct("v.customer_id").alias("n_customers"), to_decimal(F.sum("total_spent")).alias("total_spent"))
    everything = F.sum("total_spent").over(Window.partitionBy())  # at most fifteen rows
    return groups.withColumn("revenue_share", percent(F.col("total_spent"), everything))


def promotion_audience(s, country: str, k: int = 3) -> DataFrame:
    """For each album chosen for promotion, the market's customers with an address who bought its artist or genre before."""
    genre = (unsold_tracks(s).filter("genre_id is not null").groupBy("album_id", "genre_id").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("album_id").agg((-F.max(F.struct("_n", (-F.col("genre_id")).alias("g")))["g"]).alias("genre_id")))
    albums = (recommend_albums(s, country, k).join(s.album.select("album_id", "artist_id"), "album_id")
              .join(genre, "album_id").select("album_id", "album_title", "artist_id", "genre_id"))
    spent = (market_lines(s, country, invoice_cols=["customer_id"]).join(s.track.select("track_id", "album_id", "genre_id"), "track_id")
             .join(s.album.select("album_id", "artist_id"), "album_id", "left")
             .groupBy("customer_id", "artist_id", "genre_id").agg(F.sum(F.coalesce(line_revenue(), F.lit(0))).alias("_spent")))
    sides = [albums.select("album_id", "album_title", column).join(spent.select("customer_id", column, "_spent"), column)
             .select("album_id", "album_title", "customer_id", *(F.col("_spent").alias(name) if name == own else F.lit(0).alias(name)
                                                                 for name in ("artist_spend", "genre_spend")))
             for column, own in (("artist_id", "artist_spend"), ("genre_id", "genre_spend"))]
    both = sides[0].unionByName(sides[1]).groupBy("album_id", "album_title", "customer_id").agg(
        *(to_decimal(F.sum(name)).alias(name) for name in ("artist_spend", "genre_spend")))
    reachable = s.customer.select("customer_id", "email").filter(F.col("email").rlike(r"\S"))
    audience = both.filter("artist_spend > 0 or genre_spend > 0").join(reachable, "customer_id")
    # A few albums share all customers of the market, so no task may rank an album alone.
    return group_ranks(audience, "album_id", ["artist_spend", "genre_spend"], "customer_id").select(
        "album_id", "album_title", "customer_id", "email", "artist_spend", "genre_spend", "rnk")


def market_revenue_forecast(s, start, months: int = 6) -> DataFrame:
    """Expected header revenue of each market for the months from ``start``, from invoices dated before it.

    The forecast is the market's mean monthly revenue over the last year, moved half of the way to what it was in the
    same month of that year: a single month is mostly chance, but a season repeats.
    """
    start = as_datetime(start)
    past = s.current_invoices().filter((F.col("invoice_date") < F.lit(start)) & F.col("billing_country").isNotNull())
    year = F.when(F.col("invoice_date") >= F.lit(months_before(start, 12)), F.coalesce("total", F.lit(0)).cast("double")).otherwise(0.0)
    one = lambda n: F.sum(F.when((F.col("invoice_date") >= F.lit(months_before(start, 12 - n)))
                                 & (F.col("invoice_date") < F.lit(months_before(start, 11 - n))), year).otherwise(0.0))
    markets = past.groupBy("billing_country").agg((F.sum(year) / 12).alias("_mean"), F.array(*(one(n) for n in range(months))).alias("_same"))
    first = F.array(*(F.lit(months_before(start, -n)) for n in range(months)))
    return markets.select("billing_country", "_mean", F.explode(F.arrays_zip(first.alias("month"), F.col("_same").alias("same"))).alias("_m")).select(
        "billing_country", F.col("_m.month").alias("revenue_month"),
        F.greatest((F.col("_mean") + F.col("_m.same")) / 2, F.lit(0.0)).alias("predicted_revenue"))
