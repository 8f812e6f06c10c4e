"""Product, genre and artist sales.

Line revenue (unit price times quantity of current lines) is aggregated per
``track_id`` first, so the catalog joins see one row per sold track instead
of one per line, and a hit track is combined map-side before any shuffle.
Catalog joins are inner: a line whose track lacks the album, artist or genre
a report joins is dropped from that report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.dates import month_start
from encore.functions.money import percent, to_decimal
from encore.operators.kernels import (global_position, header_revenue, line_revenue, market_lines,
                                      sold_lines, top_n_per_group)


def _track_sales(lines: DataFrame) -> DataFrame:
    """Per track: summed line revenue and units."""
    return lines.groupBy("track_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("quantity").alias("units"),
    )


def _with_catalog(sales: DataFrame, s, album: bool = False, artist: bool = False,
                  genre: bool = False) -> DataFrame:
    """Join per-track sales to their track and, optionally, album, artist and genre (all inner)."""
    df = sales.join(s.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id",
                                   "media_type_id", F.col("unit_price").alias("list_price")), "track_id")
    if album or artist:
        df = df.join(s.album.select("album_id", "title", "artist_id"), "album_id")
    if artist:
        df = df.join(s.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    if genre:
        df = df.join(s.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    return df


def top_selling_tracks(s, country: str) -> DataFrame:
    """Revenue and units per track sold in one market, with the track's artist and genre.

    Ordered by revenue, then units, both descending; no limit.
    """
    sales = _track_sales(market_lines(s, country))
    df = _with_catalog(sales, s, artist=True, genre=True)
    return df.select(
        "track_id",
        F.col("track_name").alias("track"),
        to_decimal(F.col("revenue")).alias("total_rev"),
        F.col("units").cast("bigint").alias("number_of_tracks"),
        F.col("artist_name").alias("artist"),
        F.col("genre_name").alias("genrename"),
    ).orderBy(F.col("total_rev").desc(), F.col("number_of_tracks").desc())


def genre_sales_share(s, country: str) -> DataFrame:
    """Each genre's line revenue in one market as a percentage of that market's header revenue.

    Lines must reach their track, genre, album and artist.  The denominator
    is the sum of invoice totals, so the shares need not add up to 100.
    """
    sales = _with_catalog(_track_sales(market_lines(s, country)), s, artist=True, genre=True)
    per_genre = sales.groupBy("genre_id", "genre_name").agg(F.sum("revenue").alias("total_sales"))
    return per_genre.select(
        "genre_id",
        F.col("genre_name").alias("name"),
        to_decimal(F.col("total_sales")).alias("total_sales"),
        percent(F.col("total_sales"), header_revenue(s, country)).alias("percentage"),
    ).orderBy(F.col("total_sales").desc())


def artist_genre_sales_share(s, denominator_country: str | None) -> DataFrame:
    """Worldwide revenue per artist and genre, its global position and a share of one market.

    The percentage divides world revenue by the header revenue of
    ``denominator_country``; ``None`` divides by the world's header revenue.
    """
    sales = _with_catalog(_track_sales(sold_lines(s)), s, artist=True, genre=True)
    per_pair = sales.groupBy("artist_id", "artist_name", "genre_id", "genre_name").agg(
        F.sum("revenue").alias("total_rev"))
    if denominator_country is None:
        denominator = s.current_invoices().agg(F.sum("total")).scalar()
    else:
        denominator = header_revenue(s, denominator_country)
    ranked = global_position(
        per_pair, [F.col("total_rev").desc_nulls_last(), F.col("artist_id").asc(), F.col("genre_id").asc()],
        "rnk")
    return ranked.select(
        "artist_id", "artist_name", "genre_id", "genre_name",
        to_decimal(F.col("total_rev")).alias("total_rev"),
        F.col("rnk").cast("int").alias("rnk"),
        percent(F.col("total_rev"), denominator).alias("percentage"),
    ).orderBy("rnk")


def _genre_sales(s, country: str | None = None, abroad: str | None = None) -> DataFrame:
    sales = _with_catalog(_track_sales(market_lines(s, country, abroad)), s, genre=True)
    return sales.groupBy("genre_id", "genre_name").agg(to_decimal(F.sum("revenue")).alias("genre_sales"))


def genre_sales_rank(s, country: str) -> DataFrame:
    """Dense rank of genres by line revenue in one market (no album or artist needed)."""
    from pyspark.sql import Window

    df = _genre_sales(s, country)
    return df.select(
        "genre_id", F.col("genre_name").alias("name"), "genre_sales",
        F.dense_rank().over(Window.orderBy(F.col("genre_sales").desc())).cast("int").alias("rnk"),
    )


def genre_sales_abroad(s, country: str) -> DataFrame:
    """Line revenue per genre over invoices billed in a known country other than ``country``."""
    return _genre_sales(s, abroad=country).select(
        "genre_id", F.col("genre_name").alias("name"), "genre_sales").orderBy(F.col("genre_sales").desc())


def genre_sales_in_market(s, country: str) -> DataFrame:
    """Line revenue per genre over invoices billed exactly in ``country``."""
    return _genre_sales(s, country).select(
        "genre_id", F.col("genre_name").alias("name"), "genre_sales").orderBy(F.col("genre_sales").desc())


def top_genres_by_country(s, exclude_country: str, n: int = 2) -> DataFrame:
    """The ``n`` best-selling genre names of every market except one, ties kept (dense rank)."""
    lines = market_lines(s, abroad=exclude_country, invoice_cols=["billing_country"])
    per_track = lines.groupBy("billing_country", "track_id").agg(F.sum(line_revenue()).alias("revenue"))
    named = _with_catalog(per_track, s, genre=True)
    per_genre = named.groupBy("billing_country", "genre_name").agg(
        to_decimal(F.sum("revenue")).alias("genre_sales_country"))
    ranked = top_n_per_group(per_genre, ["billing_country"], [F.col("genre_sales_country").desc()], n,
                             F.dense_rank)
    return ranked.select("billing_country", "genre_name", "genre_sales_country",
                         F.col("rnk").cast("int").alias("rnk"))


def genre_leadership(s, genre: str, exclude_country: str) -> DataFrame:
    """In how many foreign markets ``genre`` ranks first (ties count), out of how many markets."""
    top = top_genres_by_country(s, exclude_country, 2)
    leads = (F.col("genre_name") == F.lit(genre)) & (F.col("rnk") == 1)
    return top.agg(
        F.count_distinct(F.when(leads, F.col("billing_country"))).alias("countries_with_genre_first"),
        F.count_distinct("billing_country").alias("total_countries"),
    ).select(F.col("countries_with_genre_first").cast("bigint"), F.col("total_countries").cast("bigint"))


def media_type_sales(s) -> DataFrame:
    """Revenue, units and distinct tracks sold per media type across all markets."""
    sales = _track_sales(s.current_lines()).join(s.track.select("track_id", "media_type_id"), "track_id")
    per_type = sales.groupBy("media_type_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("tracks_sold"))
    return per_type.join(s.media_type.select("media_type_id", "name"), "media_type_id").select(
        "media_type_id", "name", to_decimal(F.col("revenue")).alias("revenue"),
        F.col("units").cast("bigint"), F.col("tracks_sold").cast("bigint"),
    ).orderBy(F.col("revenue").desc())


def top_artists_by_market(s, country: str, n: int = 10) -> DataFrame:
    """The highest-revenue artists in one market, standard rank, ties kept."""
    sales = _with_catalog(_track_sales(market_lines(s, country)), s, artist=True)
    per_artist = sales.groupBy("artist_id", "artist_name").agg(to_decimal(F.sum("revenue")).alias("total_rev"))
    ranked = top_n_per_group(per_artist, [], [F.col("total_rev").desc_nulls_last()], n)
    return ranked.select("artist_id", "artist_name", "total_rev", F.col("rnk").cast("int"))


def monthly_genre_revenue(s) -> DataFrame:
    """Line revenue, units and invoices per calendar month of purchase and genre."""
    lines = sold_lines(s, ["invoice_date"]).withColumn("month", month_start(F.col("invoice_date")))
    tagged = lines.join(s.track.select("track_id", "genre_id"), "track_id")
    per_invoice = tagged.groupBy("month", "genre_id", "invoice_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    per_month = per_invoice.groupBy("month", "genre_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("invoices"))
    return per_month.join(s.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id").select(
        "month", "genre_id", "genre_name", to_decimal(F.col("revenue")).alias("revenue"),
        F.col("units").cast("bigint"), F.col("invoices").cast("bigint"))


def genre_revenue_by_media_type(s) -> DataFrame:
    """Line revenue and units per billing country, genre and media type: which formats each market buys.

    Lines need their current invoice, track, genre and media type.  Revenue is
    summed per (country, track) first, so the catalog joins see one row per
    sold track and market.
    """
    lines = sold_lines(s, ["billing_country"])
    per_track = lines.groupBy("billing_country", "track_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    tagged = _with_catalog(per_track, s, genre=True).join(
        s.media_type.select("media_type_id", F.col("name").alias("media_type_name")), "media_type_id")
    grouped = tagged.groupBy("billing_country", "genre_id", "genre_name", "media_type_id", "media_type_name").agg(
        to_decimal(F.sum("revenue")).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    return grouped
