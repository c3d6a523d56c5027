"""Standard catalog reports over typed album and artist DataFrames.

Input is not deduplicated by row or by id. Strings are compared without normalization and sorted by code
point. Reports that define an ordering return sorted rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.numbers import (
    average_score,
    critic_score,
    exact_sum,
    decimal_sum,
)
from refrain.plans.joins import join_balanced
from refrain.plans.ranking import number_rows, top_rows


def distinct_genres(albums: DataFrame) -> DataFrame:
    """Return the distinct non-null genres. The empty string counts as a genre."""
    return albums.select("genre").dropna().distinct()


def oldest_artist_birth_year(artists: DataFrame) -> DataFrame:
    """Return one row with the minimum birth year, or null if there is none. Outliers are not filtered."""
    return artists.agg(F.min("year_of_birth").alias("oldest_birth_year"))


def artists_per_country(artists: DataFrame) -> DataFrame:
    """Rank countries by artist row count."""
    counts = artists.groupBy("country").agg(F.count("*").alias("n_artists"))
    return number_rows(counts, [F.desc("n_artists"), "country"])


def albums_per_artist(albums: DataFrame) -> DataFrame:
    """Rank artists by album row count."""
    counts = (
        albums.dropna(subset="artist_id")
        .groupBy("artist_id")
        .agg(F.count("*").alias("n_albums"))
    )
    return number_rows(counts, [F.desc("n_albums"), "artist_id"])


def album_id_sum_per_artist(albums: DataFrame) -> DataFrame:
    """Rank artists by the exact sum of their album ids, a checksum for reconciling with older reports."""
    by_artist = albums.dropna(subset="artist_id").groupBy("artist_id")
    sums = by_artist.agg(decimal_sum("album_id").alias("album_id_sum"))
    return number_rows(sums, [F.desc("album_id_sum"), "artist_id"])


def sales_per_genre(albums: DataFrame) -> DataFrame:
    """Rank genres by exact total sales."""
    totals = albums.groupBy("genre").agg(exact_sum("num_of_sales").alias("total_sales"))
    return number_rows(totals, [F.desc("total_sales"), "genre"])


def album_average_score(albums: DataFrame) -> DataFrame:
    """Return the average of the three critic scores for each album row."""
    return albums.select("album_id", "artist_id", average_score().alias("avg_score"))


def top_albums(albums: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` album rows by average score, breaking ties by ascending album id."""
    scored = albums.select("album_id", average_score().alias("avg_score"))
    return top_rows(scored, [F.desc("avg_score"), "album_id"], k).dropna(
        subset="avg_score"
    )


def top_scored_albums(album_scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of an ``album_average_score`` result, excluding null scores."""
    order = [F.desc("avg_score"), "album_id", F.asc_nulls_last("artist_id")]
    return top_rows(album_scores, order, k).dropna(subset="avg_score")


def top_albums_with_country(
    albums: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` albums with their artist's country, one row per matching artist row.

    The limit is applied before the join, so an album with no matching artist is dropped and not replaced.
    """
    top_k = top_scored_albums(album_average_score(albums), k)
    with_country = join_balanced(
        artists.select("artist_id", "country"), top_k, "artist_id"
    )
    return with_country.select("album_id", "avg_score", "country")


def artists_with_top_mtv_score(
    albums: DataFrame, artists: DataFrame, score: float = 5.0
) -> DataFrame:
    """Return the sorted, distinct stage names of artists with an MTV score of exactly ``score``."""
    matching_ids = (
        albums.where(F.col("mtv_critic") == score).select("artist_id").distinct()
    )
    names = join_balanced(
        artists.select("artist_id", "art_name"), matching_ids, "artist_id", "left_semi"
    )
    return number_rows(names.select("art_name").distinct(), ["art_name"])


def artist_mtv_average_in_country(
    albums: DataFrame, artists: DataFrame, country: str = "Norway"
) -> DataFrame:
    """Return the average MTV score of each artist in ``country`` with an album, grouped by id, not name."""
    country_artists = (
        artists.where(F.col("country") == country)
        .groupBy("artist_id")
        .agg(F.min("art_name").alias("art_name"))
    )
    avg_scores = albums.groupBy("artist_id").agg(
        F.avg(critic_score("mtv")).alias("avg_mtv")
    )
    return country_artists.join(avg_scores, "artist_id").select(
        "artist_id", "art_name", F.lit(country).alias("country"), "avg_mtv"
    )
