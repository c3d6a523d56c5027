"""Catalog summary statistics: year ranges and distinct counts of artists, albums, genres and countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.sketches import estimate_distinct
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure

SUMMARY_COLUMNS = (
    "distinct_artists",
    "distinct_albums",
    "distinct_genres",
    "distinct_countries",
    "min_year_of_pub",
    "max_year_of_pub",
    "min_year_of_birth",
    "max_year_of_birth",
)


def album_summary(albums: DataFrame, exact: bool = False) -> DataFrame:
    """Return one row with album and genre counts (approximate unless ``exact``) and the publication year range."""
    count_distinct = F.count_distinct if exact else estimate_distinct
    return albums.agg(
        count_distinct("album_id").alias("distinct_albums"),
        count_distinct("genre").alias("distinct_genres"),
        F.min("year_of_pub").alias("min_year_of_pub"),
        F.max("year_of_pub").alias("max_year_of_pub"),
    )


def artist_summary(artists: DataFrame, exact: bool = False) -> DataFrame:
    """Return one row with artist and country counts (approximate unless ``exact``) and the birth year range."""
    count_distinct = F.count_distinct if exact else estimate_distinct
    return artists.agg(
        count_distinct("artist_id").alias("distinct_artists"),
        count_distinct("country").alias("distinct_countries"),
        F.min("year_of_birth").alias("min_year_of_birth"),
        F.max("year_of_birth").alias("max_year_of_birth"),
    )


def catalog_summary(
    albums: DataFrame, artists: DataFrame, exact: bool = False
) -> DataFrame:
    """Combine the album and artist summaries into one row, scanning each table once."""
    summaries = album_summary(albums, exact).unionByName(
        artist_summary(artists, exact), allowMissingColumns=True
    )
    return summaries.agg(*[F.max(name).alias(name) for name in SUMMARY_COLUMNS])


def catalog_summary_per_country(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Return an exact summary per country. An artist listed under several countries counts in each."""
    artist_countries = measure(
        artists.dropna(subset="country")
        .groupBy("country", "artist_id")
        .agg(
            F.min("year_of_birth").alias("earliest"),
            F.max("year_of_birth").alias("latest"),
        )
    )
    artist_stats = artist_countries.rows.groupBy("country").agg(
        F.count("*").alias("n_artists"),
        F.min("earliest").alias("min_year_of_birth"),
        F.max("latest").alias("max_year_of_birth"),
    )
    album_stats = (
        join_balanced(
            albums.select("artist_id", "album_id", "genre", "year_of_pub"),
            artist_countries,
            "artist_id",
        )
        .groupBy("country")
        .agg(
            F.count_distinct("album_id").alias("n_albums"),
            F.count_distinct("genre").alias("n_genres"),
            F.min("year_of_pub").alias("min_year_of_pub"),
            F.max("year_of_pub").alias("max_year_of_pub"),
        )
    )
    return (
        artist_stats.join(album_stats, "country", "left")
        .fillna(0, ["n_albums", "n_genres"])
        .select("country", "n_artists", "n_albums", "n_genres", *SUMMARY_COLUMNS[4:])
    )
