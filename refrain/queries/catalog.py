"""Analytical queries over the albums and artists tables."""

from pyspark.sql import DataFrame, SparkSession

from refrain.operators import artists, genres, reports, summary
from refrain.queries.common import resolve_output_path
from refrain.sources.readers import read_table
from refrain.sources.writers import write_table


def album_id_sum_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by the sum of their album IDs, for comparison with legacy reports."""
    return reports.album_id_sum_per_artist(read_table(spark, data_dir, "albums"))


def album_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album with the mean of its three critic scores."""
    return reports.album_average_score(read_table(spark, data_dir, "albums"))


def catalog_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of artists, albums, genres and countries, plus year ranges."""
    return summary.catalog_summary(*_read_catalog(spark, data_dir), exact=True)


def catalog_summary_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact catalog summary for each country."""
    return summary.catalog_summary_per_country(*_read_catalog(spark, data_dir))


def albums_with_artists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table of all albums with their mean score, artist name and artist country."""
    return write_table(
        artists.albums_with_artists(*_read_catalog(spark, data_dir)),
        resolve_output_path(spark, output),
    )


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize albums, sales, years and critic scores in one row per artist."""
    return artists.artist_scorecard(*_read_catalog(spark, data_dir))


def artist_mtv_ranking_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the artists of each country by mean MTV score."""
    return artists.artist_mtv_ranking(*_read_catalog(spark, data_dir))


def top_selling_artists_per_country(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` artists by sales in each country."""
    return artists.top_selling_artists_per_country(*_read_catalog(spark, data_dir), k)


def recommend_artists(
    spark: SparkSession, data_dir: str, artist_id: int = 2, k: int = 10
) -> DataFrame:
    """Return the ``k`` artists most similar to ``artist_id``, based on their releases by genre and year."""
    return artists.recommend_artists(*_read_catalog(spark, data_dir), artist_id, k)


def top_albums_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` albums by score in each genre."""
    return genres.top_albums_per_genre(read_table(spark, data_dir, "albums"), k)


def sales_per_country_and_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate album counts and sales by country and genre, with subtotals and a grand total."""
    return genres.sales_per_country_and_genre(*_read_catalog(spark, data_dir))


def genre_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's annual sales, share of the annual total and year-over-year change."""
    return genres.genre_sales_by_year(read_table(spark, data_dir, "albums"))


def critic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three critics for each genre."""
    return genres.critic_agreement(read_table(spark, data_dir, "albums"))


def approx_artists_per_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct artist counts by genre and year, by genre and overall."""
    return genres.approx_artists_per_genre_and_year(
        read_table(spark, data_dir, "albums")
    )


def approx_sales_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate album sales quantiles for each genre."""
    return genres.approx_sales_quantiles_per_genre(
        read_table(spark, data_dir, "albums")
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "albums"), read_table(spark, data_dir, "artists")
