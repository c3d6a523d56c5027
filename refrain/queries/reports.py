"""Standard reports, computed from raw album and artist lines and written as plain text."""

from pyspark.sql import DataFrame, SparkSession

from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES, Layout
from refrain.jobs.reports import (
    REPORTS,
    parse_report_fields,
    with_raw_ids,
    write_all_reports,
    write_report,
)
from refrain.operators.summary import album_summary, artist_summary
from refrain.queries.common import resolve_output_path
from refrain.sources.readers import read_table, table_path


def distinct_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the distinct genres in the album lines."""
    return _run_report(spark, data_dir, "distinct_genres", output)


def oldest_artist_birth_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the birth year of the oldest artist."""
    return _run_report(spark, data_dir, "oldest_artist_birth_year", output)


def artists_per_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank countries by artist line count."""
    return _run_report(spark, data_dir, "artists_per_country", output)


def albums_per_artist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank artists by album line count."""
    return _run_report(spark, data_dir, "albums_per_artist", output)


def sales_per_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank genres by total sales."""
    return _run_report(spark, data_dir, "sales_per_genre", output)


def top_albums(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Report the top ``k`` albums by mean critic score."""
    return _run_report(spark, data_dir, "top_albums", output, k=k)


def top_albums_with_country(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Report the top ``k`` albums by score, with each artist's country."""
    return _run_report(spark, data_dir, "top_albums_with_country", output, k=k)


def artists_with_top_mtv_score(
    spark: SparkSession, data_dir: str, score: float = 5.0, output: str | None = None
) -> DataFrame:
    """Report the sorted stage names of artists with an album that received the top MTV score."""
    return _run_report(
        spark, data_dir, "artists_with_top_mtv_score", output, score=score
    )


def artist_mtv_average_in_country(
    spark: SparkSession,
    data_dir: str,
    country: str = "Norway",
    output: str | None = None,
) -> DataFrame:
    """Report the mean MTV score for each artist in ``country``."""
    return _run_report(
        spark, data_dir, "artist_mtv_average_in_country", output, country=country
    )


def catalog_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report approximate distinct counts of artists, albums, genres and countries, plus year ranges."""
    return _run_report(spark, data_dir, "catalog_summary", output)


def catalog_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all ten reports in one restartable run and return their line counts."""
    albums_path = table_path(data_dir, "album_lines")
    artists_path = table_path(data_dir, "artist_lines")
    return write_all_reports(
        spark, albums_path, artists_path, resolve_output_path(spark, output)
    )


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct artist IDs."""
    return _summary_metric(spark, data_dir, ARTIST_LINES, "distinct_artists")


def approx_distinct_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct album IDs."""
    return _summary_metric(spark, data_dir, ALBUM_LINES, "distinct_albums")


def approx_distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct genres."""
    return _summary_metric(spark, data_dir, ALBUM_LINES, "distinct_genres")


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct countries."""
    return _summary_metric(spark, data_dir, ARTIST_LINES, "distinct_countries")


def min_year_of_pub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest publication year."""
    return _summary_metric(spark, data_dir, ALBUM_LINES, "min_year_of_pub")


def max_year_of_pub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest publication year."""
    return _summary_metric(spark, data_dir, ALBUM_LINES, "max_year_of_pub")


def min_year_of_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest birth year."""
    return _summary_metric(spark, data_dir, ARTIST_LINES, "min_year_of_birth")


def max_year_of_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest birth year."""
    return _summary_metric(spark, data_dir, ARTIST_LINES, "max_year_of_birth")


def _run_report(
    spark: SparkSession, data_dir: str, name: str, output: str | None, **parameters
) -> DataFrame:
    lines_by_layout = {
        layout: read_table(spark, data_dir, layout.table)
        for layout in REPORTS[name].needs
    }
    return write_report(
        name, lines_by_layout, resolve_output_path(spark, output), **parameters
    )


def _summary_metric(
    spark: SparkSession, data_dir: str, layout: Layout, name: str
) -> DataFrame:
    """Select one summary metric. The optimizer prunes the unused aggregates."""
    summarize = album_summary if layout is ALBUM_LINES else artist_summary
    parsed = parse_report_fields(read_table(spark, data_dir, layout.table), layout)
    return summarize(with_raw_ids(parsed, layout)).select(name)
