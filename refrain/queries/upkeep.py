"""Load, validate, merge and export tables."""

from pyspark.sql import DataFrame, SparkSession

from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES, TWEET_LINES, Layout
from refrain.jobs.merges import (
    merge_word_counts,
    store_records,
    store_word_counts,
    upsert_records,
)
from refrain.jobs.refresh import refresh_catalog, initialize_catalog
from refrain.jobs.transfers import export_text, load_table, validate_lines
from refrain.operators import integrity
from refrain.queries.common import resolve_output_path, read_stored_tweets
from refrain.sources.readers import read_table
from refrain.sources.store import TableStore


def read_albums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw album lines into a typed table, quarantining malformed lines."""
    return _load(spark, data_dir, ALBUM_LINES, output)


def read_artists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw artist lines into a typed table, quarantining malformed lines."""
    return _load(spark, data_dir, ARTIST_LINES, output)


def read_tweets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw tweet lines into a table of user and text, quarantining lines without a tab delimiter."""
    return _load(spark, data_dir, TWEET_LINES, output)


def validate_delivered_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each raw line that fails layout validation, with its rejection reason."""
    lines = {
        layout: read_table(spark, data_dir, layout.table)
        for layout in (ALBUM_LINES, ARTIST_LINES, TWEET_LINES)
    }
    return validate_lines(lines, resolve_output_path(spark, output)).select(
        "source_table", "line_id", "file_name", "reason"
    )


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and referential integrity violations in the albums and artists tables."""
    return integrity.catalog_integrity(
        read_table(spark, data_dir, "albums"), read_table(spark, data_dir, "artists")
    )


def write_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the albums as tab-separated text and read them back."""
    return export_text(
        read_table(spark, data_dir, "albums"), resolve_output_path(spark, output)
    )


def write_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stage names, one per line, and read them back."""
    return export_text(
        read_table(spark, data_dir, "artists").select("art_name"),
        resolve_output_path(spark, output),
    )


def upsert_albums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert album lines into a copy of the albums table, keeping the latest version of each album."""
    return _upsert(spark, data_dir, "albums", ALBUM_LINES, output)


def upsert_artists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert artist lines into a copy of the artists table, keeping the latest version of each artist."""
    return _upsert(spark, data_dir, "artists", ARTIST_LINES, output)


def catalog_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge album and artist lines into a stored catalog and return the sales totals that changed."""
    store = TableStore(spark, resolve_output_path(spark, output))
    initialize_catalog(
        store, *[read_table(spark, data_dir, name) for name in ("albums", "artists")]
    )
    return refresh_catalog(
        store,
        *[read_table(spark, data_dir, name) for name in ("album_lines", "artist_lines")]
    )


def merge_user_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming tweet files into the stored word counts, counting each file exactly once."""
    store = TableStore(spark, resolve_output_path(spark, output))
    store_word_counts(store, read_stored_tweets(spark, data_dir))
    return merge_word_counts(store, read_table(spark, data_dir, "tweet_lines"))


def _load(
    spark: SparkSession, data_dir: str, layout: Layout, output: str | None
) -> DataFrame:
    return load_table(
        read_table(spark, data_dir, layout.table),
        layout,
        resolve_output_path(spark, output),
    )


def _upsert(
    spark: SparkSession, data_dir: str, table: str, layout: Layout, output: str | None
) -> DataFrame:
    store = TableStore(spark, resolve_output_path(spark, output))
    store_records(store, read_table(spark, data_dir, table))
    return upsert_records(store, read_table(spark, data_dir, layout.table), layout)
