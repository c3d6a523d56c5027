"""Refresh a stored catalog and its sales totals in a single commit."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES
from refrain.functions.numbers import to_bigint
from refrain.jobs.merges import RecordTable
from refrain.operators.genres import sales_cells
from refrain.plans.parallel import run_concurrently
from refrain.sources.store import TableStore

ALBUMS = RecordTable(ALBUM_LINES, "albums/")
ARTISTS = RecordTable(ARTIST_LINES, "artists/")


def initialize_catalog(
    store: TableStore, albums: DataFrame, artists: DataFrame
) -> None:
    """Initialize the store with albums, artists and their ``totals``, unless it is already initialized."""
    if "totals" not in store:
        with store.transaction():
            run_concurrently(
                albums.sparkSession,
                lambda: ALBUMS.start(store, albums),
                lambda: ARTISTS.start(store, artists),
                lambda: store.replace("totals", _compute_sales_totals(albums, artists)),
            )


def refresh_catalog(
    store: TableStore, album_lines: DataFrame, artist_lines: DataFrame
) -> DataFrame:
    """Merge album and artist lines and return the (country, genre) groups whose album count or sales changed.

    Albums, artists, totals and rejected lines are committed atomically. If an artist's country changes, their
    albums count toward the new country. Merging the same lines again changes no data and returns no rows.
    """
    with store.transaction():
        merge_tasks = partial(ALBUMS.merge, store, album_lines), partial(
            ARTISTS.merge, store, artist_lines
        )
        album_changes, artist_changes = run_concurrently(
            album_lines.sparkSession, *merge_tasks
        )
        new_totals = store.replace(
            "totals",
            _compute_sales_totals(
                ALBUMS.read(store, album_changes), ARTISTS.read(store, artist_changes)
            ),
        )
        old_totals = store.read("totals", like=new_totals)

    def sum_metric(snapshot: str, metric: str) -> Column:
        return F.sum(
            F.when(F.col("age") == snapshot, F.col(metric)).otherwise(0)
        ).alias(f"{snapshot}_{metric}")

    return (
        old_totals.withColumn("age", F.lit("old"))
        .union(new_totals.withColumn("age", F.lit("new")))
        .groupBy("country", "genre")
        .agg(
            *[
                sum_metric(snapshot, metric)
                for metric in ("albums", "sales")
                for snapshot in ("old", "new")
            ]
        )
        .where(
            (F.col("old_albums") != F.col("new_albums"))
            | (F.col("old_sales") != F.col("new_sales"))
        )
    )


def _compute_sales_totals(albums: DataFrame, artists: DataFrame) -> DataFrame:
    sales = F.coalesce(to_bigint(F.col("sales")), F.lit(0)).alias("sales")
    return sales_cells(albums, artists).select(
        "country", "genre", F.col("n_albums").alias("albums"), sales
    )
