"""Test that streaming jobs produce the same result however they are interrupted. All input lines are synthetic."""

import os
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from refrain.cli import build_parser
from refrain.queries import equivalent_sql
from refrain.session import settings
from refrain.sources.readers import read_table, stream_lines
from refrain.streaming import catalog, tweets
from refrain.streaming.replay import replay_table
from tests.support import collect_rows, count_rows_read, write_file

SQL = equivalent_sql() | {"stream_album_summary": """
        SELECT count(*), count(DISTINCT album_id), count(DISTINCT artist_id), count(DISTINCT genre),
            min(year_of_pub), max(year_of_pub)
        FROM albums"""}

JOBS = {
    "stream_user_word_counts": (tweets.UserWordCounts, ["tweet_lines"]),
    "stream_recommend_users": (tweets.UserRecommendations, ["tweet_lines"]),
    "stream_daily_tweet_activity": (tweets.DailyActivity, ["tweet_lines"]),
    "stream_current_albums": (catalog.CurrentAlbums, ["album_lines"]),
    "stream_sales_per_genre": (catalog.SalesPerGenre, ["album_lines"]),
    "stream_artists_per_country": (catalog.ArtistsPerCountry, ["artist_lines"]),
    "stream_top_albums_with_country": (catalog.TopAlbumsWithCountry, ["albums"]),
    "stream_artists_with_top_mtv_score": (
        catalog.TopMtvArtists,
        ["album_lines", "artist_lines"],
    ),
    "stream_album_summary": (catalog.AlbumSummary, ["albums"]),
}


def inject_commit_failure(job, failure_point):
    """Make the job fail just before or just after its next commit."""
    original_transaction = job.store.transaction

    @contextmanager
    def failing_transaction(version):
        with original_transaction(version):
            yield
            if failure_point == "before commit":
                raise RuntimeError("power cut")
        raise RuntimeError("power cut")

    job.store.transaction = failing_transaction


def test_artist_country_updates_from_newer_files_and_ignores_stale_records(
    spark, tmp_path
):
    def ingest_file(name, exported_at, lines):
        os.utime(
            write_file(tmp_path / "inbox" / name, lines), (exported_at, exported_at)
        )
        command = [
            "stream",
            "artists-per-country",
            "--source",
            f"{tmp_path}/inbox",
            "--folder",
            f"{tmp_path}/job",
        ]
        args = build_parser().parse_args(command)
        args.run(spark, args)
        return dict(
            collect_rows(catalog.ArtistsPerCountry(spark, f"{tmp_path}/job").result())
        )

    day = 86_400
    assert ingest_file(
        "a.csv", 100 * day, ["1,,,,,Norway", "2,,,,,Chile", "2,,,,,Zambia"]
    ) == {"Norway": 1, "Zambia": 1}
    assert ingest_file("b.csv", 200 * day, ["1,,,,,Zambia"]) == {"Zambia": 2}
    assert ingest_file("c.csv", 150 * day, ["1,,,,,Norway", "3,,,,,"]) == {
        "Zambia": 2,
        "": 1,
    }


@pytest.mark.parametrize("batches", [["ab"], ["a", "b"], ["b", "a"]])
def test_files_with_equal_mtime_give_same_result_regardless_of_batching(
    spark, tmp_path, batches
):
    files = {"a": [(2, 2001), (2, 2002), (1, 2003)], "b": [(1, 2004)]}
    for batch in batches:
        for name in batch:
            lines = [f"{key},,,,,{value},,,," for key, value in files[name]]
            os.utime(
                write_file(tmp_path / "inbox" / f"{name}.csv", lines), (1000, 1000)
            )
        albums, countries = (
            job_cls(spark, str(tmp_path / job_cls.__name__)).catch_up(
                stream_lines(spark, str(tmp_path / "inbox"))
            )
            for job_cls in (catalog.CurrentAlbums, catalog.ArtistsPerCountry)
        )
    assert sorted(
        collect_rows(albums.select("album_id", "num_of_tracks", "line_id"))
    ) == [(1, 2004, 1), (2, 2002, 2)]
    assert sorted(collect_rows(countries)) == [("2002", 1), ("2004", 1)]


def test_artist_update_does_not_affect_others_in_same_id_range(spark, tmp_path):
    updates = [
        (range(-300, 300), "Chile"),
        ([-257, -1, 0, 255, 256, 300], "Norway"),
        ([-1, 1], "Zambia"),
    ]
    for mtime, (artist_ids, country) in enumerate(updates, 1000):
        lines = [f"{artist_id},,,,,{country}" for artist_id in artist_ids]
        os.utime(write_file(tmp_path / "inbox" / country, lines), (mtime, mtime))
    counts = catalog.ArtistsPerCountry(spark, f"{tmp_path}/job").catch_up(
        stream_lines(spark, f"{tmp_path}/inbox", 1)
    )
    assert dict(collect_rows(counts)) == {"Chile": 594, "Norway": 5, "Zambia": 2}


def test_keeps_last_record_per_key_across_file_splits(spark, tmp_path):
    write_file(
        tmp_path / "inbox" / "a.csv",
        [f"{2**53 + i % 2},,,,,country {999 - i}" for i in range(500)],
    )
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, spark_conf):
        counts = catalog.ArtistsPerCountry(spark, f"{tmp_path}/job").catch_up(
            stream_lines(spark, f"{tmp_path}/inbox")
        )
    assert dict(collect_rows(counts)) == {"country 500": 1, "country 501": 1}


@pytest.mark.parametrize("kind", [catalog.CurrentAlbums, tweets.UserWordCounts])
def test_rejected_lines_are_kept_unchanged(spark, tmp_path, kind):
    for name, lines in [("a", ["1,,\t,,,,,,,", " cut, off "]), ("b", [""])]:
        write_file(tmp_path / "inbox" / name, lines)
    job = kind(spark, str(tmp_path / "job"))
    job.catch_up(stream_lines(spark, str(tmp_path / "inbox"), files_per_batch=1))
    assert sorted(collect_rows(job.store.read("rejected").select("raw_line"))) == [
        ("",),
        (" cut, off ",),
    ]


@pytest.mark.parametrize(
    "kind, line",
    [
        (tweets.UserRecommendations, "user{0}\tword{0} the"),
        (tweets.DailyActivity, "user{0}\tword"),
        (catalog.ArtistsPerCountry, "{0},,,,,Chile"),
        (catalog.TopMtvArtists, "{0},{0},name{0},,,,,,5"),
    ],
)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, kind, line):
    def ingest_file(name, lines):
        write_file(tmp_path / "inbox" / name, lines)
        job_kwargs = {"user": "user0"} if kind is tweets.UserRecommendations else {}
        streams = [
            stream_lines(spark, f"{tmp_path}/inbox")
            for _ in range(2 if kind is catalog.TopMtvArtists else 1)
        ]
        kind(spark, f"{tmp_path}/job", **job_kwargs).catch_up(*streams)

    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        ingest_file("history", map(line.format, range(4000)))
    new_lines = [line.format(7), line.format(5000), "user0\tword9"]
    assert (
        0
        < count_rows_read(spark, tmp_path, lambda: ingest_file("news", new_lines))
        < 600
    )


def test_artist_name_is_emitted_once_regardless_of_arrival_order(spark, tmp_path):
    def ingest_batch(batch_id, album_lines, artist_lines):
        write_file(tmp_path / "albums" / f"{batch_id}.csv", album_lines)
        write_file(tmp_path / "artists" / f"{batch_id}.csv", artist_lines)
        streams = [
            stream_lines(spark, str(tmp_path / source))
            for source in ("albums", "artists")
        ]
        result_df = catalog.TopMtvArtists(spark, str(tmp_path / "job")).catch_up(
            *streams
        )
        return sorted(row.art_name for row in result_df.collect())

    assert ingest_batch(1, ["10,1,,,,,,,5.0"], ["2,,Moss"]) == []
    assert ingest_batch(2, ["11,2,,,,,,,5"], ["1,,Echo"]) == ["Echo", "Moss"]
    assert ingest_batch(3, ["12,1,,,,,,,5"], ["1,,Moss", "1,,"]) == ["", "Echo", "Moss"]


def test_recommendations_count_shared_words_regardless_of_arrival_order(
    spark, tmp_path
):
    def ingest_batch(batch_id, *lines):
        write_file(tmp_path / "inbox" / f"{batch_id}.tsv", lines)
        job = tweets.UserRecommendations(spark, str(tmp_path / "job"), "ann", k=2)
        return sorted(
            collect_rows(job.catch_up(stream_lines(spark, str(tmp_path / "inbox"))))
        )

    assert ingest_batch(1, "bob\ta a", "cat\ta b b b", "dan\ta") == []
    assert ingest_batch(2, "ann\ta a a") == [(1, "bob", 2), (2, "cat", 1)]
    assert ingest_batch(3, "dan\ta a a a") == [(1, "dan", 3), (2, "bob", 2)]
    assert ingest_batch(4, "ann\tb b b b", "cat\tb") == [(1, "cat", 5), (2, "dan", 3)]


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_table_streams_all_rows_in_multiple_batches(
    spark, sample_dir, tmp_path, n_files
):
    albums = read_table(spark, sample_dir, "albums")
    albums.repartition(n_files).write.parquet(str(tmp_path / "albums.parquet"))
    job = catalog.AlbumSummary(spark, str(tmp_path / "job"))
    assert (
        job.catch_up(replay_table(spark, str(tmp_path), "albums")).first().n_rows
        == albums.count()
    )
    assert job.store.version == 2
