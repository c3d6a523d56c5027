"""End-to-end tests of the file-based jobs through the CLI. All records and tweets are synthetic."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from refrain import schemas
from refrain.cli import LAYOUTS, QUERIES, build_parser
from refrain.functions.fields import ARTIST_LINES
from refrain.jobs import merges, refresh
from refrain.jobs.recommendations import (
    write_batch_recommendations,
    write_recommendations,
)
from refrain.jobs.reports import REPORTS, write_all_reports
from refrain.operators import overlap
from refrain.operators import requests as request_operators
from refrain.plans.materialize import shared_folder
from refrain.queries.common import MOST_ACTIVE_USER
from refrain.session import settings
from refrain.sources.readers import read_lines, read_table
from refrain.sources.store import TableStore
from tests.support import (
    MARCH_1,
    make_df,
    make_lines_df,
    collect_rows,
    count_rows_read,
    read_stored_rows,
    write_file,
    read_output_lines,
)

ALBUMS = [
    "10,1,A,Pop,2001,10,2000000000,5,5,5",
    "11,1,B,Pop,2005,8,2000000000,1,2,3",
    '12,2,"C,Rock,2010,12,300,4,5,3',
    "13,3,D,Jazz,2000,9,300,5,5,5",
    "14,99,E,,2019,7,50,5,5,5,surplus",
    "15,5,F,Pop,2012,11,n/a",
]
ARTISTS = [
    "1,Ann A,Echo,singer,1970,Norway,Oslo,a@example.com,0150",
    "2,Bo B,Echo,drummer,1985,Norway,Bergen,b@example.com,5003",
    "3,Cy C,,bassist,1955,Norway,Bodø,c@example.com,8006",
    "5,Ed E,Zed,dj,,Åland,Mariehamn,e@example.com,22100",
    "6,Fi F,Moss,dj,999,Zambia,Lusaka,f@example.com,10101",
]
TWEETS = [
    "ann\ta a b",
    "ann\tc  d",
    "bob\ta a a b",
    "cat\tb c d\ta a",
    "dan\tA b,",
    "eve\tx  y",
    "fay\t",
    "no tab",
]

EXPECTED = {
    "distinct_genres": ["", "Jazz", "Pop", "Rock"],
    "oldest_artist_birth_year": ["999"],
    "artists_per_country": ["Norway\t3", "Zambia\t1", "Åland\t1"],
    "albums_per_artist": ["1\t2", "2\t1", "3\t1", "5\t1", "99\t1"],
    "sales_per_genre": ["Pop\t4000000000", "Jazz\t300", "Rock\t300", "\t50"],
    "top_albums": ["10\t5.0", "13\t5.0", "14\t5.0", "12\t4.0", "11\t2.0"],
    "top_albums_with_country": [
        "10\t5.0\tNorway",
        "13\t5.0\tNorway",
        "12\t4.0\tNorway",
        "11\t2.0\tNorway",
    ],
    "artists_with_top_mtv_score": ["", "Echo"],
    "artist_mtv_average_in_country": [
        "\tNorway\t5.0",
        "Echo\tNorway\t5.0",
        "Echo\tNorway\t3.5",
    ],
    "catalog_summary": ["5\t6\t4\t3\t2000\t2019\t999\t1985"],
}


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.run(spark, args)

    return run_command


@pytest.fixture
def catalog_files(tmp_path):
    return write_file(tmp_path / "albums.csv", ALBUMS), write_file(
        tmp_path / "artists.csv", ARTISTS
    )


def read_reports(output_dir):
    reports = {
        name: read_output_lines(output_dir / f"result_{report.task}")
        for name, report in REPORTS.items()
    }
    return reports | {"distinct_genres": sorted(reports["distinct_genres"])}


def test_recommend_writes_ranked_output_and_quarantines_lines_without_tab(
    spark, run, tmp_path
):
    tweets = write_file(tmp_path / "tweets.tsv", TWEETS)
    output = tmp_path / "list"
    run("recommend", "-output", output, "-k", 10, "-file", tweets, "-user", "ann")
    assert read_output_lines(output) == ["bob\t3", "cat\t3", "eve\t1", "fay\t1"]
    assert collect_rows(
        spark.read.parquet(f"{output}_rejected").select("raw_line")
    ) == [("no tab",)]
    for user, k in [("ann", 0), ("nobody", 10)]:
        run("recommend", "-user", user, "-k", k, "-file", tweets, "-output", output)
        assert read_output_lines(output) == []


@pytest.mark.parametrize(
    "arguments", ["-user a -k 1 -file f", "-user a -k -1 -file f -output o"]
)
def test_recommend_rejects_missing_argument_or_negative_k(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["recommend", *arguments.split()])


def test_recommend_scans_input_at_most_twice(spark, tmp_path):
    other_tweets = [f"user{i}\tword{i}" for i in range(1000)]
    lines = read_lines(
        spark,
        str(
            write_file(
                tmp_path / "tweets.tsv", ["user\tword7 word8", "no tab", *other_tweets]
            )
        ),
    )
    assert (
        count_rows_read(
            spark,
            tmp_path,
            lambda: write_recommendations(lines, "user", 5, f"{tmp_path}/out"),
        )
        < 2100
    )
    assert read_output_lines(tmp_path / "out") == ["user7\t1", "user8\t1"]


def test_single_report_accepts_report_specific_parameters(
    spark, run, catalog_files, tmp_path
):
    albums, _ = catalog_files
    run(
        "report",
        "top_albums",
        "--albums",
        albums,
        "--k",
        2,
        "--output",
        tmp_path / "top",
    )
    assert read_output_lines(tmp_path / "top") == EXPECTED["top_albums"][:2]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/top_rejected").select("raw_line")
    ) == [(ALBUMS[-1],)]


def test_large_report_is_materialized_at_most_once_and_sorted_across_part_files(
    spark, run, no_broadcast, tmp_path
):
    albums = write_file(
        tmp_path / "albums.csv",
        [f"{i},{artist}" for artist in range(90) for i in range(artist % 7)],
    )
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))

    def list_materialized_paths():
        return {
            *shared_dir.glob("refrain-*"),
            *shared_dir.glob("rdd-*"),
            *shared_dir.glob("*/rdd-*"),
        }

    paths_before = list_materialized_paths()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run(
            "report",
            "albums_per_artist",
            "--albums",
            albums,
            "--output",
            tmp_path / "ranking",
        )
    assert len(list_materialized_paths() - paths_before) <= 1
    assert len(list(tmp_path.glob("ranking/part-*"))) > 1
    assert read_output_lines(tmp_path / "ranking") == [
        f"{a}\t{n}" for n in range(6, 0, -1) for a in range(n, 90, 7)
    ]


def test_all_reports_are_written_listed_and_overwritten_on_input_change(
    spark, catalog_files, tmp_path
):
    output_dir = tmp_path / "results"
    manifest = write_all_reports(spark, *catalog_files, str(output_dir))
    assert read_reports(output_dir) == EXPECTED
    assert sorted(collect_rows(manifest)) == [
        (task, name, len(EXPECTED[name])) for task, name in enumerate(EXPECTED, 1)
    ]
    rejected = spark.read.parquet(str(output_dir / "rejected")).select(
        "task", "raw_line"
    )
    assert sorted(collect_rows(rejected)) == [
        (2, ARTISTS[3]),
        *[(task, ALBUMS[-1]) for task in range(5, 10)],
    ]

    write_file(tmp_path / "albums.csv", ALBUMS[:1])
    write_all_reports(spark, *catalog_files, str(output_dir))
    assert read_reports(output_dir)["top_albums"] == ["10\t5.0"]


def test_failed_run_resumes_without_rewriting_completed_reports(
    spark, catalog_files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "results"

    def fail_halfway(df):
        return df.select(
            F.when(F.col("place") < 3, F.col("genre"))
            .otherwise(F.raise_error("power cut"))
            .alias("x")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setitem(
            REPORTS,
            "sales_per_genre",
            replace(REPORTS["sales_per_genre"], as_written=fail_halfway),
        )
        write_all_reports(spark, *catalog_files, str(output_dir))
    assert read_reports(output_dir) == EXPECTED | {"sales_per_genre": []}
    completed_files = set(output_dir.glob("*/part-*"))
    write_all_reports(spark, *catalog_files, str(output_dir))
    assert read_reports(output_dir) == EXPECTED
    assert completed_files < set(output_dir.glob("*/part-*"))


def test_failed_rerun_preserves_previous_report(
    spark, catalog_files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "results"
    write_all_reports(spark, *catalog_files, str(output_dir))
    write_file(tmp_path / "albums.csv", ALBUMS[:1])

    def fail(df):
        return df.select(F.raise_error("power cut").cast("string").alias("x"))

    monkeypatch.setitem(
        REPORTS, "sales_per_genre", replace(REPORTS["sales_per_genre"], as_written=fail)
    )
    with pytest.raises(Exception, match="power cut"):
        write_all_reports(spark, *catalog_files, str(output_dir))
    assert read_reports(output_dir)["sales_per_genre"] == EXPECTED["sales_per_genre"]


@pytest.mark.parametrize("kind", LAYOUTS)
def test_every_input_line_is_either_loaded_or_quarantined(
    spark, odd_dir, tmp_path, kind
):
    loaded_ids = {
        row.line_id
        for row in QUERIES[f"read_{kind}"](
            spark, odd_dir, output=str(tmp_path / kind)
        ).collect()
    }
    quarantined = spark.read.parquet(f"{tmp_path / kind}_rejected").select(
        "line_id", "raw_line"
    )
    input_rows = read_stored_rows(odd_dir, LAYOUTS[kind].table)
    expected_rejected = [
        (line_id, text) for line_id, *_, text in input_rows if line_id not in loaded_ids
    ]
    assert (
        loaded_ids
        and expected_rejected
        and sorted(collect_rows(quarantined)) == sorted(expected_rejected)
    )


def test_load_export_and_validate_commands(spark, run, catalog_files, tmp_path):
    albums, artists = catalog_files
    run("load", "artists", "--file", artists, "--output", tmp_path / "table")
    column_args = ["--columns", *schemas.ARTISTS.names]
    run(
        "export",
        "--table",
        tmp_path / "table",
        "--output",
        tmp_path / "text",
        "--separator",
        ",",
        *column_args,
    )
    assert read_output_lines(tmp_path / "text") == ARTISTS
    run("validate", "albums", "--file", albums, "--output", tmp_path / "faults")
    invalid_lines = spark.read.parquet(str(tmp_path / "faults")).select(
        "raw_line", "reason"
    )
    assert collect_rows(invalid_lines) == [
        (ALBUMS[4], "surplus_fields"),
        (ALBUMS[5], "too_few_fields"),
    ]


def test_query_command_saves_result(spark, run, sample_dir, tmp_path):
    run(
        "query",
        "top_albums_per_genre",
        "--data",
        sample_dir,
        "--k",
        1,
        "--save",
        tmp_path / "best",
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "best")).collect()
    } == {1}


def test_upsert_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    initial_records = [
        {"artist_id": artist_id, "country": "Old"} for artist_id in (1, 1, 2, 2)
    ]
    merges.store_records(
        TableStore(spark, str(tmp_path)),
        make_df(spark, initial_records, schemas.ARTISTS),
    )

    def upsert(country, days):
        raw_lines = [f"{artist_id},,,,,{country},,," for artist_id in (1, 3)]
        lines = make_lines_df(
            spark, [*raw_lines, "cut off"], exported_at=MARCH_1 + timedelta(days)
        )
        merged = merges.upsert_records(
            TableStore(spark, str(tmp_path)), lines, ARTIST_LINES
        )
        return sorted(collect_rows(merged.select("artist_id", "country", "outcome")))

    unchanged = [(2, "Old", "kept")] * 2
    assert upsert("New", days=5) == [
        (1, "New", "replaced"),
        *unchanged,
        (3, "New", "inserted"),
    ]
    assert upsert("New", days=5) == [
        (1, "New", "replaced"),
        *unchanged,
        (3, "New", "replaced"),
    ]
    assert upsert("Late", days=1) == [
        (1, "New", "kept"),
        *unchanged,
        (3, "New", "kept"),
    ]
    assert collect_rows(
        TableStore(spark, str(tmp_path)).read("rejected").select("raw_line")
    ) == [("cut off",)]


@pytest.mark.parametrize("kind", ["albums", "artists"])
@pytest.mark.parametrize("deliveries", [["*"], ["a", "b", "a"], ["b", "a", "*"]])
def test_upsert_of_files_with_equal_mtime_is_independent_of_batching(
    spark, tmp_path, kind, deliveries
):
    for name, lines in {
        "a": ["2,,first", "2,,second", "1,,from a"],
        "b": ["1,,from b"],
    }.items():
        os.utime(
            write_file(tmp_path / f"{name}.csv", [f"{line},,,,,,," for line in lines]),
            (1000, 1000),
        )
    for name in deliveries:
        lines = read_lines(spark, f"{tmp_path}/{name}.csv")
        merged = merges.upsert_records(
            TableStore(spark, f"{tmp_path}/store"), lines, LAYOUTS[kind]
        )
    assert sorted((row[0], row[2]) for row in merged.collect()) == [
        (1, "from b"),
        (2, "second"),
    ]


def test_small_batch_merge_writes_only_incoming_rows(spark, run, sample_dir, tmp_path):
    def merge(line):
        batch_file = write_file(tmp_path / f"{line[0]}.csv", [line])
        run(
            "merge",
            "artists",
            "--file",
            batch_file,
            "--store",
            tmp_path,
            "--initial",
            f"{sample_dir}/artists.parquet",
        )
        return {
            str(file): file.stat().st_mtime_ns for file in tmp_path.glob("*/*/part-*")
        }

    before = merge("1,,,,,Chile,,,")
    after = merge("2,,,,,Chile,,,")
    assert before.items() < after.items()
    assert spark.read.parquet(*after.keys() - before.keys()).count() == 1


def test_catalog_refresh_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    albums = [
        {"album_id": i, "artist_id": 1, "genre": "Pop", "num_of_sales": 10 * i}
        for i in (1, 2)
    ]
    artists = [{"artist_id": 1, "country": "Norway"}]
    initial_dfs = make_df(spark, albums, schemas.ALBUMS), make_df(
        spark, artists, schemas.ARTISTS
    )
    album_lines = ["2,1,,Pop,,,25,,,", "3,9,,Jazz,,,,,,", "cut off"]
    update_dfs = make_lines_df(spark, album_lines), make_lines_df(
        spark, ["1,,,,,Chile,,,"]
    )
    refresh.initialize_catalog(TableStore(spark, str(tmp_path)), *initial_dfs)

    def run_refresh():
        return set(
            collect_rows(
                refresh.refresh_catalog(TableStore(spark, str(tmp_path)), *update_dfs)
            )
        )

    def fail(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(refresh, "sales_cells", fail)
        run_refresh()
    for table, df in zip((refresh.ALBUMS, refresh.ARTISTS), initial_dfs):
        assert sorted(
            collect_rows(table.read(TableStore(spark, str(tmp_path))).drop("outcome"))
        ) == collect_rows(df)
    assert run_refresh() == {
        ("Norway", "Pop", 2, 0, 30, 0),
        ("Chile", "Pop", 0, 2, 0, 35),
        (None, "Jazz", 0, 1, 0, 0),
    }
    assert run_refresh() == set()
    store = TableStore(spark, str(tmp_path))
    assert dict(
        collect_rows(refresh.ALBUMS.read(store).select("album_id", "num_of_sales"))
    ) == {1: 10, 2: 25, 3: None}
    assert refresh.ALBUMS.read(store).count() == 3
    assert collect_rows(store.read("albums/rejected").select("raw_line")) == [
        ("cut off",)
    ]


def test_refresh_bootstraps_catalog_from_text_files(
    spark, run, catalog_files, tmp_path
):
    albums, artists = catalog_files
    run(
        "refresh",
        "--albums",
        albums,
        "--artists",
        artists,
        "--store",
        tmp_path / "store",
    )
    totals = TableStore(spark, str(tmp_path / "store")).read("totals")
    norway_totals = {
        ("Norway", "Pop", 2, 4_000_000_000),
        ("Norway", "Rock", 1, 300),
        ("Norway", "Jazz", 1, 300),
    }
    assert set(collect_rows(totals)) == norway_totals | {(None, "", 1, 50)}


def test_tweet_merge_ingests_new_file_with_reused_name(spark, run, tmp_path):
    for exported_at, line in [(1000, "ann\ta"), (2000, "ann\ta b"), (2000, "ann\ta b")]:
        os.utime(
            write_file(tmp_path / "tweets.tsv", [line]), (exported_at, exported_at)
        )
        run(
            "merge",
            "tweets",
            "--file",
            tmp_path / "tweets.tsv",
            "--store",
            tmp_path / "store",
        )
    counts = merges.read_word_counts(TableStore(spark, str(tmp_path / "store")))
    assert sorted(collect_rows(counts)) == [("ann", "a", 2, 2), ("ann", "b", 1, 1)]


def test_tweet_merge_ingests_each_file_exactly_once(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    initial_path = str(tmp_path / "tweets")
    make_df(spark, [("ann", "a b")], schemas.TWEETS).write.parquet(initial_path)
    for name, lines in [
        ("1.tsv", ["ann\ta", "no tab"]),
        ("2.tsv", ["ann\ta", "bob\tc"]),
    ]:
        write_file(input_dir / name, lines)
        for _ in range(2):
            run(
                "merge",
                "tweets",
                "--file",
                input_dir,
                "--store",
                store_dir,
                "--initial",
                initial_path,
            )
    store = TableStore(spark, str(store_dir))
    counts = sorted(collect_rows(merges.read_word_counts(store)))
    assert counts == [("ann", "a", 3, 2), ("ann", "b", 1, 0), ("bob", "c", 1, 1)]
    assert (store.read("applied_files").count(), store.read("rejected").count()) == (
        2,
        1,
    )


def test_recommendations_from_stored_counts_match_those_from_tweets(
    spark, run, sample_dir, tmp_path
):
    expected = [
        f"{name}\t{score}"
        for _, name, score in QUERIES["recommend_users"](spark, sample_dir).collect()
    ]
    run(
        "query",
        "user_word_counts",
        "--data",
        sample_dir,
        "--output",
        tmp_path / "table",
    )
    merges.store_word_counts(
        TableStore(spark, str(tmp_path / "store")),
        read_table(spark, sample_dir, "tweets"),
    )
    for counts_path in (tmp_path / "table", tmp_path / "store"):
        run(
            "recommend-from-counts",
            "--counts",
            counts_path,
            "--user",
            MOST_ACTIVE_USER,
            "--output",
            tmp_path / "list",
        )
        assert read_output_lines(tmp_path / "list") == expected


def test_batch_recommendations_quarantine_invalid_requests_and_support_any_k(
    spark, tmp_path, monkeypatch
):
    users_by_k = {}

    def spy_top_k_matches(counts, query_counts, k):
        users_by_k[k] = {row.user_name for row in query_counts.rows.collect()}
        return overlap.best_matches(counts, query_counts, k)

    monkeypatch.setattr(request_operators, "best_matches", spy_top_k_matches)
    tweets = make_df(
        spark,
        [("ann", "a a"), ("bob", "a a"), ("cat", "a"), ("dan", "b")],
        schemas.TWEETS,
    )
    invalid = [(3, None, 1), (4, "ann", None), (5, "ann", -1)]
    requests = make_df(
        spark,
        [(1, "ann", 2**31 - 1), (2, "cat", 1), *invalid],
        schemas.RECOMMEND_REQUESTS,
    )
    recommendations = write_batch_recommendations(
        tweets, requests, str(tmp_path / "answers")
    )
    assert sorted(collect_rows(recommendations)) == [
        (1, 1, "bob", 2),
        (1, 2, "cat", 1),
        (2, 1, "ann", 1),
    ]
    assert (
        sorted(collect_rows(spark.read.parquet(f"{tmp_path}/answers_rejected")))
        == invalid
    )
    assert users_by_k == {1: {"cat"}, 2**31 - 1: {"ann"}}
