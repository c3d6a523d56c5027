"""Command-line interface. Arguments are validated before Spark starts."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from refrain import schemas
from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES, TWEET_LINES
from refrain.jobs import merges
from refrain.jobs.recommendations import write_ranked_list, write_recommendations
from refrain.jobs.refresh import refresh_catalog
from refrain.jobs.reports import REPORTS, write_all_reports, write_report
from refrain.jobs.training import train_album_model
from refrain.jobs.transfers import export_text, load_table, validate_lines
from refrain.models.regression import LOG_SALES, MTV_SCORE, AlbumModel
from refrain.operators.recommend import recommend_from_counts
from refrain.plans.materialize import temporary_scratch
from refrain.queries import catalog, learning, reports, streams, upkeep, users, words
from refrain.session import build_session
from refrain.sources.readers import read_lines, stream_lines, stream_table
from refrain.sources.store import TableStore
from refrain.sources.writers import write_table
from refrain.streaming import catalog as catalog_streams
from refrain.streaming import tweets as tweet_streams

LAYOUTS = {"albums": ALBUM_LINES, "artists": ARTIST_LINES, "tweets": TWEET_LINES}
TARGETS = {"mtv": MTV_SCORE, "sales": LOG_SALES}

QUERIES = {
    name: function
    for module in (reports, upkeep, catalog, words, users, streams, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs that read raw lines from a single input directory.
LINE_STREAM_JOBS = {
    "word-counts": tweet_streams.UserWordCounts,
    "recommendations": tweet_streams.UserRecommendations,
    "daily-activity": tweet_streams.DailyActivity,
    "current-albums": catalog_streams.CurrentAlbums,
    "sales-per-genre": catalog_streams.SalesPerGenre,
    "artists-per-country": catalog_streams.ArtistsPerCountry,
}

LINES_HELP = "text file, folder or glob, or a .parquet table of lines"


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("refrain").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except (AnalysisException, FileExistsError, ValueError) as error:
        raise SystemExit(f"refrain: error: {error}") from error
    finally:
        spark.stop()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="refrain", description="Catalog reports and user recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_report_commands(subparsers)
    _add_maintenance_commands(subparsers)
    _add_model_commands(subparsers)
    _add_stream_commands(
        _add_command_group(
            subparsers, "stream", "Keep a table current as files arrive."
        )
    )
    query_subparsers = _add_command_group(
        subparsers, "query", "Run a ready-made query over a folder of Parquet tables."
    )
    for name, function in sorted(QUERIES.items()):
        command = _add_command(
            query_subparsers, name, _query, function, data="folder of the tables"
        )
        command.add_argument(
            "--save",
            help="write the result here as Parquet instead of showing its start",
        )
    return parser


def _add_report_commands(subparsers) -> None:
    command = _add_command(subparsers, "recommend", _recommend)
    command.add_argument("-user", "--user", required=True, help="whom to recommend for")
    command.add_argument(
        "-k", "--k", required=True, type=_non_negative, help="how many users to list"
    )
    command.add_argument("-file", "--file", required=True, help=f"tweets: {LINES_HELP}")
    command.add_argument(
        "-output", "--output", required=True, help="folder for the list"
    )

    path_options = {
        "counts": "table from user_word_counts, or store from merge tweets",
        "output": "folder for the list",
    }
    _add_command(
        subparsers,
        "recommend-from-counts",
        _recommend_from_counts,
        recommend_from_counts,
        **path_options,
    )

    _add_command(
        subparsers,
        "reports",
        _reports,
        albums=LINES_HELP,
        artists=LINES_HELP,
        output="result folder",
    )
    report_subparsers = _add_command_group(
        subparsers, "report", "Write one catalog report from delivered lines."
    )
    for name, report in REPORTS.items():
        inputs = {
            kind: LINES_HELP
            for kind, layout in LAYOUTS.items()
            if layout in report.needs
        }
        command = _add_command(
            report_subparsers,
            name,
            _report,
            report.operator,
            **inputs,
            output="folder for the report",
        )
        command.set_defaults(report=name)


def _add_maintenance_commands(subparsers) -> None:
    command = _add_command(
        subparsers, "load", _load, file=LINES_HELP, output="folder for the table"
    )
    command.add_argument("kind", choices=LAYOUTS)

    command = _add_command(
        subparsers,
        "validate",
        _validate,
        file=LINES_HELP,
        output="folder for the faulty lines",
    )
    command.add_argument("kind", choices=LAYOUTS)

    command = _add_command(
        subparsers, "merge", _merge, file=LINES_HELP, store="folder of the table store"
    )
    command.add_argument("kind", choices=LAYOUTS)
    command.add_argument("--initial", help="Parquet table to start a new store from")

    _add_command(
        subparsers,
        "refresh",
        _refresh,
        albums=LINES_HELP,
        artists=LINES_HELP,
        store="folder of the catalog",
    )

    _add_command(
        subparsers,
        "expired",
        _expired,
        TableStore.expired_paths,
        store="folder of the table store",
    )

    command = _add_command(
        subparsers,
        "export",
        _export,
        table="Parquet table",
        output="folder for the text",
    )
    command.add_argument("--columns", nargs="+", default=["*"])
    command.add_argument("--separator", default="\t")


def _add_model_commands(subparsers) -> None:
    path_options = {"albums": "Parquet table of albums", "model": "folder of the model"}
    _add_command(subparsers, "train", _train, **path_options).add_argument(
        "kind", choices=TARGETS
    )
    _add_command(
        subparsers,
        "predict",
        _predict,
        **path_options,
        output="folder for the predictions",
    )


def _add_stream_commands(subparsers) -> None:
    def add_stream_command(
        name: str, run: Callable, job_class: type, **inputs: str
    ) -> None:
        command = _add_command(
            subparsers,
            name,
            run,
            job_class,
            **inputs,
            folder="folder for the tables and the progress",
        )
        command.add_argument(
            "--interval",
            help="keep running, with a batch every '1 minute', for example",
        )
        command.add_argument("--files-per-batch", type=_non_negative)

    lines_help = "folder where line files arrive"
    parquet_help = "folder where Parquet files of albums arrive"
    for name, job_class in LINE_STREAM_JOBS.items():
        add_stream_command(name, _stream_lines, job_class, source=lines_help)
    add_stream_command(
        "top-mtv-artists",
        _stream_both,
        catalog_streams.TopMtvArtists,
        albums=lines_help,
        artists=lines_help,
    )
    add_stream_command(
        "album-summary",
        _stream_albums,
        catalog_streams.AlbumSummary,
        source=parquet_help,
    )
    add_stream_command(
        "top-albums",
        _stream_albums,
        catalog_streams.TopAlbumsWithCountry,
        source=parquet_help,
        artists="Parquet table",
    )


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Write the top-k users by word overlap with the given user."""
    write_recommendations(
        read_lines(spark, args.file), args.user, args.k, args.output
    ).show(truncate=False)


def _recommend_from_counts(spark: SparkSession, args: Namespace) -> None:
    store = TableStore(spark, args.counts)
    counts = (
        store.read("counts") if "counts" in store else spark.read.parquet(args.counts)
    )
    write_ranked_list(
        recommend_from_counts(counts, args.user, args.k), args.output
    ).show(truncate=False)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write all ten catalog reports, or resume an interrupted run."""
    write_all_reports(spark, args.albums, args.artists, args.output).show(
        truncate=False
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    lines_by_layout = {
        layout: read_lines(spark, getattr(args, kind))
        for kind, layout in LAYOUTS.items()
        if kind in args
    }
    write_report(
        args.report, lines_by_layout, args.output, **_get_parameters(args)
    ).show(truncate=False)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw lines into a typed Parquet table."""
    load_table(read_lines(spark, args.file), LAYOUTS[args.kind], args.output)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write the raw lines that fail layout validation, with the failure reasons."""
    violations = validate_lines(
        {LAYOUTS[args.kind]: read_lines(spark, args.file)}, args.output
    )
    violations.groupBy("reason").count().show()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge raw lines into stored albums, artists or word counts."""
    store = TableStore(spark, args.store)
    layout = LAYOUTS[args.kind]
    lines = read_lines(spark, args.file)
    if args.initial:
        initialize = merges.store_records if layout.key else merges.store_word_counts
        initialize(store, spark.read.schema(layout.schema).parquet(args.initial))
    if layout.key:
        with store.transaction():
            merges.RecordTable(layout).merge(store, lines)
    else:
        merges.merge_word_counts(store, lines)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge album and artist lines into a stored catalog, and show the sales totals that changed."""
    inputs = read_lines(spark, args.albums), read_lines(spark, args.artists)
    refresh_catalog(TableStore(spark, args.store), *inputs).show(truncate=False)


def _expired(spark: SparkSession, args: Namespace) -> None:
    for path in TableStore(spark, args.store).expired_paths(**_get_parameters(args)):
        print(path)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table as plain delimited text."""
    export_text(
        spark.read.parquet(args.table).select(args.columns), args.output, args.separator
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model of MTV scores or sales, and report its held-out error."""
    train_album_model(
        spark.read.schema(schemas.ALBUMS).parquet(args.albums),
        TARGETS[args.kind],
        args.model,
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score albums with a saved model."""
    model = AlbumModel.load(spark, args.model)
    write_table(
        model.predict(spark.read.schema(schemas.ALBUMS).parquet(args.albums)),
        args.output,
    )


def _stream_lines(spark: SparkSession, args: Namespace) -> None:
    _run_stream_job(
        spark, args, [stream_lines(spark, args.source, args.files_per_batch)]
    )


def _stream_both(spark: SparkSession, args: Namespace) -> None:
    _run_stream_job(
        spark,
        args,
        [
            stream_lines(spark, path, args.files_per_batch)
            for path in (args.albums, args.artists)
        ],
    )


def _stream_albums(spark: SparkSession, args: Namespace) -> None:
    static_tables = (
        {"artists": spark.read.schema(schemas.ARTISTS).parquet(args.artists)}
        if "artists" in args
        else {}
    )
    _run_stream_job(
        spark,
        args,
        [stream_table(spark, args.source, schemas.ALBUMS, args.files_per_batch)],
        **static_tables,
    )


def _run_stream_job(
    spark: SparkSession, args: Namespace, sources: list, **static_tables
) -> None:
    job = args.target(spark, args.folder, **static_tables, **_get_parameters(args))
    job.start(*sources, interval=args.interval).awaitTermination()
    if job.store.version >= 0:
        job.result().show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    result = args.target(spark, args.data, **_get_parameters(args))
    if args.save:
        write_table(result, args.save)
    else:
        result.show(truncate=False)


def _add_command_group(subparsers, name: str, summary: str):
    return subparsers.add_parser(
        name, help=summary, description=summary
    ).add_subparsers(required=True, metavar="NAME")


def _add_command(
    subparsers,
    name: str,
    run: Callable,
    target: Callable | None = None,
    **path_options: str,
) -> ArgumentParser:
    """Add a subcommand with the required ``path_options`` and an option for each scalar parameter of ``target``."""
    summary = inspect.getdoc(target or run).splitlines()[0].replace("``", "")
    command = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary, allow_abbrev=False
    )
    for option, help_text in path_options.items():
        command.add_argument(f"--{option}", required=True, help=help_text)
    converters = {int: int, float: float, str: str, str | None: str}
    target_parameters = inspect.signature(target).parameters.values() if target else ()
    scalar_parameters = [
        p
        for p in target_parameters
        if p.annotation in converters and p.name not in {*path_options, "data_dir"}
    ]
    for parameter in scalar_parameters:
        required = parameter.default is parameter.empty
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                _non_negative
                if parameter.name == "k"
                else converters[parameter.annotation]
            ),
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )
    command.set_defaults(
        run=run,
        target=target,
        parameters=[parameter.name for parameter in scalar_parameters],
    )
    return command


def _get_parameters(args: Namespace) -> dict:
    return {name: getattr(args, name) for name in args.parameters}


def _non_negative(text: str) -> int:
    if int(text) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return int(text)
