"""Generate the ten catalog reports directly from raw album and artist lines.

Each report validates only its required fields, so a line rejected by one report may be included in another.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain import schemas
from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES, Layout
from refrain.jobs.outputs import write_with_quarantine
from refrain.operators import reports
from refrain.operators.parsing import parse_fields, parse_leniently
from refrain.operators.summary import catalog_summary
from refrain.plans.materialize import checkpoint, stage
from refrain.plans.parallel import run_concurrently
from refrain.sources.location import Location
from refrain.sources.readers import fingerprint_files, read_lines
from refrain.sources.writers import write_table, write_text

SCORE_COLUMNS = ("rolling_stone_critic", "mtv_critic", "music_maniac_critic")

# Fields used by at least one report.
REPORT_FIELDS = {
    ALBUM_LINES: (
        "album_id",
        "artist_id",
        "genre",
        "year_of_pub",
        "num_of_sales",
        *SCORE_COLUMNS,
    ),
    ARTIST_LINES: ("artist_id", "art_name", "year_of_birth", "country"),
}


def parse_report_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the report fields of every line, nulling invalid values and keeping the raw id in ``written_id``."""
    return parse_leniently(lines, layout, REPORT_FIELDS[layout]).withColumn(
        "written_id", layout.text(layout.key)
    )


def with_raw_ids(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Replace parsed ids with raw strings, since the summary rejects no rows and also counts malformed ids."""
    return parsed.withColumn(layout.key, F.col("written_id"))


def _summarize_catalog(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Return approximate distinct counts of artists, albums, genres and countries, plus year ranges."""
    return catalog_summary(
        with_raw_ids(albums, ALBUM_LINES), with_raw_ids(artists, ARTIST_LINES)
    )


def _drop_rank(rows: DataFrame) -> DataFrame:
    return rows.drop("place")


def _sort_albums_by_score(rows: DataFrame) -> DataFrame:
    # A heavily duplicated artist produces many identical rows; salt the sort with the partition id to avoid skew.
    salted = rows.withColumn("part", F.spark_partition_id())
    return salted.orderBy(F.desc("avg_score"), "album_id", "country", "part").drop(
        "part"
    )


def _sort_artists_by_score(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.desc("avg_mtv"), "art_name", "artist_id").drop("artist_id")


@dataclass(frozen=True)
class Report:
    """Definition of a catalog report.

    ``operator`` takes one DataFrame per layout in ``needs``, and ``as_written`` formats its result for output.
    ``saved`` marks results that are already materialized, as full rankings must be to assign row numbers.
    """

    task: int
    operator: Callable[..., DataFrame]
    needs: Mapping[Layout, tuple[str, ...]]
    as_written: Callable[[DataFrame], DataFrame] = _drop_rank
    saved: bool = False


REPORTS = {
    "distinct_genres": Report(1, reports.distinct_genres, {ALBUM_LINES: ("genre",)}),
    "oldest_artist_birth_year": Report(
        2, reports.oldest_artist_birth_year, {ARTIST_LINES: ("year_of_birth",)}
    ),
    "artists_per_country": Report(
        3, reports.artists_per_country, {ARTIST_LINES: ("country",)}, saved=True
    ),
    "albums_per_artist": Report(
        4,
        reports.albums_per_artist,
        {ALBUM_LINES: ("album_id", "artist_id")},
        saved=True,
    ),
    "sales_per_genre": Report(
        5, reports.sales_per_genre, {ALBUM_LINES: ("genre", "num_of_sales")}, saved=True
    ),
    "top_albums": Report(
        6, reports.top_albums, {ALBUM_LINES: ("album_id", *SCORE_COLUMNS)}
    ),
    "top_albums_with_country": Report(
        7,
        reports.top_albums_with_country,
        {
            ALBUM_LINES: ("album_id", "artist_id", *SCORE_COLUMNS),
            ARTIST_LINES: ("artist_id", "country"),
        },
        _sort_albums_by_score,
    ),
    "artists_with_top_mtv_score": Report(
        8,
        reports.artists_with_top_mtv_score,
        {
            ALBUM_LINES: ("album_id", "artist_id", "mtv_critic"),
            ARTIST_LINES: ("artist_id", "art_name"),
        },
        saved=True,
    ),
    "artist_mtv_average_in_country": Report(
        9,
        reports.artist_mtv_average_in_country,
        {
            ALBUM_LINES: ("artist_id", "mtv_critic"),
            ARTIST_LINES: ("artist_id", "art_name", "country"),
        },
        _sort_artists_by_score,
    ),
    "catalog_summary": Report(
        10, _summarize_catalog, {ALBUM_LINES: (), ARTIST_LINES: ()}
    ),
}


def write_report(
    name: str, lines: Mapping[Layout, DataFrame], output: str, **parameters
) -> DataFrame:
    """Write one of ``REPORTS`` as tab-separated text, quarantine rejected lines and return the report rows."""
    report = REPORTS[name]
    tables, rejected = [], []
    for layout, fields in report.needs.items():
        if fields:
            parsed = parse_fields(lines[layout], layout, fields)
            tables.append(parsed.accepted)
            rejected.append(
                parsed.rejected.withColumn("source_table", F.lit(layout.table))
            )
        else:
            tables.append(parse_report_fields(lines[layout], layout))

    def compute_and_write() -> DataFrame:
        rows = report.operator(*tables, **parameters)
        rows = rows if report.saved else checkpoint(rows)
        write_text(report.as_written(rows), output)
        return rows

    return (
        write_with_quarantine(compute_and_write, _union_by_name(rejected), output)
        if rejected
        else compute_and_write()
    )


def write_all_reports(
    spark: SparkSession, album_input: str, artist_input: str, output_dir: str
) -> DataFrame:
    """Write ``result_1`` to ``result_10`` and ``rejected`` under ``output_dir``; return each report's line count.

    The input is parsed once for all reports. Each finished output gets a completion marker containing the input
    fingerprint, and only outputs with a missing or stale marker are written. A rerun therefore resumes an
    interrupted run and overwrites reports built from different input. Consumers that must not read a partially
    committed report should wait for its marker.
    """
    inputs = {ALBUM_LINES: album_input, ARTIST_LINES: artist_input}
    fingerprint = " ".join(
        run_concurrently(
            spark, *[partial(fingerprint_files, spark, p) for p in inputs.values()]
        )
    )
    root = Location(spark, output_dir)
    writers = {
        f"result_{report.task}": partial(_write_from_parsed, report)
        for report in REPORTS.values()
    }
    writers["rejected"] = _write_rejections
    pending = [
        name for name in writers if not _has_completion_marker(root / name, fingerprint)
    ]
    if pending:
        staged = run_concurrently(
            spark,
            *[partial(_parse_and_stage, spark, *source) for source in inputs.items()],
        )
        parsed = dict(zip(inputs, staged))

        def write_with_marker(name: str) -> None:
            writers[name](parsed, (root / name).path)
            _completion_marker_path(root / name).create_text(fingerprint)

        run_concurrently(spark, *[partial(write_with_marker, name) for name in pending])
    return _union_by_name(
        [
            _count_report_lines(spark, name, (root / f"result_{r.task}").path)
            for name, r in REPORTS.items()
        ]
    )


def _completion_marker_path(output: Location) -> Location:
    return output / "_RECEIPT"


def _has_completion_marker(output: Location, fingerprint: str) -> bool:
    return (
        _completion_marker_path(output).exists()
        and _completion_marker_path(output).read_text() == fingerprint
    )


def _parse_and_stage(spark: SparkSession, layout: Layout, path: str) -> DataFrame:
    """Parse and stage the typed fields, keeping ``raw_line`` only for lines that a report may reject."""
    has_null_field = F.array_contains(
        F.array(*[F.isnull(name) for name in REPORT_FIELDS[layout]]), True
    )
    parsed = parse_report_fields(read_lines(spark, path), layout)
    return stage(
        parsed.withColumn("raw_line", F.when(has_null_field, F.col("raw_line")))
    )


def _write_from_parsed(
    report: Report, parsed: Mapping[Layout, DataFrame], output: str
) -> None:
    tables = [
        parsed[layout].dropna(subset=list(fields))
        for layout, fields in report.needs.items()
    ]
    write_text(report.as_written(report.operator(*tables)), output)


def _write_rejections(parsed: Mapping[Layout, DataFrame], output: str) -> None:
    """Write each rejected line once per ``task`` that rejected it."""
    rejections = []
    for layout, lines in parsed.items():
        tasks = [
            F.when(F.isnull(field), report.task)
            for report in REPORTS.values()
            for field in report.needs.get(layout, ())
        ]
        task = F.explode(F.array_distinct(F.array_compact(F.array(*tasks)))).alias(
            "task"
        )
        source = F.lit(layout.table).alias("source_table")
        rejections.append(
            lines.dropna(subset="raw_line").select(task, source, *schemas.LINES.names)
        )
    write_table(_union_by_name(rejections), output)


def _count_report_lines(spark: SparkSession, name: str, output: str) -> DataFrame:
    return spark.read.text(output, lineSep="\n").agg(
        F.lit(REPORTS[name].task).alias("task"),
        F.lit(name).alias("report"),
        F.count("*").alias("n_lines"),
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
