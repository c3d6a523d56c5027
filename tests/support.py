"""Helpers to build inputs, read outputs and compare results."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refrain import schemas

MARCH_1 = datetime(2024, 3, 1, tzinfo=UTC)


def arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def line_rows(texts, first_id=1, file_name="delivery", exported_at=MARCH_1):
    return [
        (line_id, file_name, exported_at, text)
        for line_id, text in enumerate(texts, first_id)
    ]


def make_lines_df(spark, texts, **source_metadata):
    return make_df(spark, line_rows(texts, **source_metadata), schemas.LINES)


def write_tables(folder: Path, **tables) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder) -> list[str]:
    text = b"".join(
        part_file.read_bytes() for part_file in sorted(Path(folder).glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, statement: str):
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(statement)


def typed_columns(relation) -> list[tuple[str, str]]:
    """Return the schema of a DuckDB relation in ``DataFrame.dtypes`` format."""
    duckdb_to_spark = {"varchar": "string", "integer": "int"}
    dtypes = [str(dtype).lower().replace(" ", "") for dtype in relation.types]
    return [
        (column, duckdb_to_spark.get(dtype, dtype))
        for column, dtype in zip(relation.columns, dtypes)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""

    def sort_key(row):
        return repr(
            [
                f"{value + 0.0:.6g}" if isinstance(value, float) else value
                for value in row
            ]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_row = [
            (
                pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def word_bags(tweets, separator=None) -> dict[str, Counter]:
    """Count each user's words in pure Python, splitting on ``separator`` (whitespace by default)."""
    counts_by_user = defaultdict(Counter)
    for user, text in tweets:
        if user is not None:
            counts_by_user[user].update([] if text is None else text.split(separator))
    return dict(counts_by_user)


def overlap(left: Counter, right: Counter) -> int:
    return sum(min(left[word], right[word]) for word in left.keys() & right.keys())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, folder: Path, action) -> int:
    """Run ``action`` and count the rows its tasks read from files, using an event log written to ``folder``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )
