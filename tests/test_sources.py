import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from refrain.jobs.outputs import quarantine_path
from refrain.jobs.transfers import export_text
from refrain.session import settings
from refrain.sources import store as store_module
from refrain.sources.readers import read_lines, with_positions
from refrain.sources.store import TableStore
from refrain.sources.writers import write_text
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    write_file,
    read_output_lines,
)


def test_text_files_are_read_verbatim_with_increasing_line_ids(spark, tmp_path):
    texts = [f'{i}, "a\N{LINE SEPARATOR}b" \t' if i % 7 else "" for i in range(500)]
    path = write_file(tmp_path / "delivery.csv", texts)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, path).orderBy("line_id").collect()
    assert [line.raw_line for line in lines] == texts
    assert lines[0].file_name.endswith("delivery.csv") and lines[0].exported_at


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
def test_line_positions_are_independent_of_file_splits(spark, tmp_path, split_bytes):
    for name, n_lines in [("a.csv", 400), ("b.csv", 90)]:
        write_file(tmp_path / name, range(1, n_lines + 1))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = with_positions(read_lines(spark, str(tmp_path))).collect()
    assert len(lines) == 490 and all(
        line.line_id == int(line.raw_line) for line in lines
    )


def test_plain_text_export_round_trips_and_quarantines_invalid_rows(spark, tmp_path):
    valid_rows = [
        (' "q" \\ é', 2**62, 5.0),
        ("", None, None),
        ("x", -1, 1e9),
        ("y", 0, 1 / 3),
        ("z", 0, -math.inf),
    ]
    invalid_rows = [("a\tb", 1, 1.0), ("a\nb", 1, 1.0), ("a\rb", 1, 1.0)]
    output = str(tmp_path / "export")
    exported_df = export_text(
        make_df(
            spark, valid_rows + invalid_rows, "name string, n bigint, score double"
        ),
        output,
    )
    assert read_output_lines(output)[:3] == [
        f' "q" \\ é\t{2**62}\t5.0',
        "\t\t",
        "x\t-1\t1000000000.0",
    ]
    assert sorted(collect_rows(exported_df)) == sorted(valid_rows)
    assert_same_rows(
        collect_rows(spark.read.parquet(quarantine_path(output))), invalid_rows
    )


def test_single_column_export_preserves_empty_lines_tabs_and_byte_order_marks(
    spark, tmp_path
):
    names = ["\N{BYTE ORDER MARK}first", "\N{BYTE ORDER MARK}second", "", None, "a\tb"]
    exported_df = export_text(
        make_df(spark, [(name,) for name in names], "name string").coalesce(1),
        str(tmp_path / "list"),
    )
    assert collect_rows(exported_df) == [(name or "",) for name in names]


def test_empty_lines_are_preserved_at_split_boundaries(spark, tmp_path):
    names = [("é" * (i % 5 // 3),) for i in range(400)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "23"}):
        exported_df = export_text(
            make_df(spark, names, "name string"), str(tmp_path / "list")
        )
        assert sorted(collect_rows(exported_df)) == sorted(names)


def test_write_text_overwrites_only_previous_output(spark, tmp_path):
    output = str(tmp_path / "report")
    write_text(spark.range(9), output)
    write_text(spark.range(2), output)
    assert read_output_lines(output) == ["0", "1"]
    for protected_path in (
        str(tmp_path),
        write_file(tmp_path / "input.csv", ["keep me"]),
    ):
        with pytest.raises(FileExistsError):
            write_text(spark.range(2), protected_path)
    assert read_output_lines(output) == ["0", "1"]


def test_interrupted_transaction_rolls_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        store.replace("one", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.replace("one", spark.range(5))
        store.append("other", spark.range(5))
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (reader.version, reader.read("one").count(), "other" in reader) == (
            0,
            1,
            False,
        )


def test_concurrent_writers_cannot_commit_same_version(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.replace("rows", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.replace("rows", spark.range(2))
    assert TableStore(spark, str(tmp_path)).read("rows").count() == 1


def test_appends_are_compacted_and_cleanup_is_limited_to_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_GENERATION", 2)
    monkeypatch.setattr(store_module, "VERSIONS_KEPT", 1)

    def increment_total(store):
        with store.transaction():
            store.append(
                "total", spark.range(1, 2), lambda df: df.agg(F.sum("id").alias("id"))
            )

    increment_total(TableStore(spark, str(tmp_path)))
    previous_run_dirs = set(Path(tmp_path, "total").iterdir())
    store = TableStore(spark, str(tmp_path))
    for _ in range(6):
        increment_total(store)
    assert sorted(collect_rows(TableStore(spark, str(tmp_path)).read("total"))) == [
        (1,),
        (2,),
        (4,),
    ]
    remaining_dirs = set(Path(tmp_path, "total").iterdir())
    assert previous_run_dirs <= remaining_dirs and len(remaining_dirs) == 4


def test_expired_paths_span_runs_and_exclude_retained_versions_and_open_transactions(
    spark, tmp_path
):
    snapshot_paths = []
    for run in range(4):
        store = TableStore(spark, str(tmp_path))
        with store.transaction():
            store.append("log", spark.range(1))
            store.replace("latest", spark.range(run, run + 1))
        snapshot_paths += set(map(str, Path(tmp_path, "latest").iterdir())) - set(
            snapshot_paths
        )
    manifest_paths = sorted(map(str, Path(tmp_path, "versions").glob("*.json")))
    with store.transaction():
        store.replace("latest", spark.range(1))
        reader = TableStore(spark, str(tmp_path))
        assert (
            reader.expired_paths(versions_kept=2)
            == sorted(snapshot_paths[:2]) + manifest_paths[:2]
        )
        assert reader.expired_paths() == []
    assert all(Path(path).exists() for path in snapshot_paths + manifest_paths)
    with pytest.raises(ValueError):
        reader.expired_paths(versions_kept=0)
