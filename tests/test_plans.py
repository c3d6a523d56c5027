import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from refrain.cli import QUERIES
from refrain.plans import joins, ranking
from refrain.plans.components import connected_components
from refrain.plans.materialize import (
    checkpoint,
    measure,
    scratch_path,
    shared_folder,
    stage,
    temporary_scratch,
)
from refrain.plans.parallel import run_concurrently
from refrain.session import settings
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = [1] * 40 + [2] * 3 + [None] * 20 + list(range(3, 20))
    left = make_df(spark, [(key, 0) for key in keys], "key int, x int")
    right = make_df(
        spark,
        [(key, i % 3) for i, key in enumerate([1] * 9 + [2] * 30 + [None, 5, 77])],
        "key int, y int",
    )
    assert_same_rows(
        collect_rows(joins.join_balanced(left, right, "key", how)),
        collect_rows(left.join(right, "key", how)),
    )


def test_join_spreads_duplicate_hot_key_rows_across_partitions(spark, no_broadcast):
    skewed_df = spark.range(48_000, numPartitions=48).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    with settings(spark, MANY_PARTITIONS):
        joined = joins.join_balanced(skewed_df, spark.range(48_000), "id")
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 48_000 / 6


def test_join_broadcasts_only_when_measured_size_is_within_limit(spark):
    df = spark.range(10)
    wide_df = make_df(spark, [(1, "x" * 5000)], "id bigint, text string")
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_balanced(df, wide_df, "id")
    )
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "5000"}):
        assert "Broadcast" not in get_executed_plan(
            joins.join_balanced(df, wide_df, "id")
        )
        filtered = measure(wide_df).where(F.col("id") > 1)
        assert "BroadcastHashJoin" in get_executed_plan(
            joins.join_balanced(df, filtered, "id")
        )


def test_rows_are_numbered_without_gaps_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHORT_LIST", 999)
    df = spark.range(1000).select("id", (F.col("id") * 37 % 11).alias("score"))
    with settings(spark, MANY_PARTITIONS):
        numbered = ranking.number_rows(df, [F.desc("score"), "id"])
    expected = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    assert numbered.rdd.getNumPartitions() == 16
    assert collect_rows(numbered) == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("k", [0, 3, 2**31 - 1])
@pytest.mark.parametrize("short_list", [2, 1000])
def test_top_rows_for_any_k(spark, monkeypatch, k, short_list):
    monkeypatch.setattr(ranking, "SHORT_LIST", short_list)
    groups = {None: range(40), "big": range(40, 400), "small": range(400, 402)}
    df = make_df(
        spark,
        [(group, i) for group, ids in groups.items() for i in ids],
        "group string, id int",
    )
    with settings(spark, MANY_PARTITIONS):
        overall = collect_rows(ranking.top_rows(df, ["id"], k).select("place", "id"))
        per_group = collect_rows(ranking.top_rows_per_group(df, "group", ["id"], k))
    assert overall == list(enumerate(range(402), 1))[:k]
    assert_same_rows(
        per_group,
        [
            (rank, g, i)
            for g, ids in groups.items()
            for rank, i in enumerate(ids[:k], 1)
        ],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    star = range(100)
    cycle = range(200, 203)
    chain_nodes = range(1000, 31_000)
    chain = random.Random(1).sample(chain_nodes, len(chain_nodes))
    edges = [
        *zip(chain, chain[1:]),
        *[(50, i) for i in star],
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    roots = connected_components(
        make_df(spark, [*edges, *edges[:5], (700, 700)], "a bigint, b bigint")
    ).rows
    expected = [
        (node, nodes[0]) for nodes in (star, cycle, chain_nodes) for node in nodes[1:]
    ]
    assert sorted(collect_rows(roots)) == expected


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert shared_dir in scratch_path(spark, "anything")
    assert all(shared_dir in file for file in stage(spark.range(3)).inputFiles())
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_temporary_scratch_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with temporary_scratch(spark):
        (inner_df,) = run_concurrently(spark, lambda: stage(outer_df))
        staged_file = Path(inner_df.inputFiles()[0].removeprefix("file:"))
        assert staged_file.exists()
    assert not staged_file.exists() and outer_df.count() == 3


def test_balanced_self_join_without_adaptive_execution(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        staged_df = stage(spark.range(5))
        df = staged_df.limit(0).union(staged_df)
        assert joins.join_balanced(df, df.groupBy("id").count(), "id").count() == 5


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("recommend_users", "TakeOrderedAndProject"),
        ("top_albums_per_genre", "WindowGroupLimit"),
        ("word_frequency", "EqualTo(user_name"),
        (
            "genre_sales_by_year",
            "ReadSchema: struct<genre:string,year_of_pub:int,num_of_sales:bigint>",
        ),
        ("catalog_summary_exact", "partial_count"),
    ],
)
def test_plans_use_pruning_and_pushdown_without_python_udfs_or_cross_joins(
    spark, sample_dir, name, expected
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert expected in plan
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )
