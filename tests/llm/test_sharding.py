import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from refrain.llm.queries import document_shards
from refrain.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_no_python_or_cartesian_nodes,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_stored_rows


def make_skewed_size_rows(n_rows):
    rng = random.Random(0)
    return [
        (doc_id, "x" * min(int(rng.paretovariate(1) * 20), 2500))
        for doc_id in range(n_rows)
    ]


def shards_by_recursion(rows, limit, prefix=""):
    """Return the expected shard per ID by recursively splitting (doc_id, hash bits, size) rows on hash prefix."""
    if sum(size for *_, size in rows) <= limit:
        return {doc_id: f"h{prefix}" for doc_id, *_ in rows}
    splits = [
        shards_by_recursion(
            [r for r in rows if r[1].startswith(prefix + bit)], limit, prefix + bit
        )
        for bit in "01"
    ]
    return splits[0] | splits[1]


def sizes_by_shard(sharded_df):
    sizes = defaultdict(list)
    for text, shard in collect_rows(sharded_df.select("text", "shard")):
        sizes[shard].append(len((text or "").encode()))
    return sizes


@pytest.mark.parametrize("limit", [2500, 10**6])
def test_splits_exactly_the_oversized_buckets(spark, limit):
    docs_df = make_documents(spark, make_skewed_size_rows(600))
    hashed_rows = collect_rows(
        docs_df.select(
            "doc_id", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), F.length("text")
        )
    )
    sharded_df = assign_shards(docs_df, limit)
    assert dict(
        collect_rows(sharded_df.select("doc_id", "shard"))
    ) == shards_by_recursion(hashed_rows, limit)
    assert_no_python_or_cartesian_nodes(sharded_df)


def test_adding_rows_only_extends_prefixes_of_split_shards(spark, no_broadcast):
    before, after = (
        dict(
            collect_rows(
                assign_shards(
                    make_documents(spark, make_skewed_size_rows(n_rows)), 8000
                ).select("doc_id", "shard")
            )
        )
        for n_rows in (500, 600)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set(before.values()) & set(after.values()) and set(before.values()) - set(
        after.values()
    )


def test_skewed_key_overflows_into_full_shards(spark):
    sizes = sizes_by_shard(
        assign_shards(
            make_documents(
                spark, make_skewed_size_rows(400) + [(None, "y" * 500)] * 200
            ),
            5000,
        )
    )
    assert (
        sum(map(len, sizes.values())) == 600 and max(map(sum, sizes.values())) <= 5000
    )
    assert [row_sizes for shard, row_sizes in sizes.items() if "-" in shard] == [
        [500] * 10
    ] * 20


def test_writes_edge_case_rows_intact_with_one_file_per_shard(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 2000)
    assert_same_rows(
        collect_rows(written_df.drop("shard")), collect_rows(docs_df.drop("shard"))
    )
    sizes = sizes_by_shard(written_df)
    assert all(
        sum(row_sizes) <= 2000 or len(row_sizes) == 1 for row_sizes in sizes.values()
    )
    assert sorted(
        file.parent.name for file in tmp_path.glob("shards/*/part-*")
    ) == sorted(f"shard={s}" for s in sizes)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(write_shards(make_documents(spark, []), str(tmp_path / "shards")))
        == []
    )


def test_document_shards_query_lists_every_document(spark, sample_dir):
    expected = [
        (doc_id, "h", len(text.encode()))
        for doc_id, text, *_ in read_stored_rows(sample_dir, "documents")
    ]
    assert_same_rows(collect_rows(document_shards(spark, sample_dir)), expected)
