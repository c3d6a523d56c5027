"""Group exact and near-duplicate documents.

Two texts share an edge if the weighted Jaccard similarity of their TF-IDF shingle vectors meets a threshold. Each
connected component is a duplicate class. Exact duplicates count as one text for both the search and IDF.

Candidates are found by locality-sensitive hashing (LSH) on bands of weighted MinHash samples, and every edge is
verified against the vectors. Buckets are never capped or expanded into pairs. Members are first compared with a pivot,
the bucket's most representative member, which resolves nearly all of them. If a bucket still spans several classes,
the members whose weights allow a cross-class edge are compared in tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.arrays import from_matrix
from refrain.llm.documents import (
    document_id,
    deduplicate_by_key,
    sanitize_text,
    anti_join_by_key,
)
from refrain.llm.ragged import MIB, Ragged, slice_batches_by_bytes
from refrain.llm.shingles import build_shingle_vectors
from refrain.llm.weighted_minhash import band_keys, sample, find_spanning_edges
from refrain.plans.components import connected_components
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure, save_with_totals, stage

# Target number of vector entries per tile. Each vector also counts for a fixed overhead.
TILE_ENTRIES = 2**18
VECTOR_OVERHEAD = 256

# Break-even point: comparing this many probes with their whole bucket costs about as much as grouping its shingles.
FEW_PROBES = 128

# Weights are single precision, so allow for rounding error to keep pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. By default, a pair at the threshold is a candidate with probability 0.99995."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5


def find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` and a ``keep`` flag marking its class's canonical document.

    The canonical document has the smallest id, which is also the class id. Words are split on ASCII whitespace and
    lowercased. A text shorter than the shingle size becomes a single shingle, so null, empty and blank
    texts form one class. Texts are never truncated, and the similarity threshold is inclusive.
    Rows with the same id and text count as one document. Rows that share an id but differ in text are classified
    separately, and null ids sort last. Extra columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, similarity).select(
        "key.doc_id", "class_id", "keep"
    )


def drop_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class found by ``find_duplicates``, preserving all columns."""
    duplicates = measure(
        _assign_duplicate_classes(docs, similarity)
        .where(~F.col("keep") | (F.col("n_rows") > 1))
        .select("key", "keep")
    )
    canonical_docs = anti_join_by_key(
        docs, _row_key(), duplicates.where(~F.col("keep")).select("key")
    )
    return deduplicate_by_key(
        canonical_docs, _row_key(), measure(duplicates.rows.where("keep").select("key"))
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _row_key() -> Column:
    return F.struct(
        document_id(), F.xxhash64(sanitize_text()).alias("text_hash")
    ).alias("key")


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    fingerprints = docs.select(
        _row_key(), _text_digest(), F.octet_length(sanitize_text()).alias("n_bytes")
    )
    doc_counts = stage(
        fingerprints.groupBy("key", "digest", "n_bytes").agg(
            F.count("*").alias("n_rows")
        )
    )
    text_counts = doc_counts.groupBy("digest", "n_bytes").agg(
        F.min("key.doc_id").alias("doc_id"), F.sum("n_rows").alias("n_rows")
    )
    texts, totals = save_with_totals(
        text_counts, n_texts=F.count("*"), n_bytes=F.sum("n_bytes")
    )
    has_exact_duplicates = F.col("n_rows") > 1
    duplicate_digests = measure(
        texts.where(has_exact_duplicates).select(F.col("digest").alias("key"))
    )
    distinct_texts = deduplicate_by_key(
        docs.select(_text_digest(), sanitize_text().alias("text")),
        F.col("digest"),
        duplicate_digests,
    )
    vectors = build_shingle_vectors(
        distinct_texts,
        **totals,
        shingle_words=similarity.shingle_words,
        min_shared=similarity.threshold - ROUNDING_TOLERANCE
    )
    nodes = stage(vectors.withColumn("node", F.monotonically_increasing_id()))

    digest_roots = _with_root(
        nodes.select("digest", "node"), _find_connected_components(nodes, similarity)
    ).drop("node")
    candidate_texts = stage(
        join_balanced(texts, digest_roots, "digest", "left").where(
            has_exact_duplicates | F.col("root").isNotNull()
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    canonical_by_root = (
        candidate_texts.where(F.col("root").isNotNull())
        .groupBy("root")
        .agg(F.min(sort_key).alias("leader"))
    )
    canonical_by_digest = join_balanced(
        candidate_texts, canonical_by_root, "root", "left"
    ).select("digest", F.coalesce("leader", sort_key).alias("leader"))

    is_singleton = F.col("leader").isNull()
    is_canonical = F.col("key.doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("digest") == F.col("leader.digest")
    )
    class_id = (
        F.when(is_singleton, F.col("key.doc_id"))
        .otherwise(F.col("leader.doc_id"))
        .alias("class_id")
    )
    keep = (is_singleton | is_canonical).alias("keep")
    return join_balanced(doc_counts, canonical_by_digest, "digest", "left").select(
        "key", "n_rows", class_id, keep
    )


def _find_connected_components(
    nodes: DataFrame, similarity: SimilarityConfig
) -> Measured:
    bucketed = stage(_assign_lsh_buckets(nodes, similarity))
    pivots = bucketed.groupBy("bucket").agg(
        F.max_by("node", "shared").alias("pivot"), F.count("*").alias("n")
    )
    members = join_balanced(bucketed, pivots.where(F.col("n") > 1).drop("n"), "bucket")
    is_pivot = F.col("node") == F.col("pivot")

    pivot_groups = members.select(
        F.col("pivot").alias("group"), "node", "size", is_pivot.alias("probes")
    ).distinct()
    components = connected_components(
        _verify(
            stage(pivot_groups).withColumn("root", F.col("node")), nodes, similarity
        )
    )

    non_pivots = _with_root(
        members.where(~is_pivot).drop("pivot").withColumnRenamed("bucket", "group"),
        components,
    )
    class_sizes = non_pivots.groupBy("group", "root").count().groupBy("group")
    mixed_groups = class_sizes.agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("n")
    ).where(F.col("n") > 1)
    unresolved = measure(
        join_balanced(non_pivots, mixed_groups, "group").withColumn(
            "outside", F.col("root") != F.col("largest")
        )
    )
    if unresolved.n_rows:
        unresolved = measure(
            _prune_candidates(unresolved.rows.drop("largest", "n"), similarity)
        )
    if unresolved.n_rows > FEW_PROBES:
        unresolved = _prune_large_groups(unresolved, nodes, similarity)
    if not unresolved.n_rows:
        return components

    # These edges merge entire classes, so propagate each new root to the class's members.
    merged = connected_components(_verify(unresolved.rows, nodes, similarity))
    relabeled = _with_root(components.rows.toDF("member", "node"), merged).select(
        "member", "root"
    )
    return measure(merged.rows.union(relabeled))


def _prune_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep members that could have a new edge in their ``group``, flagging at least one endpoint of each in ``probes``.

    A text's overlap with another is at most its shared weight, which puts an upper bound on the weight of any match.
    The lower-weight endpoint of an edge must therefore be within its own bound (*tight*). A new edge also has an
    endpoint ``outside`` the largest class, and the smaller of these two sets is used as probes. Templated pages with
    too much unique content exceed their own bound, so large groups of them are never compared pairwise.
    """
    weight = F.col("weight")
    is_outside = F.col("outside")
    max_match_weight = weight * (
        F.col("shared") * (1 + 1 / (similarity.threshold - 2 * ROUNDING_TOLERANCE)) - 1
    )
    is_within_bound = max_match_weight >= weight
    group_bounds = members.groupBy("group").agg(
        F.min(F.when(is_within_bound, weight)).alias("lightest"),
        F.max(F.when(is_outside, max_match_weight)).alias("farthest"),
    )
    can_match = (max_match_weight >= F.col("lightest")) & (
        is_outside | (weight <= F.col("farthest"))
    )
    candidates = join_balanced(members, group_bounds, "group").where(can_match)
    probe_strategies = candidates.groupBy("group").agg(
        (F.count_if(is_within_bound) < F.count_if(is_outside)).alias("few_tight")
    )
    is_probe = (
        F.when(F.col("few_tight"), is_within_bound)
        .otherwise(is_outside)
        .alias("probes")
    )
    return join_balanced(candidates, probe_strategies, "group").select(
        *members.columns, is_probe
    )


def _prune_large_groups(
    members: Measured, nodes: DataFrame, similarity: SimilarityConfig
) -> Measured:
    """Prune groups that have many probes, without losing any edges.

    Members of a large class share nearly all their weight, but mostly within the class. Only shingles that also
    occur in another class can contribute to a new edge, so the weight bounds are recomputed from those alone. A few
    outlier variants would make all of a class's shingles count, so they act as probes in a copy of the group instead.
    """
    is_small = F.col("count") <= FEW_PROBES
    large_groups = measure(
        members.rows.where("probes").groupBy("group").count().where(~is_small)
    )
    if not large_groups.n_rows:
        return members
    large_group_members, small_group_members = (
        join_balanced(members.rows, large_groups, "group", how)
        for how in ("left_semi", "left_anti")
    )

    small_classes = large_group_members.groupBy("group", "root").count().where(is_small)
    groups_with_outliers = large_groups.bounding(
        small_classes.groupBy("group")
        .agg(F.sum("count").alias("count"))
        .where(is_small)
    )
    outliers = join_balanced(
        small_classes, groups_with_outliers, "group", "left_semi"
    ).select("group", "root", is_small.alias("probes"))
    flagged = join_balanced(
        large_group_members.drop("probes"), outliers, ["group", "root"], "left"
    ).fillna({"probes": False})
    group_copies = join_balanced(
        flagged, groups_with_outliers, "group", "left_semi"
    ).withColumn("group", F.xxhash64("group"))

    non_outliers = stage(flagged.where(~F.col("probes")).drop("probes", "shared"))
    shared_fractions = _cross_class_shared_weight(
        join_balanced(nodes, non_outliers.select("node", "root").distinct(), "node")
    )
    pruned = _prune_candidates(
        join_balanced(non_outliers, shared_fractions, "node"), similarity
    )
    return measure(small_group_members.unionByName(group_copies).unionByName(pruned))


def _cross_class_shared_weight(vectors: DataFrame) -> DataFrame:
    """Return the fraction of each ``node``'s weight that is ``shared`` with vectors of a different ``root``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "shingles", MIB):
            shingles, weights = _unpack_vectors(batch)
            id_columns = {
                name: batch[name].take(shingles.row_numbers)
                for name in ("node", "root")
            }
            yield pa.record_batch(
                id_columns
                | {"shingle": shingles.values.view(np.int64), "weight": weights}
            )

    packed = vectors.select("node", "root", "shingles", "weights")
    entries = packed.mapInArrow(
        explode_shingles, "node bigint, root bigint, shingle bigint, weight float"
    )
    cross_class_shingles = (
        entries.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("crosses"))
        .where("crosses")
    )
    shared_fraction = F.sum(
        F.when(F.col("crosses"), F.col("weight")).otherwise(0.0)
    ) / F.sum("weight")
    return (
        join_balanced(entries, cross_class_shingles, "shingle", "left")
        .groupBy("node")
        .agg(shared_fraction.alias("shared"))
    )


def _with_root(rows: DataFrame, components: Measured) -> DataFrame:
    return join_balanced(rows, components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bands = similarity.bands
    n_samples = similarity.bands * similarity.samples_per_band

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "shingles", MIB // 8):
            shingles, weights = _unpack_vectors(batch)
            buckets = from_matrix(
                band_keys(sample(shingles, weights, n_samples), n_bands)
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shared": batch["shared"],
                    "weight": Ragged(weights, shingles.offsets).sums(np.float64),
                    "size": shingles.lengths + VECTOR_OVERHEAD,
                    "bucket": buckets,
                }
            )

    schema = (
        "node bigint, shared double, weight double, size bigint, bucket array<bigint>"
    )
    return (
        nodes.drop("digest")
        .mapInArrow(compute_buckets, schema)
        .withColumn("bucket", F.explode("bucket"))
    )


def _verify(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each probe with the rest of its ``group`` and return the verified edges between their ``root``s.

    Members are hash-partitioned into tiles, with probe tiles first. Each task gets one probe tile and one later tile,
    so there is always a final non-probe tile, even if it is empty.
    """
    is_probe = F.col("probes")
    threshold = similarity.threshold - ROUNDING_TOLERANCE

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("size"))) / TILE_ENTRIES)

    def compare_tiles(table: pa.Table) -> pa.Table:
        # Row order determines which edges are returned, so sort to keep task retries deterministic.
        table = table.sort_by("node")
        roots = table["root"].to_numpy()
        probe_indices = np.flatnonzero(table["probes"].to_numpy())
        edges = np.array(
            list(
                find_spanning_edges(
                    *_unpack_vectors(table), probe_indices, roots, threshold
                )
            ),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"a": roots[edges[:, 0]], "b": roots[edges[:, 1]]})

    tile_counts = members.groupBy("group").agg(
        count_tiles(is_probe).alias("probing"), count_tiles(~is_probe).alias("passive")
    )
    n_probe_tiles = F.col("probing")
    n_non_probe_tiles = F.coalesce("passive", F.lit(1))
    node_hash = F.xxhash64("node")
    tile_id = F.when(is_probe, F.pmod(node_hash, n_probe_tiles)).otherwise(
        n_probe_tiles + F.pmod(node_hash, n_non_probe_tiles)
    )
    last_tile_id = (
        F.when(is_probe, n_probe_tiles + n_non_probe_tiles).otherwise(n_probe_tiles) - 1
    )
    replicated = join_balanced(members, tile_counts, "group").withColumn(
        "other", F.explode(F.sequence(F.lit(0), last_tile_id))
    )
    tile_pair = F.struct(
        "group",
        F.least(tile_id, "other").alias("i"),
        F.greatest(tile_id, "other").alias("j"),
    ).alias("cell")
    assignments = replicated.where(tile_id != F.col("other")).select(
        tile_pair, "node", "root", (tile_id < F.col("other")).alias("probes")
    )
    tiled_vectors = join_balanced(
        nodes.select("node", "shingles", "weights"), assignments, "node"
    )
    return tiled_vectors.groupBy("cell").applyInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def _unpack_vectors(rows: pa.RecordBatch | pa.Table) -> tuple[Ragged, np.ndarray]:
    return (
        Ragged.of_bytes(rows["shingles"], np.uint64),
        Ragged.of_bytes(rows["weights"], np.float32).values,
    )
