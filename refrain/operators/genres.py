"""Catalog aggregations by genre. Genres are matched exactly; null and the empty string are separate genres."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.numbers import (
    CRITICS,
    average_score,
    critic_score,
    exact_sum,
    to_bigint,
    decimal_sum,
)
from refrain.functions.sketches import distinct_sketch
from refrain.operators.artists import deduplicate_artists
from refrain.plans.parallel import sketch_merge_salt
from refrain.plans.ranking import top_rows_per_group

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of at most about 0.02%.
QUANTILE_SKETCH_SIZE = 16384


def top_albums_per_genre(albums: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` albums per genre, ranking each album once per genre by its highest average score."""
    best_versions = (
        albums.groupBy("genre", "album_id")
        .agg(F.max(average_score()).alias("avg_score"))
        .dropna(subset="avg_score")
    )
    top_k = top_rows_per_group(
        best_versions, "genre", [F.desc("avg_score"), "album_id"], k
    )
    return top_k.select("genre", "place", "album_id", "avg_score")


def sales_cells(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate ``n_albums`` and decimal ``sales`` by artist ``country`` and ``genre``."""
    artist_sales = albums.groupBy("artist_id", "genre").agg(
        F.count("*").alias("n_albums"), decimal_sum("num_of_sales").alias("sales")
    )
    return (
        artist_sales.join(deduplicate_artists(artists), "artist_id", "left")
        .groupBy("country", "genre")
        .agg(F.sum("n_albums").alias("n_albums"), decimal_sum("sales").alias("sales"))
    )


def sales_per_country_and_genre(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Return a cube of album counts and sales over country and genre; ``breakdown`` names the grouping set."""
    base_sales = sales_cells(albums, artists)
    grouping_sets = _expand_grouping_sets(
        country_genre=["country", "genre"],
        country=["country"],
        genre=["genre"],
        total=[],
    )
    return (
        _ensure_total_row(base_sales.select(grouping_sets, "n_albums", "sales"))
        .groupBy("breakdown", "country", "genre")
        .agg(
            exact_sum("n_albums").alias("n_albums"),
            exact_sum("sales").alias("total_sales"),
        )
    )


def genre_sales_by_year(albums: DataFrame) -> DataFrame:
    """Return each genre's annual sales, share of that year's total and year-over-year change (null after a gap)."""
    genre_sales = (
        albums.dropna(subset=["year_of_pub", "num_of_sales"])
        .groupBy("genre", "year_of_pub")
        .agg(decimal_sum("num_of_sales").alias("sales"))
    )
    yearly_totals = genre_sales.groupBy("year_of_pub").agg(
        exact_sum("sales").alias("year_sales")
    )
    genre_window = Window.partitionBy("genre").orderBy("year_of_pub")
    is_consecutive_year = F.lag("year_of_pub").over(genre_window) + 1 == F.col(
        "year_of_pub"
    )
    changes = genre_sales.withColumn(
        "change",
        F.when(is_consecutive_year, F.col("sales") - F.lag("sales").over(genre_window)),
    )
    total = to_bigint(F.col("sales"))
    return changes.join(yearly_totals, "year_of_pub").select(
        "genre",
        "year_of_pub",
        total.alias("total_sales"),
        F.try_divide(total, "year_sales").alias("year_share"),
        to_bigint(F.col("change")).alias("sales_change"),
    )


def critic_agreement(albums: DataFrame) -> DataFrame:
    """Return mean scores, mean absolute difference and correlation per genre and pair of critics.

    Only albums scored by both critics are included.
    """
    pairs = [
        F.struct(
            F.lit(first).alias("critic_a"),
            F.lit(second).alias("critic_b"),
            critic_score(first).alias("a"),
            critic_score(second).alias("b"),
        )
        for first, second in combinations(CRITICS, 2)
    ]
    a, b = F.col("a"), F.col("b")
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clamped = F.when(F.abs(pearson) <= 1e-9, 0.0).when(
        F.abs(pearson) > 1, F.signum(pearson)
    )
    return (
        albums.select("genre", F.inline(F.array(*pairs)))
        .dropna(subset=["a", "b"])
        .groupBy("genre", "critic_a", "critic_b")
        .agg(
            F.count("*").alias("n_albums"),
            F.count_if(a == b).alias("n_equal"),
            F.avg(a).alias("mean_a"),
            F.avg(b).alias("mean_b"),
            F.avg(F.abs(a - b)).alias("mean_gap"),
            F.when(both_have_variance, clamped.otherwise(pearson)).alias("correlation"),
        )
    )


def approx_artists_per_genre_and_year(albums: DataFrame) -> DataFrame:
    """Estimate distinct artist counts by genre and year, by genre and in total.

    HLL sketches are built once per genre and year, then merged for the coarser grouping sets.
    """
    sketches = (
        albums.dropna(subset="artist_id")
        .groupBy("genre", "year_of_pub")
        .agg(distinct_sketch("artist_id").alias("sketch"))
    )
    grouping_sets = _expand_grouping_sets(
        genre_year=["genre", "year_of_pub"], genre=["genre"], total=[]
    )
    return (
        _ensure_total_row(sketches.select(grouping_sets, "sketch"))
        .groupBy("breakdown", "genre", "year_of_pub")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_artists"))
    )


def approx_sales_quantiles_per_genre(albums: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sales per genre. Each estimate is an observed value."""
    sketches = (
        albums.dropna(subset="num_of_sales")
        .select("genre", "num_of_sales", sketch_merge_salt())
        .groupBy("genre", "lane")
        .agg(
            F.kll_sketch_agg_bigint("num_of_sales", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
        .groupBy("genre")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    return sketches.select(
        "genre",
        F.kll_sketch_get_n_bigint("sketch").alias("n_albums"),
        *[
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
            for name, q in QUANTILES.items()
        ],
    )


def _expand_grouping_sets(**grouping_sets: list[str]) -> Column:
    """Emit one row per named grouping set, with null for the keys that are not in the set."""
    all_keys = max(grouping_sets.values(), key=len)
    structs = [
        F.struct(
            F.lit(name).alias("breakdown"),
            *[
                F.when(F.lit(key in group_keys), F.col(key)).alias(key)
                for key in all_keys
            ],
        )
        for name, group_keys in grouping_sets.items()
    ]
    return F.inline(F.array(*structs))


def _ensure_total_row(df: DataFrame) -> DataFrame:
    """Append a placeholder row so that the grand total is reported even for empty input."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("breakdown")
    )
    return df.unionByName(placeholder, allowMissingColumns=True)
