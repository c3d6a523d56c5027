"""Artist-level views of the stored catalog. Duplicate artist rows never cause join fan-out on albums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.numbers import (
    average_score,
    critic_score,
    to_bigint,
    decimal_sum,
)
from refrain.operators.overlap import overlap_scores
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure
from refrain.plans.ranking import number_rows_per_group, top_rows, top_rows_per_group


def deduplicate_artists(artists: DataFrame) -> DataFrame:
    """Return one row per artist, taking each column's minimum because there is no way to tell which row is latest."""
    return artists.groupBy("artist_id").agg(
        F.min("art_name").alias("art_name"), F.min("country").alias("country")
    )


def albums_with_artists(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Enrich every album row with its mean score and, if its artist is known, their stage name and country."""
    scored_albums = albums.select(
        "album_id",
        "artist_id",
        "genre",
        "year_of_pub",
        "num_of_sales",
        average_score().alias("avg_score"),
    )
    artist_lookup = deduplicate_artists(artists).withColumn("artist_known", F.lit(True))
    return (
        join_balanced(scored_albums, artist_lookup, "artist_id", "left")
        .fillna({"artist_known": False})
        .select(*scored_albums.columns, "artist_known", "art_name", "country")
    )


def artist_scorecard(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Summarize album count, sales, active years and reviews per known artist, including those without albums."""
    artist_stats = albums.groupBy("artist_id").agg(
        F.count("*").alias("n_albums"),
        decimal_sum("num_of_sales").alias("total_sales"),
        F.min("year_of_pub").alias("first_year"),
        F.max("year_of_pub").alias("last_year"),
        F.avg(critic_score("mtv")).alias("avg_mtv"),
        F.max(average_score()).alias("best_avg_score"),
        F.count_if(F.col("mtv_critic") == 5).alias("n_top_mtv"),
    )
    return (
        deduplicate_artists(artists)
        .join(artist_stats, "artist_id", "left")
        .withColumn("total_sales", to_bigint(F.col("total_sales")))
        .fillna(0, ["n_albums", "total_sales", "n_top_mtv"])
    )


def top_selling_artists_per_country(
    albums: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` artists by total sales in each country."""
    sales = (
        albums.dropna(subset="num_of_sales")
        .groupBy("artist_id")
        .agg(decimal_sum("num_of_sales").alias("total_sales"))
    )
    artist_sales = (
        deduplicate_artists(artists)
        .dropna(subset="country")
        .join(sales, "artist_id")
        .withColumn("total_sales", to_bigint(F.col("total_sales")))
    )
    top_artists = top_rows_per_group(
        artist_sales, "country", [F.desc("total_sales"), "artist_id"], k
    )
    return top_artists.select(
        "country", "place", "artist_id", "art_name", "total_sales"
    )


def artist_mtv_ranking(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Rank all reviewed artists by mean MTV score within each country. An artist may appear in multiple countries."""
    country_artists = (
        artists.dropna(subset="country")
        .groupBy("country", "artist_id")
        .agg(F.min("art_name").alias("art_name"))
    )
    scores = (
        albums.where(critic_score("mtv").isNotNull())
        .groupBy("artist_id")
        .agg(F.count("*").alias("n_scores"), F.avg("mtv_critic").alias("avg_mtv"))
    )
    ranked = number_rows_per_group(
        country_artists.join(scores, "artist_id"),
        "country",
        [F.desc("avg_mtv"), "artist_id"],
    )
    return ranked.select(
        "country", "artist_id", "art_name", "n_scores", "avg_mtv", "place"
    )


def with_artist_details(results: Measured, artists: DataFrame) -> DataFrame:
    """Add stage name and country to a small result set, looking up only the artists it references."""
    matched = join_balanced(
        artists.select("artist_id", "art_name", "country"),
        results,
        "artist_id",
        "left_semi",
    )
    return results.rows.join(deduplicate_artists(matched), "artist_id", "left")


def recommend_artists(
    albums: DataFrame, artists: DataFrame, artist_id: int, k: int = 10
) -> DataFrame:
    """Return the ``k`` artists whose album counts by genre and year overlap most with those of ``artist_id``."""
    releases = (
        albums.select("artist_id", "genre", "year_of_pub")
        .dropna()
        .withColumn("n", F.lit(1))
    )
    scores = overlap_scores(
        releases, artist_id, owner="artist_id", item=("genre", "year_of_pub")
    )
    top_artists = top_rows(scores, [F.desc("score"), "artist_id"], k)
    return with_artist_details(measure(top_artists), artists).select(
        "place", "artist_id", "art_name", "score"
    )
