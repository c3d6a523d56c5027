"""Run the streaming jobs by replaying stored tables in micro-batches until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from refrain.plans.materialize import scratch_path
from refrain.plans.parallel import input_bytes
from refrain.queries.common import SECOND_USER
from refrain.sources.readers import read_table
from refrain.streaming import catalog, tweets
from refrain.streaming.base import StreamJob
from refrain.streaming.replay import replay_table

# Input bytes per state partition. A replay's input size is known up front; use at least one partition per core.
BYTES_PER_STATE_PARTITION = 256 * 2**20


def stream_user_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-user word counts as tweet lines arrive."""
    return _replay(spark, data_dir, tweets.UserWordCounts, ["tweet_lines"])


def stream_recommend_users(
    spark: SparkSession, data_dir: str, user: str = SECOND_USER, k: int = 10
) -> DataFrame:
    """Maintain recommendations for ``user`` as tweet lines arrive."""
    return _replay(
        spark, data_dir, tweets.UserRecommendations, ["tweet_lines"], user=user, k=k
    )


def stream_daily_tweet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets, words, users and rejected lines per export date, including late-arriving files."""
    return _replay(spark, data_dir, tweets.DailyActivity, ["tweet_lines"])


def stream_current_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each album as album lines arrive out of order."""
    return _replay(spark, data_dir, catalog.CurrentAlbums, ["album_lines"])


def stream_sales_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running sales totals per genre."""
    return _replay(spark, data_dir, catalog.SalesPerGenre, ["album_lines"])


def stream_artists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain artist counts per country, accounting for updates to an artist's country."""
    return _replay(spark, data_dir, catalog.ArtistsPerCountry, ["artist_lines"])


def stream_top_albums_with_country(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Maintain the top ``k`` albums by score, with each artist's country, as albums arrive."""
    artists_df = read_table(spark, data_dir, "artists")
    return _replay(
        spark,
        data_dir,
        catalog.TopAlbumsWithCountry,
        ["albums"],
        artists=artists_df,
        k=k,
    )


def stream_artists_with_top_mtv_score(
    spark: SparkSession, data_dir: str, score: float = 5.0
) -> DataFrame:
    """Emit each stage name with the top MTV score once, as albums and artists arrive."""
    return _replay(
        spark,
        data_dir,
        catalog.TopMtvArtists,
        ["album_lines", "artist_lines"],
        score=score,
    )


def stream_album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct counts of albums, artists and genres, plus the year range."""
    return _replay(spark, data_dir, catalog.AlbumSummary, ["albums"])


def _replay(
    spark: SparkSession,
    data_dir: str,
    kind: type[StreamJob],
    tables: list[str],
    **parameters
) -> DataFrame:
    job = kind(spark, scratch_path(spark, "stream"), **parameters)
    n_partitions = (
        sum(input_bytes(read_table(spark, data_dir, table)) for table in tables)
        // BYTES_PER_STATE_PARTITION
    )
    job.state_partitions = job.state_partitions or max(
        n_partitions, spark.sparkContext.defaultParallelism
    )
    return job.catch_up(*[replay_table(spark, data_dir, table) for table in tables])
