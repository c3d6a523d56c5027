"""Write recommendations for one user or for a table of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.fields import TWEET_LINES
from refrain.jobs.outputs import check_outputs, write_with_quarantine
from refrain.operators.parsing import parse_records
from refrain.operators.recommend import recommend_users
from refrain.operators.requests import recommend_batch, validate_requests
from refrain.plans.materialize import checkpoint, stage
from refrain.plans.ranking import check_k
from refrain.sources.writers import write_table, write_text


def write_recommendations(
    lines: DataFrame, user: str, k: int, output_path: str
) -> DataFrame:
    """Write the top ``k`` matches for ``user`` from tweet lines as ``name<TAB>score``, highest score first.

    The first pass stages the rejected lines and the target user's lines; the second scores all other users.
    """
    check_k(k)
    check_outputs(lines.sparkSession, output_path)
    is_target_user = F.col("raw_line").startswith(user + TWEET_LINES.separator)
    user_tweets, rejected = parse_records(
        stage(lines.where(is_target_user | ~TWEET_LINES.is_sound())), TWEET_LINES
    )
    tweets = parse_records(lines, TWEET_LINES).accepted
    return write_with_quarantine(
        lambda: write_ranked_list(
            recommend_users(tweets, user, k, user_tweets), output_path
        ),
        rejected,
        output_path,
    )


def write_ranked_list(ranked: DataFrame, output_path: str) -> DataFrame:
    """Write and return a ranked list, checkpointing it to avoid recomputation."""
    ranked = checkpoint(ranked)
    write_text(ranked.drop("place"), output_path)
    return ranked


def write_batch_recommendations(
    tweets: DataFrame, requests: DataFrame, output_path: str
) -> DataFrame:
    """Write recommendations for all valid requests as a table, and quarantine invalid requests."""
    valid, rejected = validate_requests(requests)
    return write_with_quarantine(
        lambda: write_table(recommend_batch(tweets, valid), output_path),
        rejected,
        output_path,
    )
