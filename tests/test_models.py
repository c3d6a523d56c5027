"""Evaluate models against closed-form baselines and held-out data. All albums and texts built here are synthetic."""

import json
import math
import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from refrain.jobs.training import train_album_model
from refrain.models.regression import LOG_SALES, MTV_SCORE, AlbumModel
from refrain.sources.readers import read_table
from tests.support import assert_same_rows, collect_rows


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def least_squares_error(rows):
    """Return the held-out RMSE of an ordinary least squares fit on ``(album_id, label, *features)`` rows."""
    data = np.array([row for row in rows if None not in row], dtype=float)
    held_out = data[:, 0] % 5 == 0
    labels = data[:, 1]
    features = np.c_[data[:, 2:], np.ones(len(data))]
    weights = np.linalg.lstsq(features[~held_out], labels[~held_out])[0]
    return rmse(features[held_out] @ weights - labels[held_out])


def make_topic_users(n_topics, users_per_topic):
    """Generate tweets of stop words and topic words for users named ``<topic>:<number>``, plus edge cases."""
    rng = random.Random(0)
    return [
        (
            f"{topic}:{i}",
            " ".join(
                ["the", "and", *[f"{topic}:w{rng.randrange(150)}" for _ in range(15)]]
            ),
        )
        for topic in range(n_topics)
        for i in range(users_per_topic)
    ] + [("hermit:0", "unheard"), ("silent:0", " "), ("silent:1", None), (None, "the")]


def topic_of(name):
    return name.split(":")[0]


def test_sales_model_beats_ols_baseline_and_reloads_with_same_predictions(
    spark, larger_dir, tmp_path
):
    numeric_cols = [
        "year_of_pub",
        "num_of_tracks",
        "rolling_stone_critic",
        "mtv_critic",
        "music_maniac_critic",
    ]
    albums = read_table(spark, larger_dir, "albums")
    scored = train_album_model(albums, LOG_SALES, str(tmp_path))
    complete_cases = scored.withColumn("label", LOG_SALES.label()).dropna(
        subset=["label", *numeric_cols]
    )
    errors = [
        row.predicted_log_sales - row.label
        for row in complete_cases.where("held_out").collect()
    ]
    assert rmse(errors) < least_squares_error(
        collect_rows(complete_cases.select("album_id", "label", *numeric_cols))
    )
    loaded_model = AlbumModel.load(spark, str(tmp_path))
    assert collect_rows(loaded_model.predict(albums)) == collect_rows(
        scored.drop("held_out")
    )


@pytest.mark.parametrize(
    "target, column", [(MTV_SCORE, "mtv_critic"), (LOG_SALES, "num_of_sales")]
)
def test_predictions_are_finite_and_ignore_held_out_labels(
    spark, odd_dir, tmp_path, target, column
):
    albums = read_table(spark, odd_dir, "albums")
    relabeled_albums = albums.withColumn(
        column, F.when(F.col("album_id") % 5 == 0, 1).otherwise(F.col(column))
    )
    original_preds, relabeled_preds = (
        collect_rows(
            train_album_model(df, target, str(tmp_path)).select(
                "album_id", target.prediction
            )
        )
        for df in (albums, relabeled_albums)
    )
    assert len(original_preds) == albums.count() and all(
        math.isfinite(prediction) for _, prediction in original_preds
    )
    assert_same_rows(original_preds, relabeled_preds)
