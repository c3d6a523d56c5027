"""Train and save an album model, and evaluate it on a holdout set."""

import json
import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.models.regression import AlbumModel, Target
from refrain.plans.parallel import run_concurrently
from refrain.sources.writers import write_text

logger = logging.getLogger(__name__)

# Splitting by id keeps all rows of an album in the same split, regardless of row order.
HOLDOUT_MODULUS = 5


def train_album_model(albums: DataFrame, target: Target, model_dir: str) -> DataFrame:
    """Train and save a model, and return all albums with a ``held_out`` flag and a prediction.

    Holdout metrics are written to ``model_dir``/report.
    """
    albums = albums.withColumn("held_out", F.col("album_id") % HOLDOUT_MODULUS == 0)
    model = AlbumModel.fit(albums.where(~F.col("held_out")), target)
    scored = model.predict(albums)

    def write_metrics() -> None:
        error = F.col(target.prediction) - target.label()
        metrics = scored.where("held_out").agg(
            F.count(error).alias("n_held_out"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
        metrics_json = json.dumps(metrics.first().asDict())
        logger.info("Held-out error of %s: %s", target.prediction, metrics_json)
        write_text(
            albums.sparkSession.createDataFrame(pa.table({"report": [metrics_json]})),
            f"{model_dir}/report",
        )

    run_concurrently(albums.sparkSession, lambda: model.save(model_dir), write_metrics)
    return scored
