"""Predict a numeric target per album using linear regression on its other numeric columns plus a genre effect."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.numbers import CRITICS, critic_score
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import Measured, measure
from refrain.plans.parallel import repartition_small_input
from refrain.sources.store import TableStore

# Shrink each genre effect toward zero, as if the genre had this many extra albums with a zero residual.
GENRE_PRIOR_ROWS = 30

# Values more than this many range widths from the inlier range's midpoint are treated as typos, such as year 98.
OUTLIER_WIDTHS = 2.5

Ranges = Sequence[Sequence[float]]


def log_sales() -> Column:
    return F.when(F.col("num_of_sales") >= 0, F.log1p("num_of_sales"))


@dataclass(frozen=True)
class Target:
    """A prediction target: the ``label`` expression, the allowed ``inputs`` and the ``prediction`` column name."""

    prediction: str
    label: Callable[[], Column]
    inputs: tuple[str, ...]


MTV_SCORE = Target(
    "predicted_mtv",
    lambda: critic_score("mtv"),
    ("rolling_stone", "music_maniac", "year", "tracks", "sales"),
)
LOG_SALES = Target("predicted_log_sales", log_sales, (*CRITICS, "year", "tracks"))


@dataclass(frozen=True)
class Regression:
    """A linear model over features derived from ``inputs``.

    ``ranges`` holds the midpoint and width of each input's 5th to 95th percentile range.
    """

    inputs: Sequence[str]
    ranges: Ranges
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: Sequence[str]) -> "Regression":
        """Fit the ``label`` column by least squares. With no training rows, the model always predicts 0."""
        ranges, n_rows = _compute_inlier_ranges(train_df, inputs)
        features = _build_features(inputs, ranges)
        if not n_rows:
            return cls(inputs, ranges, [0.0] * len(features), 0.0)
        features_df = train_df.select(
            "label", array_to_vector(F.array(*features)).alias("features")
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(features_df)
        return cls(
            inputs, ranges, model.coefficients.toArray().tolist(), model.intercept
        )

    def value(self) -> Column:
        terms = [
            feature * weight
            for feature, weight in zip(
                _build_features(self.inputs, self.ranges), self.weights
            )
        ]
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class AlbumModel:
    """A fitted model that returns a finite prediction for every album, even with missing or unseen values."""

    prediction: str
    regression: Regression
    genre_effects: Measured

    @classmethod
    def fit(cls, albums: DataFrame, target: Target) -> "AlbumModel":
        train_df = (
            repartition_small_input(albums)
            .withColumn("label", target.label())
            .dropna(subset="label")
        )
        regression = Regression.fit(train_df, target.inputs)
        effect = F.sum(F.col("label") - regression.value()) / (
            F.count("*") + GENRE_PRIOR_ROWS
        )
        return cls(
            target.prediction,
            regression,
            measure(train_df.groupBy("genre").agg(effect.alias("effect"))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AlbumModel":
        store = TableStore(spark, path)
        params = store.read("regression").first().asDict(recursive=True)
        return cls(
            params.pop("prediction"),
            Regression(**params),
            measure(store.read("genre_effects")),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path`` in a single transaction, overwriting any existing model."""
        spark = self.genre_effects.rows.sparkSession
        row = {"prediction": self.prediction, **asdict(self.regression)}
        store = TableStore(spark, path)
        with store.transaction():
            store.replace(
                "regression", spark.createDataFrame(pa.Table.from_pylist([row]))
            )
            store.replace("genre_effects", self.genre_effects.rows)

    def predict(self, albums: DataFrame) -> DataFrame:
        """Return ``albums`` with predictions appended in the column named by ``prediction``."""
        genre_key = F.struct("genre").alias("genre_key")
        prediction = self.regression.value() + F.coalesce("effect", F.lit(0.0))
        effects = self.genre_effects.select(genre_key, "effect")
        return join_balanced(
            albums.select("*", genre_key), effects, "genre_key", "left"
        ).select(*albums.columns, prediction.alias(self.prediction))


def _input_column(name: str) -> Column:
    if name in CRITICS:
        return critic_score(name)
    return (
        log_sales()
        if name == "sales"
        else F.col({"year": "year_of_pub", "tracks": "num_of_tracks"}[name])
    )


def _compute_inlier_ranges(
    albums: DataFrame, inputs: Sequence[str]
) -> tuple[Ranges, int]:
    """Return the (midpoint, width) of each input's 5th to 95th percentile range, and the row count."""
    percentile_exprs = [
        F.percentile_approx(_input_column(name).cast("double"), [0.05, 0.95], 1000)
        for name in inputs
    ]
    n_rows, *percentiles = albums.agg(F.count("*"), *percentile_exprs).first()
    bounds = [pair or (0.0, 0.0) for pair in percentiles]
    return [((low + high) / 2, high - low or 1.0) for low, high in bounds], n_rows


def _build_features(inputs: Sequence[str], ranges: Ranges) -> list[Column]:
    """Build three features per input: the scaled value, its square and a missing-or-outlier indicator."""
    features = []
    for name, (midpoint, width) in zip(inputs, ranges):
        scaled = (_input_column(name) - midpoint) / width
        is_inlier = F.abs(scaled) <= OUTLIER_WIDTHS
        value = F.when(is_inlier, scaled).otherwise(0.0)
        features += [value, value * value, F.when(is_inlier, 0.0).otherwise(1.0)]
    return features
