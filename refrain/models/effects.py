"""Decompose MTV scores into artist effects and genre effects.

A score is modelled as the global mean plus an artist effect plus a genre effect, fitted by least squares
with an L2 penalty on the effects. Given the genre effects, each artist effect is a shrunken mean.
Substituting it back gives a linear system with one unknown per genre: ``(diagonal - coupling) effects = pull``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.numbers import critic_score
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure, save_with_totals

# Use the dense solver for up to this many genres, and the distributed iterative solver above that.
MAX_DENSE_GENRES = 500

# Stop iterating once the residual norm falls to this fraction of its initial value.
TOLERANCE = 1e-11
MAX_ITERATIONS = 500


def artist_mtv_adjusted(albums: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return ``n_scores`` and ``adjusted_mtv`` (global mean plus artist effect) for each reviewed artist."""
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, but is {penalty}")
    cells, totals = save_with_totals(
        albums.where(F.col("artist_id").isNotNull() & critic_score("mtv").isNotNull())
        .groupBy("artist_id", F.xxhash64("genre").alias("genre"))
        .agg(F.count("*").alias("n"), F.sum("mtv_critic").alias("points")),
        mean=F.sum("points") / F.sum("n"),
    )
    global_mean = totals["mean"]
    cells = cells.select(
        "artist_id",
        "genre",
        "n",
        (F.col("points") - F.col("n") * global_mean).alias("excess"),
    )
    genres = measure(
        _genre_residuals(cells, penalty).withColumnRenamed("excess", "pull")
    )
    solve = _solve_dense if genres.n_rows <= MAX_DENSE_GENRES else _solve_iteratively
    genre_adjusted_cells = join_balanced(
        cells, solve(cells, genres.rows, penalty), "genre"
    ).withColumn("excess", F.col("excess") - F.col("n") * F.col("effect"))
    return _artist_effects(genre_adjusted_cells, penalty).select(
        "artist_id",
        "n_scores",
        (F.col("artist_effect") + global_mean).alias("adjusted_mtv"),
    )


def _artist_effects(cells: DataFrame, penalty: float) -> DataFrame:
    return cells.groupBy("artist_id").agg(
        F.sum("n").alias("n_scores"),
        (F.sum("excess") / (F.sum("n") + penalty)).alias("artist_effect"),
    )


def _genre_residuals(cells: DataFrame, penalty: float) -> DataFrame:
    """Return each genre's residual after removing artist effects (``excess``) and its ``diagonal`` entry."""
    residual = F.col("excess") - F.col("n") * F.col("artist_effect")
    return (
        join_balanced(cells, _artist_effects(cells, penalty), "artist_id")
        .groupBy("genre")
        .agg(F.sum(residual).alias("excess"), (F.sum("n") + penalty).alias("diagonal"))
    )


def _solve_dense(cells: DataFrame, genres: DataFrame, penalty: float) -> DataFrame:
    """Sum the coupling matrix over all artists and solve on the driver. The caller checks the matrix size."""
    left, right = F.col("one"), F.col("other")
    coupling = (
        cells.groupBy("artist_id")
        .agg(
            F.collect_list(F.struct("genre", "n")).alias("mix"),
            (F.sum("n") + penalty).alias("weight"),
        )
        .withColumn("one", F.explode("mix"))
        .withColumn("other", F.explode("mix"))
        .groupBy(left.genre.alias("row"), right.genre.alias("column"))
        .agg(F.sum(left.n / F.col("weight") * right.n).alias("value"))
        .toArrow()
    )
    genre_table = genres.toArrow().sort_by("genre")
    genre_ids = genre_table["genre"].to_numpy()
    matrix = np.diag(genre_table["diagonal"].to_numpy())
    rows, columns = (
        np.searchsorted(genre_ids, coupling[name].to_numpy())
        for name in ("row", "column")
    )
    matrix[rows, columns] -= coupling["value"].to_numpy()
    effects = np.linalg.solve(matrix, genre_table["pull"].to_numpy())
    return cells.sparkSession.createDataFrame(
        pa.table({"genre": genre_ids, "effect": effects})
    )


def _solve_iteratively(
    cells: DataFrame, genres: DataFrame, penalty: float
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, storing vectors in a DataFrame with one row per genre."""
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("diagonal")
    sq_norm_expr = F.sum(residual * residual / diagonal)
    initial_state = genres.select(
        "genre", "diagonal", F.col("pull").alias("residual"), F.lit(0.0).alias("effect")
    )
    state, totals = save_with_totals(
        initial_state.withColumn("direction", F.lit(0.0)), size=sq_norm_expr
    )
    initial_sq_norm = prev_sq_norm = sq_norm = totals["size"]
    for _ in range(MAX_ITERATIONS):
        if sq_norm <= initial_sq_norm * TOLERANCE**2:
            return state.select("genre", "effect")
        state = state.withColumn(
            "direction", residual / diagonal + direction * (sq_norm / prev_sq_norm)
        )
        direction_cells = join_balanced(
            cells, state.select("genre", "direction"), "genre"
        ).withColumn("excess", F.col("n") * direction)
        matvec = F.col("excess") + direction * penalty
        state, totals = save_with_totals(
            state.join(
                _genre_residuals(direction_cells, penalty).drop("diagonal"), "genre"
            ),
            curvature=F.sum(direction * matvec),
        )
        step_size = sq_norm / totals["curvature"]
        updates = {
            "effect": F.col("effect") + direction * step_size,
            "residual": residual - matvec * step_size,
        }
        state, totals = save_with_totals(
            state.withColumns(updates).drop("excess"), size=sq_norm_expr
        )
        prev_sq_norm, sq_norm = sq_norm, totals["size"]
    raise ArithmeticError(
        f"The genre effects did not converge in {MAX_ITERATIONS} iterations"
    )
