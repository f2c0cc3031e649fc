"""Ridge regression on two categorical factors with any number of levels.

Spark ML stores a model's coefficients in a single vector on one machine. This implementation keeps
them in DataFrames, so the number of levels can scale with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.errors import ConvergenceError
from yardbook.operators.joins import lookup_join
from yardbook.session import materialize


def fit_two_way_effects(
    observations: DataFrame,
    penalty: float,
    tolerance: float = 1e-4,
    max_steps: int = 500,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``value`` as the sum of an effect of level ``a`` and an effect of level ``b``.

    Minimises the squared error plus ``penalty`` times the squared effects, and returns for each
    factor its ``level``, ``observations`` and ``effect``. The effects of ``b`` follow directly
    from those of ``a``, which are found by preconditioned conjugate gradients. The normal
    equations are diagonally dominant by ``penalty``, so once no residual exceeds
    ``penalty * tolerance`` every effect is within ``tolerance`` of the exact solution.
    """
    cells = observations.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.sum("value").alias("sum")
    )
    b_totals = cells.groupBy("b").agg(
        F.sum("n").alias("b_n"), F.sum("sum").alias("b_sum")
    )
    weight = F.col("n") / (F.col("b_n") + penalty)
    cells = materialize(lookup_join(cells, b_totals, "b").withColumn("share", weight))

    a_effects = _solve_conjugate_gradient(cells, penalty, tolerance, max_steps)
    residual_sum = F.sum(F.col("sum") - F.col("n") * F.col("effect"))
    b_effects = (
        cells.join(a_effects, "a")
        .groupBy("b")
        .agg(F.sum("n"), residual_sum / (F.sum("n") + penalty))
    )
    output_cols = ("level", "observations", "effect")
    return a_effects.toDF(*output_cols), b_effects.toDF(*output_cols)


def _solve_conjugate_gradient(
    cells: DataFrame, penalty: float, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve the reduced system for ``a``, with ``b`` eliminated, by conjugate gradients."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    scaled_residual = residual / F.col("diagonal")
    state = materialize(
        cells.groupBy("a").agg(
            F.sum("n").alias("a_n"),
            (penalty + F.sum(F.col("n") * (1 - F.col("share")))).alias("diagonal"),
            F.sum(F.col("sum") - F.col("share") * F.col("b_sum")).alias("residual"),
            F.lit(0.0).alias("effect"),
            F.lit(0.0).alias("direction"),
        )
    )
    previous_rho = float("inf")
    for _ in range(max_steps):
        rho, max_residual = state.agg(
            F.sum(residual * scaled_residual), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual <= penalty * tolerance:
            return state.select("a", "a_n", "effect")
        next_direction = scaled_residual + direction * (rho / previous_rho)
        state = materialize(
            _with_matvec_product(
                state.withColumn("direction", next_direction), cells, penalty
            )
        )
        alpha = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * alpha,
                "residual": residual - matvec * alpha,
            }
        ).drop("image")
        previous_rho = rho
    raise ConvergenceError(
        f"effects are not within {tolerance} after {max_steps} steps"
    )


def _with_matvec_product(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add the product of the reduced system's matrix and ``direction`` as ``image``."""
    b_weighted_sums = (
        cells.join(state.select("a", "direction"), "a")
        .groupBy("b")
        .agg(F.sum(F.col("share") * F.col("direction")).alias("absorbed"))
    )
    a_corrections = (
        lookup_join(cells, b_weighted_sums, "b")
        .groupBy("a")
        .agg(F.sum(F.col("n") * F.col("absorbed")).alias("returned"))
    )
    matvec = (F.col("a_n") + penalty) * F.col("direction") - F.col("returned")
    return state.join(a_corrections, "a").withColumn("image", matvec).drop("returned")
