"""Ridge regression on two crossed factors of arbitrary cardinality, such as students and courses.

The model is ``value = mean + a[row] + b[column]``, with an L2 penalty on all effects. Eliminating the row effects
leaves a positive definite system in the column effects, which the Jacobi-preconditioned conjugate gradient method
solves in about twenty iterations. All vectors stay distributed. The levels of both factors are hashed into buckets, and
the observations are partitioned once into one tile per pair of buckets. Each level then appears in about sqrt(tiles)
tiles, so an iteration shuffles only a few values per level and never the observations.
"""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusmart.operators.aggregates import aggregate_by
from campusmart.sources.scratch import MaterializedResult, save, saved_passes

MAX_ITERATIONS = 1_000

# More tiles mean larger shuffles, so use one tile per core unless that makes tiles too small or too large.
MIN_TILE_CELLS = 1_000
MAX_TILE_CELLS = 20_000_000


def estimate_column_effects(
    observations: DataFrame,
    row_factor: str,
    column_factor: str,
    response: str,
    penalty: float,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return the ``observations`` count, ``raw_mean`` and ``adjusted_mean`` for each level of ``column_factor``.

    The adjusted mean is the overall mean plus the level's effect at the unique minimum of the loss. The solver stops
    when no effect needs a correction larger than ``tolerance``.
    """
    renamed = observations.select(
        row_factor, column_factor, F.col(response).cast("double")
    ).toDF("row", "column", "value")
    cells = aggregate_by(
        renamed, ["row", "column"], n=F.count("*"), total=F.sum("value")
    )
    level_counts = {
        factor: F.approx_count_distinct(factor) for factor in ("row", "column")
    }
    cells = save(
        cells, "cells", mean=F.try_divide(F.sum("total"), F.sum("n")), **level_counts
    )
    mean = cells.totals["mean"] or 0.0
    matrix = _CountMatrix.tiled(cells, float(penalty))
    try:
        # Materialise the cache first: Spark only uses its partitioning once it is populated.
        matrix.cells.count()
        system = _init_reduced_system(matrix, mean)
        effects = _solve_conjugate_gradient(
            system.drop("n", "total"), matrix, tolerance
        )
    finally:
        matrix.cells.unpersist()
    return effects.join(system.select("column", "n", "total"), "column").select(
        F.col("column").alias(column_factor),
        F.col("n").alias("observations"),
        (mean + (F.col("total") - mean * F.col("n")) / F.col("n")).alias("raw_mean"),
        (mean + F.col("effect")).alias("adjusted_mean"),
    )


@dataclass(frozen=True)
class _CountMatrix:
    """Observation count matrix, cached with one partition per ``tile``. Lost partitions are simply reread."""

    cells: DataFrame
    tiles: int
    penalty: float

    @classmethod
    def tiled(cls, cells: MaterializedResult, penalty: float) -> Self:
        """Partition cells into tiles. The higher-cardinality factor gets more buckets, so its levels span fewer tiles."""
        cores = cells.rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(cores, cells.row_count // MIN_TILE_CELLS),
            ceil(cells.row_count / MAX_TILE_CELLS),
        )
        column_buckets = min(
            num_tasks,
            max(
                1,
                round(
                    sqrt(
                        num_tasks * cells.totals["column"] / max(cells.totals["row"], 1)
                    )
                ),
            ),
        )
        row_buckets = num_tasks // column_buckets
        tile = F.expr(
            f"int(pmod(xxhash64(`row`), {row_buckets}) * {column_buckets} + pmod(xxhash64(`column`), {column_buckets}))"
        )
        partitioned = cells.rows.withColumn("tile", tile).repartitionById(
            row_buckets * column_buckets, "tile"
        )
        return cls(partitioned.persist(), row_buckets * column_buckets, penalty)

    def with_vector(self, vector: DataFrame, factor: str) -> DataFrame:
        """Join a vector with one row per level and tile to the cells, without shuffling the cells."""
        partitioned = vector.repartitionById(self.tiles, "tile").hint("shuffle_hash")
        return self.cells.join(partitioned, ["tile", factor], "left")

    def with_row_effects(self, cells: DataFrame, residual_expr: str) -> DataFrame:
        """Return the cells with their ``row_weight`` and the ``row_effect`` that best fits ``residual_expr``."""
        partial_sums = aggregate_by(
            cells,
            ["tile", "row"],
            row_n=F.sum("n"),
            excess=F.expr(f"sum({residual_expr})"),
        )
        row_window = Window.partitionBy("row")
        weight = F.sum("row_n").over(row_window) + self.penalty
        fitted = partial_sums.withColumns(
            {
                "row_weight": weight,
                "row_effect": F.sum("excess").over(row_window) / weight,
            }
        )
        return self.with_vector(fitted.drop("row_n", "excess"), "row")


def _init_reduced_system(matrix: _CountMatrix, mean: float) -> DataFrame:
    """Build the initial solver state with its ``diagonal``. Effects start at zero, so ``residual`` is the right-hand side."""
    terms = {
        "n": "n",
        "total": "total",
        "taken": "n * row_effect",
        "weight": "n / row_weight * n",
    }
    partial_sums = aggregate_by(
        matrix.with_row_effects(matrix.cells, f"total - double('{mean!r}') * n"),
        ["tile", "column"],
        **{name: F.expr(f"coalesce(sum({term}), 0)") for name, term in terms.items()},
    )
    column_sums = aggregate_by(
        partial_sums,
        ["column"],
        tiles=F.collect_list("tile"),
        **{name: F.sum(name) for name in terms},
    )
    system = column_sums.withColumn(
        "column_weight", F.col("n") + matrix.penalty
    ).withColumns(
        {
            "diagonal": F.col("column_weight") - F.col("weight"),
            "effect": F.lit(0.0),
            "residual": F.col("total") - mean * F.col("n") - F.col("taken"),
        }
    )
    return save(
        system.drop("taken", "weight").withColumn(
            "direction", F.expr("residual / diagonal")
        ),
        "effects",
    ).rows


def _solve_conjugate_gradient(
    state: DataFrame, matrix: _CountMatrix, tolerance: float
) -> DataFrame:
    """Solve for the effects. Each iteration computes ``image``, the system matrix times ``direction``, then takes a step."""
    metric_exprs = {
        "error": F.expr("sum(residual * residual / diagonal)"),
        "curvature": F.expr("sum(direction * image)"),
        "cross": F.expr("sum(residual * image / diagonal)"),
        "image_norm": F.expr("sum(image * image / diagonal)"),
        "correction": F.expr("max(abs(residual / diagonal))"),
    }
    with saved_passes("effects") as save_iteration:
        for _ in range(MAX_ITERATIONS):
            replicated = state.select(
                "column", "direction", F.explode("tiles").alias("tile")
            )
            fitted = matrix.with_row_effects(
                matrix.with_vector(replicated, "column"), "n * direction"
            )
            row_contributions = aggregate_by(
                fitted, ["column"], value=F.expr("coalesce(sum(n * row_effect), 0)")
            )
            product = F.expr("column_weight * direction - value").alias("image")
            state_with_product = state.join(row_contributions, "column").select(
                *state.drop("image").columns, product
            )
            state, _, metrics = save_iteration(state_with_product, **metric_exprs)
            state = (
                _conjugate_gradient_step(state, metrics)
                if metrics["curvature"]
                else state
            )
            if not metrics["curvature"] or metrics["correction"] <= tolerance:
                return save(state.select("column", "effect"), "effects").rows
    raise RuntimeError(f"The effects did not settle within {MAX_ITERATIONS} passes")


def _conjugate_gradient_step(state: DataFrame, metrics: dict[str, float]) -> DataFrame:
    alpha = metrics["error"] / metrics["curvature"]
    # Derive the next error from this iteration's metrics to avoid another pass over the vectors.
    beta = (
        1
        - alpha
        * (2 * metrics["cross"] - alpha * metrics["image_norm"])
        / metrics["error"]
    )
    residual = F.col("residual") - alpha * F.col("image")
    return state.withColumns(
        {
            "effect": F.col("effect") + alpha * F.col("direction"),
            "residual": residual,
            "direction": residual / F.col("diagonal") + beta * F.col("direction"),
        }
    )
