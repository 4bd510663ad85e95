"""Average risk per reviewer, adjusted for the mix of add-ons they reviewed.

The model is `risk = mean + reviewer effect + add-on effect`, fitted by ridge regression. Given
the reviewer effects, each add-on effect is a shrunken average. Substituting those leaves one
symmetric system `S x = b` in the reviewer effects, which is solved by conjugate gradients. The
vectors are DataFrames with a row per reviewer; only scalar aggregates are collected to the driver.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, zeroifnull

from review_ledger.functions.measures import average_risk
from review_ledger.operators.accounts import with_staff_flag
from review_ledger.operators.joins import SkewedKey
from review_ledger.sources.files import materialize, scratch_table

# Lower bound on the scale used for the relative tolerance, for adjusted risks near zero.
_MIN_SCALE = 1e-6


def adjusted_average_risk(
    reviews: DataFrame,
    reviewers: DataFrame,
    *,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each reviewer's raw mean risk and adjusted risk (global mean plus reviewer effect).

    `penalty` is the L2 regularization strength. The solver stops when every `adjusted_risk` is
    guaranteed to be within the relative `tolerance` of the exact solution.
    """
    pair_totals = (
        with_staff_flag(reviews.dropna(subset=["risk", "addon_id"]), reviewers)
        .groupBy("reviewer_id", "addon_id")
        .agg(count("*").alias("n"), F.sum("risk").alias("risk_sum"))
    )
    with scratch_table(
        pair_totals, "pairs"
    ) as pairs, ExitStack() as resources, ExitStack() as checkpoint_stack:
        system = _LinearSystem(pairs, reviewers.count(), penalty, resources)
        solution = _solve_conjugate_gradient(
            system, tolerance, max_iterations, checkpoint_stack
        )
        result = solution.select(
            "reviewer_id", "scored_count", "average_risk", "adjusted_risk"
        )
        return materialize(result, "adjusted-risk")


class _LinearSystem:
    """The system `S x = b`, built from the count `n` and `risk_sum` of each reviewer/add-on pair.

    The pairs are pre-partitioned once by reviewer and once by add-on, and retained until
    `resources` closes, so each iteration shuffles only the vectors.
    """

    def __init__(
        self,
        pairs: DataFrame,
        reviewer_count: int,
        penalty: float,
        resources: ExitStack,
    ) -> None:
        self._penalty = penalty
        aggregates = [F.sum("n").alias("addon_n"), F.sum("risk_sum").alias("addon_sum")]
        addon_totals = pairs.groupBy("addon_id").agg(*aggregates)
        self._addons = resources.enter_context(
            scratch_table(addon_totals, "addon-totals")
        )
        global_mean = zeroifnull(F.sum("addon_sum").cast("double") / F.sum("addon_n"))
        self._mean, addon_count = self._addons.agg(global_mean, count("*")).first()
        reviewer_key = SkewedKey(pairs, ["reviewer_id"], spread_by=["addon_id"])
        addon_key = SkewedKey(pairs, ["addon_id"], spread_by=["reviewer_id"])
        self._with_reviewers = resources.enter_context(
            reviewer_key.laid_out(reviewer_count)
        )
        self._with_addons = resources.enter_context(addon_key.laid_out(addon_count))

    def equations(self) -> DataFrame:
        """Return each reviewer's `residual` at x = 0, with the `diagonal` and `row_sum` of S."""
        n, addon_n = col("n"), col("addon_n")
        weight = n / (addon_n + self._penalty)
        centred_sum = col("risk_sum") - n * self._mean
        addon_centred_sum = col("addon_sum") - addon_n * self._mean
        return (
            self._with_addons(self._addons)
            .groupBy("reviewer_id")
            .agg(
                F.sum(n).alias("scored_count"),
                F.sum("risk_sum").alias("risk_sum"),
                F.sum(centred_sum - weight * addon_centred_sum).alias("residual"),
                (F.sum(n - weight * n) + self._penalty).alias("diagonal"),
                ((F.sum(weight) + 1) * self._penalty).alias("row_sum"),
            )
            .withColumns(
                {"average_risk": average_risk(), "adjusted_risk": lit(self._mean)}
            )
            .drop("risk_sum")
        )

    def multiply(self, state: DataFrame) -> DataFrame:
        """Add a `product` column holding the matrix-vector product of S and `direction`."""
        n, direction = col("n"), col("direction")
        addon_effects = (
            self._with_reviewers(state.select("reviewer_id", direction))
            .groupBy("addon_id")
            .agg(
                (F.sum(n * direction) / (F.sum(n) + self._penalty)).alias(
                    "addon_effect"
                )
            )
        )
        absorbed = (
            self._with_addons(addon_effects)
            .groupBy("reviewer_id")
            .agg(F.sum(n * col("addon_effect")).alias("absorbed"))
        )
        product = (col("scored_count") + self._penalty) * direction - col("absorbed")
        return (
            state.join(absorbed, "reviewer_id")
            .withColumn("product", product)
            .drop("absorbed")
        )


def _solve_conjugate_gradient(
    system: _LinearSystem,
    tolerance: float,
    max_iterations: int,
    checkpoint_stack: ExitStack,
) -> DataFrame:
    """Solve the system by conjugate gradients with a Jacobi (diagonal) preconditioner.

    A uniform shift of all reviewer effects converges slowest, as the add-on effects can nearly
    cancel it. That component is solved first and deflated from every later search direction.
    """
    residual = col("residual")
    row_sum = col("row_sum")
    direction = col("direction")
    preconditioned_residual = residual / col("diagonal")

    def take_step(state: DataFrame) -> DataFrame:
        """Update the solution and residual by an exact line search along `direction`."""
        optimal_step = try_divide(
            F.sum(direction * residual), F.sum(direction * col("product"))
        )
        (step_size,) = state.agg(zeroifnull(optimal_step)).first()
        return state.withColumns(
            {
                "adjusted_risk": col("adjusted_risk") + direction * step_size,
                "residual": residual - col("product") * step_size,
            }
        )

    def checkpoint(state: DataFrame) -> DataFrame:
        """Materialize this iteration's vectors, then release the previous checkpoint."""
        with checkpoint_stack.pop_all():
            return checkpoint_stack.enter_context(scratch_table(state, "effects"))

    initial_state = checkpoint(system.equations())
    state = take_step(
        initial_state.withColumns({"direction": lit(1.0), "product": row_sum})
    )
    previous_norm = float("inf")
    for _ in range(max_iterations):
        # S has no positive off-diagonal entries, so the error in each effect is bounded by
        # the largest ratio of an absolute residual to its row sum.
        error_bound, scale, norm, shift = state.agg(
            F.max(F.abs(residual) / row_sum),
            F.min(F.abs("adjusted_risk")),
            F.sum(residual * preconditioned_residual),
            F.sum(row_sum * preconditioned_residual) / F.sum(row_sum),
        ).first()
        if not norm or error_bound <= tolerance * max(scale, _MIN_SCALE):
            return state
        next_state = state.withColumn(
            "direction",
            preconditioned_residual - shift + direction * (norm / previous_norm),
        )
        state, previous_norm = take_step(checkpoint(system.multiply(next_state))), norm
    raise RuntimeError(f"the effects did not settle within {max_iterations} iterations")
