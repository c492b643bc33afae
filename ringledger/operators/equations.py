"""Iterative solvers for a sparse linear system ``x = c + W x`` stored as DataFrames.

There is one solver for each type of system, regardless of data size, and each terminates on a
proven error bound. Both take ``constants`` with columns ``node`` and ``value``, and ``weights``
with columns ``node``, ``source`` and a non-negative ``weight``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ringledger.sources.workspace import ScratchSpace, materialise

_SWEEPS_PER_PASS = 8
# Even the largest double below 1 underflows to zero by its 2**64th power, so any term that remains
# after this many doublings will never converge.
_MAX_DOUBLINGS = 64


class NoSolutionError(ValueError):
    """Raised when the system diverges because a cycle has a gain of 1 or more."""


def _checkpoint_pass(
    scratch: ScratchSpace, previous_df: DataFrame, df: DataFrame, metric: Column
) -> tuple[DataFrame, float]:
    """Checkpoint one pass and return it with the maximum of ``metric``, observed during the write."""
    observation = Observation()
    checkpoint_df = scratch.advance(
        previous_df,
        df.observe(observation, F.zeroifnull(F.max(metric)).alias("greatest")),
    )
    return checkpoint_df, observation.get["greatest"]


def solve_by_sweeps(
    constants: DataFrame, weights: DataFrame, guess: float = 1, tolerance: float = 1e-9
) -> DataFrame:
    """Solve a damped system, in which each source's outgoing weights sum to at most a fixed factor below 1.

    Each sweep (Jacobi iteration) propagates the residual along every edge once, so its cost is
    linear in the size of the system, even with high-degree nodes. Damping shrinks the residual on
    every sweep. Once each node's residual is within ``tolerance`` relative to its constant, each
    value has a relative error of at most ``tolerance``. Every node must have a positive constant;
    values are initialised to ``guess`` times that constant.

    Returns ``node`` and ``value``.
    """
    with ScratchSpace(constants.sparkSession) as scratch:
        self_loops = constants.selectExpr(
            "node", "node AS source", "0d AS weight", "double(value) AS own"
        )
        edges = scratch.table(
            self_loops.union(
                weights.selectExpr("node", "source", "double(weight)", "NULL")
            )
        )

        def propagate_residuals(state: DataFrame) -> DataFrame:
            messages = edges.join(
                state.selectExpr("node AS source", "value", "residual"), "source"
            )
            return messages.groupBy("node").agg(
                F.expr("max(own) AS constant"),
                F.expr("sum(IF(own IS NULL, 0, value + residual)) AS value"),
                F.expr("sum(weight * residual) AS residual"),
            )

        initial_state = constants.select(
            "node",
            F.lit(0.0).alias("value"),
            (F.col("value") * guess).alias("residual"),
        )
        checkpoint_df = state = propagate_residuals(initial_state).withColumn(
            "residual", F.expr("constant + residual - value")
        )
        while True:
            for _ in range(_SWEEPS_PER_PASS):
                state = propagate_residuals(state)
            checkpoint_df, max_error = _checkpoint_pass(
                scratch, checkpoint_df, state, F.expr("abs(residual) / constant")
            )
            if max_error <= tolerance:
                return materialise(
                    checkpoint_df.selectExpr("node", "value + residual AS value")
                )
            state = checkpoint_df


def _substitute_unknowns(terms: DataFrame) -> DataFrame:
    """Replace each unknown with the right-hand side of its equation. A null ``source`` marks a constant."""
    inner_terms = terms.selectExpr(
        "node AS source", "source AS inner_source", "weight AS inner_weight"
    )
    products = terms.join(inner_terms, "source").selectExpr(
        "node",
        "inner_source AS source",
        "weight * inner_weight AS weight",
        "weight * inner_weight AS gain",
    )
    constants = terms.filter("source IS NULL").selectExpr(
        "node", "source", "weight", "0d AS gain"
    )
    agg_exprs = (F.expr("sum(weight) AS weight"), F.expr("sum(gain) AS gain"))
    return products.union(constants).groupBy("node", "source").agg(*agg_exprs)


def solve_by_substitution(
    constants: DataFrame, weights: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Solve a system whose cycles may have a gain close to 1, where sweeps would converge too slowly.

    Each pass substitutes the system into itself (repeated squaring), doubling the path length
    covered. This builds the transitive closure, so it suits a system over a dimension, such as
    services, but not one that grows with the record count. The remaining error is roughly the
    square of the largest relative increase in the last pass. Constants must be non-negative;
    missing constants are treated as 0.

    Returns ``node`` and ``value`` for the nodes with a positive value.
    """
    initial_terms = weights.selectExpr(
        "node", "source", "double(weight) AS weight"
    ).unionByName(
        constants.filter("value > 0").selectExpr("node", "double(value) AS weight"),
        allowMissingColumns=True,
    )
    relative_change = F.expr("IF(source IS NULL, try_divide(gain, weight), 0d)")
    with ScratchSpace(constants.sparkSession) as scratch:
        terms = scratch.table(initial_terms)
        for _ in range(_MAX_DOUBLINGS):
            terms, max_change = _checkpoint_pass(
                scratch, terms, _substitute_unknowns(terms), relative_change
            )
            if max_change**2 <= tolerance:
                return materialise(
                    terms.filter("source IS NULL").selectExpr("node", "weight AS value")
                )
    raise NoSolutionError("the weights around some loop multiply to 1 or more")
