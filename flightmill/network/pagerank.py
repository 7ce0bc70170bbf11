"""PageRank of airports, with routes weighted by flight count."""

import math

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, preserve_partitioning, measure_size
from flightmill.schema import ROUTE_COLUMNS

SOURCE, DESTINATION = ROUTE_COLUMNS

# Power iteration steps between checkpoints; their results are the input to extrapolation.
STEPS_PER_CYCLE = 8
MAX_CYCLES = 200


def pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each airport's PageRank ``score``, normalized to sum to 1.

    Solves ``rank = 1 + damping * inflow`` and normalizes the result. This is equivalent to evenly
    redistributing the score of dangling nodes (airports without departures), but avoids a global
    sum in each step. Iteration stops when no rank's relative change exceeds ``tolerance``.

    Plain power iteration converges slowly on disconnected components, so every few steps the
    iterates are combined by reduced rank extrapolation (Sidi, 2008), which saves about two thirds
    of the steps. This collects only a small matrix of inner products to the driver.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = checkpoint(
        flights.filter(F.col(SOURCE) != F.col(DESTINATION))
        .groupBy(*ROUTE_COLUMNS)
        .count()
    )
    airports = checkpoint(
        routes.select(F.explode(F.array(*ROUTE_COLUMNS)).alias("airport")).distinct()
    )
    transitions = measure_size(
        _build_transitions(routes, airports, damping)
    ).join_side()
    ranks = preserve_partitioning(airports).withColumn("rank_0", F.lit(1.0))
    target_residual = math.inf
    for _ in range(MAX_CYCLES):
        for step in range(STEPS_PER_CYCLE):
            ranks = _power_step(ranks, transitions, step)
        history = preserve_partitioning(checkpoint(ranks))
        stats = _compute_convergence_stats(history)
        latest_rank = F.col(f"rank_{STEPS_PER_CYCLE}")
        if stats.change is None or stats.change <= tolerance:
            return history.select("airport", (latest_rank / stats.total).alias("score"))
        # Extrapolation can stall but power iteration cannot, so fall back to plain steps until
        # the target residual is reached.
        if stats.residual <= target_residual:
            target_residual = stats.residual * damping**STEPS_PER_CYCLE
            weights = _extrapolation_weights(np.array(stats.products))
            latest_rank = sum(
                F.col(f"rank_{step}") * weight for step, weight in enumerate(weights, 1)
            )
        ranks = history.select("airport", latest_rank.alias("rank_0"))
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _build_transitions(
    routes: DataFrame, airports: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of an airport's rank that is propagated along each route.

    Each airport also gets a zero-weight self-loop, flagged ``own``. It keeps airports without
    inbound flights in the result, and carries previous ranks through a step without a second join.
    """
    share = damping * F.col("count") / F.sum("count").over(Window.partitionBy(SOURCE))
    return checkpoint(
        routes.select(
            *ROUTE_COLUMNS, share.alias("share"), F.lit(False).alias("own")
        ).union(airports.select("airport", "airport", F.lit(0.0), F.lit(True)))
    )


def _power_step(ranks: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Run one power iteration step, appending the column ``rank_<step + 1>``."""
    previous_ranks = (
        F.expr(f"max(rank_{i}) FILTER (WHERE own) AS rank_{i}") for i in range(step + 1)
    )
    return (
        ranks.join(transitions, F.col("airport") == F.col(SOURCE))
        .groupBy(F.col(DESTINATION).alias("airport"))
        .agg(
            *previous_ranks, F.expr(f"1 + sum(share * rank_{step}) AS rank_{step + 1}")
        )
    )


def _compute_convergence_stats(history: DataFrame) -> Row:
    """Return the rank deltas' inner ``products``, the last delta's norms and the rank ``total``."""
    deltas = [f"(rank_{step + 1} - rank_{step})" for step in range(STEPS_PER_CYCLE)]
    gram_rows = (
        ", ".join(f"sum({left} * {right})" for right in deltas) for left in deltas
    )
    return history.agg(
        F.array(*(F.expr(f"array({row})") for row in gram_rows)).alias("products"),
        F.expr(
            f"max(abs({deltas[-1]}) / greatest(rank_{STEPS_PER_CYCLE}, 1)) AS change"
        ),
        F.expr(f"sum(abs({deltas[-1]})) AS residual"),
        F.expr(f"sum(rank_{STEPS_PER_CYCLE}) AS total"),
    ).first()


def _extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of rank deltas."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    # The deltas are nearly collinear, so a small ridge term keeps the system nonsingular.
    weights = (
        np.linalg.solve(cosines + 1e-13 * np.eye(STEPS_PER_CYCLE), 1 / norms) / norms
    )
    return (weights / weights.sum()).tolist()
