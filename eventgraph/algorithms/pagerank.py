"""Weighted PageRank with a guaranteed relative error bound for every vertex."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from eventgraph.algorithms.edges import add_reverse_edges
from eventgraph.operators.joins import IterativeLookup
from eventgraph.operators.reshape import union_all
from eventgraph.scratch import Stored, store

EXTRAPOLATION_HISTORY_SIZE = 10
# After this many steps, fall back to plain iteration, which is guaranteed to converge.
MAX_EXTRAPOLATED_STEPS = 60


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``score``, ``in_degree`` and ``out_degree`` of each ``vertex``. Scores sum to 1.

    ``edges`` must be distinct with a positive ``weight``. The scores are the normalized solution
    of ``x = 1 + damping * inflow(x)``, which needs no special handling of dangling vertices. If an
    iteration changes no entry by more than ``e``, every entry is within a factor ``1 ± e`` of the
    solution; normalization can double that error.

    Each iteration starts from the combination of recent results that minimizes the residual
    (Anderson acceleration), which saves most of the passes over the edges.
    """
    state = store(_compute_degrees(edges))
    estimate = lit(1.0)
    history: list[int] = []
    inner_products: dict[str, float] = {}
    with IterativeLookup(edges, ["src"]) as outgoing:
        for step in count():
            next_state = _run_iteration(
                outgoing, state, estimate, damping, step, history
            )
            history.append(step)
            state = state.replaced_by(
                next_state,
                total=F.sum(f"result_{step}"),
                largest=F.max(F.abs(f"change_{step}")),
                **{
                    f"{i}x{step}": expr(f"sum(change_{i} * change_{step})")
                    for i in history
                },
            )
            if not state.rows or state.metrics["largest"] <= tolerance / (
                2 + tolerance
            ):
                break
            inner_products |= state.metrics
            weights = _solve_mixing_weights(
                history if step < MAX_EXTRAPOLATED_STEPS else [step], inner_products
            )
            estimate = expr(
                " + ".join(
                    f"{weight:.17e}D * result_{i}" for i, weight in weights.items()
                )
            )
            history = history[1 - EXTRAPOLATION_HISTORY_SIZE :]
    score = col(f"result_{step}") / lit(state.metrics["total"])
    return state.frame.select("vertex", score.alias("score"), "in_degree", "out_degree")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    by_vertex = add_reverse_edges(edges).groupBy(expr("src AS vertex"))
    return by_vertex.agg(
        expr("count_if(backward) AS in_degree"),
        expr("count_if(NOT backward) AS out_degree"),
        expr("sum(if(backward, NULL, weight)) AS out_weight"),
    )


def _run_iteration(
    outgoing: IterativeLookup,
    state: Stored,
    estimate: Column,
    damping: float,
    step: int,
    history: list[int],
) -> DataFrame:
    """Run one iteration from ``estimate``, adding ``result_<step>`` and ``change_<step>``."""
    retained_cols = ["in_degree", "out_degree", "out_weight"]
    retained_cols += [
        f"{prefix}_{i}" for i in history for prefix in ("result", "change")
    ]
    rates = state.select((estimate / col("out_weight")).alias("rate"), src="vertex")
    messages = outgoing.join(rates).selectExpr(
        "dst AS vertex", "weight * rate AS inflow"
    )
    current_state = state.frame.select(
        "vertex", *retained_cols, estimate.alias("guess")
    )
    result = 1 + damping * zeroifnull(F.sum("inflow"))
    return (
        union_all([current_state, messages])
        .groupBy("vertex")
        .agg(
            *[expr(f"max({name}) AS {name}") for name in retained_cols],
            result.alias(f"result_{step}"),
            (result - F.max("guess")).alias(f"change_{step}"),
        )
    )


def _solve_mixing_weights(
    steps: list[int], inner_products: dict[str, float]
) -> dict[int, float]:
    """Return per-step weights that sum to 1 and minimize the combined residual's squared norm."""
    gram = np.array(
        [[inner_products[f"{min(i, j)}x{max(i, j)}"] for j in steps] for i in steps]
    )
    scale = 1 / np.sqrt(gram.diagonal())
    regularized = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(steps))
    weights = scale * np.linalg.solve(regularized, scale)
    return dict(zip(steps, weights / weights.sum(), strict=True))
