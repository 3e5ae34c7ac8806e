"""Median (least absolute deviations) regression for all groups at once, to a guaranteed tolerance.

The mean absolute error (MAE) is convex in a line's height and slope. One aggregation evaluates it and
its gradient for a few dozen candidate lines per group. Each gradient excludes a half-plane of lines
that cannot improve on the best candidate by more than the tolerance. The next candidates are sampled
from the remaining polygon, and a group has converged once it is empty. This is the cutting-plane method
(Kelley, 1960); evaluating the centroid removes at least 4/9 of the area per iteration (Grünbaum, 1960).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.scratch import materialize
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CANDIDATES_PER_ITERATION = 32
_SEARCH_STATE_SCHEMA = (
    "polygon array<array<double>>, trials array<array<double>>, error double"
)


def fit_median_regression(
    df: DataFrame,
    group_cols: Sequence[str],
    x: str,
    y: str,
    relative_tolerance: float = 0.0009,
    absolute_tolerance: float = 0.0009,
) -> DataFrame:
    """Return ``n``, ``intercept``, ``slope`` and ``mean_abs_error`` for each group with at least two distinct x.

    The error exceeds the optimum by at most the relative and absolute tolerances combined.
    """
    non_null_df = df.where(all_not_null(*group_cols, x, y)).selectExpr(
        *group_cols, f"double(`{x}`) AS x", f"double(`{y}`) AS y"
    )
    points_df = materialize(
        non_null_df.groupBy(*group_cols, "x", "y").agg(F.count("*").alias("copies"))
    )

    def narrow_batch(polygons: pd.Series, results: pd.Series) -> pd.DataFrame:
        search_states = (
            _narrow_search_region(
                np.stack(polygon),
                np.stack(result),
                relative_tolerance,
                absolute_tolerance,
            )
            for polygon, result in zip(polygons, results)
        )
        return pd.DataFrame(search_states, columns=["polygon", "trials", "error"])

    narrow_udf = F.pandas_udf(narrow_batch, _SEARCH_STATE_SCHEMA)
    active_df = materialize(_init_search_state(points_df, group_cols))
    converged_dfs = []
    while True:
        evaluated_df = active_df.join(
            _evaluate_candidates(points_df, active_df, group_cols), list(group_cols)
        )
        state_df = evaluated_df.withColumn("search", narrow_udf("polygon", "results"))
        narrowed_df = materialize(
            state_df.select(*group_cols, "n", "centre", "search.*")
        )
        converged_dfs.append(narrowed_df.where("size(polygon) = 0"))
        active_df = narrowed_df.where("size(polygon) > 0")
        if active_df.isEmpty():
            return union_all(converged_dfs).selectExpr(
                *group_cols,
                "n",
                "trials[0][0] - trials[0][1] * centre AS intercept",
                "trials[0][1] AS slope",
                "error AS mean_abs_error",
            )


def _weighted_mean_sql(term: str) -> str:
    return f"sum(copies * {term}) / sum(copies)"


def _init_search_state(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a bounding box in (height at mean x, slope) containing every line that fits better than y = mean(y)."""
    means_df = points_df.groupBy(*group_cols).agg(
        F.expr("sum(copies) AS n"),
        F.expr(f"{_weighted_mean_sql('x')} AS centre"),
        F.expr(f"{_weighted_mean_sql('y')} AS height"),
        F.expr("min(x) < max(x) AS varies"),
    )
    baseline_mae = _weighted_mean_sql("abs(y - height)")
    bounds_df = (
        skew_join(points_df, means_df.where("varies"), group_cols)
        .groupBy(*group_cols, "n", "centre", "height")
        .agg(
            F.expr(f"2 * {baseline_mae} AS rise"),
            F.expr(
                f"4 * {baseline_mae} / ({_weighted_mean_sql('abs(x - centre)')}) AS tilt"
            ),
        )
    )

    def build_lines_sql(offsets: Iterable[tuple[float, float]], alias: str) -> str:
        return f"array({', '.join(f'array(height + {d_height} * rise, {d_slope} * tilt)' for d_height, d_slope in offsets)}) AS {alias}"

    corners = [(-1, -1), (1, -1), (1, 1), (-1, 1)]
    grid = product((-0.5, -0.15, 0, 0.15, 0.5), repeat=2)
    return bounds_df.selectExpr(
        *group_cols,
        "n",
        "centre",
        build_lines_sql(corners, "polygon"),
        build_lines_sql(grid, "trials"),
    )


def _evaluate_candidates(
    points_df: DataFrame, active_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``results`` per group: the height, slope, error and two gradient components of each candidate line."""
    metrics_sql = ", ".join(
        map(
            _weighted_mean_sql,
            ("abs(residual)", "sign(residual)", "sign(residual) * x"),
        )
    )
    return (
        skew_join(
            points_df, active_df.select(*group_cols, "centre", "trials"), group_cols
        )
        .selectExpr(
            *group_cols, "copies", "x - centre AS x", "y", "explode(trials) AS line"
        )
        .selectExpr(
            "*",
            "line[0] AS height",
            "line[1] AS slope",
            "line[0] + line[1] * x - y AS residual",
        )
        .groupBy(*group_cols, "height", "slope")
        .agg(F.expr(f"array(height, slope, {metrics_sql}) AS result"))
        .groupBy(*group_cols)
        .agg(F.expr("sort_array(collect_list(result)) AS results"))
    )


def _narrow_search_region(
    polygon: np.ndarray, results: np.ndarray, rtol: float, atol: float
) -> tuple[list, list, float]:
    """Clip the polygon by each candidate's cutting plane and pick the next candidates, with the current best first."""
    best = results[results[:, 2].argmin()]
    target_error = (best[2] - atol) / (1 + rtol)
    for result in results:
        line = result[:2]
        error = result[2]
        gradient = result[3:]
        polygon = _clip_polygon(
            polygon, excess=error + (polygon - line) @ gradient - target_error
        )
        if len(polygon) < 3 or target_error <= 0:
            return [], [best[:2].tolist()], best[2]
    return (
        polygon.tolist(),
        np.vstack([best[:2], _sample_polygon(polygon)]).tolist(),
        best[2],
    )


def _clip_polygon(polygon: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """Clip a convex polygon to where a linear function is negative. ``excess`` holds its value at each vertex."""
    vertices = []
    for curr in range(len(polygon)):
        prev = curr - 1
        if (excess[prev] < 0) != (excess[curr] < 0):
            fraction = excess[prev] / (excess[prev] - excess[curr])
            vertices.append(polygon[prev] + fraction * (polygon[curr] - polygon[prev]))
        if excess[curr] < 0:
            vertices.append(polygon[curr])
    return np.array(vertices)


def _sample_polygon(polygon: np.ndarray) -> np.ndarray:
    """Return the centroid of a convex polygon, followed by points sampled uniformly from it."""
    triangles = np.stack(
        [np.broadcast_to(polygon[0], polygon[2:].shape), polygon[1:-1], polygon[2:]],
        axis=1,
    )
    areas = (
        np.abs(np.linalg.det(triangles[:, 1:] - triangles[:, :1]))
        + np.finfo(float).tiny
    )
    area_fractions = areas / areas.sum()
    rng = np.random.default_rng(0)
    sampled_triangles = triangles[
        rng.choice(len(triangles), _CANDIDATES_PER_ITERATION, p=area_fractions)
    ]
    weights = rng.dirichlet(np.ones(3), _CANDIDATES_PER_ITERATION)
    return np.vstack(
        [
            area_fractions @ triangles.mean(axis=1),
            np.einsum("tc,tcd->td", weights, sampled_triangles),
        ]
    )
