"""Grouping units so that one additive model per group leaves the least error.

A fit needs of its training rows only how many there are for each combination of
covariates and factors, with the sums of the response and its square. These cells
are counted once. For calendar covariates they are bounded by the calendar, however
long the history. The search then moves single units between groups. In every
round, Spark fits all groups that some move would create, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators.additive import ALL, FittedGroup, GroupLayout, ModelSpec, ps_knots, solve_group

#: A move must save more than this share of the whole error. Every round does, so the search ends.
LEAST_GAIN = 0.0005

Group = frozenset[str]


def response_cells(train: DataFrame, spec: ModelSpec, unit: str) -> DataFrame:
    """`n`, `total` and `squares` of the response for each unit and combination of the model's covariates and factors."""
    y, keys = F.col(spec.response), list(dict.fromkeys([unit, *spec.smooths, *spec.linear, *spec.factors]))
    complete = train.dropna(subset=[spec.response, *keys])
    return complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("total"), F.sum(y * y).alias("squares"))


def fit_cells(cells: pd.DataFrame, spec: ModelSpec) -> FittedGroup:
    """One fit of `spec` to all cells, equal to the fit of the rows that they count."""
    knots = {}
    for s in spec.smooths:
        x = np.unique(cells[s].to_numpy(dtype=float))
        if len(x) > 1:
            knots[s] = np.quantile(x, np.linspace(0, 1, spec.k)) if spec.basis == "cr" else ps_knots(x[0], x[-1], spec.k)
    layout = GroupLayout(knots, {f: sorted(cells[f].unique()) for f in spec.factors}, spec.basis)
    X, _ = layout.design(spec, cells)
    sums = {"G": X.T @ (X * cells["n"].to_numpy(dtype=float)[:, None]), "r": X.T @ cells["total"].to_numpy(),
            "yy": float(cells["squares"].sum()), "n": int(cells["n"].sum())}
    return solve_group(spec, ALL, layout, sums)


def joint_errors(cells: DataFrame, spec: ModelSpec, unit: str, groups: Iterable[Group]) -> dict[Group, float]:
    """Squared training residuals of one model for each group of units; nought for an empty group."""
    wanted = [g for g in dict.fromkeys(groups) if g]
    if not wanted:
        return {frozenset(): 0.0}
    members = cells.sparkSession.createDataFrame([(k, u) for k, g in enumerate(wanted) for u in sorted(g)], f"fit int, `{unit}` string")

    def solve(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fit": own["fit"].iloc[:1], "error": [fit_cells(own, spec).rss]})

    # A number of partitions given by hand is not merged, so small fits don't end up in one task.
    dealt = cells.join(F.broadcast(members), unit).repartition(len(wanted), "fit")
    return {frozenset(): 0.0} | {wanted[r["fit"]]: r["error"] for r in dealt.groupBy("fit").applyInPandas(solve, "fit int, error double").collect()}


def regroup(train: DataFrame, spec: ModelSpec, unit: str, start: Mapping[str, str], n_groups: int, least_gain: float = LEAST_GAIN) -> list[Group]:
    """`n_groups` groups of units (more if `start` has more) where moving any single unit saves at most `least_gain` of the error.

    `start` names the first group of every unit. The result never has more error
    than it. Groups may end up empty. `unit` has to be a factor of the model if
    units differ in level.
    """
    groups = [frozenset(u for u, g in start.items() if g == name) for name in sorted(set(start.values()))]
    groups += [frozenset()] * (n_groups - len(groups))
    cells = response_cells(train, spec, unit).persist(StorageLevel.MEMORY_AND_DISK)
    errors: dict[Group, float] = {}
    while True:
        moves = [(u, a, b) for a, source in enumerate(groups) for u in sorted(source) for b in range(len(groups)) if b != a]
        after = lambda u, a, b: (groups[a] - {u}, groups[b] | {u})
        wanted = {*groups, *(g for move in moves for g in after(*move))}
        errors |= joint_errors(cells, spec, unit, wanted - errors.keys())
        least = least_gain * sum(errors[g] for g in groups)
        gains = sorted(((errors[groups[a]] + errors[groups[b]] - sum(errors[g] for g in after(u, a, b)), u, a, b) for u, a, b in moves), reverse=True)
        changed: set[int] = set()
        for gain, u, a, b in gains:  # moves between different pairs of groups don't affect each other's gain
            if gain > least and not changed & {a, b}:
                groups[a], groups[b] = after(u, a, b)
                changed |= {a, b}
        if not changed:
            cells.unpersist()
            return groups
