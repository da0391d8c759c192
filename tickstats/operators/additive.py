"""Penalized-spline additive models fitted on Spark.

A model is ``y ~ s(x1) + ... + s(xq) + factors``, one smooth per numeric
covariate and indicator columns for each factor level but the first. Fitting
takes three passes over the training rows, none of which moves rows to the
driver:

1. one aggregation gives, per model group, the knots of every smooth
   (quantiles of its distinct values, or an even grid) and the factor levels;
2. ``mapInPandas`` builds each partition's design block and emits its sums once
   per partition, which Spark adds up per group. The indicators of the last
   factor are never written out: one row of column sums for each of its levels
   says the same, so that factor may have many thousand levels;
3. a small dense solve per group, over those sums only: the last factor is
   eliminated by subtracting level means, which is exact, and each smooth is
   constrained to sum to zero over the training rows (the constraint is
   absorbed by a QR null-space basis, as in Wood 2017, section 5.4.1), an
   extra penalty on the null space of each smooth's penalty lets a whole term
   shrink away (Marra and Wood 2011), and the smoothing parameters minimize
   GCV or the restricted likelihood.

Scoring is another ``mapInPandas`` pass with the fitted coefficients, which are
a few dozen numbers per group and one per level of the last factor. Cubic regression splines follow the cardinal
natural-spline form (value at each knot as the coefficient, linear beyond the
end knots); P-splines use cubic B-splines on even knots with a
second-difference penalty (Eilers and Marx 1996).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL = "All"


# ---------------------------------------------------------------- model specification
@dataclass(frozen=True)
class ModelSpec:
    """What to fit: response, smooth covariates, factors, basis and criterion.

    ``group_by`` names a column whose every value gets its own fit (for
    example one model per market); ``None`` fits one pooled model.
    """
    name: str
    response: str
    smooths: tuple[str, ...]
    factors: tuple[str, ...] = ()
    linear: tuple[str, ...] = ()   # covariates with one unpenalized slope
    group_by: str | None = None
    k: int = 10
    basis: str = "cr"          # "cr": cubic regression spline, "ps": P-spline
    select: bool = True        # add the null-space penalty (term shrinkage)
    method: str = "GCV"        # "GCV" or "REML"


# ---------------------------------------------------------------- spline bases
def cr_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``F`` mapping knot values to knot second derivatives, and the penalty ``S``."""
    k = len(knots)
    h = np.diff(knots)
    D = np.zeros((k - 2, k))
    B = np.zeros((k - 2, k - 2))
    for i in range(k - 2):
        D[i, i] = 1.0 / h[i]
        D[i, i + 1] = -1.0 / h[i] - 1.0 / h[i + 1]
        D[i, i + 2] = 1.0 / h[i + 1]
        B[i, i] = (h[i] + h[i + 1]) / 3.0
        if i < k - 3:
            B[i, i + 1] = B[i + 1, i] = h[i + 1] / 6.0
    BinvD = np.linalg.solve(B, D)
    Fm = np.vstack([np.zeros((1, k)), BinvD, np.zeros((1, k))])
    S = D.T @ BinvD
    return Fm, (S + S.T) / 2.0


def cr_basis(x: np.ndarray, knots: np.ndarray, Fm: np.ndarray) -> np.ndarray:
    """Cardinal cubic regression spline basis at ``x``; linear beyond the end knots."""
    x = np.asarray(x, dtype=float)
    k = len(knots)
    n = len(x)
    j = np.clip(np.searchsorted(knots, x, side="right") - 1, 0, k - 2)
    h = knots[j + 1] - knots[j]
    u = knots[j + 1] - x
    v = x - knots[j]
    X = np.zeros((n, k))
    rows = np.arange(n)
    X[rows, j] += u / h
    X[rows, j + 1] += v / h
    X += ((u ** 3 / h - h * u) / 6.0)[:, None] * Fm[j] + ((v ** 3 / h - h * v) / 6.0)[:, None] * Fm[j + 1]
    h0, h1 = knots[1] - knots[0], knots[-1] - knots[-2]
    e = np.eye(k)
    d0 = (e[1] - e[0]) / h0 - h0 / 6.0 * (2 * Fm[0] + Fm[1])
    d1 = (e[-1] - e[-2]) / h1 + h1 / 6.0 * (Fm[-2] + 2 * Fm[-1])
    lo, hi = x < knots[0], x > knots[-1]
    if lo.any():
        X[lo] = e[0] + (x[lo] - knots[0])[:, None] * d0
    if hi.any():
        X[hi] = e[-1] + (x[hi] - knots[-1])[:, None] * d1
    return X


def ps_knots(lo: float, hi: float, k: int, degree: int = 3) -> np.ndarray:
    """Even knots for ``k`` B-splines of ``degree`` spanning [lo, hi]."""
    intervals = k - degree
    h = (hi - lo) / intervals if hi > lo else 1.0
    return lo + h * np.arange(-degree, intervals + degree + 1)


def ps_basis(x: np.ndarray, knots: np.ndarray, degree: int = 3) -> np.ndarray:
    """Cubic B-spline basis by the Cox-de Boor recursion."""
    x = np.asarray(x, dtype=float)
    t = knots
    m = len(t) - 1
    B = np.zeros((len(x), m))
    for i in range(m):
        B[:, i] = (x >= t[i]) & (x < t[i + 1])
    for d in range(1, degree + 1):
        nb = np.zeros((len(x), m - d))
        for i in range(m - d):
            left = (x - t[i]) / (t[i + d] - t[i]) * B[:, i]
            right = (t[i + d + 1] - x) / (t[i + d + 1] - t[i + 1]) * B[:, i + 1]
            nb[:, i] = left + right
        B = nb
    return B


def ps_penalty(k: int, order: int = 2) -> np.ndarray:
    D = np.diff(np.eye(k), n=order, axis=0)
    return D.T @ D


# ---------------------------------------------------------------- design layout
@dataclass
class GroupLayout:
    """Knots and levels of one model group, and the raw design layout they imply."""
    knots: dict[str, np.ndarray]
    levels: dict[str, list[str]]
    basis: str
    Fm: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if self.basis == "cr":
            self.Fm = {s: cr_matrices(t)[0] for s, t in self.knots.items()}

    def columns(self, spec: ModelSpec) -> list[tuple[str, str]]:
        """(term, label) of every raw column: intercept, factor indicators, smooth bases."""
        cols = [("(Intercept)", "(Intercept)")]
        for f in spec.factors:
            cols += [(f, f"{f}{lv}") for lv in self.levels[f][1:]]
        cols += [(x, x) for x in spec.linear]
        for s in self.knots:
            cols += [(f"s({s})", f"s({s}).{i + 1}") for i in range(self.width(s))]
        return cols

    def width(self, s: str) -> int:
        return len(self.knots[s]) if self.basis == "cr" else len(self.knots[s]) - 4

    def smooth_basis(self, s: str, x: np.ndarray) -> np.ndarray:
        if self.basis == "cr":
            return cr_basis(x, self.knots[s], self.Fm[s])
        return ps_basis(x, self.knots[s])

    def penalty(self, s: str) -> np.ndarray:
        if self.basis == "cr":
            return cr_matrices(self.knots[s])[1]
        return ps_penalty(self.width(s))

    @cached_property
    def _level_index(self) -> dict[str, pd.Index]:
        return {f: pd.Index(lv, dtype=object) for f, lv in self.levels.items()}

    def level_columns(self, spec: ModelSpec) -> slice:
        """Where the indicators of the last factor stand among the raw columns."""
        sizes = [len(self.levels[f]) - 1 for f in spec.factors]
        start = 1 + sum(sizes[:-1])
        return slice(start, start + sum(sizes[-1:]))

    def compact_design(self, spec: ModelSpec, pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Raw design matrix of a batch without the last factor's columns, the position of each row's level
        of that factor, and a mask of rows whose factor levels are all known."""
        n = len(pdf)
        blocks = [np.ones((n, 1))]
        ok, code = np.ones(n, dtype=bool), np.zeros(n, dtype=int)
        for f in spec.factors:
            code = self._level_index[f].get_indexer(pdf[f].astype(object))
            ok &= code >= 0
            if f != spec.factors[-1]:
                blocks.append((code[:, None] == np.arange(1, len(self.levels[f]))).astype(float))
        blocks += [pdf[x].to_numpy(dtype=float)[:, None] for x in spec.linear]
        blocks += [self.smooth_basis(s, pdf[s].to_numpy(dtype=float)) for s in self.knots]
        return np.hstack(blocks), code, ok

    def design(self, spec: ModelSpec, pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Raw design matrix of a batch, and a mask of rows whose factor levels are all known."""
        X, code, ok = self.compact_design(spec, pdf)
        at = self.level_columns(spec)
        indicators = (code[:, None] == np.arange(1, at.stop - at.start + 1)).astype(float)
        return np.hstack([X[:, :at.start], indicators, X[:, at.start:]]), ok


# ---------------------------------------------------------------- pass 1: knots and levels
def _group_col(spec: ModelSpec) -> F.Column:
    return F.col(spec.group_by).cast("string") if spec.group_by else F.lit(ALL)


def model_layouts(train: DataFrame, spec: ModelSpec) -> dict[str, GroupLayout]:
    """Knots of every smooth and levels of every factor, per group.

    Cubic regression knots are the quantiles at 0, 1/(k-1), ..., 1 of the
    distinct training values; P-spline knots are an even grid over the training
    range. A covariate with a single value in a group has no smooth there. Each
    result is at most k numbers or one entry per factor level.
    """
    g = _group_col(spec).alias("_g")
    out: dict[str, dict] = {}
    for s in spec.smooths:
        vals = train.select(g, F.col(s).cast("double").alias("_x")).where(F.col("_x").isNotNull())
        if spec.basis == "cr":
            vals = vals.distinct()
        probs = F.array(*[F.lit(i / (spec.k - 1)) for i in range(spec.k)])
        quantiles = [F.percentile("_x", probs).alias("q")] if spec.basis == "cr" else []
        stats = vals.groupBy("_g").agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"), *quantiles)
        for r in stats.collect():
            entry = out.setdefault(r["_g"], {"knots": {}, "levels": {}})
            if r["lo"] < r["hi"]:
                entry["knots"][s] = np.array(r["q"]) if spec.basis == "cr" else ps_knots(r["lo"], r["hi"], spec.k)
    for f in spec.factors:
        lv = (train.select(g, F.col(f).alias("_l")).where(F.col("_l").isNotNull()).distinct()
              .groupBy("_g").agg(F.array_sort(F.collect_list("_l")).alias("lv")))
        for r in lv.collect():
            out.setdefault(r["_g"], {"knots": {}, "levels": {}})["levels"][f] = list(r["lv"])
    return {gk: GroupLayout(v["knots"], v["levels"], spec.basis) for gk, v in out.items()
            if all(f in v["levels"] for f in spec.factors)}


# ---------------------------------------------------------------- pass 2: sums of the design
@dataclass
class DesignSums:
    """Sums over a group's training rows ``z``: the design without the last factor's columns, then the response."""
    gram: np.ndarray      # Z'Z
    levels: np.ndarray    # per level of the last factor, the sum of its rows; no rows without factors


def design_sums(train: DataFrame, spec: ModelSpec, layouts: dict[str, GroupLayout]) -> dict[str, DesignSums]:
    """The sums of every group with training rows.

    Each partition accumulates its own sums over all its batches and emits
    them once, as rows of numbers that Spark adds up per group and position.
    """
    cols = [spec.response, *spec.smooths, *spec.linear, *spec.factors]
    rows = train.select(_group_col(spec).alias("_g"), *[F.col(c) for c in cols]).where(
        F.col(spec.response).isNotNull())
    for s in spec.smooths + spec.linear:
        rows = rows.where(F.col(s).isNotNull())
    if not layouts:
        return {}
    at = {gk: lay.level_columns(spec) for gk, lay in layouts.items()}
    width = {gk: len(lay.columns(spec)) - (at[gk].stop - at[gk].start) + 1 for gk, lay in layouts.items()}
    n_levels = {gk: len(lay.levels[spec.factors[-1]]) if spec.factors else 0 for gk, lay in layouts.items()}
    numbers = [f"z{i}" for i in range(max(width.values()))]

    def partial(batches):
        acc: dict[str, DesignSums] = {}
        for pdf in batches:
            for gk, part in pdf.groupby("_g", sort=False):
                if gk not in layouts:
                    continue
                X, code, ok = layouts[gk].compact_design(spec, part)
                Z = np.column_stack([X, part[spec.response].to_numpy(dtype=float)])[ok]
                if gk not in acc:
                    acc[gk] = DesignSums(np.zeros((width[gk], width[gk])), np.zeros((n_levels[gk], width[gk])))
                acc[gk].gram += Z.T @ Z
                if spec.factors and len(Z):
                    order = np.argsort(code[ok], kind="stable")
                    found, first = np.unique(code[ok][order], return_index=True)
                    acc[gk].levels[found] += np.add.reduceat(Z[order], first)
        for gk, own in acc.items():
            seen = np.flatnonzero(own.levels[:, 0])
            out = pd.DataFrame(0.0, index=range(width[gk] + len(seen)), columns=numbers)
            out.iloc[:, :width[gk]] = np.vstack([own.gram, own.levels[seen]])
            out.insert(0, "_at", np.concatenate([np.arange(width[gk]), width[gk] + seen]))
            out.insert(0, "_g", gk)
            yield out

    schema = "_g string, _at long, " + ", ".join(f"{c} double" for c in numbers)
    summed = rows.mapInPandas(partial, schema).groupBy("_g", "_at").agg(*[F.sum(c).alias(c) for c in numbers])
    sums = {}
    for gk, own in summed.toArrow().to_pandas().groupby("_g"):
        whole = np.zeros((width[gk] + n_levels[gk], width[gk]))
        whole[own["_at"]] = own[numbers[:width[gk]]]
        sums[gk] = DesignSums(whole[:width[gk]], whole[width[gk]:])
    return sums


def sums_of_gram(spec: ModelSpec, layout: GroupLayout, sums: dict) -> DesignSums:
    """The same sums from the Gram matrix of the whole raw design: ``G = X'X``, ``r = X'y`` and ``yy = y'y``."""
    at = layout.level_columns(spec)
    whole = np.block([[sums["G"], sums["r"][:, None]], [sums["r"][None, :], np.array([[sums["yy"]]])]])
    rest = np.delete(whole, at, axis=1)
    gram, others = np.delete(rest, at, axis=0), rest[at]
    return DesignSums(gram, np.vstack([gram[:1] - others.sum(axis=0), others]) if spec.factors else others)


# ---------------------------------------------------------------- pass 3: the penalized solve
@dataclass
class FittedGroup:
    spec: ModelSpec
    group: str
    layout: GroupLayout
    columns: list[tuple[str, str]]
    beta: np.ndarray              # coefficients on the raw design columns
    variance: np.ndarray          # Bayesian variance of each of ``beta``
    lambdas: dict[str, list[float]]
    edf: dict[str, float]
    n: int
    rss: float
    tss: float
    edf_total: float
    score: float
    scale: float

    @property
    def r2_adj(self) -> float:
        if self.n - self.edf_total <= 0 or self.tss <= 0:
            return float("nan")
        return 1.0 - (self.rss / (self.n - self.edf_total)) / (self.tss / (self.n - 1))

    @property
    def deviance_explained(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")


def _null_space(c: np.ndarray) -> np.ndarray:
    """Orthonormal basis of vectors orthogonal to ``c`` (the sum-to-zero constraint)."""
    q, _ = np.linalg.qr(c.reshape(-1, 1), mode="complete")
    return q[:, 1:]


def _independent(G: np.ndarray, cand: list[int], size: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Columns of ``cand`` kept in order while not aliased with earlier kept ones; ``size`` holds their squared lengths."""
    kept: list[int] = []
    for j in cand:
        if size[j] <= 0:
            continue
        resid = G[j, j]
        if kept:
            b = G[kept, j]
            resid = resid - b @ np.linalg.lstsq(G[np.ix_(kept, kept)], b, rcond=None)[0]
        if resid > tol * size[j]:
            kept.append(j)
    return kept


def _first_independent_rows(W: np.ndarray, order: np.ndarray) -> list[int]:
    """As many rows of ``W`` as it has columns, each the first in ``order`` that the ones before don't span."""
    left, found = W[order].astype(float), []
    for _ in range(W.shape[1]):
        length = np.linalg.norm(left, axis=1)
        first = int(np.argmax(length > 1e-6 * max(np.abs(W).max(), 1e-300)))
        found.append(int(order[first]))
        way = left[first] / length[first]
        left = left - np.outer(left @ way, way)
    return found


def _pattern_search(f, x: np.ndarray, step: float = 4.0, smallest: float = 0.02, bound: float = 25.0) -> np.ndarray:
    """A minimum of ``f`` within ``bound``, found by moves along one coordinate whose step halves when none helps.

    Every move lowers ``f`` and each step size has finitely many points, so the
    search always ends by converging.
    """
    best = f(x)
    while step >= smallest:
        moved = False
        for i in range(len(x)):
            for way in (step, -step):
                trial = x.copy()
                trial[i] = np.clip(x[i] + way, -bound, bound)
                value = f(trial)
                if value < best - 1e-10 * abs(best):
                    x, best, moved = trial, value, True
                    break
        step = step if moved else step / 2
    return x


def solve_group(spec: ModelSpec, group: str, layout: GroupLayout, sums: dict | DesignSums) -> FittedGroup:
    """Penalized least squares over the sums of one group.

    The last factor is eliminated first: with every column and the response
    taken relative to their level means, the other coefficients solve a problem
    without it, and each level's effect follows from its means.
    """
    if isinstance(sums, dict):
        sums = sums_of_gram(spec, layout, sums)
    at = layout.level_columns(spec)
    n, yy_raw = int(round(sums.gram[0, 0])), sums.gram[-1, -1]
    p_raw = len(sums.gram) - 1
    n_par = at.start + len(spec.linear)
    # Absorb the sum-to-zero constraint of each smooth: raw columns -> constrained ones via T.
    blocks, pens, start = [], [], n_par
    T_cols = [np.eye(p_raw)[:, :n_par]]
    for s in layout.knots:
        w = layout.width(s)
        c = sums.gram[0, start:start + w]       # column sums of the smooth's basis over training rows
        Z = _null_space(c)
        E = np.zeros((p_raw, w - 1))
        E[start:start + w, :] = Z
        T_cols.append(E)
        S = Z.T @ layout.penalty(s) @ Z
        pens.append((s, S))
        blocks.append(w - 1)
        start += w
    Tm = np.hstack(T_cols)
    G_all = Tm.T @ sums.gram[:-1, :-1] @ Tm
    p = G_all.shape[0]
    # Level means, and what is left of the sums around them.
    seen = np.flatnonzero(sums.levels[:, 0])
    n_level = sums.levels[seen, 0]
    means, y_means = sums.levels[seen, :-1] @ Tm / n_level[:, None], sums.levels[seen, -1] / n_level
    G = G_all - means.T @ (means * n_level[:, None])
    r = Tm.T @ sums.gram[:-1, -1] - means.T @ (y_means * n_level)
    yy = yy_raw - y_means @ (y_means * n_level)
    # Drop aliased parametric columns (an instrument determines its market).
    size = np.diag(G_all)
    first = _independent(G_all, list(range(at.start)), size)
    keep_par = _independent(G, first + list(range(at.start, n_par)), size)
    keep = keep_par + list(range(n_par, p))
    # Columns before the last factor that its levels determine keep their coefficients; as many levels have none,
    # the first level and then the latest ones. Moving along U and W leaves all fitted values as they are.
    tied = [j for j in first if j not in keep_par]
    free = [j for j in keep_par if j < at.start]
    U = np.eye(p)[:, tied]
    if tied and free:
        U[free] = -np.linalg.lstsq(G[np.ix_(free, free)], G[np.ix_(free, tied)], rcond=None)[0]
    W = means @ U
    order = np.arange(len(seen))[::-1]
    if len(seen) and seen[0] == 0:
        order = np.roll(order, 1)
    none = _first_independent_rows(W, order)
    W_inv = np.linalg.inv(W[none])
    # Penalty matrices embedded in the kept columns, each scaled to the size of the whole Gram matrix.
    Gk, rk = G[np.ix_(keep, keep)], r[keep]
    pk = len(keep)
    whole = first + [j for j in keep if j >= at.start]
    own = np.delete(np.arange(len(seen)), none)
    normG = np.sqrt((G_all[np.ix_(whole, whole)] ** 2).sum() + (n_level[own] ** 2).sum()
                    + 2 * ((means[np.ix_(own, whole)] * n_level[own, None]) ** 2).sum())
    penalties: list[tuple[str, np.ndarray]] = []
    ranks: list[int] = []
    off = len(keep_par)
    for (s, S), w in zip(pens, blocks):
        full = np.zeros((pk, pk))
        full[off:off + w, off:off + w] = S
        full *= normG / max(np.linalg.norm(full), 1e-300)
        penalties.append((s, full))
        ev, V = np.linalg.eigh(S)
        null = V[:, ev < ev.max() * 1e-8]
        ranks.append(w - null.shape[1])
        if spec.select and null.shape[1]:
            ranks.append(null.shape[1])
            N = np.zeros((pk, pk))
            N[off:off + w, off:off + w] = null @ null.T
            N *= normG / max(np.linalg.norm(N), 1e-300)
            penalties.append((s, N))
        off += w
    tss = yy_raw - (sums.gram[0, -1] ** 2) / n if n else 0.0
    logdet_levels = np.log(n_level).sum() - 2 * np.linalg.slogdet(W_inv)[1]

    def fit(rho):
        P = sum(np.exp(rho[i]) * Sm for i, (_, Sm) in enumerate(penalties)) if penalties else np.zeros((pk, pk))
        A = Gk + P
        try:
            L = np.linalg.cholesky(A)
            Ainv = np.linalg.solve(L.T, np.linalg.solve(L, np.eye(pk)))
            logdetA = 2 * np.sum(np.log(np.diag(L)))
        except np.linalg.LinAlgError:
            Ainv = np.linalg.pinv(A)
            sign, logdetA = np.linalg.slogdet(A)
        b = Ainv @ rk
        rss = max(yy - 2 * b @ rk + b @ Gk @ b, 0.0)
        Fmat = Ainv @ Gk
        edf = float(np.trace(Fmat)) + len(seen)
        return P, Ainv, b, rss, edf, logdetA + logdet_levels, Fmat

    def criterion(rho):
        P, Ainv, b, rss, edf, logdetA, _ = fit(rho)
        if spec.method == "REML":
            # The penalties act on separate subspaces, so the log determinant of their sum is linear in rho.
            return (n - pk - len(seen) + sum(ranks)) * np.log(rss + b @ P @ b) + logdetA - np.dot(ranks, rho)
        return n * rss / max(n - edf, 1e-8) ** 2

    m = len(penalties)
    rho = np.zeros(m)
    if m:
        best = min((np.full(m, float(v)) for v in (-6.0, -2.0, 2.0, 6.0)), key=criterion)
        rho = _pattern_search(criterion, best)
    P, Ainv, b, rss, edf, _, Fmat = fit(rho)
    scale = rss / max(n - edf, 1e-8)
    beta_c, cov_c = np.zeros(p), np.zeros((p, p))
    beta_c[keep] = b
    cov_c[np.ix_(keep, keep)] = Ainv * scale
    # Level effects, then the move that gives the tied columns their coefficients.
    effects = y_means - means @ beta_c
    share = W @ W_inv
    around = means - share @ means[none]
    level_variance = scale / n_level + share ** 2 @ (scale / n_level[none]) + ((around @ cov_c) * around).sum(axis=1)
    move = U @ W_inv
    beta_c, effects = beta_c + move @ effects[none], effects - share @ effects[none]
    kept_part = np.eye(p) - move @ means[none]
    cov_c = kept_part @ cov_c @ kept_part.T + (move * (scale / n_level[none])) @ move.T
    effects[none] = level_variance[none] = 0.0
    by_level = np.zeros((2, len(sums.levels)))
    by_level[:, seen] = effects, level_variance
    beta, variance = (np.concatenate([own[:at.start], levels[1:], own[at.start:]])
                      for own, levels in zip((Tm @ beta_c, np.diag(Tm @ cov_c @ Tm.T)), by_level))
    # Effective degrees of freedom per term, from the diagonal of the influence matrix.
    diagF = np.zeros(p)
    diagF[keep] = np.diag(Fmat)
    edf_terms: dict[str, float] = {"(parametric)": float(diagF[:n_par].sum()) + len(seen)}
    lambdas: dict[str, list[float]] = {}
    off = n_par
    for (s, _), w in zip(pens, blocks):
        edf_terms[f"s({s})"] = float(diagF[off:off + w].sum())
        off += w
    for i, (s, _) in enumerate(penalties):
        lambdas.setdefault(f"s({s})", []).append(float(np.exp(rho[i])))
    score = n * rss / max(n - edf, 1e-8) ** 2
    if spec.method == "REML":
        score = float(criterion(rho))
    return FittedGroup(spec, group, layout, layout.columns(spec), beta, variance, lambdas, edf_terms, n, rss, tss, edf, score, scale)


@dataclass
class FittedModel:
    spec: ModelSpec
    groups: dict[str, FittedGroup]


def fit_additive(train: DataFrame, spec: ModelSpec) -> FittedModel:
    """Fit ``spec`` on ``train``: knots and levels, sums of the design, and one solve per group."""
    layouts = model_layouts(train, spec)
    sums = design_sums(train, spec, layouts)
    groups = {gk: solve_group(spec, gk, layouts[gk], s) for gk, s in sums.items() if s.gram[0, 0] > 0}
    return FittedModel(spec, groups)


# ---------------------------------------------------------------- scoring
def score(model: FittedModel, rows: DataFrame, keep: list[str], terms: tuple[str, ...] = (),
          out: str = "predicted") -> DataFrame:
    """Add ``out`` (fitted value) and one ``effect_<term>`` column per smooth or linear term asked.

    Rows whose group was not fitted, or with a factor level unseen in their
    group's training rows, get NULL.
    """
    spec = model.spec
    fitted = {}
    for gk, g in model.groups.items():
        at = g.layout.level_columns(spec)
        names = [term for term, _ in g.columns[:at.start] + g.columns[at.stop:]]
        fitted[gk] = (g.layout, np.delete(g.beta, at), np.concatenate([[0.0], g.beta[at]]),
                      {t: np.isin(names, (f"s({t})", t)) for t in terms})
    needed = list(dict.fromkeys([*keep, *spec.smooths, *spec.linear, *spec.factors] + ([spec.group_by] if spec.group_by else [])))
    src = rows.select(*[F.col(c) for c in needed], _group_col(spec).alias("_g"))
    out_fields = [f for f in rows.select(*keep).schema.fields]
    schema = T.StructType(out_fields + [T.StructField(out, T.DoubleType())]
                          + [T.StructField(f"effect_{t}", T.DoubleType()) for t in terms])

    def run(batches):
        for pdf in batches:
            res = pd.DataFrame({c: pdf[c] for c in keep})
            pred = np.full(len(pdf), np.nan)
            effects = {t: np.full(len(pdf), np.nan) for t in terms}
            for gk, idx in pdf.groupby("_g", sort=False).groups.items():
                if gk not in fitted:
                    continue
                lay, beta, levels, of_term = fitted[gk]
                part = pdf.loc[idx]
                valid = np.ones(len(part), dtype=bool)
                for s in spec.smooths + spec.linear:
                    valid &= part[s].notna().to_numpy()
                X, code, ok = lay.compact_design(spec, part.fillna({s: 0.0 for s in spec.smooths + spec.linear}))
                ok &= valid
                pos = pdf.index.get_indexer(idx)
                pred[pos[ok]] = (X @ beta + levels[code])[ok]
                for t, sel in of_term.items():
                    effects[t][pos[ok]] = (X[:, sel] @ beta[sel])[ok]
            res[out] = pred
            for t in terms:
                res[f"effect_{t}"] = effects[t]
            yield res

    return src.mapInPandas(run, schema)


def summary_rows(model: FittedModel) -> list[tuple]:
    """Coefficients with standard errors, and per-term edf and smoothing parameters."""
    rows = []
    for gk, g in model.groups.items():
        se = np.sqrt(np.clip(g.variance, 0, None))
        for (term, label), b, s in zip(g.columns, g.beta, se):
            rows.append((model.spec.name, gk, "coefficient", term, label, float(b), float(s), None, None))
        for term, lam in g.lambdas.items():
            for i, v in enumerate(lam):
                rows.append((model.spec.name, gk, "smoothing", term, f"lambda{i + 1}", float(v), None,
                             g.edf.get(term), None))
        stats = {"n": g.n, "edf": g.edf_total, "r2_adj": g.r2_adj, "deviance_explained": g.deviance_explained,
                 "gcv" if model.spec.method == "GCV" else "reml": g.score, "scale": g.scale}
        for k, v in stats.items():
            rows.append((model.spec.name, gk, "model", None, k, float(v), None, None, None))
    return rows


SUMMARY_SCHEMA = ("model string, market string, kind string, term string, parameter string, estimate double, "
                  "std_error double, edf double, note string")
