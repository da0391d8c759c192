"""The distributed additive-model fit against dense fits and known signals."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickstats.operators.additive import (ModelSpec, cr_basis, cr_matrices, design_sums, fit_additive, model_layouts,
                                          score, solve_group)


def test_cr_basis_laws():
    knots = np.array([0.0, 1.0, 2.5, 4.0, 7.0, 9.0])
    Fm, S = cr_matrices(knots)
    X = cr_basis(np.linspace(-2, 11, 57), knots, Fm)
    assert np.allclose(X.sum(axis=1), 1.0)
    assert np.allclose(cr_basis(knots, knots, Fm), np.eye(len(knots)))
    assert np.allclose(S @ np.ones(len(knots)), 0) and np.allclose(S @ knots, 0)


def _planted(spark, n=800, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, n)
    z = rng.uniform(0, 1, n)
    g = rng.choice(["a", "b", "c"], n)
    y = np.sin(2 * np.pi * x) + np.where(g == "b", 1.0, 0.0) + np.where(g == "c", -0.5, 0.0) + rng.normal(0, 0.3, n)
    pdf = pd.DataFrame({"id": np.arange(n), "x": x, "z": z, "g": g, "y": y})
    return spark.createDataFrame(pdf).repartition(5), pdf


def test_gram_path_equals_dense_penalized_fit(spark):
    df, pdf = _planted(spark)
    spec = ModelSpec("t", "y", ("x", "z"), ("g",), k=8)
    fit = fit_additive(df, spec)
    grp = fit.groups["All"]
    X, ok = grp.layout.design(spec, pdf)
    # Refit densely from the rows at the chosen smoothing parameters: same coefficients.
    sums = {"G": X.T @ X, "r": X.T @ pdf["y"].to_numpy(), "yy": float(pdf["y"] @ pdf["y"]), "n": len(pdf)}
    dense = solve_group(spec, "All", grp.layout, sums)
    assert np.allclose(dense.beta, grp.beta, atol=1e-6)
    resid = pdf["y"].to_numpy() - X @ grp.beta
    assert abs(resid.mean()) < 1e-8
    assert abs(np.sqrt(grp.scale) - 0.3) < 0.05
    assert grp.edf["s(x)"] > 2.5 and grp.edf["s(z)"] < 1.0


def test_effects_are_centred_and_add_up_to_the_prediction(spark):
    df, pdf = _planted(spark, seed=1)
    spec = ModelSpec("t", "y", ("x", "z"), ("g",), k=8)
    fit = fit_additive(df, spec)
    s = score(fit, df, keep=["id", "g"], terms=("x", "z")).toPandas()
    assert abs(s["effect_x"].sum()) < 1e-6 and abs(s["effect_z"].sum()) < 1e-6
    beta = dict(zip([c[1] for c in fit.groups["All"].columns], fit.groups["All"].beta))
    parametric = beta["(Intercept)"] + s["g"].map({"a": 0.0, "b": beta["gb"], "c": beta["gc"]})
    assert np.allclose(parametric + s["effect_x"] + s["effect_z"], s["predicted"])


def test_grouped_fit_equals_separate_fits(spark):
    df, pdf = _planted(spark, seed=2)
    spec = ModelSpec("t", "y", ("x",), group_by="g", k=6)
    grouped = fit_additive(df, spec)
    for level in ("a", "c"):
        alone = fit_additive(df.where(F.col("g") == level), ModelSpec("t", "y", ("x",), k=6))
        assert np.allclose(alone.groups["All"].beta, grouped.groups[level].beta, atol=1e-6)


def test_factor_of_many_levels_needs_no_matrix_of_them(spark):
    """Made-up rows: 4000 units at their own levels, each in one of three markets, around one wave."""
    rows = spark.range(16000).select(
        (F.col("id") % 4000).alias("unit"), ((F.col("id") * 7919) % 101).cast("double").alias("x"))
    rows = rows.select(F.format_string("u%04d", "unit").alias("unit"), F.concat(F.lit("m"), F.col("unit") % 3).alias("market"), "x",
                       (F.sin(F.col("x") / 15) + F.col("unit") % 11).alias("y"))
    spec = ModelSpec("t", "y", ("x",), ("market", "unit"), k=8)
    sums = design_sums(rows, spec, model_layouts(rows, spec))["All"]
    assert sums.gram.shape == (12, 12) and sums.levels.shape == (4000, 12)
    fit = fit_additive(rows, spec)
    assert len(fit.groups["All"].beta) == len(fit.groups["All"].columns) == 4010
    s = score(fit, rows, keep=["unit", "y"]).toPandas()
    residual = s["y"] - s["predicted"]
    assert residual.abs().max() < 0.1 and residual.groupby(s["unit"]).sum().abs().max() < 1e-6


def test_unseen_level_scores_null(spark):
    df, _ = _planted(spark, seed=3)
    fit = fit_additive(df.where(F.col("g") != "c"), ModelSpec("t", "y", ("x",), ("g",), k=6))
    s = score(fit, df, keep=["id", "g"])
    assert s.where((F.col("g") == "c") & F.col("predicted").isNotNull()).count() == 0
    assert s.where((F.col("g") != "c") & F.col("predicted").isNull()).count() == 0


def test_spline_trial_recovers_noise_and_drops_the_null_term(spark):
    from tickstats.plans.forecast import fit_spline_trial_model
    rows = {r["term"]: r for r in fit_spline_trial_model(spark, data_dir("sf0.01")).collect()}
    assert abs(rows["x0"]["sigma"] - 2.0) < 0.2
    assert rows["x3"]["edf"] < 1 and rows["x3"]["effect_range"] < 0.5
    assert all(rows[t]["edf"] > 1 for t in ("x0", "x1", "x2"))


def test_forecast_pipeline(spark):
    from tickstats.plans import forecast as P
    d = data_dir("sf0.01")
    errors = P.forecast_daily_volume(spark, d).collect()
    assert {r["model"] for r in errors} == {"1p", "1", "2p", "2"}
    assert all(r["mae"] >= 0 for r in errors)
    cmp_ = P.compare_models(spark, d).collect()
    best = {}
    for r in cmp_:
        best[r["market"]] = best.get(r["market"], 0) + int(r["best"])
    assert set(best.values()) == {1}
    inst = P.instrument_errors(spark, d)
    by_model = {r["model"]: r for r in inst.groupBy("model").agg(F.sum("mae").alias("m")).collect()}
    assert set(by_model) == {"2p", "2"} and by_model["2p"]["m"] != by_model["2"]["m"]


def test_spline_basis_query(spark):
    from tickstats.plans.forecast import spline_basis
    rows = spline_basis(spark, data_dir("sf0.001")).collect()
    for r in rows[:50]:
        assert abs(sum(r["basis"]) - 1) < 1e-9
        if float(r["x"]) in r["knots"]:
            j = r["knots"].index(float(r["x"]))
            assert abs(r["basis"][j] - 1) < 1e-9
