"""What the forecast jobs return, recomputed from their definitions."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tickstats import KEY
from tickstats.operators.additive import fit_additive, score
from tickstats.operators.bars import daily_from_hourly
from tickstats.plans import correlation, features, forecast
from tickstats.plans.common import load_hourly


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def predictions(spark, folder):
    return forecast.predict_volume(spark, folder).toPandas()


@pytest.fixture(scope="module")
def residuals(spark, folder):
    return forecast.model_residuals(spark, folder).toPandas()


def test_errors_are_those_of_the_predictions(spark, folder, predictions):
    market = {r["instrument"]: r["market"] for r in features.build_bar_tables(spark, folder).select("instrument", "market").distinct().collect()}
    known = predictions.dropna(subset=["predicted"]).assign(market=predictions["instrument"].map(market))
    known["error"] = (known["actual"] - known["predicted"]).abs()
    want = known.groupby(["market", "model"]).agg(mae=("error", "mean"), median=("actual", "median"))
    found = forecast.compare_models(spark, folder).toPandas().set_index(["market", "model"])
    assert len(found) == len(want) and np.allclose(found["mae"], want.loc[found.index, "mae"])
    assert np.allclose(found["relative_error"].astype(float), (want["mae"] / want["median"]).loc[found.index])
    for _, own in found.groupby("market"):
        assert own["best"].sum() == 1 and own["mae"].idxmin() == own["best"].idxmax()
    by_instrument = known[known["model"] == "2"].groupby("instrument")["error"].mean()
    own = forecast.instrument_errors(spark, folder).where("model = '2'").toPandas().set_index("instrument")["mae"]
    assert np.allclose(own, by_instrument.loc[own.index]) and len(own) == len(by_instrument)


def test_residuals_sum_to_zero_within_every_level(spark, residuals, folder):
    assert np.allclose(residuals["actual"] - residuals["fitted"], residuals["residual"])
    assert (residuals.groupby("instrument")["residual"].sum().abs() < 1e-6).all()
    assert (residuals.groupby(residuals["trade_date"].map(lambda d: d.weekday()))["residual"].sum().abs() < 1e-6).all()
    bins = forecast.residual_histogram(spark, folder).orderBy("bin").toPandas()
    counts, edges = np.histogram(residuals["residual"], 10)
    assert bins["n"].sum() == len(residuals) and np.abs(bins["n"] - counts).sum() <= 2 and np.allclose(bins["lo"], edges[:-1])


def test_summaries_agree_with_the_residuals(spark, folder, residuals):
    pooled = forecast.fit_pooled_volume_models(spark, folder).toPandas().set_index("model").loc["1"]
    explained = 1 - (residuals["residual"] ** 2).sum() / ((residuals["actual"] - residuals["actual"].mean()) ** 2).sum()
    assert pooled["n_train"] == len(residuals) and np.isclose(pooled["deviance_explained"], explained, atol=1e-6)
    markets = forecast.fit_market_volume_models(spark, folder).toPandas()
    assert (markets.groupby("model")["n_train"].sum() == len(residuals)).all() and set(markets["model"]) == {"2p", "2"}
    assert {r.model for r in forecast.fit_model_variants(spark, folder).collect()} == set(forecast.VARIANTS)
    assert {r.model for r in forecast.model_summary(spark, folder).select("model").distinct().collect()} == set(forecast.MODELS)


def test_effects_are_centred_and_extrema_are_extreme(spark, folder):
    effects = forecast.term_effects(spark, folder).toPandas()
    assert (effects.groupby("market")["effect"].sum().abs() < 1e-6).all() and effects["effect"].abs().max() > 0
    setup = forecast.ForecastSetup(spark, folder)
    days = score(setup.fit("day", forecast.VARIANTS["day_pooled"]), setup.train, keep=KEY + ["day_index"], terms=("day_index",)).toPandas()
    days = days.sort_values(["trade_date", "instrument", "maturity"])
    found = {r["extreme"]: r for r in forecast.effect_extrema(spark, folder).collect()}
    early, late = days[days["day_index"] < 35]["effect_day_index"], days[days["day_index"] > 35]["effect_day_index"]
    assert np.isclose(found["peak"]["effect"], early.max()) and np.isclose(found["trough"]["effect"], late.min())
    assert found["peak"]["day_index"] == days.loc[early.idxmax(), "day_index"]


def test_sweep_passes_through_the_row_that_it_varies(spark, folder, predictions):
    sweep = forecast.sensitivity_sweep(spark, folder).toPandas()
    assert (sweep.groupby(["market", "model"])["value"].agg(["min", "max", "count"]) == (1, 140, 140)).all().all()
    own = predictions.assign(value=[(m - d).days for m, d in zip(predictions["maturity"], predictions["trade_date"])])
    both = sweep.merge(own, on=["instrument", "trade_date", "model", "value"], suffixes=("", "_row")).dropna(subset=["predicted"])
    assert len(both) and np.allclose(both["predicted"], both["predicted_row"])


def test_upcoming_days_depend_on_calendar_and_instrument_only(spark, folder):
    coming = forecast.forecast_upcoming_days(spark, folder).toPandas().dropna(subset=["predicted"])
    assert (coming["forecast_date"] <= coming["maturity"]).all() and all(d.weekday() < 5 for d in coming["forecast_date"])
    coming["calendar"] = [(n, d.day, d.weekday()) for n, d in zip(coming["days_to_maturity"], coming["forecast_date"])]
    assert (coming.groupby(["instrument", "calendar"])["predicted"].agg(np.ptp) < 1e-9).all()
    hourly = forecast.forecast_hourly_volume(spark, folder).toPandas()
    sums = hourly.groupby(["instrument", "maturity", "forecast_date"]).agg({"share": "sum", "predicted_volume": "sum"})
    daily = coming.set_index(["instrument", "maturity", "forecast_date"])["predicted_volume"].dropna()
    assert np.allclose(sums["share"], 1) and np.allclose(sums.loc[daily.index, "predicted_volume"], daily)


def test_surprise_slopes_equal_a_plain_regression(spark):
    folder = data_dir("sf0.01")
    rows = forecast.FeatureInputs(spark, folder).model_rows
    fitted = score(fit_additive(rows, forecast.MODELS["2"]), rows, keep=KEY + ["volume_boxcox"], out="expected")
    days = fitted.join(daily_from_hourly(load_hourly(spark, folder)).select(*KEY, "volatility"), KEY).dropna().toPandas()
    found = forecast.volume_surprise_effect(spark, folder).toPandas().dropna()
    assert len(found) > 10
    for r in found.itertuples():
        own = days[(days["instrument"] == r.instrument) & (days["maturity"] == r.maturity)]
        X = np.column_stack([np.ones(len(own)), own["expected"], own["volume_boxcox"] - own["expected"]])
        beta, left = np.linalg.lstsq(X, own["volatility"], rcond=None)[:2]
        error = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * left / (len(own) - 3))
        t = np.random.default_rng(1).standard_t(len(own) - 3, 200_000)
        assert r.n_days == len(own) and np.allclose([r.expected_slope, r.surprise_slope], beta[1:], rtol=1e-5, atol=1e-9)
        assert abs((np.abs(t) > abs(beta[2] / error[2])).mean() - r.surprise_p) < 0.01


def test_each_instrument_has_one_best_market(spark):
    found = forecast.match_instruments_to_markets(spark, data_dir("sf0.01")).toPandas()
    for _, own in found.dropna(subset=["shape_error"]).groupby("instrument"):
        assert own["best"].sum() == 1 and own.loc[own["best"], "shape_error"].iloc[0] == own["shape_error"].min()
    assert (found.groupby("instrument")["own_market"].sum() <= 1).all()


def test_coefficients_add_up_to_the_smooth(spark, folder):
    found = forecast.model_coefficients(spark, folder).toPandas()
    smooths = found[found["term"].str.startswith("s(")]
    assert (smooths.groupby(["model", "market", "term"]).size() == 10).all() and smooths["knot"].notna().all()
    assert (found["std_error"] >= 0).all() and (found[found["term"] == "intercept"].groupby(["model", "market"]).size() == 1).all()
    # a smooth is worth its estimate at a knot, so effects on training rows there equal the coefficient
    effects = forecast.term_effects(spark, folder).toPandas()
    own = smooths[(smooths["model"] == "2") & (smooths["term"] == "s(days_to_maturity)")]
    both = effects.merge(own, left_on=["market", "days_to_maturity"], right_on=["market", "knot"])
    assert len(both) and np.allclose(both["effect"], both["estimate"], atol=1e-6)
