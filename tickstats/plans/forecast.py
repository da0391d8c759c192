"""Forecasting daily contract volume with additive models.

Rows are the feature table's contract-days with a transformed volume. The
Box-Cox power is fitted on all rows before the split. Training takes every
row up to and including the date of the middle row; the test set is exactly
half of the later rows, drawn by a seeded hash. Four models are compared:

- ``1p``: pooled, ``s(days_to_maturity) + s(day_of_month) + market + weekday``
- ``1``: ``1p`` plus instrument
- ``2p``: one model per market, both smooths plus weekday
- ``2``: ``2p`` plus instrument

Smooths are cubic regression splines with 10 knots; smoothing is chosen by
GCV, with term shrinkage. All four models score the same test rows; a row
with a factor level its model never saw in training is skipped by that model.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats import CONTRACT, KEY
from tickstats.functions.calendar import day_of_month, days_to_maturity, weekday
from tickstats.functions.stats import regularized_beta, varies
from tickstats.functions.transforms import inverse_boxcox
from tickstats.operators.additive import SUMMARY_SCHEMA, ModelSpec, fit_additive, score, summary_rows
from tickstats.operators.bars import daily_from_hourly, observed_hours
from tickstats.operators.histogram import histogram
from tickstats.operators.splits import chronological_split, holdout
from tickstats.plans.common import load_hourly
from tickstats.plans.features import DEFAULT_SEED, FeatureInputs
from tickstats.sources import tables

RESPONSE = "volume_boxcox"
SMOOTHS = ("days_to_maturity", "day_of_month")
MODELS = {
    "1p": ModelSpec("1p", RESPONSE, SMOOTHS, ("market", "weekday")),
    "1": ModelSpec("1", RESPONSE, SMOOTHS, ("market", "weekday", "instrument")),
    "2p": ModelSpec("2p", RESPONSE, SMOOTHS, ("weekday",), group_by="market"),
    "2": ModelSpec("2", RESPONSE, SMOOTHS, ("weekday", "instrument"), group_by="market"),
}
# Draft formulas: a day-index smooth, pooled or per market, and day of month as a factor.
VARIANTS = {
    "day_pooled": ModelSpec("day_pooled", RESPONSE, ("day_index", "days_to_maturity", "day_of_month"),
                            ("market", "weekday"), select=False),
    "day_market": ModelSpec("day_market", RESPONSE, ("day_index", "days_to_maturity", "day_of_month"),
                            ("weekday",), group_by="market", select=False),
    "dom_factor": ModelSpec("dom_factor", RESPONSE, ("days_to_maturity",), ("market", "weekday", "dom_level")),
}
ROW_COLUMNS = KEY + ["market", "weekday", "days_to_maturity", "day_of_month", "day_index", RESPONSE]


class ForecastSetup:
    """Model rows, the chronological split and the seeded test sample."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED):
        fi = FeatureInputs(spark, data_dir)
        self.lam = fi.lam
        rows = fi.model_rows.select(*ROW_COLUMNS)
        split, self.cutoff = chronological_split(rows)
        split = split.persist(StorageLevel.MEMORY_AND_DISK)
        self.train = split.where(F.col("part") == "train").drop("part", "cutoff")
        later = holdout(split.where(F.col("part") == "later").drop("part", "cutoff"), seed)
        later = later.persist(StorageLevel.MEMORY_AND_DISK)
        self.test = later.where(F.col("test")).drop("test")
        self._fits: dict[str, object] = {}

    def fit(self, name: str, spec: ModelSpec | None = None):
        if name not in self._fits:
            self._fits[name] = fit_additive(self.train, spec or MODELS[name])
        return self._fits[name]

    def scored_test(self, names: tuple[str, ...] = tuple(MODELS)) -> DataFrame:
        """Test rows scored by each model: key, market, instrument, model, actual, predicted."""
        parts = []
        for name in names:
            s = score(self.fit(name), self.test, keep=KEY + ["market", RESPONSE])
            parts.append(s.select(*KEY, "market", F.lit(name).alias("model"),
                                  F.col(RESPONSE).alias("actual"), "predicted"))
        return reduce(DataFrame.unionByName, parts)


def _errors(scored: DataFrame, by: list[str]) -> DataFrame:
    return (scored.where(F.col("predicted").isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_test"), F.median("actual").alias("median_actual"),
                 F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae")))


def forecast_daily_volume(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean absolute test error and median test response per market and model."""
    setup = ForecastSetup(spark, data_dir, seed)
    return _errors(setup.scored_test(), ["market", "model"]).select("market", "model", "n_test", "median_actual", "mae")


def instrument_errors(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test error of the per-market models 2p and 2 for each instrument, each on its own predictions."""
    setup = ForecastSetup(spark, data_dir, seed)
    return _errors(setup.scored_test(("2p", "2")), ["instrument", "market", "model"]).select(
        "instrument", "market", "model", "n_test", "median_actual", "mae")


def compare_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Relative error (mae over median test response) per market and model, and the best model per market."""
    setup = ForecastSetup(spark, data_dir, seed)
    errors = _errors(setup.scored_test(), ["market", "model"])
    order = F.create_map(*[x for i, m in enumerate(MODELS) for x in (F.lit(m), F.lit(i))])
    ranked = errors.withColumn("_o", order[F.col("model")])
    best = ranked.groupBy("market").agg(F.min_by("model", F.struct("mae", "_o")).alias("_best"))
    return (ranked.join(best, "market")
            .select("market", "model", "mae", "median_actual",
                    F.try_divide(F.col("mae"), F.when(F.col("median_actual") != 0, F.col("median_actual")))
                    .alias("relative_error"),
                    (F.col("model") == F.col("_best")).alias("best")))


def predict_volume(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each test row scored by all four models, on the transformed scale and back in contracts."""
    setup = ForecastSetup(spark, data_dir, seed)
    lam = setup.lam
    return setup.scored_test().select(*KEY, "model", "actual", "predicted",
                                      inverse_boxcox("predicted", lam).alias("predicted_volume"))


def model_residuals(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Actual, fitted and residual response of model 1 on its training rows."""
    setup = ForecastSetup(spark, data_dir, seed)
    s = score(setup.fit("1"), setup.train, keep=KEY + ["day_index", "days_to_maturity", RESPONSE], out="fitted")
    return s.select(*KEY, "day_index", "days_to_maturity", F.col(RESPONSE).alias("actual"), "fitted",
                    (F.col(RESPONSE) - F.col("fitted")).alias("residual"))


def residual_histogram(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of model 1's training residuals."""
    res = model_residuals(spark, data_dir, seed)
    return histogram(res, "residual", [], bins)


def term_effects(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``s(days_to_maturity)`` contribution of each market's model 2 on its training rows."""
    setup = ForecastSetup(spark, data_dir, seed)
    s = score(setup.fit("2"), setup.train, keep=KEY + ["market", "days_to_maturity"], terms=("days_to_maturity",))
    return s.select(*KEY, "market", "days_to_maturity", F.col("effect_days_to_maturity").alias("effect"))


def sensitivity_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, column: str = "days_to_maturity",
                      values: tuple[int, int] = (1, 140)) -> DataFrame:
    """Each market's first test row, with ``column`` set to every value in range, scored by models 2p and 2."""
    setup = ForecastSetup(spark, data_dir, seed)
    first = (setup.test.groupBy("market")
             .agg(F.min_by(F.struct(*[c for c in ROW_COLUMNS if c != "market"]),
                           F.struct("trade_date", "instrument", "maturity")).alias("r"))
             .select("market", "r.*"))
    swept = first.withColumn("value", F.explode(F.sequence(F.lit(values[0]), F.lit(values[1])))) \
        .withColumn(column, F.col("value").cast("int"))
    parts = []
    for name in ("2p", "2"):
        s = score(setup.fit(name), swept, keep=["market", "value", "instrument", "trade_date"])
        parts.append(s.select("market", F.lit(name).alias("model"), F.col("value").cast("int").alias("value"),
                              "instrument", "trade_date", "predicted"))
    return reduce(DataFrame.unionByName, parts)


def _summary_frame(spark: SparkSession, fits) -> DataFrame:
    rows = [r for f in fits for r in summary_rows(f)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def model_summary(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Coefficients with standard errors, smoothing parameters, edf, adjusted R^2, deviance explained,
    GCV score and scale of each of the four fitted models."""
    setup = ForecastSetup(spark, data_dir, seed)
    return _summary_frame(spark, [setup.fit(n) for n in MODELS])


def _model_table(spark: SparkSession, fits) -> DataFrame:
    rows = []
    for f in fits:
        for gk, g in f.groups.items():
            numbers = (g.edf_total, g.r2_adj, g.deviance_explained, g.score, g.scale)
            rows.append((f.spec.name, gk, int(g.n), *map(float, numbers),
                         [float(v) for lam in g.lambdas.values() for v in lam]))
    return spark.createDataFrame(rows, "model string, market string, n_train bigint, edf double, r2_adj double, "
                                       "deviance_explained double, score double, scale double, lambdas array<double>")


def fit_pooled_volume_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pooled models 1p and 1 fitted on the training rows: one summary row each."""
    setup = ForecastSetup(spark, data_dir, seed)
    return _model_table(spark, [setup.fit("1p"), setup.fit("1")])


def fit_market_volume_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-market models 2p and 2: one summary row per market and model."""
    setup = ForecastSetup(spark, data_dir, seed)
    return _model_table(spark, [setup.fit("2p"), setup.fit("2")])


def fit_model_variants(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draft formulas: a day-index smooth pooled and per market, and day of month as a factor."""
    setup = ForecastSetup(spark, data_dir, seed)
    setup.train = setup.train.withColumn("dom_level", F.col("day_of_month").cast("string"))
    return _model_table(spark, [setup.fit(n, spec) for n, spec in VARIANTS.items()])


def effect_extrema(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, split_day: int = 35) -> DataFrame:
    """Peak of the day-index effect before ``split_day`` and its trough after, in the pooled draft model."""
    setup = ForecastSetup(spark, data_dir, seed)
    fit = setup.fit("day_pooled", VARIANTS["day_pooled"])
    s = score(fit, setup.train, keep=KEY + ["day_index"], terms=("day_index",))
    tie = F.struct("trade_date", "instrument", "maturity")
    peak = (s.where(F.col("day_index") < split_day)
            .agg(F.min_by(F.struct(*KEY, "day_index", "effect_day_index"),
                          F.struct(-F.col("effect_day_index"), tie)).alias("r"))
            .select(F.lit("peak").alias("extreme"), "r.*"))
    trough = (s.where(F.col("day_index") > split_day)
              .agg(F.min_by(F.struct(*KEY, "day_index", "effect_day_index"),
                            F.struct(F.col("effect_day_index"), tie)).alias("r"))
              .select(F.lit("trough").alias("extreme"), "r.*"))
    return peak.unionByName(trough).withColumnRenamed("effect_day_index", "effect")


def spline_basis(spark: SparkSession, data_dir: str, column: str = "days_to_maturity", k: int = 10) -> DataFrame:
    """The cubic regression spline basis of ``column`` at every model row, with its knots."""
    from tickstats.operators.additive import model_layouts, cr_basis, cr_matrices
    import numpy as np
    import pandas as pd

    rows = FeatureInputs(spark, data_dir).model_rows
    spec = ModelSpec("basis", RESPONSE, (column,), k=k)
    knots = model_layouts(rows, spec)["All"].knots[column]
    Fm = cr_matrices(knots)[0]
    kn = [float(v) for v in knots]

    def run(batches):
        for pdf in batches:
            X = cr_basis(pdf[column].to_numpy(dtype=float), np.asarray(kn), Fm)
            yield pd.DataFrame({"instrument": pdf["instrument"], "maturity": pdf["maturity"],
                                "trade_date": pdf["trade_date"], "x": pdf[column].astype("int32"),
                                "knots": [kn] * len(pdf), "basis": list(X)})

    schema = "instrument string, maturity date, trade_date date, x int, knots array<double>, basis array<double>"
    return rows.select(*KEY, column).mapInPandas(run, schema)


def fit_spline_trial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four P-spline smooths with REML smoothing and shrinkage on the spline trial table.

    One row per term: its effective degrees of freedom, the range of its
    fitted contribution over the rows, and the estimated noise deviation.
    """
    trial = tables.read_table(spark, data_dir, "spline_trial")
    xs = ("x0", "x1", "x2", "x3")
    spec = ModelSpec("trial", "y", xs, k=10, basis="ps", select=True, method="REML")
    fit = fit_additive(trial, spec)
    g = fit.groups["All"]
    scored = score(fit, trial, keep=["obs_id"], terms=xs)
    ranges = scored.agg(*[(F.max(f"effect_{x}") - F.min(f"effect_{x}")).alias(x) for x in xs]).first()
    sigma = float(g.scale) ** 0.5
    rows = [(x, g.edf[f"s({x})"], float(ranges[x]), sigma) for x in xs]
    return spark.createDataFrame(rows, "term string, edf double, effect_range double, sigma double")


def fit_linear_term_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two P-spline smooths and a plain slope on the spline trial table, each row's fit split into its terms."""
    trial = tables.read_table(spark, data_dir, "spline_trial")
    spec = ModelSpec("linear_term", "y", ("x1", "x2"), linear=("x3",), basis="ps", select=False, method="REML")
    return score(fit_additive(trial, spec), trial, keep=["obs_id"], terms=("x1", "x2", "x3"), out="fitted").select(
        "obs_id", "effect_x1", "effect_x2", "effect_x3", "fitted")


def model_coefficients(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every coefficient of the four models: factor levels against the first level, and each smooth at its knots.

    An instrument determines its market, so model 1 is written without market terms.
    """
    setup = ForecastSetup(spark, data_dir, seed)
    rows = []
    for name, spec in MODELS.items():
        fitted = setup.fit(name, replace(spec, factors=("weekday", "instrument")) if name == "1" else spec)
        for market, g in fitted.groups.items():
            errors = g.variance.clip(0) ** 0.5
            for (term, label), estimate, error in zip(g.columns, g.beta, errors):
                knot = None
                if term == "(Intercept)":
                    term, level = "intercept", ""
                elif term in spec.factors:
                    level = label.removeprefix(term)
                else:
                    level = label.rpartition(".")[2]
                    knot = float(g.layout.knots[term[2:-1]][int(level) - 1])
                rows.append((name, market, term, level, knot, float(estimate), float(error)))
    return spark.createDataFrame(rows, "model string, market string, term string, level string, knot double, estimate double, "
                                       "std_error double")


def forecast_upcoming_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume of every live contract on each coming weekday until it matures, by its market's model 2."""
    inputs = FeatureInputs(spark, data_dir)
    history = inputs.model_rows.persist(StorageLevel.MEMORY_AND_DISK)
    latest = F.lit(history.agg(F.max("trade_date")).first()[0]).cast("date")
    closed = tables.holidays(spark, data_dir).select(F.col("holiday_date").alias("forecast_date"))
    coming = (history.select(*CONTRACT, "market").distinct().where(F.col("maturity") > latest)
              .withColumn("forecast_date", F.explode(F.sequence(F.date_add(latest, 1), F.col("maturity"))))
              .where(F.weekday("forecast_date") < 5).join(F.broadcast(closed), "forecast_date", "left_anti")
              .withColumn("days_to_maturity", days_to_maturity("maturity", "forecast_date"))
              .withColumn("weekday", weekday("forecast_date")).withColumn("day_of_month", day_of_month("forecast_date")))
    scored = score(fit_additive(history, MODELS["2"]), coming, keep=[*CONTRACT, "forecast_date", "market", "days_to_maturity"])
    volume = inverse_boxcox("predicted", inputs.lam) if inputs.lam is not None else F.lit(None).cast("double")
    return scored.withColumn("predicted_volume", volume)


def match_instruments_to_markets(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How well each market's volume curve fits each instrument, and the market that fits it best.

    A market's curve comes from its other instruments only: each instrument has
    a fit of its own market without it, and shares one fit of every other
    market. Only the curve's shape counts, so rows are scored with any
    instrument of the fit in place of their own.
    """
    listed = tables.instruments(spark, data_dir).select("instrument")
    train = ForecastSetup(spark, data_dir, seed).train.join(F.broadcast(listed), "instrument", "left_semi")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    known = train.select("market", "instrument").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    # Which instruments take part in which fit: a few dozen tickers, so these lists are small.
    alone = known.select("market", F.col("instrument").alias("left_out"))
    members = (known.join(alone, "market").where(F.col("instrument") != F.col("left_out"))
               .unionByName(known.withColumn("left_out", F.lit(""))))
    fits = members.groupBy("market", "left_out").agg(F.min("instrument").alias("stand_in"))
    fit_name = F.concat_ws("/", "market", "left_out").alias("fit")
    model = fit_additive(train.join(F.broadcast(members), ["market", "instrument"]).select("*", fit_name),
                         replace(MODELS["2"], group_by="fit"))
    own = F.col("own") == F.col("market")
    scored_by = (known.select(F.col("market").alias("own"), F.col("instrument").alias("target"))
                 .join(fits, F.col("left_out") == F.when(own, F.col("target")).otherwise(""))
                 .select("target", "market", own.alias("own_market"), F.col("stand_in").alias("instrument"), fit_name))
    rows = (train.withColumnRenamed("instrument", "target").drop("market")
            .join(F.broadcast(scored_by), "target"))
    scored = score(model, rows, keep=["target", "market", "own_market", RESPONSE])
    difference = F.when(F.col("predicted").isNotNull(), F.col(RESPONSE) - F.col("predicted"))
    errors = scored.groupBy(F.col("target").alias("instrument"), "market", "own_market").agg(
        F.count(difference).alias("n_rows"), F.stddev_samp(difference).alias("shape_error"))
    best = errors.where(F.col("shape_error").isNotNull()).groupBy("instrument").agg(
        F.min_by("market", F.struct("shape_error", "market")).alias("best_market"))
    return (errors.join(best, "instrument", "left")
            .select("instrument", "market", "own_market", "n_rows", "shape_error",
                    F.coalesce(F.col("market") == F.col("best_market"), F.lit(False)).alias("best")))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily forecasts of `forecast_upcoming_days` dealt over the day, by how each instrument's volume falls on the hours."""
    by_hour = load_hourly(spark, data_dir).groupBy("instrument", "hour").agg(F.sum("volume").alias("volume")).persist(StorageLevel.MEMORY_AND_DISK)
    hours = observed_hours(by_hour)  # at most 24
    known = by_hour.groupBy("instrument").agg(F.map_from_entries(F.collect_list(F.struct("hour", "volume"))).alias("volumes"), F.sum("volume").alias("total"))
    hour = F.explode(F.array(*map(F.lit, hours))).alias("hour") if hours else F.explode(F.array().cast("array<int>")).alias("hour")
    shares = known.select("*", hour).select("instrument", "hour", F.try_divide(
        F.coalesce(F.try_element_at("volumes", "hour"), F.lit(0)).cast("double"), F.col("total").cast("double")).alias("share"))
    return (forecast_upcoming_days(spark, data_dir).join(shares, "instrument")
            .select(*CONTRACT, "forecast_date", F.col("hour").cast("int").alias("hour"), "share", (F.col("share") * F.col("predicted_volume")).alias("predicted_volume")))


def volume_surprise_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, how daily volatility depends on the volume that its market's model expects and on what comes on top of it.

    The two slopes come from one regression with an intercept, whose sums are
    grouped by contract; each has a t-test of zero slope.
    """
    inputs = FeatureInputs(spark, data_dir)
    history = inputs.model_rows.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = score(fit_additive(history, MODELS["2"]), history, keep=KEY + [RESPONSE], out="expected").withColumn("surprise", F.col(RESPONSE) - F.col("expected"))
    volatility = daily_from_hourly(load_hourly(spark, data_dir)).select(*KEY, "volatility").where(F.col("volatility").isNotNull())
    days = fitted.join(volatility, KEY)
    sums = days.groupBy(*CONTRACT).agg(
        F.count(F.lit(1)).alias("n_days"), varies("volatility").alias("moves"),
        *(F.regr_sxy(a, b).alias(name) for name, a, b in (("ee", "expected", "expected"), ("ss", "surprise", "surprise"), ("es", "expected", "surprise"),
                                                          ("ev", "expected", "volatility"), ("sv", "surprise", "volatility"), ("vv", "volatility", "volatility"))))
    ee, ss, es, ev, sv, vv, n = (F.col(c) for c in ("ee", "ss", "es", "ev", "sv", "vv", "n_days"))
    spread = ee * ss - es * es
    slopes = sums.where(n >= 30).withColumn("spread", F.when((ee > 1e-12) & (ss > 1e-12) & (spread > 1e-10 * ee * ss), spread))
    slope = lambda own, other, cross: F.when(F.col("moves"), (own * other - es * cross) / F.col("spread")).when(F.col("spread").isNotNull(), 0.0)
    slopes = slopes.withColumns({"expected_slope": slope(ev, ss, sv), "surprise_slope": slope(sv, ee, ev)})
    left = vv - F.col("expected_slope") * ev - F.col("surprise_slope") * sv
    noise = F.when(F.col("moves") & (left > 1e-12 * vv), left / (n - 3))
    def p_value(slope: str, other: Column) -> Column:
        t2 = F.col(slope) * F.col(slope) * F.col("spread") / (other * noise)
        return regularized_beta((n - 3) / (n - 3 + t2), (n - 3) / 2.0, 0.5)
    return slopes.select(*CONTRACT, "n_days", "expected_slope", p_value("expected_slope", ss).alias("expected_p"), "surprise_slope",
                         p_value("surprise_slope", ee).alias("surprise_p"), (F.abs("surprise_slope") > F.abs("expected_slope")).alias("surprise_stronger"))
