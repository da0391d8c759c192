"""Price spikes, volatility forecasts, continuous prices and volume regimes."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tickstats.plans.regimes import fit_regimes, split_volume_regimes


def test_regimes_reach_the_greatest_likelihood():
    rng = np.random.default_rng(8)
    for n in (5, 40, 120):
        x = np.round(np.concatenate([rng.normal(2, 0.7, n), rng.normal(6, 0.7, n // 2)]), 3)
        share, low, high, sd, likelihood = fit_regimes(x)
        bell = lambda mean, d: np.exp(-((x - mean) / d) ** 2 / 2) / (d * np.sqrt(2 * np.pi)) + 1e-300
        density = lambda s, a, b, d: np.log((1 - s) * bell(a, d) + s * bell(b, d)).sum()
        assert abs(density(share, low, high, sd) - likelihood) < 1e-6 and low <= high
        tried = [density(rng.uniform(0.02, 0.98), *np.sort(rng.uniform(x.min(), x.max(), 2)), rng.uniform(0.2, 3)) for _ in range(20000)]
        nudged = [density(np.clip(share + rng.normal(0, .02), .001, .999), low + rng.normal(0, .02), high + rng.normal(0, .02), sd * np.exp(rng.normal(0, .02))) for _ in range(5000)]
        assert max(tried + nudged) < likelihood + 1e-3


def test_regimes_of_every_contract_day(spark, scratch_dir):
    found = split_volume_regimes(spark, data_dir("sf0.01"), out_dir=scratch_dir).toPandas().set_index(["instrument", "maturity"])
    days = spark.read.parquet(f"{scratch_dir}/days").toPandas()
    for key, own in days.groupby(["instrument", "maturity"]):
        row, high = found.loc[key], own["high"].astype(bool)
        assert row["n_days"] == len(own) and row["n_high"] == high.sum()
        assert own.loc[high, "volume_log"].min() >= own.loc[~high, "volume_log"].max()
        part = own[high].dropna(subset=["day_volatility"])
        if part["day_volume"].nunique() > 1 and part["day_volatility"].nunique() > 1:
            assert np.isclose(row["high_correlation"], np.corrcoef(part["day_volume"], part["day_volatility"])[0, 1])
        else:
            assert np.isnan(row["high_correlation"])
