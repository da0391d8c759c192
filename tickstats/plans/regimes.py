"""Low- and high-volume regimes of each contract.

The logarithm of a contract's daily volume is taken to come from one of two normal
distributions with a common spread. They are fitted by expectation maximization
from every way to cut the sorted volumes in two. A contract's days, which the
calendar bounds, are fitted in one task, contract by contract.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats import CONTRACT, KEY
from tickstats.functions.stats import pearson
from tickstats.operators.correlation import MIN_DAYS
from tickstats.plans.correlation import StudyInputs
from tickstats.session import new_run_dir

FIT = "share_high double, mean_low double, mean_high double, sd double, log_likelihood double, two_regimes boolean"


def _steps(x: np.ndarray, state: tuple, steps: int) -> tuple[tuple, np.ndarray]:
    """Expectation-maximization steps of several fits at once: (share, low, high, variance), and their log-likelihoods before the last step."""
    for _ in range(steps):
        share, low, high, variance = (v[:, None] for v in state)
        with np.errstate(divide="ignore"):
            a = np.log1p(-share) - (x - low) ** 2 / (2 * variance)
            b = np.log(share) - (x - high) ** 2 / (2 * variance)
        both = np.logaddexp(a, b)
        likelihood = (both - 0.5 * np.log(2 * np.pi * variance)).sum(1)
        r = np.exp(b - both)
        n = np.clip(r.sum(1), 1e-300, None), np.clip((1 - r).sum(1), 1e-300, None)
        high, low = (r @ x) / n[0], ((1 - r) @ x) / n[1]
        variance = (r * (x - high[:, None]) ** 2 + (1 - r) * (x - low[:, None]) ** 2).mean(1)
        state = r.mean(1), low, high, np.maximum(variance, 1e-12)
    return state, likelihood


def fit_regimes(x: np.ndarray) -> tuple[float, float, float, float, float]:
    """Share of the high regime, both means, the common deviation and the log-likelihood of the best fit.

    ``x`` needs three different values. All cuts are tried for some steps; the best
    tenth, and one even mixture, go on until they gain nothing more.
    """
    x = np.sort(x)
    cuts = np.flatnonzero(np.diff(x)) + 1
    sums, n = np.cumsum(x), len(x)
    low, high = sums[cuts - 1] / cuts, (sums[-1] - sums[cuts - 1]) / (n - cuts)
    within = (np.sum(x ** 2) - cuts * low ** 2 - (n - cuts) * high ** 2) / n
    state, likelihood = _steps(x, (1 - cuts / n, low, high, np.maximum(within, 1e-3 * x.var())), 60)
    first = np.argsort(-likelihood)[:max(3, len(cuts) // 10)]
    state, likelihood = tuple(v[first] for v in state), likelihood[first]
    while True:
        state, now = _steps(x, state, 500)
        if np.max(now) - np.max(likelihood) < 1e-7:
            break
        likelihood = now
    k = int(np.argmax(now))
    share, low, high, variance = (float(v[k]) for v in state)
    if low > high:
        share, low, high = 1 - share, high, low
    return share, low, high, variance ** 0.5, float(now[k])


def _label(days: pd.DataFrame) -> pd.DataFrame:
    x = days["volume_log"].to_numpy(float)
    columns = [c.split()[0] for c in FIT.split(", ")]
    if len(np.unique(x)) < 3:
        return days.assign(high=None, **dict.fromkeys(columns))
    share, low, high, sd, likelihood = fit_regimes(x)
    single = -0.5 * len(x) * (np.log(2 * np.pi * x.var()) + 1)
    odds = np.log(share) - np.log1p(-share) + ((x - low) ** 2 - (x - high) ** 2) / (2 * sd ** 2) if 0 < share < 1 else np.full(len(x), share - 0.5)
    return days.assign(high=odds > 0, share_high=share, mean_low=low, mean_high=high, sd=sd, log_likelihood=likelihood,
                       two_regimes=bool(likelihood - single > np.log(len(x))))


def split_volume_regimes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both volume regimes of each contract with 30 or more days, and how volume and volatility correlate within each.

    Every contract-day is written to ``out_dir`` with its regime.
    """
    s = StudyInputs(spark, data_dir)
    eligible = s.daily.groupBy(*CONTRACT).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_DAYS).select(*CONTRACT)
    days = s.daily.join(eligible, CONTRACT).where("day_volume > 0").select(*KEY, "day_volume", "day_volatility", F.log(F.col("day_volume").cast("double")).alias("volume_log"))
    path = os.path.join(out_dir or new_run_dir(spark, "volume-regimes"), "days")
    schema = f"instrument string, maturity date, trade_date date, day_volume bigint, day_volatility double, volume_log double, high boolean, {FIT}"
    days.groupBy(*CONTRACT).applyInPandas(_label, schema).write.parquet(path)
    labelled = spark.read.parquet(path)
    within = lambda high: pearson(F.when(F.col("high") == high, F.col("day_volatility")), F.col("day_volume").cast("double"))
    fits = labelled.groupBy(*CONTRACT).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if("high").alias("n_high"), *(F.first(c.split()[0]).alias(c.split()[0]) for c in FIT.split(", ")),
        within(False).alias("low_correlation"), within(True).alias("high_correlation"))
    return (eligible.join(fits, CONTRACT, "left").withColumn("n_days", F.coalesce("n_days", F.lit(0)))
            .withColumn("n_high", F.when(F.col("sd").isNotNull(), F.col("n_high")))
            .select(*CONTRACT, "n_days", "n_high", "share_high", "mean_low", "mean_high", "sd", "log_likelihood", "two_regimes", "low_correlation", "high_correlation"))
