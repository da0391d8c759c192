"""Does the link between hourly volume and hourly volatility drift over time?

Per contract-day, the Pearson correlation of hourly volume with hourly
volatility; per contract, a least-squares trend of that correlation against
the trading day over the contract's active days, with a t-test of zero slope;
across contracts, Benjamini-Hochberg control of false discoveries.

Every grouping here is per contract-day (at most 24 hourly rows) or per
contract (at most one row per calendar day), and the cross-contract ranks run
over one row per contract, so no step gathers the ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats import CONTRACT, KEY
from tickstats.functions.stats import pearson, slope_test_pvalue, slope_test_pvalue_less, varies
from tickstats.operators.bars import HOURS

MIN_DAYS = 30
BAND = (0.6, 0.9)


def daily_correlation(hourly: DataFrame) -> DataFrame:
    """``n_pairs`` and ``correlation`` per contract-day over hours with both measures known.

    Hours with fewer than two prices have no volatility and drop out; a day
    with under two such hours or a constant side gets NULL, never an error.
    """
    complete = F.col("volatility").isNotNull()
    y, x = F.when(complete, F.col("volatility")), F.when(complete, F.col("volume").cast("double"))
    return (hourly.groupBy(*KEY)
            .agg(F.count(F.when(complete, 1)).cast("int").alias("n_pairs"),
                 pearson(y, x).alias("correlation")))


def daily_correlation_zero_fill(hourly: DataFrame, hours: list[int] = HOURS) -> DataFrame:
    """Correlation over a fixed hour grid: empty hours are volume 0, missing volatility 0.

    The hourly values of a contract-day (at most 24) are gathered into maps,
    the grid is filled in with zeros, and the correlation is computed from
    centred sums over those fixed-length arrays.
    """
    in_grid = F.col("hour").isin(hours)
    grouped = hourly.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.when(in_grid, F.struct("hour", F.col("volume").cast("double")))))
        .alias("_v"),
        F.map_from_entries(F.collect_list(F.when(in_grid, F.struct("hour", F.coalesce("volatility", F.lit(0.0))))))
        .alias("_s"))
    grid = F.array(*[F.lit(h) for h in hours])
    v = F.transform(grid, lambda h: F.coalesce(F.try_element_at(F.col("_v"), h), F.lit(0.0)))
    s = F.transform(grid, lambda h: F.coalesce(F.try_element_at(F.col("_s"), h), F.lit(0.0)))
    n = float(len(hours))
    arrays = grouped.select(*KEY, v.alias("v"), s.alias("s"))
    mv = F.aggregate("v", F.lit(0.0), lambda a, x: a + x) / n
    ms = F.aggregate("s", F.lit(0.0), lambda a, x: a + x) / n
    varies = (F.array_min("v") < F.array_max("v")) & (F.array_min("s") < F.array_max("s"))
    centred = arrays.select(*KEY, varies.alias("varies"), F.transform("v", lambda x: x - mv).alias("dv"),
                            F.transform("s", lambda x: x - ms).alias("ds"))
    sxy = F.aggregate(F.arrays_zip("dv", "ds"), F.lit(0.0), lambda a, p: a + p["dv"] * p["ds"])
    sxx = F.aggregate("dv", F.lit(0.0), lambda a, x: a + x * x)
    syy = F.aggregate("ds", F.lit(0.0), lambda a, x: a + x * x)
    return centred.select(*KEY, F.when(F.col("varies") & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias("correlation"))


def contract_days_count(daily: DataFrame) -> DataFrame:
    """``n_days`` per contract: distinct trading dates (``daily`` has one row per contract-day)."""
    return daily.groupBy(*CONTRACT).agg(F.count(F.lit(1)).alias("n_days"))


def min_history(daily: DataFrame, n: int = MIN_DAYS) -> DataFrame:
    """Contracts with at least ``n`` trading days: ``instrument, maturity, n_days``."""
    return contract_days_count(daily).where(F.col("n_days") >= n)


def volume_quantiles(daily: DataFrame, probs: tuple[float, ...] = BAND) -> DataFrame:
    """Exact linearly interpolated quantiles of day volume per contract (position (n-1)p + 1).

    ``percentile`` is exact; its state per contract is one entry per distinct
    day volume, bounded by the contract's trading days.
    """
    q = F.percentile(F.col("day_volume"), F.array(*[F.lit(float(p)) for p in probs]))
    return daily.groupBy(*CONTRACT).agg(q.alias("_q"))


def volume_quantiles_long(daily: DataFrame, probs: tuple[float, ...] = BAND) -> DataFrame:
    q = volume_quantiles(daily, probs)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_q").alias("quantile"))
    return q.select(*CONTRACT, F.inline(pairs))


def approx_volume_quantiles(daily: DataFrame, probs: tuple[float, ...] = BAND, accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` quantiles of day volume: mergeable sketches, rank error under 1/accuracy."""
    q = F.percentile_approx("day_volume", [float(p) for p in probs], accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_q").alias("quantile"))
    return daily.groupBy(*CONTRACT).agg(q.alias("_q")).select(*CONTRACT, F.inline(pairs))


def active_period(daily: DataFrame, lo: float = BAND[0], hi: float | None = BAND[1],
                  min_days: int = MIN_DAYS) -> DataFrame:
    """Days whose volume lies strictly between the contract's ``lo`` and ``hi`` quantiles.

    Contracts with under ``min_days`` days are dropped first; ``hi=None``
    keeps everything above the lower quantile. Adds ``q_lo`` and ``q_hi``.
    """
    probs = (lo,) if hi is None else (lo, hi)
    eligible = daily.join(min_history(daily, min_days).select(*CONTRACT), CONTRACT, "left_semi")
    q = volume_quantiles(eligible, probs).select(
        *CONTRACT, F.col("_q")[0].alias("q_lo"),
        (F.col("_q")[1] if hi is not None else F.lit(None).cast("double")).alias("q_hi"))
    banded = eligible.join(q, CONTRACT)
    cond = F.col("day_volume") > F.col("q_lo")
    if hi is not None:
        cond = cond & (F.col("day_volume") < F.col("q_hi"))
    return banded.where(cond)


def fit_trend(points: DataFrame, x: str, y: str = "correlation") -> DataFrame:
    """Least squares of ``y`` on ``x`` per contract over rows with both known.

    Returns ``n_points``, ``slope``, ``intercept`` and the regression sums. A
    constant ``x`` has no line; a constant ``y`` has a flat one. Either has a
    spread of exactly zero.
    """
    xs = F.col(x).cast("double")
    ys = F.col(y)
    x_varies, y_varies = varies(xs, ys), varies(ys, xs)
    spread = lambda condition, value: F.when(condition, value).otherwise(F.lit(0.0))
    return (points.groupBy(*CONTRACT)
            .agg(F.regr_count(ys, xs).alias("n_points"),
                 F.when(x_varies, spread(y_varies, F.regr_slope(ys, xs))).alias("slope"),
                 F.when(x_varies, F.when(y_varies, F.regr_intercept(ys, xs)).otherwise(F.min(F.when(xs.isNotNull(), ys)))).alias("intercept"),
                 spread(x_varies, F.regr_sxx(ys, xs)).alias("sxx"), spread(y_varies, F.regr_syy(ys, xs)).alias("syy"),
                 spread(x_varies & y_varies, F.regr_sxy(ys, xs)).alias("sxy")))


def with_trend_test(trends: DataFrame, one_sided: bool = False) -> DataFrame:
    """Add the two-sided ``p_value`` (and ``p_less`` when asked) of zero slope."""
    n, sxx, syy, sxy = F.col("n_points"), F.col("sxx"), F.col("syy"), F.col("sxy")
    out = trends.withColumn("p_value", slope_test_pvalue(n, sxx, syy, sxy))
    if one_sided:
        out = out.withColumn("p_less", slope_test_pvalue_less(n, sxx, syy, sxy))
    return out


def correlation_trend(corr: DataFrame, daily: DataFrame, calendar: DataFrame,
                      band: tuple[float, float | None] = BAND, min_days: int = MIN_DAYS) -> DataFrame:
    """Trend of daily correlation against ``day_index`` over each contract's active days.

    One row per contract with at least ``min_days`` days: ``n_days``,
    ``n_points``, ``slope``, ``intercept``, ``p_value`` (NULL under three points).
    """
    active = active_period(daily, band[0], band[1], min_days).select(*KEY)
    points = (active.join(corr.select(*KEY, "correlation"), KEY, "left")
              .join(F.broadcast(calendar.select("trade_date", "day_index")), "trade_date"))
    fitted = with_trend_test(fit_trend(points, "day_index"))
    contracts = min_history(daily, min_days)
    return (contracts.join(fitted, CONTRACT, "left")
            .select(*CONTRACT, "n_days", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                    F.when(F.col("n_points") >= 2, F.col("slope")).alias("slope"),
                    F.when(F.col("n_points") >= 2, F.col("intercept")).alias("intercept"),
                    "p_value"))


def adjust_fdr(tests: DataFrame, p: str = "p_value", by: tuple[str, ...] = ()) -> DataFrame:
    """Benjamini-Hochberg: rank the m contracts with a p-value, ``q = m p / rank``,
    ``adjusted_p`` = least q at that rank or later. Rows without a p-value keep NULLs.
    ``by`` names columns whose every value is a family of tests of its own.

    The windows run over one row per contract, a table bounded by the number of
    contracts, not by the ticks.
    """
    known = F.col(p).isNotNull()
    family = Window.partitionBy(*by)
    rank = F.row_number().over(family.orderBy(F.col(p).asc_nulls_last(), "instrument", "maturity")).cast("int")
    ranked = tests.withColumn("p_rank", F.when(known, rank))
    ranked = ranked.withColumn("_q", F.count(p).over(family) * F.col(p) / F.col("p_rank"))
    later = family.orderBy(F.desc_nulls_last("p_rank")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn("adjusted_p", F.when(known, F.min("_q").over(later))).drop("_q")


def flag_significant(adjusted: DataFrame, alpha: float = 0.05, fdr: float = 0.2) -> DataFrame:
    return (adjusted.withColumn("raw_flag", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
            .withColumn("fdr_flag", F.coalesce(F.col("adjusted_p") <= fdr, F.lit(False))))


def uniform_qq(tests: DataFrame, p: str = "p_value") -> DataFrame:
    """Sorted p-values beside the uniform order statistics ``rank / (m + 1)``."""
    tested = tests.where(F.col(p).isNotNull())
    ranked = tested.withColumn("p_rank", F.row_number().over(
        Window.orderBy(F.col(p), F.col("instrument"), F.col("maturity"))).cast("int"))
    m = F.count(F.lit(1)).over(Window.partitionBy())
    return ranked.withColumn("expected", F.col("p_rank") / (m + 1))


def trend_line(active_corr: DataFrame, trends: DataFrame) -> DataFrame:
    """Fitted ``intercept + slope * day_index`` on each active day of contracts with a line."""
    lines = trends.where(F.col("slope").isNotNull() & F.col("intercept").isNotNull()) \
        .select(*CONTRACT, "slope", "intercept")
    return (active_corr.join(lines, CONTRACT)
            .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("day_index")))
