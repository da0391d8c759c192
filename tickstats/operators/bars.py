"""Hourly and daily volume and volatility bars per contract.

Volume is the sum of quantities; volatility is the sample standard deviation
of trade prices (of price levels, not returns), rounded half away from zero to
three places. Both are built from one aggregate of the ticks per contract-day
and hour that keeps the price moments (count, exact sum and sum of squares),
so daily figures are merged from at most 24 hourly rows instead of another
pass over the ticks. Spark computes the aggregate in two phases, so a contract
that holds a large share of all ticks is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats import CONTRACT, KEY
from tickstats.functions.calendar import hour_of
from tickstats.functions.stats import exact_moment_aggs, merge_moment_aggs, rounded_sd_from_moments
from tickstats.operators.ticks import usable_groups

HOURS = list(range(5, 18))   # the thirteen trading hours of the wide matrices, 05:00-17:59
VOLATILITY_DIGITS = 3


def _tick_aggs() -> list:
    return [F.count(F.lit(1)).alias("tick_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("volume"),
            *exact_moment_aggs("price")]


def _merge_aggs() -> list:
    return [F.sum("tick_count").alias("tick_count"), F.sum("volume").cast("bigint").alias("volume"),
            *merge_moment_aggs("price")]


def _with_volatility(df: DataFrame) -> DataFrame:
    """Add the rounded ``volatility`` from the exact price moments."""
    return df.withColumn("volatility", rounded_sd_from_moments(
        F.col("price_n"), F.col("price_s1"), F.col("price_s2"), VOLATILITY_DIGITS))


def hourly_stats(ticks: DataFrame) -> DataFrame:
    """One row per contract-day and hour with ticks.

    Columns: ``tick_count``, ``volume`` (0 when every quantity is NULL), the
    exact price moments ``price_n``, ``price_s1``, ``price_s2`` and the rounded
    ``volatility``.
    """
    return _with_volatility(ticks.groupBy(*KEY, hour_of("ts").alias("hour")).agg(*_tick_aggs()))


def hourly_from_raw(raw: DataFrame, holidays: DataFrame) -> DataFrame:
    """``hourly_stats`` of the usable ticks of a raw trades table, without typing every tick."""
    hour = F.substring("time_text", 1, 2).cast("int").alias("hour")
    return _with_volatility(usable_groups(raw, holidays, [hour], _tick_aggs()).groupBy(*KEY, "hour").agg(*_merge_aggs()))


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Merge hourly rows into daily ones: counts, volumes and exact price sums add up."""
    return _with_volatility(hourly.groupBy(*KEY).agg(*_merge_aggs()))


def daily_stats(ticks: DataFrame) -> DataFrame:
    """One row per contract-day with ticks, the same columns as ``hourly_stats`` but ``hour``."""
    return _with_volatility(ticks.groupBy(*KEY).agg(*_tick_aggs()))


def observed_hours(hourly: DataFrame) -> list[int]:
    """Every hour of day that occurs among the hourly bars (at most 24 values)."""
    return sorted(r[0] for r in hourly.select("hour").distinct().collect())


def _dense_hours(hourly: DataFrame, hours: list[int], value_cols: dict[str, object]) -> DataFrame:
    """Expand each contract-day to every hour of ``hours``.

    The hourly rows of a contract-day (at most 24) are gathered into a map and
    the grid is produced by ``explode``, so no join and no cross product.
    """
    grouped = hourly.groupBy(*KEY).agg(
        *[F.map_from_entries(F.collect_list(F.struct("hour", F.col(src)))).alias(f"_m_{name}")
          for name, (src, _) in value_cols.items()])
    hour_arr = F.array(*[F.lit(h) for h in hours])
    cells = F.transform(hour_arr, lambda h: F.struct(
        h.alias("hour"),
        *[fill(F.try_element_at(F.col(f"_m_{name}"), h)).alias(name)
          for name, (_, fill) in value_cols.items()]))
    return grouped.select(*KEY, F.inline(cells))


def hourly_volume(ticks: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """Volume per contract-day and hour; hours without trades are 0.

    ``hours`` defaults to every hour that occurs among the ticks.
    """
    hourly = hourly_stats(ticks)
    if hours is None:
        # The hourly aggregate (at most 24 rows per contract-day) is kept so that
        # listing the hours and building the grid read the ticks once.
        hourly = hourly.persist(StorageLevel.MEMORY_AND_DISK)
        hours = observed_hours(hourly)
    dense = _dense_hours(hourly, hours,
                         {"volume": ("volume", lambda c: F.coalesce(c, F.lit(0)).cast("bigint"))})
    return dense.select(*KEY, F.col("hour").cast("int").alias("hour"), "volume")


def hourly_volatility(ticks: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """Rounded price deviation per contract-day and hour; NULL under two prices."""
    hourly = hourly_stats(ticks)
    if hours is None:
        hourly = hourly.persist(StorageLevel.MEMORY_AND_DISK)
        hours = observed_hours(hourly)
    dense = _dense_hours(hourly, hours, {"volatility": ("volatility", lambda c: c)})
    return dense.select(*KEY, F.col("hour").cast("int").alias("hour"), "volatility")


def daily_volume(ticks: DataFrame) -> DataFrame:
    """Day volume and tick count per contract-day."""
    return daily_stats(ticks).select(*KEY, F.col("volume").alias("day_volume"), "tick_count")


def daily_volatility(ticks: DataFrame) -> DataFrame:
    """The day's rounded price deviation, from all its prices (not from the hourly values)."""
    return daily_stats(ticks).select(*KEY, F.col("volatility").alias("day_volatility"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Day volume and rounded volatility per contract-day."""
    return daily_stats(ticks).select(*KEY, F.col("volume").alias("day_volume"),
                                     F.col("volatility").alias("day_volatility"))


def wide_matrices(hourly: DataFrame, hours: list[int] = HOURS) -> DataFrame:
    """One row per contract-day: ``vHH`` volumes (0 when empty), ``sHH`` rounded volatilities,
    and the day volume and day volatility merged from the hourly moments, in one aggregation."""
    wide = hourly.groupBy(*KEY).agg(
        *[F.coalesce(F.max(F.when(F.col("hour") == h, F.col("volume"))), F.lit(0)).cast("bigint").alias(f"v{h:02d}")
          for h in hours],
        *[F.max(F.when(F.col("hour") == h, F.col("volatility"))).alias(f"s{h:02d}")
          for h in hours],
        *_merge_aggs())
    day = _with_volatility(wide)
    return (day.withColumnRenamed("volume", "day_volume")
            .withColumnRenamed("volatility", "day_volatility"))


def hourly_pairs(hourly: DataFrame) -> DataFrame:
    """Complete (volume, volatility) pairs: hours with at least two prices."""
    return (hourly.where(F.col("volatility").isNotNull())
            .select(*KEY, F.col("hour").cast("int").alias("hour"), "volume", "volatility"))


def volatility_of_volatility(hourly: DataFrame, hours: list[int] = HOURS) -> DataFrame:
    """Sample deviation of a day's hourly volatilities over ``hours``, missing hours as 0."""
    vol = F.coalesce(F.col("volatility"), F.lit(0.0))
    in_hours = F.col("hour").isin(hours)
    # Only the hours of the grid that have a value contribute non-zero terms;
    # the rest add zeros, so the sums run over observed rows and n is fixed.
    g = hourly.groupBy(*KEY).agg(
        F.sum(F.when(in_hours, vol).otherwise(0.0)).alias("_s1"),
        F.collect_list(F.when(in_hours, vol)).alias("_vals"))
    n = float(len(hours))
    mean = F.col("_s1") / n
    ss = F.aggregate(F.col("_vals"), F.lit(0.0), lambda acc, v: acc + (v - mean) ** 2)
    n_obs = F.size(F.col("_vals"))
    ss_all = ss + (F.lit(n) - n_obs) * mean * mean
    return g.select(*KEY, F.sqrt(ss_all / (n - 1)).alias("vol_of_vol"))


def instrument_daily_volume(ticks: DataFrame) -> DataFrame:
    """Day volume per instrument with all maturities merged, and the number of maturities traded."""
    return (ticks.groupBy("instrument", "trade_date")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("day_volume"),
                 F.countDistinct("maturity").alias("n_contracts")))


def contract_days(daily: DataFrame) -> DataFrame:
    return daily.select(*CONTRACT, "trade_date")
