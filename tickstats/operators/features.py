"""The model feature table: one row per contract-day.

Columns: the contract-day key, ``days_to_maturity``, ``weekday``,
``day_of_month``, ``market``, ``day_index``, ``day_volume`` and its Box-Cox
and log transforms. The Box-Cox power is fitted once over all positive day
volumes unless one is supplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats import KEY
from tickstats.functions.calendar import day_of_month, days_to_maturity, weekday
from tickstats.functions.markets import market_of
from tickstats.functions.transforms import boxcox, log_volume
from tickstats.operators.boxcox import fit_boxcox, fitted_lambda
from tickstats.operators.calendar import attach_day_index

FEATURE_COLUMNS = KEY + ["days_to_maturity", "weekday", "day_of_month", "market", "day_index",
                         "day_volume", "volume_boxcox", "volume_log"]


def feature_table(daily: DataFrame, calendar: DataFrame, lam: float | None = None) -> tuple[DataFrame, float | None]:
    """Feature rows from daily bars (needs ``day_volume``) and the trading calendar.

    Returns the table and the Box-Cox power used.
    """
    base = attach_day_index(daily.select(*KEY, "day_volume"), calendar)
    if lam is None:
        lam = fitted_lambda(fit_boxcox(base, "day_volume"))
    lam_col = F.lit(lam).cast("double")
    feats = base.select(
        *KEY,
        days_to_maturity("maturity", "trade_date").alias("days_to_maturity"),
        weekday("trade_date").alias("weekday"),
        day_of_month("trade_date").alias("day_of_month"),
        market_of("instrument").alias("market"),
        F.col("day_index").cast("int").alias("day_index"),
        F.col("day_volume").cast("bigint").alias("day_volume"),
        (boxcox("day_volume", lam_col) if lam is not None else F.lit(None).cast("double")).alias("volume_boxcox"),
        log_volume("day_volume").alias("volume_log"))
    return feats, lam


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows with a response: those whose transformed volume is known."""
    return features.where(F.col("volume_boxcox").isNotNull())
