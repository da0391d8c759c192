"""Trading-day numbering.

The trading calendar numbers the distinct dates of the usable ticks 1..n in
date order. It has one row per calendar date in the data, so it stays small
(a few hundred rows per year of ticks) and is broadcast wherever it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats import CONTRACT
from tickstats.functions.calendar import weekday


def trading_calendar(daily: DataFrame) -> DataFrame:
    """``trade_date``, ``day_index`` (1 = earliest), ``weekday`` and ``n_contracts``.

    ``daily`` has one row per contract-day (any daily bar table). The ranking
    window runs over distinct dates only, a table bounded by the calendar.
    """
    dates = daily.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_contracts"))
    return dates.select(
        "trade_date",
        F.row_number().over(Window.orderBy("trade_date")).cast("int").alias("day_index"),
        weekday("trade_date").alias("weekday"),
        "n_contracts")


def attach_day_index(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``day_index`` by trade date; 0 where the date is not in the calendar."""
    idx = calendar.select("trade_date", "day_index")
    return (df.join(F.broadcast(idx), "trade_date", "left")
            .withColumn("day_index", F.coalesce(F.col("day_index"), F.lit(0)).cast("int")))


def contract_day_number(daily: DataFrame) -> DataFrame:
    """Rank of each trade date among the contract's own dates, 1 = first, no gaps.

    The window is partitioned by contract, and a contract has at most one row
    per calendar day, so no partition grows with the tick count.
    """
    w = Window.partitionBy(*CONTRACT).orderBy("trade_date")
    return daily.withColumn("day_number", F.row_number().over(w).cast("int"))
