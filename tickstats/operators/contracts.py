"""Selecting contracts and filling in their trading-day series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats import CONTRACT

# Contracts left out of the correlation work by default: (ticker, expiry).
BLOCKLIST = [("NQ", "2017-06-16"), ("KE", "2016-05-13")]


def watchlist_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct (instrument, maturity) pairs of a watchlist of ticker and ``yyyy-mm-dd`` expiry text."""
    return (watchlist.select(F.col("products").alias("instrument"),
                             F.try_to_date(F.col("maturities"), "yyyy-MM-dd").alias("maturity"))
            .where(F.col("maturity").isNotNull()).distinct())


def select_contracts(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows whose contract is listed; a pair listed twice does not duplicate rows.

    The list is a hand-picked study list, so it is broadcast into a semi-join.
    """
    return df.join(F.broadcast(pairs.select(*CONTRACT).distinct()), CONTRACT, "left_semi")


def blocklist_frame(spark: SparkSession, blocklist: list[tuple[str, str]] | None = None) -> DataFrame:
    rows = blocklist if blocklist is not None else BLOCKLIST
    return (spark.createDataFrame(rows, "instrument string, maturity_text string")
            .select("instrument", F.to_date("maturity_text").alias("maturity")))


def exclude_contracts(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Rows whose contract is not on the blocklist (exact ticker text and expiry date)."""
    return df.join(F.broadcast(blocklist.select(*CONTRACT).distinct()), CONTRACT, "left_anti")


def densify_days(daily: DataFrame) -> DataFrame:
    """A row for every day index from each contract's first to last trading day.

    ``daily`` needs the contract, ``day_index``, ``trade_date`` and
    ``day_volume``. Missing days get NULL date and volume and ``traded`` false.
    The grid per contract is bounded by the trading calendar.
    """
    span = daily.groupBy(*CONTRACT).agg(F.min("day_index").alias("_lo"), F.max("day_index").alias("_hi"))
    grid = span.select(*CONTRACT, F.explode(F.sequence("_lo", "_hi")).alias("day_index"))
    present = daily.select(*CONTRACT, "day_index", "trade_date", "day_volume")
    return (grid.join(present, CONTRACT + ["day_index"], "left")
            .withColumn("traded", F.col("trade_date").isNotNull()))
