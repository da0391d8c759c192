"""Inputs shared by the jobs: the usable ticks of a data folder and their bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats import KEY
from tickstats.operators.bars import hourly_from_raw
from tickstats.operators.calendar import trading_calendar
from tickstats.operators.ticks import usable_ticks
from tickstats.sources import tables


def load_usable_ticks(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable ticks of ``data_dir``: trade files, fully parsed, holidays removed."""
    return usable_ticks(tables.trades(spark, data_dir), tables.holidays(spark, data_dir), keep)


def load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared hourly aggregate of the usable ticks."""
    return hourly_from_raw(tables.trades(spark, data_dir), tables.holidays(spark, data_dir))


def open_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Registers the typed tables of a data folder for `spark.sql`: ``ticks``, ``hourly_bars``, ``trading_days`` and ``instruments``."""
    hourly = load_hourly(spark, data_dir)
    views = {"ticks": load_usable_ticks(spark, data_dir), "hourly_bars": hourly, "trading_days": trading_calendar(hourly.select(*KEY).distinct()), "instruments": tables.instruments(spark, data_dir)}
    for name, table in views.items():
        table.createOrReplaceTempView(name)
    return list(views)
