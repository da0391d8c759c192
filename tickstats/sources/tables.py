"""Reading the Parquet tables a data folder holds.

A data folder keeps one Parquet dataset per table, named ``<table>.parquet``:
``trades`` (raw prints as captured), ``instruments``, ``holidays``,
``watchlist``, ``cluster_points`` and ``spline_trial``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder. Parquet keeps the schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holidays")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")
