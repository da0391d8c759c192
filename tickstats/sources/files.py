"""Raw capture files in, snapshots and exports out.

Capture files are headerless comma-separated text with six fields: ticker,
maturity (month/day/year), date (year:month:day), time (HH:MM:SS.mmm), price
and quantity. Trade files carry ``Trades`` in their name; settlement files
do not and are skipped. All of a folder's files are read by one scan, whose
tasks split the files, instead of one plan per file.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

RAW_TICK_SCHEMA = StructType([
    StructField("product_name", StringType(), True),
    StructField("maturity_text", StringType(), True),
    StructField("date_text", StringType(), True),
    StructField("time_text", StringType(), True),
    StructField("price", DoubleType(), True),
    StructField("quantity", IntegerType(), True),
])


def scan_tick_files(spark: SparkSession, folder: str, pattern: str = "*Trades*", skip: int = 0) -> list[str]:
    """Capture files of ``folder`` matching ``pattern``, in name order, the first ``skip`` left out.

    Spark's own file index does the listing (in parallel for large folders);
    only file paths, never contents, reach the driver.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
               .select("path"))
    return sorted(r["path"] for r in listing.collect())[skip:]


def read_tick_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Headerless capture files with the six declared, nullable columns, plus ``source_file``.

    Malformed numbers become NULL (permissive mode) rather than failing the job.
    """
    df = (spark.read.schema(RAW_TICK_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
          .csv(paths if isinstance(paths, list) else [paths]))
    return df.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))


def read_delimited(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Headerless delimited text with inferred numeric types (columns ``_c0``, ``_c1``, ...)."""
    return spark.read.csv(path, sep=sep, inferSchema=True, header=False)


def read_export(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """A derived table written by ``export_table``: header, tab-separated; empty fields are NULL."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def write_snapshot(ticks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist parsed ticks as Parquet partitioned by trade date, so date filters prune files."""
    ticks.write.mode(mode).partitionBy("trade_date").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_name(stem: str, as_of: dt.date | None) -> str:
    return f"{stem}_{as_of:%Y_%m_%d}.tsv" if as_of else f"{stem}.tsv"


def export_table(df: DataFrame, folder: str, stem: str, as_of: dt.date | None) -> str:
    """Write ``df`` as tab-separated text with a header, named after the latest trade date.

    The output is a folder of part files written in parallel; nothing is
    collected to the driver.
    """
    path = os.path.join(folder, export_name(stem, as_of))
    df.write.mode("overwrite").option("sep", "\t").option("header", "true").csv(path)
    return path
