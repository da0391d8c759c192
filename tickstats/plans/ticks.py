"""Jobs over the parsed tick table: holiday removal, counts, quarantine, markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.functions.markets import market_of
from tickstats.operators import ticks as T
from tickstats.session import new_run_dir
from tickstats.sources import tables


def exclude_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trade-file ticks without holiday-dated or undated rows; weekends stay."""
    parsed = T.parse_ticks(T.trade_file_rows(tables.trades(spark, data_dir)))
    return T.exclude_holidays(parsed, tables.holidays(spark, data_dir))


EXCLUDE_HOLIDAYS_SQL = T.EXCLUDE_HOLIDAYS_SQL


def tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and latest trade date, before and after holiday removal."""
    parsed = T.parse_ticks(T.trade_file_rows(tables.trades(spark, data_dir)))
    return T.tick_summary(parsed, tables.holidays(spark, data_dir))


TICK_SUMMARY_SQL = T.TICK_SUMMARY_SQL


def malformed_tick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-file rows with a missing or unparseable field or an unknown ticker.

    They are written to a quarantine folder of their own, apart from any
    snapshot of the ticks, and returned from there.
    """
    folder = new_run_dir(spark, "malformed-ticks")
    T.malformed_rows(tables.trades(spark, data_dir), tables.instruments(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def repair_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected tick table: retransmitted rows once, misspelt tickers and odd dates and times repaired.

    One pass writes the readable rows and the quarantined ones, which keep
    their raw fields, into folders of their own.
    """
    folder = new_run_dir(spark, "repaired-ticks")
    T.repair_rows(tables.trades(spark, data_dir), tables.instruments(spark, data_dir)).write.partitionBy("readable").parquet(folder)
    readable = spark.read.schema(REPAIRED_SCHEMA).parquet(folder).where("readable")
    return readable.select("source_file", *T.TICK_COLUMNS, "repaired")


REPAIRED_SCHEMA = ("source_file string, instrument string, maturity date, trade_date date, ts timestamp_ntz, price double, "
                   "quantity int, repaired boolean, readable boolean")
MALFORMED_TICK_ROWS_SQL = T.MALFORMED_ROWS_SQL


def classify_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market of every distinct ticker text in the trade files, with its tick count.

    ``listed`` tells whether the ticker is in the instruments table; unknown
    and NULL tickers fall to the default market.
    """
    rows = T.trade_file_rows(tables.trades(spark, data_dir))
    counts = rows.groupBy(F.col("product_name").alias("instrument")).agg(F.count(F.lit(1)).alias("n_ticks"))
    listed = tables.instruments(spark, data_dir).select(F.col("instrument").alias("_listed")).distinct()
    return (counts.join(F.broadcast(listed), F.col("instrument") == F.col("_listed"), "left")
            .select("instrument", market_of("instrument").alias("market"), "n_ticks",
                    F.col("_listed").isNotNull().alias("listed")))


CLASSIFY_MARKETS_SQL = """
SELECT product_name AS instrument,
       CASE WHEN product_name IN ('6E', 'GE') THEN 'FX'
            WHEN product_name IN ('SI', 'GC') THEN 'Metal'
            WHEN product_name IN ('CL', 'NG', 'RB', 'HO') THEN 'Energy'
            WHEN product_name IN ('ES', 'NQ', 'YM') THEN 'Index'
            WHEN product_name IN ('KE', 'ZC', 'ZL', 'ZM', 'ZW') THEN 'Agr'
            ELSE 'Bond' END AS market,
       count(*) AS n_ticks,
       coalesce(product_name IN (SELECT instrument FROM instruments), false) AS listed
FROM trades WHERE contains(source_file, 'Trades')
GROUP BY product_name
"""
