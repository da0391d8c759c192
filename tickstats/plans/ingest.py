"""Ingesting capture files: full snapshots, resumable incremental ingest, and
merging newly arrived files into stored daily bars.

A run of an incremental job takes the trade files that no earlier run has
committed, in arrival order (``received_at``, unknown last, ties by name), and
reads the ticks once. It writes into a fresh folder of its own,
``batch=<n>/attempt=<id>``, and only then appends its files to a commit log.
Readers keep the committed attempts only, so a run stopped at any point and
restarted leaves exactly the rows of one uninterrupted run, and nothing is ever
deleted. File names stay in Spark tables; the driver sees counts only.

A new file never arrives before one that is already committed. So a run reads only
rows that are no older than the last committed arrival, or whose arrival is
unknown, and Parquet's statistics let it skip the rest of the history.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats import KEY
from tickstats.functions.stats import exact_moment_aggs, merge_moment_aggs, rounded_sd_from_moments
from tickstats.operators import ticks as T
from tickstats.operators.numbering import numbered
from tickstats.session import new_run_dir, store_dir
from tickstats.sources import tables
from tickstats.sources.files import read_snapshot, write_snapshot

LOG_SCHEMA = "batch bigint, attempt string, file string, received_at timestamp_ntz"
SNAPSHOT_SCHEMA = ("source_file string, instrument string, maturity date, trade_date date, ts timestamp_ntz, price double, "
                   "quantity int")
STATE_SCHEMA = ("instrument string, maturity date, trade_date date, tick_count bigint, volume bigint, price_n bigint, "
                "price_s1 decimal(38,0), price_s2 decimal(38,0), last_file string")


# ---------------------------------------------------------------- file lists
def trade_files(raw: DataFrame) -> DataFrame:
    """One row per trade capture file: name, rows and arrival time (small: one row per file)."""
    return (T.trade_file_rows(raw).groupBy(F.col("source_file").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("received_at")))


def scan_trade_files(spark: SparkSession, data_dir: str, skip: int = 0) -> DataFrame:
    """Trade files in name order, the first ``skip`` left out, with position, rows and arrival time."""
    return (numbered(trade_files(tables.trades(spark, data_dir)), "file_name").where(F.col("position") > skip)
            .select("file_name", (F.col("position") - skip).cast("int").alias("position"), "n_rows",
                    F.col("received_at").cast("timestamp_ntz").alias("received_at")))


SCAN_TRADE_FILES_SQL = """
SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INT) AS position, n_rows, received_at
FROM (SELECT source_file AS file_name, count(*) AS n_rows, max(received_at) AS received_at
      FROM trades WHERE contains(source_file, 'Trades') GROUP BY source_file)
"""


def _read_log(spark: SparkSession, store: str) -> DataFrame:
    """Committed files with their batch and attempt; empty before the first commit."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(os.path.join(store, "commits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _committed(spark: SparkSession, store: str, folder: str, schema: str) -> DataFrame:
    """Rows that committed attempts wrote to a folder of the store, with ``batch`` and ``attempt``."""
    attempts = _read_log(spark, store).select("batch", "attempt").distinct()
    if attempts.isEmpty():
        return spark.createDataFrame([], f"{schema}, batch bigint, attempt string")
    rows = spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(os.path.join(store, folder))
    return rows.join(attempts, ["batch", "attempt"], "left_semi")


class NewFiles:
    """The next files to take, their rows, and the batch that they will be committed as."""

    def __init__(self, raw: DataFrame, store: str, max_files: int | None):
        self.store, self.attempt = store, "a" + uuid.uuid4().hex[:12]
        log = _read_log(raw.sparkSession, store)
        self.batch, last = log.agg(F.coalesce(F.max("batch"), F.lit(-1)) + 1, F.max("received_at")).first()
        if last is not None:
            raw = raw.where(F.col("received_at").isNull() | (F.col("received_at") >= F.lit(last)))
        files = trade_files(raw).join(log.select(F.col("file").alias("file_name")), "file_name", "left_anti")
        if max_files is not None:
            files = files.orderBy(F.col("received_at").asc_nulls_last(), "file_name").limit(max_files)
        self.files = files.select("file_name", F.col("received_at").cast("timestamp_ntz").alias("received_at")).persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = raw.join(self.files.select("file_name"), F.col("source_file") == F.col("file_name"), "left_semi")

    def folder(self, name: str) -> str:
        return os.path.join(self.store, name, f"batch={self.batch}", f"attempt={self.attempt}")

    def commit(self) -> None:
        """One log file, which appears whole or not at all."""
        (self.files.select(F.lit(self.batch).alias("batch"), F.lit(self.attempt).alias("attempt"), F.col("file_name").alias("file"), "received_at")
         .coalesce(1).write.mode("append").json(os.path.join(self.store, "commits")))


# ---------------------------------------------------------------- full snapshot
def ingest_tick_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every trade-file row and persist the snapshot partitioned by trade date.

    Writes, under ``out_dir``, the snapshot and a one-row report of the row
    count, the latest trade date and the per-column count of fields that
    failed to parse; returns the snapshot as read back.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest")
    raw = T.trade_file_rows(tables.trades(spark, data_dir))
    parsed = T.parse_ticks(raw, keep=("maturity_text", "date_text", "time_text"))
    snapshot = os.path.join(out_dir, "snapshot")
    write_snapshot(parsed.select(*T.TICK_COLUMNS), snapshot)
    failed = lambda c, text: F.count_if(F.col(c).isNull() & F.col(text).isNotNull())
    report = parsed.agg(F.count(F.lit(1)).alias("n_rows"), F.max("trade_date").alias("latest_trade_date"),
                        failed("maturity", "maturity_text").alias("unparsed_maturity"),
                        failed("trade_date", "date_text").alias("unparsed_trade_date"),
                        failed("ts", "time_text").alias("unparsed_ts"))
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "report"))
    return read_snapshot(spark, snapshot).select(*T.TICK_COLUMNS)


INGEST_TICK_FILES_SQL = "WITH " + T.PARSED_TICKS_SQL + """
SELECT instrument, maturity, trade_date, ts, price, quantity FROM typed
"""


# ---------------------------------------------------------------- resumable ingest
def incremental_ingest(raw: DataFrame, store: str, max_files: int | None = None) -> DataFrame:
    """Append the parsed rows of new trade files to the store's snapshot and return all of it.

    ``max_files`` bounds what one run takes; the next run goes on from there.
    """
    new = NewFiles(raw, store, max_files)
    if not new.files.isEmpty():
        write_snapshot(T.parse_ticks(new.rows, keep=("source_file",)), new.folder("snapshot"), mode="errorifexists")
        new.commit()
    return _committed(raw.sparkSession, store, "snapshot", SNAPSHOT_SCHEMA).select("source_file", *T.TICK_COLUMNS)


def resume_tick_ingest(spark: SparkSession, data_dir: str, store: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Incremental ingest of the trade files in arrival order; a further run takes only what is new."""
    return incremental_ingest(tables.trades(spark, data_dir), store or store_dir(spark, "tick-snapshot", data_dir), max_files)


RESUME_TICK_INGEST_SQL = "WITH " + T.PARSED_TICKS_SQL + """
SELECT source_file, instrument, maturity, trade_date, ts, price, quantity FROM typed
"""


# ---------------------------------------------------------------- stored daily bars
def _bar_state(ticks: DataFrame) -> DataFrame:
    """Mergeable bars per contract-day: counts, volume and exact price sums."""
    return ticks.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("tick_count"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("volume"),
        *exact_moment_aggs("price"), F.max("source_file").alias("last_file"))


def _merge_states(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*KEY).agg(
        F.sum("tick_count").alias("tick_count"), F.sum("volume").cast("bigint").alias("volume"),
        *merge_moment_aggs("price"), F.max("last_file").alias("last_file"))


def _current_state(spark: SparkSession, store: str, dates: list | None = None) -> DataFrame:
    """Stored bars: of each trade date, the rows of the last batch that touched it."""
    rows = _committed(spark, store, "bars", STATE_SCHEMA)
    if dates is not None:
        rows = rows.where(F.col("trade_date").isin(dates))
    last = rows.groupBy("trade_date").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["trade_date", "batch"], "left_semi").drop("batch", "attempt")


def merge_new_files(raw: DataFrame, holidays: DataFrame, store: str, max_files: int | None = None) -> DataFrame:
    """Upsert the bars of newly arrived files into the stored table and return the table.

    Only trade dates with new ticks are read from the store and written again,
    so late ticks update their own day and other days stay as they are.
    """
    spark = raw.sparkSession
    new = NewFiles(raw, store, max_files)
    if not new.files.isEmpty():
        fresh = _bar_state(T.usable_ticks(new.rows, holidays, keep=("source_file",))).persist(StorageLevel.MEMORY_AND_DISK)
        touched = [r[0] for r in fresh.select("trade_date").distinct().collect()]   # at most one per calendar day
        merged = _merge_states(_current_state(spark, store, touched).unionByName(fresh))
        merged.write.mode("errorifexists").partitionBy("trade_date").parquet(new.folder("bars"))
        new.commit()
    n, s1, s2 = F.col("price_n"), F.col("price_s1"), F.col("price_s2")
    return _current_state(spark, store).select(
        *KEY, "tick_count", F.col("volume").alias("day_volume"),
        rounded_sd_from_moments(n, s1, s2).alias("day_volatility"), "last_file")


def refresh_daily_bars(spark: SparkSession, data_dir: str, store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily bars kept current by merging newly arrived capture files into a stored table."""
    return merge_new_files(tables.trades(spark, data_dir), tables.holidays(spark, data_dir),
                           store or store_dir(spark, "daily-bars", data_dir), max_files)


def refresh_daily_bars_sql() -> str:
    from tickstats.functions.stats import moments_sql, rounded_sd_sql
    return "WITH " + T.USABLE_TICKS_SQL + f"""
SELECT instrument, maturity, trade_date, tick_count, day_volume, {rounded_sd_sql("n", "s1", "s2")} AS day_volatility,
       last_file
FROM (SELECT instrument, maturity, trade_date, count(*) AS tick_count,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_volume, {moments_sql()},
             max(source_file) AS last_file FROM ticks GROUP BY ALL)
"""


REFRESH_DAILY_BARS_SQL = refresh_daily_bars_sql()
