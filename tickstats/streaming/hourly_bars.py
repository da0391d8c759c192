"""Hourly bars maintained by Structured Streaming from capture files as they arrive.

Ticks are grouped into one-hour tumbling event-time windows per contract. A
watermark of seven days, or of `needed_lateness` where files are later than that,
keeps each window's state open long enough for ticks that arrive in a later file
to update their own hour. The query runs in
update mode: every micro-batch emits the bars its ticks changed, and the sink
appends them, tagged with the batch id, into a folder of its own per batch
and attempt. The current bar of a key is its row from the latest batch, so a
restart from the checkpoint (which replays an unfinished batch with the same
id and the same files) neither loses nor double-counts a tick.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.functions.stats import exact_moment_aggs, rounded_sd_from_moments
from tickstats.operators.ticks import parse_ticks, trade_file_rows

BAR_KEY = ["instrument", "maturity", "trade_date", "hour"]


def usable_stream_ticks(raw: DataFrame, holiday_dates: list[dt.date]) -> DataFrame:
    """The usable-tick rules on a stream: trade files, parsed fields all known, no holidays.

    The holiday list is an exchange calendar, a handful of literal dates.
    """
    parsed = parse_ticks(trade_file_rows(raw))
    complete = parsed.where(F.col("instrument").isNotNull() & F.col("maturity").isNotNull()
                            & F.col("trade_date").isNotNull() & F.col("ts").isNotNull())
    if holiday_dates:
        complete = complete.where(~F.col("trade_date").isin([F.lit(d) for d in holiday_dates]))
    return complete


def needed_lateness(raw: DataFrame, arrival: Column, least_days: int = 7) -> str:
    """How far behind the newest tick seen so far any usable tick of ``raw`` arrives, in whole days and ``least_days`` at least.

    Ticks are compared with those that arrived up to the end of the same day, so
    the window runs over one row per day of arrival.
    """
    days = (parse_ticks(raw.select("*", F.to_date(arrival).alias("_day")), keep=("_day",)).where(F.col("ts").isNotNull())
            .groupBy("_day").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last")))
    behind = F.date_diff(F.max("last").over(Window.orderBy("_day")), F.col("first"))
    return f"{max(least_days, (days.select(behind.alias('behind')).agg(F.max('behind')).first()[0] or 0) + 1)} days"


def hourly_bar_updates(raw: DataFrame, holiday_dates: list[dt.date], lateness: str = "7 days") -> DataFrame:
    """Streaming aggregate of the ticks into hourly bars with mergeable moments."""
    ticks = usable_stream_ticks(raw, holiday_dates).withColumn("event_time", F.col("ts").cast("timestamp"))
    bars = (ticks.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"), "instrument", "maturity")
            .agg(F.count(F.lit(1)).alias("tick_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("volume"),
                 *exact_moment_aggs("price"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    start = F.col("w.start").cast("timestamp_ntz")
    return bars.select("instrument", "maturity", F.to_date(start).alias("trade_date"),
                       F.hour(start).cast("int").alias("hour"), "tick_count", "volume", "price_n", "price_s1",
                       "price_s2", "first_ts", "last_ts")


def run_hourly_bars(spark: SparkSession, landing: str, schema, holiday_dates: list[dt.date], checkpoint: str,
                    sink: str, files_per_trigger: int | None = None, lateness: str = "7 days") -> None:
    """Process every file now in ``landing`` (oldest first) and stop; rerun to continue.

    ``files_per_trigger`` bounds a micro-batch; without it, one takes all new files.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    raw = spark.readStream.schema(schema).options(recursiveFileLookup="true", **limit).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(sink, f"batch_id={batch_id}", f"attempt=a{uuid.uuid4().hex[:12]}")
        batch.write.mode("errorifexists").parquet(target)

    query = (hourly_bar_updates(raw, holiday_dates, lateness).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_bars(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version of every bar in the sink, with its rounded volatility."""
    updates = spark.read.option("basePath", sink).parquet(sink)
    latest = (updates.groupBy(*BAR_KEY)
              .agg(F.max_by(F.struct("tick_count", "volume", "price_n", "price_s1", "price_s2",
                                     "first_ts", "last_ts"), F.struct("batch_id", "attempt")).alias("b"))
              .select(*BAR_KEY, "b.*"))
    n, s1, s2 = F.col("price_n"), F.col("price_s1"), F.col("price_s2")
    return latest.select(*BAR_KEY, "tick_count", "volume",
                         rounded_sd_from_moments(n, s1, s2).alias("volatility"),
                         F.col("first_ts").cast("timestamp_ntz").alias("first_ts"),
                         F.col("last_ts").cast("timestamp_ntz").alias("last_ts"))
