"""Feature table, Box-Cox fit, profiles and splits."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duckdb_frame
from tickstats.plans import features as J


def test_holdout_is_exact_half_of_later_rows_and_reserve_is_the_rest(spark):
    d = data_dir("sf0.01")
    split = J.chronological_split(spark, d)
    later = split.where(F.col("part") == "later").select("instrument", "maturity", "trade_date")
    m = later.count()
    test = J.holdout_sample(spark, d, seed=7).select("instrument", "maturity", "trade_date")
    reserve = J.reserve_rows(spark, d, seed=7)
    assert test.count() == m // 2
    assert test.distinct().count() == m // 2
    assert reserve.count() == m - m // 2
    assert test.join(reserve, ["instrument", "maturity", "trade_date"]).count() == 0
    assert test.unionByName(reserve).exceptAll(later).count() == 0
    again = J.holdout_sample(spark, d, seed=7).select("instrument", "maturity", "trade_date")
    assert again.exceptAll(test).count() == 0
    other = J.holdout_sample(spark, d, seed=8).select("instrument", "maturity", "trade_date")
    assert other.exceptAll(test).count() > 0


def test_holdout_does_not_depend_on_partitioning(spark):
    from tickstats.operators.splits import hash_sample
    rows = spark.range(0, 5000).select(F.col("id").alias("instrument"), F.lit(1).alias("maturity"),
                                       F.lit(2).alias("trade_date"))
    a = hash_sample(rows.repartition(3), 1234, seed=5).where("selected").select("instrument")
    b = hash_sample(rows.repartition(17), 1234, seed=5).where("selected").select("instrument")
    assert a.count() == 1234
    assert a.exceptAll(b).count() == 0


def test_quarter_split_sizes(spark):
    d = data_dir("sf0.01")
    q = J.quarter_split(spark, d, seed=3)
    n = q.count()
    counts = {(r["half"], r["part"]): r["count"] for r in q.groupBy("half", "part").count().collect()}
    e = counts.get(("early", "train"), 0) + counts.get(("early", "test"), 0)
    late = counts.get(("late", "future"), 0) + counts.get(("late", "unused"), 0)
    assert e == n // 2 and late == n - n // 2
    assert counts[("early", "train")] == e // 2
    assert counts[("late", "future")] == late // 2
    early_max = q.where("half = 'early'").agg(F.max("trade_date")).first()[0]
    late_min = q.where("half = 'late'").agg(F.min("trade_date")).first()[0]
    assert early_max <= late_min


def test_indicators_of_long_tickers_take_little_room(spark, scratch_dir):
    draw = random.Random(5)
    names = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=4000)) for _ in range(300)]  # garbled lines, made up for the test
    trades = [(name, "06/17/2016", "2016:05:02", "05:00:00.000", 1.0, 1 + i % 7, "Trades_2016_05_02_f000.csv") for i, name in enumerate(names)]
    spark.createDataFrame(trades, "product_name string, maturity_text string, date_text string, time_text string, price double, quantity int, "
                                  "source_file string").write.parquet(f"{scratch_dir}/trades.parquet")
    spark.createDataFrame([(dt.date(2016, 5, 30), "")], "holiday_date date, label string").write.parquet(f"{scratch_dir}/holidays.parquet")
    J.factor_indicators(spark, scratch_dir).write.parquet(f"{scratch_dir}/out")
    found = spark.read.parquet(f"{scratch_dir}/out")
    assert found.count() == 300 * 299 and found.where("value = 1").count() == 299
    assert sum(f.stat().st_size for f in Path(scratch_dir, "out").glob("*.parquet")) < 20e6  # 360 MB of text, if written for every row
