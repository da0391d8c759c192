"""Small cases with known answers, built in the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickstats.functions.transforms import boxcox, inverse_boxcox
from tickstats.operators import bars as B
from tickstats.operators import correlation as C
from tickstats.operators.boxcox import fit_boxcox
from tickstats.operators.calendar import attach_day_index, trading_calendar
from tickstats.operators.features import feature_table
from tickstats.operators.ticks import malformed_rows, usable_ticks

# Invented capture rows: an empty hour, a one-tick hour, a holiday, two ticks equal once
# truncated, an unpadded maturity, a time just short of the hour, and a ticker outside the markets.
GOLDEN = [
    ("ES", "06/17/2016", "2016:05:02", "09:00:01.250", 2050.00, 3),
    ("ES", "06/17/2016", "2016:05:02", "09:30:00.999", 2052.00, 1),
    ("ES", "06/17/2016", "2016:05:02", "10:15:00.000", 2054.00, 5),
    ("ES", "06/17/2016", "2016:05:30", "09:10:00.000", 2090.00, 7),
    ("ES", "06/17/2016", "2016:05:31", "11:00:00.100", 2095.00, 2),
    ("ES", "06/17/2016", "2016:05:31", "11:00:00.600", 2095.00, 2),
    ("ZN", "9/21/2016", "2016:05:31", "09:59:59.999", 129.50, 10),
]
RAW_SCHEMA = ("product_name string, maturity_text string, date_text string, time_text string, price double, "
              "quantity int, source_file string, received_at timestamp_ntz")


def raw_frame(spark, rows, file="Trades_2016_05_31_f000.csv"):
    return spark.createDataFrame([(*r, file, None) for r in rows], RAW_SCHEMA)


def holidays(spark):
    return spark.createDataFrame([(dt.date(2016, 5, 30), "Memorial Day")], "holiday_date date, label string")


def test_golden_bars(spark):
    ticks = usable_ticks(raw_frame(spark, GOLDEN), holidays(spark))
    wide = B.wide_matrices(B.hourly_stats(ticks), hours=[9, 10, 11])
    cal = trading_calendar(wide)
    feats, _ = feature_table(wide.select("instrument", "maturity", "trade_date", "day_volume"), cal, lam=0.0)
    got = {(r["instrument"], r["trade_date"]): r for r in attach_day_index(wide, cal).join(
        feats.select("instrument", "maturity", "trade_date", "days_to_maturity", "weekday", "market"),
        ["instrument", "maturity", "trade_date"]).collect()}
    es1 = got[("ES", dt.date(2016, 5, 2))]
    assert (es1["v09"], es1["v10"], es1["v11"], es1["day_volume"]) == (4, 5, 0, 9)
    assert (es1["s09"], es1["s10"], es1["s11"], es1["day_volatility"]) == (1.414, None, None, 2.0)
    assert (es1["days_to_maturity"], es1["weekday"], es1["market"], es1["day_index"]) == (46, "Mon", "Index", 1)
    es2 = got[("ES", dt.date(2016, 5, 31))]
    assert (es2["v09"], es2["v10"], es2["v11"], es2["day_volume"]) == (0, 0, 4, 4)
    assert (es2["s11"], es2["day_volatility"], es2["days_to_maturity"], es2["weekday"]) == (0.0, 0.0, 17, "Tue")
    zn = got[("ZN", dt.date(2016, 5, 31))]
    assert (zn["v09"], zn["day_volume"], zn["day_volatility"], zn["market"], zn["day_index"]) == (10, 10, None, "Bond", 2)
    assert ("ES", dt.date(2016, 5, 30)) not in got


def test_hourly_volumes_sum_to_daily_and_to_ticks(spark):
    from tests.conftest import data_dir
    from tickstats.plans.common import load_usable_ticks
    ticks = load_usable_ticks(spark, data_dir("sf0.001"))
    hourly = B.hourly_volume(ticks)
    daily = B.daily_volume(ticks)
    per_day = hourly.groupBy("instrument", "maturity", "trade_date").agg(F.sum("volume").alias("v"))
    assert per_day.join(daily, ["instrument", "maturity", "trade_date"]).where("v != day_volume").count() == 0
    total = ticks.agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0]
    assert daily.agg(F.sum("day_volume")).first()[0] == total
    assert B.daily_volume(ticks.repartition(7)).exceptAll(daily).count() == 0


def test_rounding_ties_go_away_from_zero(spark):
    # Three prices a step of 0.0125 apart: the deviation is exactly 0.0125, a tie at 3 places.
    rows = [("ZC", "12/14/2016", "2016:08:15", f"13:0{i}:00.000", p, 1) for i, p in
            enumerate([3.5, 3.5125, 3.525])]
    ticks = usable_ticks(raw_frame(spark, rows), holidays(spark))
    assert B.daily_volatility(ticks).first()["day_volatility"] == 0.013


def test_malformed_rows_are_flagged_not_fatal(spark):
    # Made-up broken lines: a lower-case ticker, a date without its day, a time without milliseconds,
    # a dashed maturity and a February 30.
    rows = [("es", "06/17/2016", "2016:05:02", "09:00:01.250", 1.0, 1),
            ("ES", "06/17/2016", "2016:05", "09:00:01.250", 1.0, 1),
            ("ES", "06/17/2016", "2016:05:02", "09:00:01", 1.0, None),
            ("ES", "2016-06-17", "2016:02:30", "09:00:01.250", None, 1),
            ("ES", "06/17/2016", "2016:05:02", "09:00:01.250", 1.0, 1)]
    inst = spark.createDataFrame([("ES", "Index", 0.25, "x")], "instrument string, market string, tick_size double, description string")
    flagged = malformed_rows(raw_frame(spark, rows), inst).collect()
    assert len(flagged) == 4
    flags = {(r["product_name"], r["date_text"], r["time_text"]): r for r in flagged}
    assert flags[("es", "2016:05:02", "09:00:01.250")]["bad_instrument"]
    assert flags[("ES", "2016:05", "09:00:01.250")]["bad_date"] and flags[("ES", "2016:05", "09:00:01.250")]["bad_time"]
    r = flags[("ES", "2016:05:02", "09:00:01")]
    assert r["bad_time"] and r["null_quantity"] and not r["bad_date"]
    r = flags[("ES", "2016:02:30", "09:00:01.250")]
    assert r["bad_maturity"] and r["bad_date"] and r["null_price"]


def test_quantiles_and_band(spark):
    df = spark.createDataFrame([("A", dt.date(2017, 1, 1), dt.date(2016, 5, 1 + i), v) for i, v in
                                enumerate([1, 2, 4, 8, 16, 32])],
                               "instrument string, maturity date, trade_date date, day_volume bigint")
    q = C.volume_quantiles(df).first()["_q"]
    assert q == [8.0, 24.0]
    kept = C.active_period(df, min_days=1).collect()
    assert [r["day_volume"] for r in kept] == [16]


def test_correlation_examples(spark):
    rows = [(1, 1.0), (2, 3.0), (3, 2.0), (9, None)]
    df = spark.createDataFrame([("A", dt.date(2017, 1, 1), dt.date(2016, 5, 2), h, v, s) for h, (v, s) in
                                enumerate(rows)], "instrument string, maturity date, trade_date date, hour int, "
                                                  "volume bigint, volatility double")
    r = C.daily_correlation(df).first()
    assert r["n_pairs"] == 3 and math.isclose(r["correlation"], 0.5)
    flat = spark.createDataFrame([("A", dt.date(2017, 1, 1), dt.date(2016, 5, 2), h, h + 1, 0.0) for h in range(3)],
                                 "instrument string, maturity date, trade_date date, hour int, volume bigint, "
                                 "volatility double")
    assert C.daily_correlation(flat).first()["correlation"] is None


def test_trend_pvalue_example(spark):
    df = spark.createDataFrame([("A", dt.date(2017, 1, 1), x, y) for x, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])],
                               "instrument string, maturity date, day_index int, correlation double")
    r = C.with_trend_test(C.fit_trend(df, "day_index")).first()
    assert math.isclose(r["slope"], 0.6) and math.isclose(r["intercept"], 2.2)
    assert math.isclose(r["p_value"], 0.124027, abs_tol=5e-7)


def test_benjamini_hochberg_example(spark):
    df = spark.createDataFrame([(f"C{i}", dt.date(2017, 1, 1), p) for i, p in enumerate([0.01, 0.04, 0.045, 0.5])],
                               "instrument string, maturity date, p_value double")
    got = sorted((r["p_rank"], r["adjusted_p"]) for r in C.adjust_fdr(df).collect())
    assert [round(a, 10) for _, a in got] == [0.04, 0.06, 0.06, 0.5]


def test_volatility_of_volatility_example(spark):
    vals = [4.195, 2.388, 5.414, 15.202, 10.399, 2.44, 6.733, 3.743, 4.343, 1.836, 5.19]
    df = spark.createDataFrame([("A", dt.date(2017, 1, 1), dt.date(2016, 5, 2), 5 + i, v) for i, v in enumerate(vals)],
                               "instrument string, maturity date, trade_date date, hour int, volatility double")
    assert round(B.volatility_of_volatility(df).first()["vol_of_vol"], 1) == 4.2


def test_boxcox_fit_and_inverse(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8, 16)], "x double")
    assert abs(fit_boxcox(df, "x").first()["lambda"]) <= 0.001
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert fit_boxcox(const, "x").first()["lambda"] is None
    row = spark.range(1).select(inverse_boxcox(F.lit(20.0), 0.0631776).alias("v"),
                                boxcox(F.lit(797995.0), 0.17321016).alias("b")).first()
    assert abs(row["v"] - 412823) < 50
    assert abs(row["b"] - 55) < 0.01


def test_capture_csv_round_trip(spark, scratch_dir):
    import os
    from tickstats.operators.ticks import parse_ticks
    from tickstats.sources.files import read_tick_csv, scan_tick_files
    folder = os.path.join(scratch_dir, "capture")
    os.makedirs(folder)
    with open(os.path.join(folder, "Trades_2016_05_31.csv"), "w") as fh:
        for r in GOLDEN:
            fh.write(",".join(str(v) for v in r) + "\n")
    with open(os.path.join(folder, "Settle_2016_05_31.csv"), "w") as fh:
        fh.write("ES,06/17/2016,2016:05:31,17:00:00.000,2095.0,\n")
    files = scan_tick_files(spark, folder)
    assert [os.path.basename(f) for f in files] == ["Trades_2016_05_31.csv"]
    ticks = parse_ticks(read_tick_csv(spark, files), keep=("source_file",)).collect()
    assert len(ticks) == len(GOLDEN)
    assert {t["source_file"] for t in ticks} == {"Trades_2016_05_31.csv"}
    zn = [t for t in ticks if t["instrument"] == "ZN"][0]
    assert zn["maturity"] == dt.date(2016, 9, 21) and zn["ts"] == dt.datetime(2016, 5, 31, 9, 59, 59)


def test_constant_side_has_no_zero_filled_correlation(spark):
    from tickstats.operators.correlation import daily_correlation_zero_fill

    # thirteen equal volatilities, whose mean is off by one rounding step
    rows = [("ES", "2016-12-16", "2016-05-02", hour, 10 + hour, 0.015) for hour in range(5, 18)]
    hourly = (spark.createDataFrame(rows, "instrument string, maturity string, trade_date string, hour int, volume long, volatility double")
              .selectExpr("instrument", "date(maturity) maturity", "date(trade_date) trade_date", "hour", "volume", "volatility"))
    assert [r.correlation for r in daily_correlation_zero_fill(hourly).collect()] == [None]


def test_text_patterns_admit_exactly_the_dates_that_exist(spark):
    from datetime import date

    from tickstats.functions.parse import maturity_date, trade_date

    texts = [(y, m, d) for y in (1900, 2000, 2015, 2016) for m in range(0, 14) for d in range(0, 33)]
    df = spark.createDataFrame([(f"{m}/{d}/{y}", f"{y}:{m:02}:{d:02}", i) for i, (y, m, d) in enumerate(texts)], "a string, b string, i int")

    def real(y, m, d):
        try:
            return date(y, m, d)
        except ValueError:
            return None

    for r in df.select("i", maturity_date("a").alias("a"), trade_date("b").alias("b")).collect():
        assert r.a == r.b == real(*texts[r.i])
