"""The volume-volatility study against DuckDB statements of the same results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from tickstats.functions.parse import maturity_date, tick_timestamp, trade_date
from tickstats.operators import correlation as C
from tickstats.operators.boxcox import fit_boxcox
from tickstats.plans import correlation as J

CASES = [
    (J.daily_correlation, J.DAILY_CORRELATION_SQL),
    (J.daily_correlation_zero_fill, J.DAILY_CORRELATION_ZERO_FILL_SQL),
    (J.min_history_contracts, J.MIN_HISTORY_CONTRACTS_SQL),
    (J.volume_quantiles, J.VOLUME_QUANTILES_SQL),
    (J.active_period_days, J.ACTIVE_PERIOD_DAYS_SQL),
    (J.correlation_trend, J.CORRELATION_TREND_SQL),
    (J.correlation_trend_draft, J.CORRELATION_TREND_DRAFT_SQL),
    (J.trend_line, J.TREND_LINE_SQL),
    (J.significant_contracts, J.SIGNIFICANT_CONTRACTS_SQL),
    (J.pvalue_qq_pairs, J.PVALUE_QQ_PAIRS_SQL),
    (J.detect_correlation_drift, J.DETECT_CORRELATION_DRIFT_SQL),
    (J.trim_hourly_pairs, J.TRIM_HOURLY_PAIRS_SQL),
    (J.trim_daily_pairs, J.TRIM_DAILY_PAIRS_SQL),
    (J.watchlist_contracts, J.WATCHLIST_CONTRACTS_SQL),
    (J.exclude_blocklisted_contracts, J.EXCLUDE_BLOCKLISTED_CONTRACTS_SQL),
    (J.densify_contract_days, J.DENSIFY_CONTRACT_DAYS_SQL),
    (J.watchlist_volume_bands, J.WATCHLIST_VOLUME_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql):
    d = data_dir("sf0.01")
    assert_same(job(spark, d), sql, d, rel=1e-7, abs_=1e-9)


def test_constant_sides_over_several_partitions_have_no_correlation_or_trend(spark):
    """Sums merged from partitions can leave a constant column with a tiny spread."""
    rng, rows = random.Random(5), []
    for g in range(400):  # contracts with a constant volatility of their own
        value = rng.random() * 10 ** rng.randrange(-3, 4)
        rows += [(f"I{g}", dt.date(2016, 9, 16), dt.date(2016, 5, 2), hour, rng.randrange(1, 9999), value) for hour in range(5, 18)]
    rng.shuffle(rows)
    hourly = spark.createDataFrame(rows, "instrument string, maturity date, trade_date date, hour int, volume long, volatility double").repartition(7)
    assert C.daily_correlation(hourly).where("correlation IS NOT NULL OR n_pairs <> 13").isEmpty()
    flat = C.with_trend_test(C.fit_trend(hourly, "hour", "volatility"))
    assert flat.where("slope <> 0 OR intercept IS NULL OR p_value IS NOT NULL").isEmpty()
    upright = C.with_trend_test(C.fit_trend(hourly.withColumn("hour", F.col("volatility")), "hour", "volume"))
    assert upright.where("slope IS NOT NULL OR p_value IS NOT NULL").isEmpty()
    one = hourly.where("instrument = 'I7'")
    assert fit_boxcox(one, "volatility").first()["lambda"] is None


def test_text_that_ends_in_a_line_break_does_not_parse(spark):
    texts = spark.createDataFrame([("9/16/2016", "2016:05:02", "10:00:00.000"), ("9/16/2016\n", "2016:05:02\n", "10:00:00.000\n")], "m string, d string, t string")
    found = texts.coalesce(1).select(maturity_date("m").alias("m"), trade_date("d").alias("d"), tick_timestamp(F.lit(dt.date(2016, 5, 2)), "t").alias("t")).collect()
    assert None not in found[0] and tuple(found[1]) == (None, None, None)
