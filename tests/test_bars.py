"""Bar tables against the same questions asked of DuckDB over the raw tables."""

import pytest
from tickstats.plans import ticks


def test_ties_round_up_in_groups_of_any_size(spark):
    """Half of the prices lie 0.0125 above the mean and half below; with n - 1 in place of n, the deviation is
    just above the tie. The moments are written down, as no test could hold that many ticks."""
    from pyspark.sql import functions as F

    from tickstats.functions.stats import PRICE_SCALE, rounded_sd_from_moments

    low, high = 17_999_987_500 * PRICE_SCALE // 10 ** 6, 18_000_012_500 * PRICE_SCALE // 10 ** 6
    rows = [(n, str(n // 2 * (low + high)), str(n // 2 * (low ** 2 + high ** 2))) for n in (10_000, 10 ** 9, 10 ** 12)]
    moments = spark.createDataFrame(rows, "n long, s1 string, s2 string")
    whole = [F.col(c).cast("decimal(38,0)") for c in ("s1", "s2")]
    assert [r[0] for r in moments.select(rounded_sd_from_moments(F.col("n"), *whole)).collect()] == [0.013] * 3


def test_hourly_bars_of_raw_rows_equal_those_of_typed_ticks(spark):
    from tickstats.operators.bars import hourly_from_raw, hourly_stats
    from tickstats.operators.ticks import usable_ticks

    rows = [("ES", maturity, date, time, price, quantity, file) for maturity in ("9/16/2016", "09/16/2016", "2/30/2016", None)
            for date in ("2016:05:02", "2016:5:2", "2016:05:30", "2016:13:01", None) for time in ("09:00:00.001", "09:59:59.999", "10:00:00.000", "9:00", None)
            for price, quantity, file in ((100.0, 1, "Trades1"), (100.0125, None, "Trades1"), (None, 2, "Trades1"), (7.0, 5, "Settlements"))]  # made up
    raw = spark.createDataFrame(rows, "product_name string, maturity_text string, date_text string, time_text string, price double, quantity int, source_file string")
    holidays = spark.sql("SELECT DATE '2016-05-30' AS holiday_date")
    columns = ["instrument", "maturity", "trade_date", "hour", "tick_count", "volume", "price_n", "price_s1", "price_s2", "volatility"]
    expected = hourly_stats(usable_ticks(raw, holidays)).select(columns).orderBy("hour").collect()
    assert hourly_from_raw(raw, holidays).select(columns).orderBy("hour").collect() == expected
    assert [(r.hour, r.tick_count, r.volume, r.volatility) for r in expected] == [(9, 24, 24, 0.006), (10, 12, 12, 0.007)]
