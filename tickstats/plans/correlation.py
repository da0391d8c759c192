"""Jobs of the volume-volatility study: daily correlations, active periods,
trend tests with false-discovery control, trimmed scatter pairs and the
watchlist views.

All of them start from one hourly aggregate of the usable ticks; daily
volume and volatility are merged from it rather than re-read from the ticks.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats import CONTRACT, KEY
from tickstats.functions.calendar import contract_label
from tickstats.functions.stats import moments_sql, pearson_sql, rounded_sd_sql, slope_pvalue_sql
from tickstats.operators import correlation as C
from tickstats.operators.bars import daily_from_hourly, hourly_pairs, hourly_stats
from tickstats.operators.calendar import attach_day_index, contract_day_number, trading_calendar
from tickstats.operators.contracts import (blocklist_frame, densify_days, exclude_contracts, select_contracts,
                                           watchlist_pairs)
from tickstats.operators.ticks import USABLE_TICKS_SQL
from tickstats.operators.trim import trim_pairs
from tickstats.plans.common import load_usable_ticks
from tickstats.sources import tables


class StudyInputs:
    """Hourly bars, daily bars (with ``day_index``), the calendar and daily correlations.

    The hourly bars, at most 24 rows a contract-day, are kept, so that each job reads the ticks once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.hourly = hourly_stats(load_usable_ticks(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
        day = daily_from_hourly(self.hourly)
        self.calendar = trading_calendar(day)
        self.daily = attach_day_index(
            day.select(*KEY, F.col("volume").alias("day_volume"), F.col("volatility").alias("day_volatility")),
            self.calendar)
        self.corr = C.daily_correlation(self.hourly)


def _trend_tests(s: StudyInputs) -> DataFrame:
    return C.correlation_trend(s.corr, s.daily, s.calendar)


# ---------------------------------------------------------------- SQL pieces
_VOL = rounded_sd_sql("n", "s1", "s2")
BASE_SQL = "WITH " + USABLE_TICKS_SQL + f""",
h AS (SELECT instrument, maturity, trade_date, hour, volume, {_VOL} AS vol
      FROM (SELECT instrument, maturity, trade_date, CAST(hour(ts) AS INT) AS hour,
                   CAST(coalesce(sum(quantity), 0) AS BIGINT) AS volume, {moments_sql()}
            FROM ticks GROUP BY ALL)),
d0 AS (SELECT instrument, maturity, trade_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_volume,
              {moments_sql()} FROM ticks GROUP BY ALL),
cal AS (SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) AS INT) AS day_index
        FROM (SELECT DISTINCT trade_date FROM ticks)),
d AS (SELECT instrument, maturity, trade_date, day_volume, {_VOL} AS day_volatility, day_index
      FROM d0 JOIN cal USING (trade_date)),
c AS (SELECT instrument, maturity, trade_date, CAST(count(vol) AS INT) AS n_pairs,
             {pearson_sql("vol", "volume")} AS correlation
      FROM h GROUP BY ALL),
mh AS (SELECT instrument, maturity, count(*) AS n_days FROM d GROUP BY ALL HAVING count(*) >= 30),
q AS (SELECT instrument, maturity, quantile_cont(day_volume, 0.6) AS q_lo, quantile_cont(day_volume, 0.9) AS q_hi
      FROM d JOIN mh USING (instrument, maturity) GROUP BY ALL),
a AS (SELECT d.*, q_lo, q_hi FROM d JOIN q USING (instrument, maturity)
      WHERE day_volume > q_lo AND day_volume < q_hi),
tr AS (SELECT mh.instrument, mh.maturity, mh.n_days, count(ac.correlation) AS n_points,
              regr_slope(ac.correlation, ac.day_index) AS slope, regr_intercept(ac.correlation, ac.day_index) AS intercept,
              regr_sxx(ac.correlation, ac.day_index) AS sxx,
              CASE WHEN min(ac.correlation) < max(ac.correlation) THEN regr_syy(ac.correlation, ac.day_index) ELSE 0 END AS syy,
              regr_sxy(ac.correlation, ac.day_index) AS sxy
       FROM mh LEFT JOIN (SELECT a.*, c.correlation FROM a JOIN c USING (instrument, maturity, trade_date)) ac
            USING (instrument, maturity)
       GROUP BY ALL),
t AS (SELECT instrument, maturity, n_days, n_points,
             CASE WHEN n_points >= 2 THEN slope END AS slope, CASE WHEN n_points >= 2 THEN intercept END AS intercept,
             {slope_pvalue_sql("n_points", "sxx", "syy", "sxy")} AS p_value
      FROM tr),
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY p_value, instrument, maturity) AS INT) AS p_rank,
              count(*) OVER () AS m FROM t WHERE p_value IS NOT NULL),
adj AS (SELECT *, min(m * p_value / p_rank) OVER (ORDER BY p_rank DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS adjusted_p FROM rk)"""


# ---------------------------------------------------------------- jobs
def daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract-day, Pearson correlation of hourly volume and hourly volatility over complete hours."""
    return C.daily_correlation(hourly_stats(load_usable_ticks(spark, data_dir)))


DAILY_CORRELATION_SQL = BASE_SQL + "\nSELECT * FROM c"


def daily_correlation_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation over the thirteen trading hours with empty hours and missing volatility as zero."""
    return C.daily_correlation_zero_fill(hourly_stats(load_usable_ticks(spark, data_dir)))


DAILY_CORRELATION_ZERO_FILL_SQL = BASE_SQL + """,
days AS (SELECT DISTINCT instrument, maturity, trade_date FROM h),
z AS (SELECT days.instrument, days.maturity, days.trade_date, CAST(coalesce(h.volume, 0) AS DOUBLE) AS v,
             coalesce(h.vol, 0.0) AS s
      FROM days CROSS JOIN range(5, 18) g(hour)
      LEFT JOIN h ON h.instrument = days.instrument AND h.maturity = days.maturity
                 AND h.trade_date = days.trade_date AND h.hour = g.hour)
SELECT instrument, maturity, trade_date,
       CASE WHEN var_pop(v) > 0 AND var_pop(s) > 0 THEN corr(v, s) END AS correlation
FROM z GROUP BY ALL
"""


def min_history_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts with at least thirty trading days."""
    days = load_usable_ticks(spark, data_dir).select(*KEY).distinct()
    return C.min_history(days)


MIN_HISTORY_CONTRACTS_SQL = BASE_SQL + "\nSELECT * FROM mh"


def volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.6 and 0.9 quantiles of each contract's day volume."""
    return C.volume_quantiles_long(StudyInputs(spark, data_dir).daily)


VOLUME_QUANTILES_SQL = BASE_SQL + """
SELECT instrument, maturity, 0.6 AS prob, quantile_cont(day_volume, 0.6) AS quantile FROM d GROUP BY ALL
UNION ALL
SELECT instrument, maturity, 0.9, quantile_cont(day_volume, 0.9) FROM d GROUP BY ALL
"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.6 and 0.9 day-volume quantiles per contract, from mergeable sketches."""
    return C.approx_volume_quantiles(StudyInputs(spark, data_dir).daily)


def active_period_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's days with volume strictly inside its 0.6-0.9 quantile band."""
    s = StudyInputs(spark, data_dir)
    return C.active_period(s.daily).select(*KEY, "day_index", "day_volume", "q_lo", "q_hi")


ACTIVE_PERIOD_DAYS_SQL = BASE_SQL + "\nSELECT instrument, maturity, trade_date, day_index, day_volume, q_lo, q_hi FROM a"


def correlation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, trend of daily correlation over the active days, with a two-sided slope test."""
    return _trend_tests(StudyInputs(spark, data_dir)).select(
        *CONTRACT, "n_points", "slope", "intercept", "p_value")


CORRELATION_TREND_SQL = BASE_SQL + "\nSELECT instrument, maturity, n_points, slope, intercept, p_value FROM t"


def correlation_trend_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft trend test: correlation against the contract's own day number over all its days."""
    s = StudyInputs(spark, data_dir)
    numbered = contract_day_number(s.daily.select(*KEY))
    points = numbered.join(s.corr.select(*KEY, "correlation"), KEY, "left")
    fitted = C.with_trend_test(C.fit_trend(points, "day_number"), one_sided=True)
    return (C.min_history(s.daily).join(fitted, CONTRACT, "left")
            .select(*CONTRACT, F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                    F.when(F.col("n_points") >= 2, F.col("slope")).alias("slope"),
                    F.when(F.col("n_points") >= 2, F.col("intercept")).alias("intercept"),
                    F.col("p_value").alias("p_two"), "p_less"))


CORRELATION_TREND_DRAFT_SQL = BASE_SQL + f""",
dn AS (SELECT instrument, maturity, trade_date,
              row_number() OVER (PARTITION BY instrument, maturity ORDER BY trade_date) AS day_number FROM d),
f AS (SELECT mh.instrument, mh.maturity, count(x.correlation) AS n_points,
             regr_slope(x.correlation, x.day_number) AS slope, regr_intercept(x.correlation, x.day_number) AS intercept,
             regr_sxx(x.correlation, x.day_number) AS sxx,
             CASE WHEN min(x.correlation) < max(x.correlation) THEN regr_syy(x.correlation, x.day_number) ELSE 0 END AS syy,
             regr_sxy(x.correlation, x.day_number) AS sxy
      FROM mh LEFT JOIN (SELECT dn.*, c.correlation FROM dn JOIN c USING (instrument, maturity, trade_date)) x
           USING (instrument, maturity) GROUP BY ALL),
p AS (SELECT *, {slope_pvalue_sql("n_points", "sxx", "syy", "sxy")} AS p_two FROM f)
SELECT instrument, maturity, n_points, CASE WHEN n_points >= 2 THEN slope END AS slope,
       CASE WHEN n_points >= 2 THEN intercept END AS intercept, p_two,
       CASE WHEN sxy < 0 THEN p_two / 2 ELSE 1 - p_two / 2 END AS p_less
FROM p
"""


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted correlation trend on every active day of each contract with a line."""
    s = StudyInputs(spark, data_dir)
    active = C.active_period(s.daily).select(*KEY, "day_index").join(s.corr.select(*KEY, "correlation"), KEY, "left")
    return C.trend_line(active, _trend_tests(s)).select(*KEY, "day_index", "correlation", "fitted")


TREND_LINE_SQL = BASE_SQL + """
SELECT a.instrument, a.maturity, a.trade_date, a.day_index, c.correlation,
       t.intercept + t.slope * a.day_index AS fitted
FROM a LEFT JOIN c USING (instrument, maturity, trade_date) JOIN t USING (instrument, maturity)
WHERE t.slope IS NOT NULL AND t.intercept IS NOT NULL
"""


def _adjusted(s: StudyInputs) -> DataFrame:
    return C.flag_significant(C.adjust_fdr(_trend_tests(s)))


def significant_contracts(spark: SparkSession, data_dir: str, alpha: float = 0.05, fdr: float = 0.2) -> DataFrame:
    """Contracts whose correlation trend is significant by raw p or after BH adjustment, smallest p first."""
    flagged = C.flag_significant(C.adjust_fdr(_trend_tests(StudyInputs(spark, data_dir))), alpha, fdr)
    return (flagged.where(F.col("raw_flag") | F.col("fdr_flag"))
            .select(*CONTRACT, contract_label("instrument", "maturity").alias("label"), "p_value", "p_rank",
                    "adjusted_p", "raw_flag", "fdr_flag")
            .orderBy("p_rank"))


SIGNIFICANT_CONTRACTS_SQL = BASE_SQL + """
SELECT instrument, maturity, instrument || ' ' || strftime(maturity, '%Y-%m-%d') AS label, p_value, p_rank,
       adjusted_p, p_value < 0.05 AS raw_flag, adjusted_p <= 0.2 AS fdr_flag
FROM adj WHERE p_value < 0.05 OR adjusted_p <= 0.2 ORDER BY p_rank
"""


def pvalue_qq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted trend-test p-values against uniform order statistics rank / (m + 1)."""
    qq = C.uniform_qq(_trend_tests(StudyInputs(spark, data_dir)))
    return qq.select(*CONTRACT, "p_rank", "p_value", "expected")


PVALUE_QQ_PAIRS_SQL = BASE_SQL + """
SELECT instrument, maturity, p_rank, p_value, p_rank / (m + 1.0) AS expected FROM rk
"""


def detect_correlation_drift(spark: SparkSession, data_dir: str, alpha: float = 0.05, fdr: float = 0.2) -> DataFrame:
    """The drift report: contracts flagged by raw p-value or BH-adjusted p-value, smallest p first."""
    flagged = C.flag_significant(C.adjust_fdr(_trend_tests(StudyInputs(spark, data_dir))), alpha, fdr)
    return (flagged.where(F.col("raw_flag") | F.col("fdr_flag"))
            .select(*CONTRACT, "n_days", "n_points", "slope", "p_value", "p_rank", "adjusted_p",
                    "raw_flag", "fdr_flag")
            .orderBy("p_rank"))


DETECT_CORRELATION_DRIFT_SQL = BASE_SQL + """
SELECT instrument, maturity, n_days, n_points, slope, p_value, p_rank, adjusted_p,
       p_value < 0.05 AS raw_flag, adjusted_p <= 0.2 AS fdr_flag
FROM adj WHERE p_value < 0.05 OR adjusted_p <= 0.2 ORDER BY p_rank
"""


def trimmed_hourly(s: StudyInputs) -> DataFrame:
    pairs = hourly_pairs(s.hourly).join(C.min_history(s.daily).select(*CONTRACT), CONTRACT, "left_semi")
    trimmed = trim_pairs(pairs, ["volume", "trade_date", "hour"], ["volatility"])
    return trimmed.select(*KEY, "hour", "volume", "volatility")


def trimmed_daily(s: StudyInputs) -> DataFrame:
    pairs = (s.daily.where(F.col("day_volatility").isNotNull())
             .join(C.min_history(s.daily).select(*CONTRACT), CONTRACT, "left_semi"))
    trimmed = trim_pairs(pairs, ["day_volume", "trade_date"], ["day_volatility"])
    return trimmed.select(*KEY, "day_volume", "day_volatility")


def trim_hourly_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pairs of contracts with 30+ days, extreme 5% of volume then volatility trimmed."""
    return trimmed_hourly(StudyInputs(spark, data_dir))


def _trim_sql(source: str, first: str, second: str) -> str:
    return f""",
src AS ({source}),
r1 AS (SELECT *, row_number() OVER (PARTITION BY instrument, maturity ORDER BY {first}) AS rank1,
              count(*) OVER (PARTITION BY instrument, maturity) AS n1 FROM src),
k1 AS (SELECT * FROM r1 WHERE rank1 >= ceil(n1 * 5 / 100.0) AND rank1 <= round_even(n1 * 95 / 100.0, 0)),
r2 AS (SELECT *, row_number() OVER (PARTITION BY instrument, maturity ORDER BY {second}, rank1) AS rank2,
              count(*) OVER (PARTITION BY instrument, maturity) AS n2 FROM k1),
k2 AS (SELECT * FROM r2 WHERE rank2 >= ceil(n2 * 5 / 100.0) AND rank2 <= round_even(n2 * 95 / 100.0, 0))"""


TRIM_HOURLY_PAIRS_SQL = BASE_SQL + _trim_sql(
    "SELECT h.instrument, h.maturity, h.trade_date, h.hour, h.volume, h.vol AS volatility FROM h "
    "JOIN mh USING (instrument, maturity) WHERE h.vol IS NOT NULL",
    "volume, trade_date, hour", "volatility") + """
SELECT instrument, maturity, trade_date, hour, volume, volatility FROM k2
"""


def trim_daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pairs of contracts with 30+ days, extreme 5% of volume then volatility trimmed."""
    return trimmed_daily(StudyInputs(spark, data_dir))


TRIM_DAILY_PAIRS_SQL = BASE_SQL + _trim_sql(
    "SELECT d.instrument, d.maturity, d.trade_date, d.day_volume, d.day_volatility FROM d "
    "JOIN mh USING (instrument, maturity) WHERE d.day_volatility IS NOT NULL",
    "day_volume, trade_date", "day_volatility") + """
SELECT instrument, maturity, trade_date, day_volume, day_volatility FROM k2
"""


def watchlist_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of the watchlisted contracts only."""
    s = StudyInputs(spark, data_dir)
    pairs = watchlist_pairs(tables.watchlist(spark, data_dir))
    return select_contracts(s.daily, pairs).select(*KEY, "day_volume", "day_volatility")


_WATCH_SQL = """,
wl AS (SELECT DISTINCT products AS instrument, try_cast(maturities AS DATE) AS maturity FROM watchlist)"""

WATCHLIST_CONTRACTS_SQL = BASE_SQL + _WATCH_SQL + """
SELECT instrument, maturity, trade_date, day_volume, day_volatility FROM d
WHERE (instrument, maturity) IN (SELECT (instrument, maturity) FROM wl)
"""


def exclude_blocklisted_contracts(spark: SparkSession, data_dir: str,
                                  blocklist: list[tuple[str, str]] | None = None) -> DataFrame:
    """Daily bars without the blocklisted contracts."""
    s = StudyInputs(spark, data_dir)
    return exclude_contracts(s.daily, blocklist_frame(spark, blocklist)).select(*KEY, "day_volume", "day_volatility")


EXCLUDE_BLOCKLISTED_CONTRACTS_SQL = BASE_SQL + """
SELECT instrument, maturity, trade_date, day_volume, day_volatility FROM d
WHERE NOT ((instrument = 'NQ' AND maturity = DATE '2017-06-16') OR (instrument = 'KE' AND maturity = DATE '2016-05-13'))
"""


def densify_contract_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day index from each contract's first to last trade, with untraded days marked."""
    dense = densify_days(StudyInputs(spark, data_dir).daily)
    return dense.select(*CONTRACT, "day_index", "trade_date", "day_volume", "traded")


DENSIFY_CONTRACT_DAYS_SQL = BASE_SQL + """,
span AS (SELECT instrument, maturity, min(day_index) AS lo, max(day_index) AS hi FROM d GROUP BY ALL),
g AS (SELECT instrument, maturity, CAST(unnest(range(lo, hi + 1)) AS INT) AS day_index FROM span)
SELECT g.instrument, g.maturity, g.day_index, d.trade_date, d.day_volume, d.trade_date IS NOT NULL AS traded
FROM g LEFT JOIN d USING (instrument, maturity, day_index)
"""


def watchlist_volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily volume of watchlisted contracts with their 0.6 and 0.9 quantile band."""
    s = StudyInputs(spark, data_dir)
    listed = select_contracts(s.daily, watchlist_pairs(tables.watchlist(spark, data_dir)))
    bands = C.volume_quantiles(listed, (0.6, 0.9)).select(
        *CONTRACT, F.col("_q")[0].alias("q60"), F.col("_q")[1].alias("q90"))
    dense = densify_days(listed).join(bands, CONTRACT)
    in_band = F.when(F.col("day_volume").isNotNull(),
                     (F.col("day_volume") > F.col("q60")) & (F.col("day_volume") < F.col("q90")))
    return dense.select(*CONTRACT, "day_index", "trade_date", "day_volume", "q60", "q90", in_band.alias("in_band"))


WATCHLIST_VOLUME_BANDS_SQL = BASE_SQL + _WATCH_SQL + """,
ld AS (SELECT * FROM d WHERE (instrument, maturity) IN (SELECT (instrument, maturity) FROM wl)),
span AS (SELECT instrument, maturity, min(day_index) AS lo, max(day_index) AS hi,
                quantile_cont(day_volume, 0.6) AS q60, quantile_cont(day_volume, 0.9) AS q90 FROM ld GROUP BY ALL),
g AS (SELECT instrument, maturity, q60, q90, CAST(unnest(range(lo, hi + 1)) AS INT) AS day_index FROM span)
SELECT g.instrument, g.maturity, g.day_index, ld.trade_date, ld.day_volume, g.q60, g.q90,
       CASE WHEN ld.day_volume IS NOT NULL THEN ld.day_volume > g.q60 AND ld.day_volume < g.q90 END AS in_band
FROM g LEFT JOIN ld USING (instrument, maturity, day_index)
"""
