"""Jobs over the model feature table: Box-Cox fit, exports, profiles, splits.

The feature table has one row per usable contract-day. It is built from a
daily volume aggregate of the ticks, which is persisted because the Box-Cox
search and the transform both read it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats import KEY
from tickstats.functions.calendar import weekday
from tickstats.operators import bars as B
from tickstats.operators.boxcox import boxcox_sql, fit_boxcox
from tickstats.operators.calendar import trading_calendar
from tickstats.operators.features import FEATURE_COLUMNS, feature_table, model_rows
from tickstats.operators.histogram import histogram, histogram_sql
from tickstats.operators.splits import chronological_split as split_rows, holdout, quarter_split as quarter_rows
from tickstats.operators.ticks import USABLE_TICKS_SQL, exclude_holidays, parse_ticks, trade_file_rows
from tickstats.plans.common import load_usable_ticks
from tickstats.session import new_run_dir
from tickstats.sources import tables
from tickstats.sources.files import export_table

DEFAULT_SEED = 20161201
NAME_BYTES = 750_000  # Parquet stops storing a column's texts once when they exceed a megabyte


class FeatureInputs:
    """Daily bars, trading calendar and feature table of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, lam: float | None = None):
        ticks = load_usable_ticks(spark, data_dir)
        self.daily = B.daily_volume(ticks).persist(StorageLevel.MEMORY_AND_DISK)
        self.calendar = trading_calendar(self.daily)
        self.features, self.lam = feature_table(self.daily, self.calendar, lam)

    @property
    def model_rows(self) -> DataFrame:
        return model_rows(self.features)


# ---------------------------------------------------------------- SQL pieces
FEATURES_SQL = "WITH " + USABLE_TICKS_SQL + """,
d AS (SELECT instrument, maturity, trade_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_volume
      FROM ticks GROUP BY ALL),
cal AS (SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) AS INT) AS day_index
        FROM (SELECT DISTINCT trade_date FROM d)),
lam AS (""" + boxcox_sql("d", "day_volume") + """),
f AS (SELECT d.instrument, d.maturity, d.trade_date,
             CAST(d.maturity - d.trade_date AS INT) AS days_to_maturity,
             strftime(d.trade_date, '%a') AS weekday, CAST(day(d.trade_date) AS INT) AS day_of_month,
             CASE WHEN d.instrument IN ('6E', 'GE') THEN 'FX' WHEN d.instrument IN ('SI', 'GC') THEN 'Metal'
                  WHEN d.instrument IN ('CL', 'NG', 'RB', 'HO') THEN 'Energy'
                  WHEN d.instrument IN ('ES', 'NQ', 'YM') THEN 'Index'
                  WHEN d.instrument IN ('KE', 'ZC', 'ZL', 'ZM', 'ZW') THEN 'Agr' ELSE 'Bond' END AS market,
             cal.day_index, d.day_volume,
             CASE WHEN d.day_volume > 0 THEN CASE WHEN lam."lambda" = 0 THEN ln(d.day_volume)
                  ELSE (exp(lam."lambda" * ln(d.day_volume)) - 1) / lam."lambda" END END AS volume_boxcox,
             CASE WHEN d.day_volume > 0 THEN ln(d.day_volume) END AS volume_log
      FROM d JOIN cal USING (trade_date) CROSS JOIN lam),
mr AS (SELECT * FROM f WHERE volume_boxcox IS NOT NULL),
nn AS (SELECT count(*) AS n FROM mr),
pos AS (SELECT trade_date, sum(count(*)) OVER (ORDER BY trade_date) AS cum FROM mr GROUP BY trade_date),
cut AS (SELECT min(trade_date) AS cutoff FROM pos, nn WHERE cum >= n // 2 AND n // 2 >= 1)"""


# ---------------------------------------------------------------- jobs
def fit_boxcox_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox power of positive contract-day volume (within 0.001)."""
    daily = B.daily_volume(load_usable_ticks(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return fit_boxcox(daily, "day_volume")


FIT_BOXCOX_LAMBDA_SQL = "WITH " + USABLE_TICKS_SQL + """,
d AS (SELECT instrument, maturity, trade_date, coalesce(sum(quantity), 0) AS day_volume FROM ticks GROUP BY ALL),
lam AS (""" + boxcox_sql("d", "day_volume") + """)
SELECT * FROM lam"""


def instrument_daily_volume_sql() -> str:
    return "WITH " + USABLE_TICKS_SQL + """,
iv AS (SELECT instrument, trade_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_volume,
              count(DISTINCT maturity) AS n_contracts FROM ticks GROUP BY ALL),
lam AS (""" + boxcox_sql("iv", "day_volume") + """)
SELECT instrument, trade_date, day_volume, n_contracts,
       CASE WHEN day_volume > 0 THEN CASE WHEN lam."lambda" = 0 THEN ln(day_volume)
            ELSE (exp(lam."lambda" * ln(day_volume)) - 1) / lam."lambda" END END AS volume_boxcox
FROM iv CROSS JOIN lam"""


INSTRUMENT_DAILY_VOLUME_SQL = instrument_daily_volume_sql()


def build_bar_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Volume matrix, volatility matrix and feature table, exported as TSV named after the latest date.

    Drops holidays, audits that none survive and that every date has a day
    index, writes the three exports (the matrices with a column for every hour that
    has ticks) under ``out_dir`` (a new folder under the
    cluster's shared directory when not given) and returns the feature table.
    """
    ticks = load_usable_ticks(spark, data_dir)
    hourly = B.hourly_stats(ticks).persist(StorageLevel.MEMORY_AND_DISK)
    hours = B.observed_hours(hourly)
    wide = B.wide_matrices(hourly, hours).persist(StorageLevel.MEMORY_AND_DISK)
    cal = trading_calendar(wide)
    features, _ = feature_table(wide.select(*KEY, "day_volume"), cal)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)

    audit = features.agg(
        F.sum(F.when(F.col("day_index") == 0, 1).otherwise(0)).alias("unmatched"),
        F.max("trade_date").alias("as_of")).first()
    holidays = tables.holidays(spark, data_dir)
    on_holiday = features.join(F.broadcast(holidays.select(F.col("holiday_date").alias("trade_date"))),
                               "trade_date", "left_semi").count()
    if on_holiday or audit["unmatched"]:
        raise ValueError(f"bar audit failed: {on_holiday} holiday rows, {audit['unmatched']} unmatched dates")

    out_dir = out_dir or new_run_dir(spark, "bar-tables")
    as_of = audit["as_of"]
    vol_cols = KEY + [f"v{h:02d}" for h in hours] + ["day_volume"]
    sd_cols = KEY + [f"s{h:02d}" for h in hours] + ["day_volatility"]
    export_table(wide.select(*vol_cols), out_dir, "volume_matrix", as_of)
    export_table(wide.select(*sd_cols), out_dir, "volatility_matrix", as_of)
    export_table(features.select(*FEATURE_COLUMNS), out_dir, "features", as_of)
    return features.select(*FEATURE_COLUMNS)


BUILD_BAR_TABLES_SQL = FEATURES_SQL + "\nSELECT * FROM f"


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-days, median and total day volume per weekday (weekends kept)."""
    daily = B.daily_volume(load_usable_ticks(spark, data_dir))
    return (daily.groupBy(weekday("trade_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.median("day_volume").cast("double").alias("median_volume"),
                 F.sum("day_volume").cast("bigint").alias("total_volume")))


WEEKDAY_PROFILE_SQL = FEATURES_SQL + """
SELECT weekday, count(*) AS n_rows, median(day_volume) AS median_volume, CAST(sum(day_volume) AS BIGINT) AS total_volume
FROM f GROUP BY weekday
"""


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed day volume against the time axes, with a per-market instrument code."""
    f = FeatureInputs(spark, data_dir).features
    codes = (f.select("market", "instrument").distinct()
             .withColumn("instrument_code",
                         (F.dense_rank().over(Window.partitionBy("market").orderBy("instrument")) - 1).cast("int")))
    return (f.join(F.broadcast(codes), ["market", "instrument"])
            .select(*KEY, "market", "instrument_code", "day_index", "days_to_maturity", "day_of_month",
                    "volume_boxcox"))


VOLUME_SERIES_SQL = FEATURES_SQL + """
SELECT instrument, maturity, trade_date, market,
       CAST(dense_rank() OVER (PARTITION BY market ORDER BY instrument) - 1 AS INT) AS instrument_code,
       day_index, days_to_maturity, day_of_month, volume_boxcox
FROM f
"""


def slice_panel(spark: SparkSession, data_dir: str, market: str = "Energy", day_range: tuple[int, int] = (20, 80)) -> DataFrame:
    """Feature rows of one market with ``lo <= day_index < hi``."""
    f = FeatureInputs(spark, data_dir).features
    lo, hi = day_range
    return (f.where((F.col("market") == market) & (F.col("day_index") >= lo) & (F.col("day_index") < hi))
            .select(*KEY, "days_to_maturity", "weekday", "day_index", "day_volume"))


SLICE_PANEL_SQL = FEATURES_SQL + """
SELECT instrument, maturity, trade_date, days_to_maturity, weekday, day_index, day_volume FROM f
WHERE market = 'Energy' AND day_index >= 20 AND day_index < 80
"""


def _few_names(table: DataFrame, name: str, partitions: int = 1) -> DataFrame:
    """``table`` dealt out by ``name``, whose different texts take up less than a megabyte in each partition."""
    size = table.select(name).distinct().agg(F.sum(F.octet_length(name))).first()[0] or 0
    return table.repartition(max(partitions, size // NAME_BYTES + 1), name)


def factor_indicators(spark: SparkSession, data_dir: str, factors: tuple[str, ...] = ("market", "weekday", "instrument")) -> DataFrame:
    """Indicator values of each factor level but the first (the baseline), per model row.

    Every row meets every level, and garbled tickers are long texts. So each task
    pairs some instruments with some levels, few enough for Parquet to store each
    text once a file instead of once a row.
    """
    rows = FeatureInputs(spark, data_dir).model_rows.select(*dict.fromkeys([*KEY, *factors]))
    rows = _few_names(rows, "instrument", spark.sparkContext.defaultParallelism)
    parts = []
    for factor in factors:
        levels = rows.select(F.col(factor).alias("level")).where(F.col("level").isNotNull()).distinct()
        non_base = levels.where(F.col("level") > levels.agg(F.min("level")).first()[0])
        pairs = _few_names(non_base, "level").hint("shuffle_replicate_nl").crossJoin(rows)
        parts.append(pairs.select(*KEY, F.lit(factor).alias("factor"), "level",
                                  F.when(F.col(factor) == F.col("level"), 1.0).otherwise(0.0).alias("value")))
    return reduce(DataFrame.unionByName, parts)


FACTOR_INDICATORS_SQL = FEATURES_SQL + """,
lv AS (SELECT 'market' AS factor, market AS level FROM mr UNION SELECT 'weekday', weekday FROM mr
       UNION SELECT 'instrument', instrument FROM mr),
nb AS (SELECT * FROM lv WHERE level IS NOT NULL QUALIFY row_number() OVER (PARTITION BY factor ORDER BY level) > 1),
x AS (SELECT instrument, maturity, trade_date, 'market' AS factor, market AS v FROM mr
      UNION ALL SELECT instrument, maturity, trade_date, 'weekday', weekday FROM mr
      UNION ALL SELECT instrument, maturity, trade_date, 'instrument', instrument FROM mr)
SELECT x.instrument, x.maturity, x.trade_date, x.factor, nb.level,
       CASE WHEN x.v = nb.level THEN 1.0 ELSE 0.0 END AS value
FROM x JOIN nb USING (factor)
"""


def volume_distribution_report(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Histograms of day volume and its Box-Cox and log transforms, over all contracts and per market."""
    f = FeatureInputs(spark, data_dir).features
    measures = f.select("market", F.inline(F.array(
        F.struct(F.lit("volume").alias("measure"), F.col("day_volume").cast("double").alias("value")),
        F.struct(F.lit("boxcox").alias("measure"), F.col("volume_boxcox").alias("value")),
        F.struct(F.lit("log").alias("measure"), F.col("volume_log").alias("value")))))
    scoped = measures.select("measure", F.col("market").alias("scope"), "value").unionByName(
        measures.select("measure", F.lit("All").alias("scope"), "value"))
    return histogram(scoped, "value", ["measure", "scope"], bins)


VOLUME_DISTRIBUTION_REPORT_SQL = FEATURES_SQL + """,
m AS (SELECT market, 'volume' AS measure, CAST(day_volume AS DOUBLE) AS value FROM f
      UNION ALL SELECT market, 'boxcox', volume_boxcox FROM f UNION ALL SELECT market, 'log', volume_log FROM f),
sc AS (SELECT measure, market AS scope, value FROM m UNION ALL SELECT measure, 'All', value FROM m),
""" + histogram_sql("sc", "value", ["measure", "scope"])


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows up to and including the date of the middle row; the rest are later rows."""
    split, _ = split_rows(FeatureInputs(spark, data_dir).model_rows)
    return split.select(*KEY, "part", "cutoff")


CHRONOLOGICAL_SPLIT_SQL = FEATURES_SQL + """
SELECT instrument, maturity, trade_date, CASE WHEN trade_date <= cutoff THEN 'train' ELSE 'later' END AS part, cutoff
FROM mr CROSS JOIN cut
"""


def _test_split(spark: SparkSession, data_dir: str, seed: int):
    fi = FeatureInputs(spark, data_dir)
    split, cutoff = split_rows(fi.model_rows)
    later = split.where(F.col("part") == "later")
    return fi, holdout(later, seed)


def holdout_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(m/2) of the m later rows, drawn without replacement from a seeded hash."""
    _, later = _test_split(spark, data_dir, seed)
    return later.where(F.col("test")).select(*KEY, "volume_boxcox")


def reserve_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Later rows the test sample did not take."""
    _, later = _test_split(spark, data_dir, seed)
    return later.where(~F.col("test")).select(*KEY)


def quarter_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draft protocol: halves by (date, instrument, maturity) order, each halved again at random."""
    return quarter_rows(FeatureInputs(spark, data_dir).model_rows, seed).select(*KEY, "half", "part")


def audit_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of violated expectations of the tick table, one row per check.

    Null counts are over all trade-file rows after parsing; holiday and
    calendar checks run on the rows left after holiday removal; late rows
    carry a date other than their file name's; repeated rows are rows minus
    distinct rows over the raw columns. The ticks are read once and first
    counted by a 128-bit fingerprint, then by date and by the rules they break;
    every check adds up that small table.
    """
    raw_cols = ["product_name", "maturity_text", "date_text", "time_text", "price", "quantity", "source_file"]
    prints = [F.xxhash64(F.lit(seed), *raw_cols).alias(c) for seed, c in enumerate(("_a", "_b"))]
    raw = trade_file_rows(tables.trades(spark, data_dir)).select("*", *prints)
    file_date = F.try_to_date(F.regexp_extract("source_file", r"Trades_(\d{4}_\d{2}_\d{2})", 1), "yyyy_MM_dd")
    missing = ["instrument", "maturity", "trade_date", "ts", "price", "quantity"]
    rules = {f"null_{c}": F.col(c).isNull() for c in missing} | {"late_rows": F.coalesce(F.col("trade_date") != file_date, F.lit(False))}
    rows = parse_ticks(raw, keep=("source_file", "_a", "_b")).select("_a", "_b", "trade_date", *(broken.alias(name) for name, broken in rules.items()))
    by_date = (rows.groupBy("_a", "_b", "trade_date", *rules).agg(F.count(F.lit(1)).alias("n_rows"))
               .groupBy("trade_date", *rules).agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))).persist(StorageLevel.MEMORY_AND_DISK)

    holidays = tables.holidays(spark, data_dir).select(F.col("holiday_date").alias("trade_date")).distinct()
    kept = exclude_holidays(by_date, tables.holidays(spark, data_dir))
    usable = kept.where(~(F.col("null_instrument") | F.col("null_maturity") | F.col("null_ts"))).select("trade_date").distinct()
    total = lambda table, name, value: table.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("violations")).select(F.lit(name).alias("check"), "violations")
    counts = by_date.agg(*(F.coalesce(F.sum(F.when(F.col(name), F.col("n_rows"))), F.lit(0)).cast("bigint").alias(name) for name in rules),
                         F.coalesce(F.sum(F.col("n_rows") - F.col("n_distinct")), F.lit(0)).cast("bigint").alias("repeated_rows"))
    found = counts.select(F.inline(F.array(*(F.struct(F.lit(n).alias("check"), F.col(n).alias("violations")) for n in (*rules, "repeated_rows")))))
    return (found.unionByName(total(kept.join(holidays, "trade_date", "left_semi"), "holiday_rows", "n_rows"))
            .unionByName(total(kept.join(usable, "trade_date", "left_anti"), "unmatched_day_index", "n_rows")))


AUDIT_TICKS_SQL = "WITH " + USABLE_TICKS_SQL + """,
k AS (SELECT * FROM typed WHERE trade_date IS NOT NULL AND trade_date NOT IN (SELECT holiday_date FROM holidays)),
cal AS (SELECT DISTINCT trade_date FROM ticks)
SELECT 'null_instrument' AS "check", count(*) FILTER (WHERE instrument IS NULL) AS violations FROM typed
UNION ALL SELECT 'null_maturity', count(*) FILTER (WHERE maturity IS NULL) FROM typed
UNION ALL SELECT 'null_trade_date', count(*) FILTER (WHERE trade_date IS NULL) FROM typed
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM typed
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price IS NULL) FROM typed
UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM typed
UNION ALL SELECT 'late_rows', count(*) FILTER (WHERE trade_date IS NOT NULL AND trade_date <>
    try_strptime(regexp_extract(source_file, 'Trades_(\\d{4}_\\d{2}_\\d{2})', 1), '%Y_%m_%d')::DATE) FROM typed
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM trades WHERE contains(source_file, 'Trades'))
    - (SELECT count(*) FROM (SELECT DISTINCT product_name, maturity_text, date_text, time_text, price, quantity,
       source_file FROM trades WHERE contains(source_file, 'Trades')))
UNION ALL SELECT 'holiday_rows', count(*) FROM k WHERE trade_date IN (SELECT holiday_date FROM holidays)
UNION ALL SELECT 'unmatched_day_index', count(*) FROM k WHERE trade_date NOT IN (SELECT trade_date FROM cal)
"""
