"""From raw trade prints to the typed tick table.

The raw table keeps every capture-file row as text. ``parse_ticks`` types it,
``usable_ticks`` keeps the rows every bar is built from: trade files only,
all of instrument, maturity, trade date and timestamp known, exchange
holidays removed. Repeated rows (retransmissions) are kept: they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.parse import CLOCK_TEXT, MATURITY_TEXT, TRADE_DATE_TEXT, maturity_date, tick_timestamp, trade_date

TRADE_FILE_MARK = "Trades"
TICK_COLUMNS = ["instrument", "maturity", "trade_date", "ts", "price", "quantity"]
RAW_COLUMNS = ["product_name", "maturity_text", "date_text", "time_text", "price", "quantity"]


def trade_file_rows(raw: DataFrame, mark: str = TRADE_FILE_MARK) -> DataFrame:
    """Rows from capture files whose name contains ``mark`` (settlement files drop)."""
    return raw.where(F.col("source_file").contains(mark))


def parse_ticks(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type the text fields; unparseable values become NULL. One row per input row."""
    dated = raw.withColumn("_trade_date", trade_date("date_text"))
    return dated.select(
        *[F.col(c) for c in keep],
        F.col("product_name").alias("instrument"),
        maturity_date("maturity_text").alias("maturity"),
        F.col("_trade_date").alias("trade_date"),
        tick_timestamp(F.col("_trade_date"), "time_text").alias("ts"),
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("int").alias("quantity"),
    )


def exclude_holidays(ticks: DataFrame, holidays: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Drop rows dated on a holiday, and rows without a date; weekends stay.

    The holiday list is an exchange calendar (a few dates a year), so it is
    broadcast and the anti-join never shuffles the ticks.
    """
    days = holidays.select(F.col("holiday_date").alias("_holiday")).distinct()
    return (ticks.where(F.col(date_col).isNotNull())
            .join(F.broadcast(days), F.col(date_col) == F.col("_holiday"), "left_anti"))


def usable_ticks(raw: DataFrame, holidays: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The tick table the bars are built from.

    Trade files only; instrument, maturity, trade date and timestamp all known;
    holidays dropped. Price and quantity may still be NULL.
    """
    # The patterns admit exactly the texts that parse. Testing the parsed columns instead would make
    # Spark evaluate every parsing expression twice.
    complete = trade_file_rows(raw).where(F.col("product_name").isNotNull() & F.col("maturity_text").rlike(MATURITY_TEXT)
                                          & F.col("date_text").rlike(TRADE_DATE_TEXT) & F.col("time_text").rlike(CLOCK_TEXT))
    parsed = parse_ticks(complete, keep)
    days = holidays.select(F.col("holiday_date").alias("_holiday")).distinct()
    return parsed.join(F.broadcast(days), F.col("trade_date") == F.col("_holiday"), "left_anti")


def usable_groups(raw: DataFrame, holidays: DataFrame, by: list[Column], aggs: list[Column]) -> DataFrame:
    """Aggregates of the usable ticks per contract-day and ``by``, with dates typed once a group instead of once a tick.

    ``by`` and ``aggs`` are named columns over the raw ones, with ``price`` and ``quantity`` typed. A
    contract-day whose dates are spelled in several ways has a group for each, to be merged by the caller.
    """
    texts = ["product_name", "maturity_text", "date_text"]
    timed = trade_file_rows(raw).where(F.col("product_name").isNotNull() & F.col("time_text").rlike(CLOCK_TEXT))
    typed = timed.withColumns({"price": F.col("price").cast("double"), "quantity": F.col("quantity").cast("int")})
    groups = typed.groupBy(*texts, *by).agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    others = [c for c in groups.columns if c not in [*texts, "_rows"]]
    # Conditions on the texts alone would be moved before the grouping and tested for every tick.
    of_group = lambda value: F.when(F.col("_rows") > 0, value)
    dated = groups.select(F.col("product_name").alias("instrument"), of_group(maturity_date("maturity_text")).alias("maturity"),
                          of_group(trade_date("date_text")).alias("trade_date"), *others)
    return exclude_holidays(dated.where(F.col("maturity").isNotNull()), holidays)


def tick_summary(parsed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Row count and latest trade date before and after holiday removal.

    ``parsed`` is the output of ``parse_ticks`` over the trade-file rows.
    """
    stages = [("parsed", parsed), ("no_holidays", exclude_holidays(parsed, holidays))]
    out = None
    for name, df in stages:
        row = df.agg(F.count(F.lit(1)).alias("n_rows"), F.max("trade_date").alias("latest_trade_date"))
        row = row.select(F.lit(name).alias("stage"), "n_rows", "latest_trade_date")
        out = row if out is None else out.unionByName(row)
    return out


def malformed_rows(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trade-file rows with at least one problem, raw fields kept, one flag per problem.

    ``bad_instrument`` compares the ticker text exactly against the listed
    instruments (a small lookup table, broadcast).
    """
    listed = instruments.select(F.col("instrument").alias("_listed")).distinct()
    rows = trade_file_rows(raw)
    d = trade_date("date_text")
    flagged = (rows.join(F.broadcast(listed), F.col("product_name") == F.col("_listed"), "left")
               .select(
                   "source_file", "product_name", "maturity_text", "date_text", "time_text",
                   F.col("price").cast("double").alias("price"), F.col("quantity").cast("int").alias("quantity"),
                   F.col("_listed").isNull().alias("bad_instrument"),
                   maturity_date("maturity_text").isNull().alias("bad_maturity"),
                   d.isNull().alias("bad_date"),
                   tick_timestamp(d, "time_text").isNull().alias("bad_time"),
                   F.col("price").isNull().alias("null_price"),
                   F.col("quantity").isNull().alias("null_quantity")))
    flags = ["bad_instrument", "bad_maturity", "bad_date", "bad_time", "null_price", "null_quantity"]
    any_flag = F.col(flags[0])
    for f in flags[1:]:
        any_flag = any_flag | F.col(f)
    return flagged.where(any_flag)


def repair_rows(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each distinct trade-file row with its raw fields, the typed ones, ``readable`` and ``repaired``.

    A ticker stands for the listed instrument that it equals, or else for the
    first that it equals when case and surrounding white space are ignored.
    Maturities may also read ``yyyy-mm-dd``, and times may lack milliseconds.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    listed = instruments.groupBy(plain("instrument").alias("_plain")).agg(F.array_sort(F.collect_set("instrument")).alias("_listed"))
    rows = trade_file_rows(raw).distinct().join(F.broadcast(listed), plain("product_name") == F.col("_plain"), "left")
    ticker = F.when(F.array_contains("_listed", F.col("product_name")), F.col("product_name")).otherwise(F.get("_listed", F.lit(0)))
    iso, short = F.col("maturity_text").rlike(r"^\d+-\d+-\d+\z"), F.length("time_text") == 8
    typed = (rows.withColumn("instrument", ticker)
             .withColumn("maturity", F.when(iso, trade_date(F.translate("maturity_text", "-", ":"))).otherwise(maturity_date("maturity_text")))
             .withColumn("trade_date", trade_date("date_text"))
             .withColumn("ts", tick_timestamp("trade_date", F.when(short, F.concat("time_text", F.lit(".000"))).otherwise(F.col("time_text")))))
    found = F.col("instrument").isNotNull() & F.col("maturity").isNotNull() & F.col("trade_date").isNotNull() & F.col("ts").isNotNull()
    return (typed.withColumn("readable", found)
            .withColumn("repaired", found & ((F.col("instrument") != F.col("product_name")) | iso | short))
            .withColumn("price", F.col("price").cast("double")).withColumn("quantity", F.col("quantity").cast("int"))
            .drop("_plain", "_listed"))


# DuckDB form of the usable-tick rules, shared by the oracle queries of the
# tick and bar tables: the same parse, NULL on anything malformed, holidays dropped.
PARSED_TICKS_SQL = r"""
parsed AS (
  SELECT *,
         product_name AS instrument,
         CASE WHEN regexp_full_match(maturity_text, '\d{1,2}/\d{1,2}/\d{4}')
              THEN try_cast(split_part(maturity_text, '/', 3) || '-' || lpad(split_part(maturity_text, '/', 1), 2, '0')
                            || '-' || lpad(split_part(maturity_text, '/', 2), 2, '0') AS DATE) END AS maturity,
         CASE WHEN regexp_full_match(date_text, '\d{4}:\d{1,2}:\d{1,2}')
              THEN try_cast(split_part(date_text, ':', 1) || '-' || lpad(split_part(date_text, ':', 2), 2, '0')
                            || '-' || lpad(split_part(date_text, ':', 3), 2, '0') AS DATE) END AS trade_date,
         CASE WHEN length(time_text) >= 4 AND regexp_full_match(left(time_text, length(time_text) - 4), '\d{2}:\d{2}:\d{2}')
              THEN left(time_text, length(time_text) - 4) END AS clock
  FROM trades WHERE contains(source_file, 'Trades')
),
typed AS (
  SELECT *,
         CASE WHEN trade_date IS NOT NULL AND clock IS NOT NULL
              AND CAST(left(clock, 2) AS INT) < 24 AND CAST(substr(clock, 4, 2) AS INT) < 60
              AND CAST(substr(clock, 7, 2) AS INT) < 60
              THEN CAST(trade_date AS TIMESTAMP) + to_seconds(CAST(left(clock, 2) AS INT) * 3600
                   + CAST(substr(clock, 4, 2) AS INT) * 60 + CAST(substr(clock, 7, 2) AS INT)) END AS ts
  FROM parsed
)"""

USABLE_TICKS_SQL = PARSED_TICKS_SQL + r""",
ticks AS (
  SELECT instrument, maturity, trade_date, ts, price, quantity, source_file FROM typed
  WHERE instrument IS NOT NULL AND maturity IS NOT NULL AND trade_date IS NOT NULL AND ts IS NOT NULL
    AND trade_date NOT IN (SELECT holiday_date FROM holidays)
)"""

EXCLUDE_HOLIDAYS_SQL = "WITH " + PARSED_TICKS_SQL + """
SELECT instrument, maturity, trade_date, ts, price, quantity FROM typed
WHERE trade_date IS NOT NULL AND trade_date NOT IN (SELECT holiday_date FROM holidays)
"""

TICK_SUMMARY_SQL = "WITH " + PARSED_TICKS_SQL + """
SELECT 'parsed' AS stage, count(*) AS n_rows, max(trade_date) AS latest_trade_date FROM typed
UNION ALL
SELECT 'no_holidays', count(*), max(trade_date) FROM typed
WHERE trade_date IS NOT NULL AND trade_date NOT IN (SELECT holiday_date FROM holidays)
"""

MALFORMED_ROWS_SQL = "WITH " + PARSED_TICKS_SQL + """,
flagged AS (
  SELECT source_file, product_name, maturity_text, date_text, time_text, price, quantity,
         product_name IS NULL OR product_name NOT IN (SELECT instrument FROM instruments) AS bad_instrument,
         maturity IS NULL AS bad_maturity,
         trade_date IS NULL AS bad_date,
         ts IS NULL AS bad_time,
         price IS NULL AS null_price,
         quantity IS NULL AS null_quantity
  FROM typed
)
SELECT * FROM flagged
WHERE bad_instrument OR bad_maturity OR bad_date OR bad_time OR null_price OR null_quantity
"""
