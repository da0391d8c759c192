"""Column expressions that type the text fields of trade capture files.

All of them are native Spark expressions, so parsing stays inside whole-stage
code generation. A malformed field becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted texts of the raw fields. Each pattern admits only dates and times that exist, so a row
# filter can test the text alone and leave the parsing to the rows that pass. They end in \z, as $ would let a
# line break follow.
_MONTH_DAY = (r"(?:(?:0?[13578]|1[02]){0}(?:0?[1-9]|[12]\d|3[01])|(?:0?[469]|11){0}(?:0?[1-9]|[12]\d|30)"
              r"|0?2{0}(?:0?[1-9]|1\d|2[0-8]))")
_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
MATURITY_TEXT = rf"^(?:{_MONTH_DAY.format('/')}/\d{{4}}|0?2/29/{_LEAP_YEAR})\z"         # month/day/year, e.g. 9/16/2016
TRADE_DATE_TEXT = rf"^(?:\d{{4}}:{_MONTH_DAY.format(':')}|{_LEAP_YEAR}:0?2:29)\z"       # year:month:day, e.g. 2016:05:02
CLOCK_TEXT = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?s:.{4})\z"                          # HH:MM:SS and four more characters


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def maturity_date(text: Column | str) -> Column:
    """Contract expiry written ``month/day/year``; NULL unless it is a real date."""
    t = _col(text)
    m = F.substring_index(t, "/", 1).cast("int")
    d = F.substring_index(F.substring_index(t, "/", 2), "/", -1).cast("int")
    y = F.substring_index(t, "/", -1).cast("int")
    return F.when(t.rlike(MATURITY_TEXT), F.make_date(y, m, d))


def trade_date(text: Column | str) -> Column:
    """Trade date written ``year:month:day``; NULL unless it is a real date."""
    t = _col(text)
    y = F.substring_index(t, ":", 1).cast("int")
    m = F.substring_index(F.substring_index(t, ":", 2), ":", -1).cast("int")
    d = F.substring_index(t, ":", -1).cast("int")
    return F.when(t.rlike(TRADE_DATE_TEXT), F.make_date(y, m, d))


def tick_timestamp(date: Column | str, time_text: Column | str) -> Column:
    """Trade date plus the clock time, as a zone-less timestamp.

    The text must read ``HH:MM:SS`` with a valid hour, minute and second, and
    four more characters (separator and milliseconds), which are cut off;
    anything else, or a NULL date, gives NULL. Truncation never rounds.
    """
    d, t = _col(date), _col(time_text)
    part = lambda at: F.substring(t, at, 2).cast("int")
    return F.when(t.rlike(CLOCK_TEXT), d.cast("timestamp_ntz")
                  + F.make_dt_interval(F.lit(0), part(1), part(4), part(7).cast("decimal(18,6)")))
