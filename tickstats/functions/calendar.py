"""Calendar columns derived from a trade date or timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0-23."""
    return F.hour(ts)


def days_to_maturity(maturity: Column | str, date: Column | str) -> Column:
    """Calendar days from the trade date to expiry (not trading days)."""
    return F.datediff(maturity, date)


def weekday(date: Column | str) -> Column:
    """Three-letter English day name: Mon, Tue, ... Sun."""
    return F.date_format(date, "E")


def day_of_month(date: Column | str) -> Column:
    return F.dayofmonth(date)


def contract_label(instrument: Column | str, maturity: Column | str) -> Column:
    """A printable contract name such as ``ZQ 2016-08-31``."""
    return F.concat_ws(" ", F.col(instrument) if isinstance(instrument, str) else instrument,
                       F.date_format(maturity, "yyyy-MM-dd"))
