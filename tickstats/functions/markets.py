"""The fixed instrument-to-market mapping of the volume study."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market of each listed ticker; every other ticker (including NULL) is a bond future.
MARKETS = {
    "FX": ["6E", "GE"],
    "Metal": ["SI", "GC"],
    "Energy": ["CL", "NG", "RB", "HO"],
    "Index": ["ES", "NQ", "YM"],
    "Agr": ["KE", "ZC", "ZL", "ZM", "ZW"],
}
DEFAULT_MARKET = "Bond"


def market_of(instrument: Column | str, mapping: dict[str, list[str]] | None = None,
              default: str = DEFAULT_MARKET) -> Column:
    """Market of a ticker by exact text match; unknown tickers fall back to ``default``."""
    col = F.col(instrument) if isinstance(instrument, str) else instrument
    expr = None
    for market, tickers in (mapping or MARKETS).items():
        cond = col.isin(tickers)
        expr = F.when(cond, F.lit(market)) if expr is None else expr.when(cond, F.lit(market))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
