"""Power transforms of volume and their inverses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_volume(x: Column | str) -> Column:
    """Natural logarithm; NULL for values that are not positive."""
    v = _col(x)
    return F.when(v > 0, F.log(v.cast("double")))


def boxcox(x: Column | str, lam: Column | float) -> Column:
    """``(x^lam - 1) / lam``, or ``ln x`` when lam is 0; NULL for x <= 0."""
    v = _col(x).cast("double")
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    return F.when(v > 0, F.when(lam_c == 0, F.log(v))
                  .otherwise(F.expm1(lam_c * F.log(v)) / lam_c))


def inverse_boxcox(y: Column | str, lam: Column | float) -> Column:
    """Back from the Box-Cox scale: ``(1 + lam*y)^(1/lam)``, or ``exp(y)`` when lam is 0.

    NULL where ``1 + lam*y <= 0``, which no positive volume maps to.
    """
    v = _col(y)
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    base = F.lit(1.0) + lam_c * v
    return F.when(lam_c == 0, F.exp(v)).when(base > 0, F.exp(F.log(base) / lam_c))
