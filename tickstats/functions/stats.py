"""Statistical column expressions evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varies(value: Column | str, beside: Column | str | None = None) -> Column:
    """Whether a column has two different values in a group, of the rows where ``beside`` is known too.

    Spread computed from sums won't do: merging the partial sums of several
    partitions can leave a constant column with a tiny spread.
    """
    v = _col(value) if beside is None else F.when(_col(beside).isNotNull(), _col(value))
    return F.coalesce(F.min(v) < F.max(v), F.lit(False))


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over rows where both sides are non-NULL.

    NULL with fewer than two pairs or a constant side, and exactly 1 or -1 for
    two pairs, where floating sums may miss that by an ulp.
    """
    yc, xc = _col(y), _col(x)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    return F.when(varies(yc, xc) & varies(xc, yc), F.when(F.regr_count(yc, xc) == 2, F.signum(F.regr_sxy(yc, xc))).otherwise(r))


def pearson_sql(y: str, x: str) -> str:
    """DuckDB form of ``pearson``."""
    spread = lambda v, beside: f"min({v}) FILTER (WHERE {beside} IS NOT NULL) < max({v}) FILTER (WHERE {beside} IS NOT NULL)"
    return (f"(CASE WHEN {spread(y, x)} AND {spread(x, y)} THEN CASE WHEN regr_count({y}, {x}) = 2 THEN sign(regr_sxy({y}, {x})) "
            f"ELSE regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0) END END)")


def regularized_beta(x: Column, a: Column | float, b: Column | float) -> Column:
    """The regularized incomplete beta function ``I_x(a, b)``.

    Evaluated by the Apache Commons Math implementation bundled with Spark,
    so no Python runs per row. NULL where any argument is NULL.
    """
    a_c = a if isinstance(a, Column) else F.lit(float(a))
    b_c = b if isinstance(b, Column) else F.lit(float(b))
    value = F.try_reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                          x.cast("double"), a_c.cast("double"), b_c.cast("double"))
    return F.when(x.isNotNull() & a_c.isNotNull() & b_c.isNotNull(), value.cast("double"))


def slope_test_pvalue(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Two-sided p-value of the t-test of zero slope in a simple regression.

    With ``df = n - 2`` and ``x = SSE / syy = 1 - r^2`` the p-value is
    ``I_x(df/2, 1/2)``. NULL with fewer than three points or no spread in
    either variable.
    """
    valid = (n >= 3) & (sxx > 0) & (syy > 0)
    r2 = (sxy * sxy) / (sxx * syy)
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - r2))
    df = (n - 2).cast("double")
    return F.when(valid, regularized_beta(x, df / 2.0, 0.5))


def slope_test_pvalue_less(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """One-sided p-value against a negative slope: ``P(T <= t)``."""
    p_two = slope_test_pvalue(n, sxx, syy, sxy)
    return F.when(sxy < 0, p_two / 2.0).otherwise(F.lit(1.0) - p_two / 2.0)


# Prices are scaled to integers of 1e-8 for the exact moments behind rounded
# deviations: enough for every tick grid down to 1/128 of a point.
PRICE_SCALE = 10 ** 8


def price_units(price: Column | str) -> Column:
    """The price as an exact integer number of 1e-8 units, halves rounded away from zero.

    Up to 2**51 units, adding a half to a double is exact, which is faster than rounding by decimals.
    """
    units = _col(price) * float(PRICE_SCALE)
    near = (F.signum(units) * F.floor(F.abs(units) + 0.5)).cast("bigint").cast("decimal(38,0)")
    return F.when(F.abs(units).between(1.0, 2.0 ** 51), near).otherwise(F.round(units).try_cast("decimal(38,0)"))


def exact_moment_aggs(price: Column | str = "price", prefix: str = "price") -> list[Column]:
    """``count``, exact sum and exact sum of squares of the scaled price.

    The sums are 38-digit decimals, so moments of hours merge into days exactly.
    At a price of 20,000 they hold ten trillion ticks a group.
    """
    u = price_units(price)
    return [F.count(_col(price)).alias(f"{prefix}_n"),
            F.try_sum(u).alias(f"{prefix}_s1"),
            F.try_sum(F.try_multiply(u, u)).alias(f"{prefix}_s2")]


def merge_moment_aggs(prefix: str = "price") -> list[Column]:
    """Merge partial moments: counts and exact sums add up."""
    return [F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
            F.try_sum(f"{prefix}_s1").alias(f"{prefix}_s1"),
            F.try_sum(f"{prefix}_s2").alias(f"{prefix}_s2")]


def rounded_sd_from_moments(n: Column, s1: Column, s2: Column, digits: int = 3) -> Column:
    """Sample deviation rounded half away from zero to ``digits`` places, decided exactly.

    Squares are taken around the whole part ``m`` of the mean, which keeps every
    number below the sum of squares: with ``r = s1 - n * m`` and
    ``c = sum((u - m)^2)``, the centred sum of squares is ``c - r^2 / n``. The
    floating value picks the candidate ``k / 10^digits``; whether the true value
    reaches the tie ``(k + 1/2) / 10^digits`` is then tested on integers, so a
    deviation of exactly 0.0125 becomes 0.013 in groups of any size. NULL with
    fewer than two values: not by a condition around it all, inside which Spark
    would compute shared parts such as ``m`` again at each use.
    """
    count = F.nullif(n, F.lit(0)).cast("decimal(38,0)")
    m = F.call_function("div", s1, count).cast("decimal(38,0)")
    r = s1 - count * m
    c = s2 - F.try_multiply(m, s1 + r)
    centred = c.cast("double") - r.cast("double") * r.cast("double") / n
    step = 10 ** digits
    k = F.floor(F.sqrt(F.greatest(F.lit(0.0), centred) / F.nullif(n - 1, F.lit(0))) / float(PRICE_SCALE) * float(step))
    # The tie in price units: (k + 1/2) / step * PRICE_SCALE.
    tie = ((k * 2 + 1) * (PRICE_SCALE // (2 * step))).cast("decimal(38,0)")
    above = c - F.try_multiply(F.try_multiply(tie, tie), count - 1)
    up = above >= F.call_function("div", r * r + count - 1, count)
    return (k + up.cast("int")) / float(step)


def rounded_sd_sql(n: str, s1: str, s2: str, digits: int = 3) -> str:
    """DuckDB form of ``rounded_sd_from_moments`` over HUGEINT moments."""
    step = 10 ** digits
    half = PRICE_SCALE // (2 * step)
    sd = f"(sqrt(CAST({n} * {s2} - {s1} * {s1} AS DOUBLE) / ({n} * ({n} - 1.0))) / {PRICE_SCALE}.0)"
    k = f"CAST(floor({sd} * {step}) AS HUGEINT)"
    t = f"((2 * {k} + 1) * {half})"
    up = f"(CAST({n} AS HUGEINT) * {s2} - {s1} * {s1} >= {t} * {t} * (CAST({n} AS HUGEINT) * ({n} - 1)))"
    return f"(CASE WHEN {n} >= 2 THEN ({k} + CASE WHEN {up} THEN 1 ELSE 0 END) / {step}.0 END)"


def moments_sql(price: str = "price") -> str:
    """DuckDB aggregate list giving ``n, s1, s2`` of the scaled price."""
    u = f"CAST(round({price} * {PRICE_SCALE}.0) AS HUGEINT)"
    return f"count({price}) AS n, sum({u}) AS s1, sum({u} * {u}) AS s2"


def slope_pvalue_sql(n: str, sxx: str, syy: str, sxy: str) -> str:
    """DuckDB form of ``slope_test_pvalue`` using the finite series for whole-number
    degrees of freedom (Abramowitz and Stegun 26.7.3-4)."""
    x = f"greatest(0.0, least(1.0, 1.0 - ({sxy}) * ({sxy}) / (({sxx}) * ({syy}))))"
    df = f"CAST(({n}) - 2 AS BIGINT)"
    even = (f"1.0 - sqrt(1.0 - {x}) * list_sum([exp(lgamma(2 * j + 1) - 2 * lgamma(j + 1) - j * ln(4.0))"
            f" * pow({x}, j) FOR j IN range(0, {df} // 2)])")
    odd = (f"1.0 - 2.0 / pi() * (acos(sqrt({x})) + sqrt(1.0 - {x}) * sqrt({x}) * coalesce(list_sum("
           f"[exp(j * ln(4.0) + 2 * lgamma(j + 1) - lgamma(2 * j + 2)) * pow({x}, j)"
           f" FOR j IN range(0, ({df} - 1) // 2)]), 0.0))")
    return (f"(CASE WHEN ({n}) >= 3 AND ({sxx}) > 0 AND ({syy}) > 0 THEN "
            f"CASE WHEN {df} % 2 = 0 THEN {even} ELSE {odd} END END)")
