"""Maximum-likelihood Box-Cox power for a positive column.

The profile log-likelihood of the power ``L`` is
``(L - 1) * sum(ln x) - n/2 * ln(var_pop(bc(x, L)))``. It is evaluated for a
whole grid of powers in one aggregation: each row is exploded against the
grid and grouped by power, so Spark combines partial sums map-side and no row
reaches the driver. The grid runs from -5 to 5 in steps of 0.1 and is then
refined tenfold twice around the best point, ending at a resolution of 0.001.
Grids are built from integers so that every engine evaluates the same powers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.stats import varies
from tickstats.functions.transforms import boxcox

COARSE = (-50, 50, 10)      # integer grid -50..50, divided by 10: powers -5.0..5.0
REFINE = (10, (100, 1000))  # +-10 steps around the best point, at 0.01 then 0.001


def _profile(values: DataFrame, col: str, lo: int, hi: int, scale: int) -> DataFrame:
    """Log-likelihood at powers ``i / scale`` for integers i in [lo, hi]."""
    grid = values.select(F.col(col).cast("double").alias("x"),
                         F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("i"))
    lam = F.col("i") / F.lit(float(scale))
    return (grid.groupBy("i")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("x")).alias("sum_log"),
                 F.when(varies("x"), F.var_pop(boxcox("x", lam))).alias("var"))
            .select((F.col("i") / F.lit(float(scale))).alias("lambda"), "i", "n",
                    F.when(F.col("var") > 0,
                           (F.col("i") / F.lit(float(scale)) - 1) * F.col("sum_log")
                           - F.col("n") / 2.0 * F.log("var")).alias("log_likelihood")))


def fit_boxcox(df: DataFrame, col: str) -> DataFrame:
    """One row: ``lambda``, ``n``, ``log_likelihood`` over the positive values of ``col``.

    ``lambda`` is NULL when the values are constant (no unique maximizer).
    Each stage hands one scalar, the best grid index, to the next.
    """
    values = df.where(F.col(col) > 0).select(col)
    lo, hi, scale = COARSE
    best = _best(_profile(values, col, lo, hi, scale))
    if best is None:
        n = values.count()
        return df.sparkSession.createDataFrame([(None, n, None)], "lambda double, n bigint, log_likelihood double")
    steps, scales = REFINE
    for new_scale in scales:
        centre = best["i"] * (new_scale // scale)
        scale = new_scale
        best = _best(_profile(values, col, centre - steps, centre + steps, scale))
    return df.sparkSession.createDataFrame(
        [(best["i"] / float(scale), best["n"], best["log_likelihood"])],
        "lambda double, n bigint, log_likelihood double")


def _best(profile: DataFrame):
    row = (profile.where(F.col("log_likelihood").isNotNull())
           .orderBy(F.desc("log_likelihood"), F.asc("i")).limit(1).collect())
    return row[0].asDict() if row else None


def fitted_lambda(fit: DataFrame) -> float | None:
    """The scalar power of a ``fit_boxcox`` result."""
    return fit.first()["lambda"]


def boxcox_sql(table: str, col: str) -> str:
    """DuckDB form of ``fit_boxcox`` over ``table.col``, with the same three grids."""
    def stage(grid: str, scale: int) -> str:
        return f"""SELECT i, i / {scale}.0 AS "lambda", count(*) AS n,
           (i / {scale}.0 - 1) * sum(ln(x)) - count(*) / 2.0 * ln(var_pop(CASE WHEN i = 0 THEN ln(x)
                ELSE (exp(i / {scale}.0 * ln(x)) - 1) / (i / {scale}.0) END)) AS log_likelihood
        FROM v, ({grid}) g(i) GROUP BY i"""
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS x FROM {table} WHERE {col} > 0),
s1 AS ({stage("SELECT * FROM range(-50, 51)", 10)}),
b1 AS (SELECT i FROM s1 WHERE log_likelihood IS NOT NULL AND isfinite(log_likelihood) ORDER BY log_likelihood DESC, i LIMIT 1),
s2 AS ({stage("SELECT b1.i * 10 + r.range FROM b1, range(-10, 11) r", 100)}),
b2 AS (SELECT i FROM s2 WHERE log_likelihood IS NOT NULL AND isfinite(log_likelihood) ORDER BY log_likelihood DESC, i LIMIT 1),
s3 AS ({stage("SELECT b2.i * 10 + r.range FROM b2, range(-10, 11) r", 1000)})
SELECT "lambda", n, log_likelihood FROM s3 WHERE log_likelihood IS NOT NULL AND isfinite(log_likelihood)
ORDER BY log_likelihood DESC, i LIMIT 1"""
