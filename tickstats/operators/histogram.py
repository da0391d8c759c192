"""Equal-width histograms per group, every bin listed.

Bounds come from one aggregation per group; each value's bin is a column
expression, ``least(bins, 1 + floor((v - lo) * bins / (hi - lo)))``, so the
maximum falls in the last bin. Empty bins are produced from the bounds
table by ``explode(sequence(1, bins))`` and joined to the counts, both tables
being bounded by groups times bins. A group whose values are all equal gets a
single bin 1 with ``lo = hi``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, groups: list[str], bins: int = 10) -> DataFrame:
    """``groups..., bin, lo, hi, n`` over the non-NULL values of ``value``."""
    if not groups:
        return _histogram_all(df, value, bins)
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    bounds = vals.groupBy(*groups).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    flat = F.col("_hi") == F.col("_lo")
    binned = (vals.join(F.broadcast(bounds), groups)
              .withColumn("bin", F.when(flat, F.lit(1)).otherwise(
                  F.least(F.lit(bins), (F.floor((F.col("_v") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1)
                          .cast("int"))))
              .groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select(*groups, "_lo", "_hi",
                         F.explode(F.when(flat, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
                         .alias("bin"))
    grid = grid.select(*groups, "bin",
                       F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                       F.when(flat, F.col("_hi")).otherwise(
                           F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width))
                       .alias("hi"))
    return (grid.join(binned, groups + ["bin"], "left")
            .select(*groups, F.col("bin").cast("int").alias("bin"), "lo", "hi",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _histogram_all(df: DataFrame, value: str, bins: int) -> DataFrame:
    """One histogram over all rows: the two bounds are scalars, the bins a keyed join."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    b = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    spark = df.sparkSession
    if b["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = float(b["lo"]), float(b["hi"])
    if lo == hi:
        return vals.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.col("n").cast("bigint"))
    width = (hi - lo) / bins
    binned = (vals.select(F.least(F.lit(bins), (F.floor((F.col("_v") - lo) * bins / (hi - lo)) + 1).cast("int"))
                          .alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select("bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("lo"),
                       F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * width).alias("hi"))
    return (grid.join(binned, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def histogram_sql(source: str, value: str, groups: list[str], bins: int = 10) -> str:
    """DuckDB form of ``histogram`` over the rows of ``source`` (a table or CTE name)."""
    g = ", ".join(groups)
    gsel = (g + ", ") if groups else ""
    on = " AND ".join(f"b.{c} = x.{c}" for c in groups) or "TRUE"
    on2 = " AND ".join(f"grid.{c} = cnt.{c}" for c in groups)
    on2 = (on2 + " AND ") if on2 else ""
    return f"""
vals AS (SELECT {gsel}CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL),
b AS (SELECT {gsel}min(v) AS lo_, max(v) AS hi_ FROM vals {"GROUP BY " + g if groups else ""}),
cnt AS (SELECT {", ".join("x." + c for c in groups) + ", " if groups else ""}
          CASE WHEN b.hi_ = b.lo_ THEN 1 ELSE CAST(least({bins}, floor((x.v - b.lo_) * {bins} / (b.hi_ - b.lo_)) + 1) AS INT) END AS bin,
          count(*) AS n
        FROM vals x JOIN b ON {on} GROUP BY ALL),
grid AS (SELECT {", ".join("b." + c for c in groups) + ", " if groups else ""} CAST(r.bin AS INT) AS bin,
           CASE WHEN b.hi_ = b.lo_ THEN b.lo_ ELSE b.lo_ + (r.bin - 1) * ((b.hi_ - b.lo_) / {bins}) END AS lo,
           CASE WHEN b.hi_ = b.lo_ THEN b.hi_ WHEN r.bin = {bins} THEN b.hi_
                ELSE b.lo_ + r.bin * ((b.hi_ - b.lo_) / {bins}) END AS hi
         FROM b, LATERAL (SELECT unnest(CASE WHEN b.hi_ = b.lo_ THEN [1] ELSE range(1, {bins} + 1) END) AS bin) r)
SELECT {", ".join("grid." + c for c in groups) + ", " if groups else ""}grid.bin, grid.lo, grid.hi,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN cnt ON {on2} grid.bin = cnt.bin"""
