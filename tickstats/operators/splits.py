"""Splitting feature rows into training, test and reserve sets.

Exact-size selections ("the first k rows in this order") are computed without
a global sort on one partition: rows carry a coarse bucket that leads the
order (a trade date, or the top bits of a seeded hash), bucket counts are a
small table whose running sums locate the bucket holding row k, and only rows
of that bucket are ranked, within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats import KEY

HASH_BUCKET_BITS = 10   # 1024 hash buckets: one small count table, buckets of m/1024 rows


def first_k(df: DataFrame, k: int, bucket: Column, order: list[Column], flag: str = "selected") -> DataFrame:
    """Mark the first ``k`` rows in the order ``(bucket, *order)`` with ``flag`` true.

    ``bucket`` must lead the order and take few distinct values; ``order``
    must make the order total within a bucket.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = sorted((r["_bucket"], r["n"]) for r in tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"))
                    .collect())
    before, boundary, remaining = 0, None, 0
    for b, n in counts:
        if before + n >= k:
            boundary, remaining = b, k - before
            break
        before += n
    if k <= 0:
        return tagged.withColumn(flag, F.lit(False)).drop("_bucket")
    if boundary is None:
        return tagged.withColumn(flag, F.lit(True)).drop("_bucket")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    at_edge = tagged.where(F.col("_bucket") == F.lit(boundary)).withColumn(flag, rank <= remaining)
    rest = tagged.where((F.col("_bucket") != F.lit(boundary)) | F.col("_bucket").isNull()) \
        .withColumn(flag, F.col("_bucket") < F.lit(boundary))
    return at_edge.unionByName(rest).drop("_bucket")


def seeded_hash(seed: int, keys: list[str]) -> Column:
    """A 64-bit hash of the row key and the seed: the same rows for the same seed on any partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def hash_sample(df: DataFrame, k: int, seed: int, keys: list[str] = KEY, flag: str = "selected") -> DataFrame:
    """Mark exactly ``k`` rows chosen uniformly without replacement, reproducible from ``seed``."""
    h = seeded_hash(seed, keys)
    bucket = F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS)
    return first_k(df.withColumn("_h", h), k, bucket, [F.col("_h")] + [F.col(c) for c in keys], flag).drop("_h")


def chronological_cutoff(rows: DataFrame) -> tuple[object, int]:
    """The trade date of row ``floor(n/2)`` in date order, and n.

    Per-date counts form a table bounded by the calendar; their running sum
    gives the cutoff. Only the date and the count reach the driver.
    """
    per_date = rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_date.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy()))
    target = F.floor(F.col("total") / 2)
    row = (running.where((F.col("cum") >= target) & (target >= 1))
           .agg(F.min("trade_date").alias("cutoff"), F.max("total").alias("total")).first())
    total = running.agg(F.sum("n")).first()[0] or 0
    return row["cutoff"], int(total)


def chronological_split(rows: DataFrame) -> tuple[DataFrame, object]:
    """Add ``part`` ('train' up to and including the cutoff date, else 'later') and ``cutoff``."""
    cutoff, _ = chronological_cutoff(rows)
    c = F.lit(cutoff).cast("date")
    return (rows.withColumn("part", F.when(F.col("trade_date") <= c, "train").otherwise("later"))
            .withColumn("cutoff", c)), cutoff


def holdout(later: DataFrame, seed: int, frac_den: int = 2) -> DataFrame:
    """Mark ``test``: exactly floor(m / frac_den) of the later rows, seeded."""
    m = later.count()
    return hash_sample(later, m // frac_den, seed, flag="test")


def quarter_split(rows: DataFrame, seed: int) -> DataFrame:
    """Cut at row floor(n/2) in (trade_date, instrument, maturity) order into 'early' and 'late',
    then halve each at random: early into 'train' and 'test', late into 'future' and 'unused'."""
    n = rows.count()
    halves = first_k(rows, n // 2, F.col("trade_date"), [F.col("instrument"), F.col("maturity")], "_early")
    halves = halves.withColumn("half", F.when(F.col("_early"), "early").otherwise("late")).drop("_early")
    early = halves.where(F.col("half") == "early")
    late = halves.where(F.col("half") == "late")
    e, l_ = early.count(), late.count()
    early = hash_sample(early, e // 2, seed, flag="_pick").withColumn(
        "part", F.when(F.col("_pick"), "train").otherwise("test"))
    late = hash_sample(late, l_ // 2, seed + 1, flag="_pick").withColumn(
        "part", F.when(F.col("_pick"), "future").otherwise("unused"))
    return early.unionByName(late).drop("_pick")
