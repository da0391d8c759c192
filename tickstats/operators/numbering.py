"""Positions in a global order."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Adds each row's 1-based position by the ``order`` columns, which must tell rows apart.

    Rows are dealt into ranges and numbered inside their range. A range starts
    where the sizes of those before it end, so no task sees all rows, only one
    row for each range.
    """
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + own).drop("_range", "_start")
