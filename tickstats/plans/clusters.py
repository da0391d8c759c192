"""Two-cluster k-means on the three numeric point features.

The fit is MLlib's distributed k-means (k-means|| initialisation, Lloyd
iterations). Several seeded starts are fitted and the lowest within-cluster sum
of squares kept. Its centres are then moved to the means of their nearest points
until they stay where they are. Centres are labelled so that cluster 0 has the
smallest ``c0`` (then ``c1``, ``c2``), and saved as a table with these labels, so a
stored fit labels new points alike.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.session import new_run_dir
from tickstats.sources import tables
from tickstats.sources.files import read_delimited

FEATURES = ("c0", "c1", "c2")


def complete_points(points: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rows with every feature known; repeated feature triples stay separate rows."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return points.where(cond)


def assemble_features(points: DataFrame, cols: tuple[str, ...] = FEATURES, out: str = "features") -> DataFrame:
    """Pack the numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(points)


def fit_clusters(points: DataFrame, k: int = 2, seeds: tuple[int, ...] = (1, 2, 3, 4, 5),
                 cols: tuple[str, ...] = FEATURES) -> list[tuple[float, ...]]:
    """The centres of the best of several seeded k-means fits, in the order of their labels."""
    data = assemble_features(complete_points(points, cols), cols).select("features").persist()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = (model, cost)
    data.unpersist()
    return settle_centres(points, [tuple(float(v) for v in c) for c in best[0].clusterCenters()], cols)


def settle_centres(points: DataFrame, centres: list[tuple[float, ...]], cols: tuple[str, ...] = FEATURES) -> list[tuple[float, ...]]:
    """Moves centres to the means of their nearest points until no mean changes by more than rounding.

    Every step lowers the sum of squares or is the last one, so it ends however
    long the fit has run. A centre without points stays.
    """
    while True:
        centres = sorted(centres)
        near = complete_points(points, cols).groupBy(_nearest(cols, centres)[0].alias("cluster_id")).agg(*(F.avg(c).alias(c) for c in cols)).collect()
        means = list(centres)
        for row in near:  # one row per centre
            means[row["cluster_id"]] = tuple(row[c] for c in cols)
        if all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for old, new in zip(centres, means) for a, b in zip(old, new)):
            return sorted(means)
        centres = means


def _distances(cols: tuple[str, ...], centres: list[tuple[float, ...]]) -> list:
    return [sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, centre)), F.lit(0.0)) for centre in centres]


def _nearest(cols: tuple[str, ...], centres: list[tuple[float, ...]]) -> tuple[Column, Column]:
    """Id of the nearest centre (ties to the lower id) and its squared distance."""
    d = _distances(cols, centres)
    best_id, best_d = F.lit(0), d[0]
    for j in range(1, len(d)):
        closer = d[j] < best_d
        best_id = F.when(closer, F.lit(j)).otherwise(best_id)
        best_d = F.when(closer, d[j]).otherwise(best_d)
    return best_id.cast("int"), best_d


def assign_clusters_to(points: DataFrame, centres: list[tuple[float, ...]], cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """The nearest centre of every complete point, and its squared distance."""
    cluster, distance = _nearest(cols, centres)
    return complete_points(points, cols).select("point_id", cluster.alias("cluster_id"), distance.alias("distance"))


def cluster_numeric_features(spark: SparkSession, data_dir: str, k: int = 2, model_dir: str | None = None) -> DataFrame:
    """Centres of the two-cluster fit with their point counts; the centres are saved for reuse (see ``load_centres``)."""
    points = tables.read_table(spark, data_dir, "cluster_points")
    centres = fit_clusters(points, k)
    counts = assign_clusters_to(points, centres).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"))
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                                  "cluster_id int, c0 double, c1 double, c2 double")
    table.coalesce(1).write.parquet(os.path.join(model_dir or new_run_dir(spark, "kmeans"), "centres"))
    return (table.join(counts, "cluster_id", "left")
            .select("cluster_id", "c0", "c1", "c2", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")))


def load_centres(spark: SparkSession, model_dir: str) -> list[tuple[float, ...]]:
    """The saved centres of a fit, in the order of their labels, for ``assign_clusters_to``."""
    return [tuple(row)[1:] for row in spark.read.parquet(os.path.join(model_dir, "centres")).orderBy("cluster_id").collect()]


def cluster_delimited_points(spark: SparkSession, path: str, k: int = 2, sep: str = " ") -> DataFrame:
    """Nearest centre of every line of a headerless text file of numbers; ``point_id`` numbers the lines within their file's splits."""
    lines = read_delimited(spark, path, sep)
    cols = tuple(c for c, kind in lines.dtypes if kind in ("int", "bigint", "double"))
    points = lines.select(F.monotonically_increasing_id().alias("point_id"), *(F.col(c).cast("double").alias(c) for c in cols))
    return assign_clusters_to(points, fit_clusters(points, k, cols=cols), cols).join(points, "point_id")


def assign_clusters(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Every complete point labelled with its nearest centre of the two-cluster fit."""
    points = tables.read_table(spark, data_dir, "cluster_points")
    return assign_clusters_to(points, fit_clusters(points, k))
