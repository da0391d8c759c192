"""Restartable ingest, stored-bar upserts and k-means."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from tickstats.plans import clusters as K
from tickstats.plans import ingest as I
from tickstats.operators.numbering import numbered
from tickstats.plans.common import open_views


def _raw(spark, scale="sf0.001"):
    d = data_dir(scale)
    return d, spark.read.parquet(os.path.join(d, "trades.parquet")), spark.read.parquet(os.path.join(d, "holidays.parquet"))


def test_resume_after_stops_equals_one_run(spark):
    d, raw, _ = _raw(spark)
    out = tempfile.mkdtemp(prefix="resume-")
    I.incremental_ingest(raw, out, max_files=1)
    I.incremental_ingest(raw, out, max_files=7)
    final = I.incremental_ingest(raw, out)
    assert_same(final, I.RESUME_TICK_INGEST_SQL, d)
    # A further restart finds every file committed and adds nothing.
    again = I.incremental_ingest(raw, out)
    assert again.count() == final.count()
    assert len(os.listdir(os.path.join(out, "snapshot"))) == 3


def test_refresh_in_batches_equals_single_computation(spark):
    d, raw, hol = _raw(spark)
    out = tempfile.mkdtemp(prefix="refresh-")
    I.merge_new_files(raw, hol, out, max_files=20)
    I.merge_new_files(raw, hol, out, max_files=1)
    final = I.merge_new_files(raw, hol, out)
    assert_same(final, I.REFRESH_DAILY_BARS_SQL, d)


def test_ingest_snapshot_and_scan(spark):
    d, _, _ = _raw(spark)
    out = tempfile.mkdtemp(prefix="ingest-")
    assert_same(I.ingest_tick_files(spark, d, out), I.INGEST_TICK_FILES_SQL, d)
    report = spark.read.json(os.path.join(out, "report")).first()
    assert report["n_rows"] > 0 and report["unparsed_trade_date"] >= 0
    assert_same(I.scan_trade_files(spark, d), I.SCAN_TRADE_FILES_SQL, d)
    assert I.scan_trade_files(spark, d, skip=8).agg(F.min("position")).first()[0] == 1


def test_run_without_new_files_leaves_old_rows_alone(spark):
    _, raw, hol = _raw(spark)
    for run in (lambda rows, out: I.incremental_ingest(rows, out), lambda rows, out: I.merge_new_files(rows, hol, out)):
        out = tempfile.mkdtemp(prefix="skip-")
        stored = run(raw, out).count()
        last = raw.where("source_file LIKE 'Trades%'").agg(F.max("received_at")).first()[0]
        renamed = raw.where(F.col("received_at") < last).withColumn("source_file", F.concat(F.lit("Again_"), "source_file"))
        assert run(renamed, out).count() == stored and len(os.listdir(os.path.join(out, "commits"))) > 0
        assert spark.read.json(os.path.join(out, "commits")).where("file LIKE 'Again%'").isEmpty()


def test_positions_without_one_task_for_all_rows(spark):
    rows = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    found = numbered(rows, "name").collect()
    assert [r["name"] for r in sorted(found, key=lambda r: r["position"])] == sorted(r["name"] for r in found)
    assert sorted(r["position"] for r in found) == list(range(1, 5001))


def test_stored_centres_label_alike_and_text_points_are_clustered(spark):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="centres-")
    K.cluster_numeric_features(spark, d, model_dir=out).collect()
    points = spark.read.parquet(os.path.join(d, "cluster_points.parquet"))
    assert K.assign_clusters_to(points, K.load_centres(spark, out)).exceptAll(K.assign_clusters(spark, d)).isEmpty()
    path = os.path.join(out, "points.txt")
    with open(path, "w") as text:
        text.writelines(f"{v} {v}.5 {v}\n" for v in (1, 2, 3, 21, 22, 23))
    found = K.cluster_delimited_points(spark, path).collect()
    assert {r["_c0"]: r["cluster_id"] for r in found} == {1: 0, 2: 0, 3: 0, 21: 1, 22: 1, 23: 1}


def test_views_answer_sql(spark):
    d = data_dir("sf0.001")
    assert open_views(spark, d) == ["ticks", "hourly_bars", "trading_days", "instruments"]
    both = spark.sql("SELECT (SELECT sum(quantity) FROM ticks) AS ticks, (SELECT sum(volume) FROM hourly_bars) AS bars, "
                     "(SELECT count(DISTINCT trade_date) = max(day_index) FROM trading_days) AS numbered").first()
    assert both["ticks"] == both["bars"] and both["numbered"]


def test_kmeans_golden_points(spark):
    pts = spark.createDataFrame([(i, float(v), float(v), float(v)) for i, v in enumerate([1, 2, 3, 21, 22, 23])],
                                "point_id long, c0 double, c1 double, c2 double")
    assert np.allclose(K.fit_clusters(pts, 2), [(2, 2, 2), (22, 22, 22)])
    assert np.allclose(K.settle_centres(pts, [(20.0, 0.0, 0.0), (25.0, 25.0, 25.0)]), [(2, 2, 2), (22, 22, 22)])


def test_kmeans_fit_is_a_fixed_point(spark):
    d = data_dir("sf0.01")
    centres = K.cluster_numeric_features(spark, d, model_dir=tempfile.mkdtemp(prefix="km-")).orderBy("cluster_id").collect()
    assigned = K.assign_clusters(spark, d)
    points = spark.read.parquet(os.path.join(d, "cluster_points.parquet"))
    means = (assigned.join(points, "point_id").groupBy("cluster_id")
             .agg(F.avg("c0").alias("c0"), F.avg("c1").alias("c1"), F.avg("c2").alias("c2"), F.count("*").alias("n"))
             .orderBy("cluster_id").collect())
    for c, m in zip(centres, means):
        assert np.allclose([c["c0"], c["c1"], c["c2"]], [m["c0"], m["c1"], m["c2"]], rtol=1e-6)
        assert c["n_points"] == m["n"]
    complete = points.dropna(subset=["c0", "c1", "c2"]).count()
    assert sum(c["n_points"] for c in centres) == complete == assigned.count()
