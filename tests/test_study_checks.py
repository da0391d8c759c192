"""Active stretches, repaired ticks, chance flags of the trend test, and the models' new terms."""

import datetime as dt

import numpy as np
from tests.conftest import data_dir
from pyspark.sql import functions as F

from tickstats.operators.additive import ModelSpec, fit_additive, score
from tickstats.operators.ticks import repair_rows
from tickstats.plans import forecast


def plain_stretch(y):
    """Every run, tried in turn."""
    best, found = np.inf, None
    for start in range(len(y)):
        for end in range(len(y), start, -1):
            inside, outside = y[start:end], np.concatenate([y[:start], y[end:]])
            if len(outside) and inside.mean() > outside.mean() + 1e-12:
                error = ((inside - inside.mean()) ** 2).sum() + ((outside - outside.mean()) ** 2).sum()
                if error < best - 1e-9:
                    best, found = error, (start, end)
    return found


def test_repaired_ticks(spark):
    """Rows made up for the test: one repeated, one misspelt with odd forms, one without a known ticker."""
    good = ("Trades_a", "ES", "9/16/2016", "2016:05:02", "09:30:00.123", 1.0, 1)
    odd = ("Trades_a", " es\t", "2016-9-16", "2016:5:2", "09:30:00", None, None)
    bad = ("Trades_a", "??", "9/16/2016", "2016:05:02", "09:30:00.123", 1.0, 1)
    raw = spark.createDataFrame([good, good, odd, bad], "source_file string, product_name string, maturity_text string, "
                                "date_text string, time_text string, price double, quantity int")
    rows = {r.product_name: r for r in repair_rows(raw, spark.createDataFrame([("ES",), ("es2",)], "instrument string")).collect()}
    assert len(rows) == 3 and not rows["??"].readable
    assert rows["ES"].readable and not rows["ES"].repaired
    fixed = rows[" es\t"]
    assert (fixed.instrument, fixed.maturity, fixed.ts, fixed.repaired) == ("ES", dt.date(2016, 9, 16), dt.datetime(2016, 5, 2, 9, 30), True)


def test_linear_term_leaves_residuals_free_of_every_covariate(spark):
    trial = spark.read.parquet(data_dir("sf0.01") + "/spline_trial.parquet")
    rows = forecast.fit_linear_term_model(spark, data_dir("sf0.01")).join(trial, "obs_id").toPandas()
    residual = rows.y - rows.fitted
    for x in (1, rows.x1, rows.x2, rows.x3):
        assert abs((residual * x).sum()) < 1e-6 * len(rows)
    planted = 3 * rows.x1 ** 2
    assert np.sqrt(((rows.effect_x1 - planted + planted.mean()) ** 2).mean()) < 0.5


def test_covariate_of_one_value_has_no_smooth(spark):
    rows = spark.range(60).select((F.col("id") % 20).cast("double").alias("x"), F.lit(3.0).alias("fixed"), F.lit("a").alias("f"))
    rows = rows.withColumn("y", F.col("x") * 2)
    fit = fit_additive(rows, ModelSpec("m", "y", ("x", "fixed"), ("f",)))
    assert list(fit.groups["All"].layout.knots) == ["x"]
    assert score(fit, rows, ["y"]).where(F.abs(F.col("y") - F.col("predicted")) > 0.01).count() == 0
