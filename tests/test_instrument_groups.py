"""Groups of instruments that share a volume curve."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickstats.operators.additive import ModelSpec, fit_additive
from tickstats.operators.grouping import joint_errors, regroup, response_cells
from tickstats.plans import features, forecast
from tickstats.plans.instrument_groups import forecast_by_instrument_groups

SPEC = ModelSpec("curve", "y", ("x",), ("unit",))


@pytest.fixture(scope="module")
def curves(spark):
    """Made-up units a to f: every second one follows a wave, the others its mirror image, each at its own level."""
    rng = np.random.default_rng(5)
    rows = [(unit, int(x), float(k + (-1) ** k * np.sin(x / 8) + rng.normal(0, 0.1))) for k, unit in enumerate("abcdef") for x in rng.integers(0, 50, 120)]
    return spark.createDataFrame(rows + [("a", None, 1.0), ("b", 3, None)], "unit string, x int, y double").persist()


def test_units_of_one_curve_find_each_other(curves):
    groups = regroup(curves, SPEC, "unit", dict(zip("abcdef", "112233")), 3)
    assert len(groups) == 3 and frozenset().union(*groups) == set("abcdef")
    assert all(g <= set("ace") or g <= set("bdf") for g in groups)


def test_cells_give_the_error_of_the_rows(curves):
    cells = response_cells(curves, SPEC, "unit")
    for group in ("ab", "ace", "f"):
        rows = fit_additive(curves.where(F.col("unit").isin(*group)), SPEC).groups["All"]
        assert np.isclose(joint_errors(cells, SPEC, "unit", [frozenset(group)])[frozenset(group)], rows.rss, rtol=1e-6)


def test_no_single_move_saves_much(spark):
    folder = data_dir("sf0.001")
    found = forecast_by_instrument_groups(spark, folder).toPandas()
    split = features.chronological_split(spark, folder).where("part = 'train'").select("instrument", "maturity", "trade_date")
    rows = forecast.FeatureInputs(spark, folder).model_rows.join(split, ["instrument", "maturity", "trade_date"])
    listed = rows.where(F.col("instrument").isin(*found["instrument"]))
    spec, cells = forecast.MODELS["2"], response_cells(listed, forecast.MODELS["2"], "instrument")
    groups = [frozenset(g) for _, g in found.groupby("group_name")["instrument"]]
    markets = [frozenset(g) for _, g in found.groupby("market")["instrument"]]
    assert len(groups) <= 6 and (found.groupby("group_name")["instrument"].min() == sorted(found["group_name"].unique())).all()
    others = [*groups, *([frozenset()] if len(groups) < 6 else [])]
    moves = [(a, b, u) for a in groups for b in others if a != b for u in a]
    error = joint_errors(cells, spec, "instrument", {*groups, *markets, *(a - {u} for a, _, u in moves), *(b | {u} for _, b, u in moves)})
    whole = sum(error[g] for g in groups)
    assert whole <= sum(error[m] for m in markets)
    assert max(error[a] + error[b] - error[a - {u}] - error[b | {u}] for a, b, u in moves) <= 0.001 * whole
    tested = found[found["n_test"] > 0]
    assert len(tested) and tested[["market_mae", "group_mae"]].notna().all(axis=None)
