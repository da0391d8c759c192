"""Volume forecasts by groups of instruments whose volume curves are alike."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.additive import fit_additive, score
from tickstats.operators.grouping import regroup
from tickstats.operators.splits import chronological_split
from tickstats.plans.features import FeatureInputs
from tickstats.plans.forecast import MODELS, RESPONSE, ROW_COLUMNS
from tickstats.sources import tables

#: As many groups as there are markets, so that the two can be compared.
GROUPS = 6


def forecast_by_instrument_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, the error on later days of its market's model against that of the group it fits best.

    The search starts from the markets and moves instruments as long as the
    training error falls. A group is named after its first instrument. Later days
    count if both models know their weekday.
    """
    split, _ = chronological_split(FeatureInputs(spark, data_dir).model_rows.select(*ROW_COLUMNS))
    listed = tables.instruments(spark, data_dir).select("instrument").distinct()
    rows = split.join(F.broadcast(listed), "instrument", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    train, later = rows.where("part = 'train'"), rows.where("part = 'later'")
    markets = {r["instrument"]: r["market"] for r in train.select("instrument", "market").distinct().collect()}  # one entry per ticker
    groups = regroup(train, MODELS["2"], "instrument", markets, GROUPS)
    named = spark.createDataFrame([(u, markets[u], min(g)) for g in groups for u in g], "instrument string, market string, group_name string")
    known = F.broadcast(named.drop("market"))
    by_market = score(fit_additive(train, MODELS["2"]), later.join(known, "instrument"),
                      keep=["instrument", "market", "group_name", "weekday", "days_to_maturity", "day_of_month", RESPONSE], out="by_market")
    by_group = score(fit_additive(train.join(known, "instrument"), replace(MODELS["2"], group_by="group_name")), by_market,
                     keep=["instrument", RESPONSE, "by_market"], out="by_group").dropna(subset=["by_market", "by_group"])
    error = lambda model: F.avg(F.abs(F.col(RESPONSE) - F.col(model)))
    errors = by_group.groupBy("instrument").agg(F.count(F.lit(1)).alias("n_test"), error("by_market").alias("market_mae"), error("by_group").alias("group_mae"))
    return named.join(errors, "instrument", "left").select("instrument", "market", "group_name", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                                                           "market_mae", "group_mae")
