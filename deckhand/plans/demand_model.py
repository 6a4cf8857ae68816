"""Next-week demand forecast trained on the weekly model table.

Job
---
``weekly_demand_forecast``  fit a gradient-boosted regression of next week's units on
                            the weekly demand, view and cart features; forecast the week
                            after the last week of the range.

The label of a (product key, week) row is the units sold in the following calendar
week, 0 when that week has no sales row; it is attached with an equi-join on
(product key, week + 7 days), not a row lag, so a gap week counts as zero demand.
Rows whose following week lies past the feature range have no label and are the
ones forecast.  The labelled table is checkpointed once, so the training passes and
the forecast do not rebuild the feature joins.  Training uses Spark ML (``VectorAssembler`` and ``GBTRegressor``),
which fits on the executors over the partitioned feature table; nothing is
collected to the driver.  Missing feature values are read as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.plans.forecast import WEEK_END, WEEK_START, weekly_model_table
from deckhand.session import shared_dir
from deckhand.sources import Tables

FEATURES = [
    "weekly_units_sold", "order_item_count", "order_count", "active_orders",
    "units_lag_1w", "units_lag_2w", "units_lag_4w", "units_roll_mean_4w", "units_roll_mean_8w",
    "units_roll_std_4w", "is_kickback_promo", "pdp_views", "unique_viewers", "atc_events",
    "items_added_total", "atc_users", "sealed_item_count", "foil_item_count",
]
HOLDOUT_WEEKS = 8


def labelled_weeks(table: DataFrame, last_week: dt.date) -> DataFrame:
    """Feature rows with ``label`` = next calendar week's units (NULL past ``last_week``)."""
    rows = table.select("product_key", "week_start_date",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    nxt = table.filter(F.col("weekly_units_sold").isNotNull()).select(
        "product_key", F.date_sub("week_start_date", 7).alias("week_start_date"),
        F.col("weekly_units_sold").cast("double").alias("_next_units"))
    out = rows.join(nxt, ["product_key", "week_start_date"], "left")
    has_next = F.date_add("week_start_date", 7) <= F.lit(last_week)
    return out.withColumn("label", F.when(has_next, F.coalesce(F.col("_next_units"), F.lit(0.0)))) \
        .drop("_next_units")


def fit_demand_model(train: DataFrame, seed: int = 7):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def holdout_rmse(model, test: DataFrame) -> float:
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse") \
        .evaluate(model.transform(test))


def last_week_start(end: dt.date) -> dt.date:
    """Monday of the last week that ``[start, end)`` touches."""
    last_day = end - dt.timedelta(days=1)
    return last_day - dt.timedelta(days=last_day.weekday())


def carried_forward(data: DataFrame, last_week: dt.date) -> DataFrame:
    """Each product's latest row, as it would look in ``last_week``.

    In a week without a row nothing was sold or viewed, so that week's measures are 0 and
    the units of the latest row move to the lags.
    """
    row = F.max_by(F.struct(*FEATURES, "week_start_date"), "week_start_date").alias("row")
    latest = data.groupBy("product_key").agg(row).select("product_key", "row.*")
    is_last = F.col("week_start_date") == F.lit(last_week)
    moved = {"units_lag_1w": "weekly_units_sold", "units_lag_2w": "units_lag_1w", "units_lag_4w": "units_lag_4w"}
    return latest.select("product_key", F.lit(last_week).alias("week_start_date"), *(
        F.when(is_last, F.col(c)).otherwise(
            F.col(moved.get(c, c)) if c in moved or "_roll_" in c else F.lit(0.0)).alias(c) for c in FEATURES))


def weekly_demand_forecast(t: Tables, start: dt.date = WEEK_START, end: dt.date = WEEK_END) -> DataFrame:
    """Forecast the units of every product for the week after the last complete one before ``end``.

    The model is fitted on every labelled row.  A product without a row in the last week
    is forecast from its latest one (see :func:`carried_forward`).  Output: product key,
    basis week, forecast week, predicted units (never below 0) and the basis week's units.
    """
    end -= dt.timedelta(days=end.weekday())
    table = weekly_model_table(t, start, end)
    # Training passes and the forecast all read the labelled table: build it once into
    # the shared checkpoint folder, which also cuts the long join lineage.
    shared_dir(t.spark)
    data = labelled_weeks(table, last_week_start(end)).checkpoint(eager=True)
    labelled = data.filter(F.col("label").isNotNull())
    model = fit_demand_model(labelled)
    pending = carried_forward(data, last_week_start(end))
    return model.transform(pending).select(
        "product_key", "week_start_date",
        F.date_add("week_start_date", 7).alias("forecast_week_start_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_units"),
        F.col("weekly_units_sold").alias("basis_week_units"),
    )


def run_weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return weekly_demand_forecast(Tables(spark, root))
