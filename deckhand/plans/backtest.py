"""Weekly demand forecasts for past weeks, each from what was known then.

Job
---
``demand_forecast_backtest``  forecast, baseline and actual units per product and tested week.

Every tested week gets a model of its own, trained on the weeks before it.  The model is a
ridge regression of what the four-week mean misses, so it needs only sums of products of its
features.  One pass over all weeks gives these sums per week; adding up the weeks before each
cut-off trains all models at once.  The features are whole numbers and their sums exact, so a
forecast does not depend on how rows are spread over tasks, nor on anything that came later.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.session import shared_dir
from deckhand.sources import Tables

END = dt.date(2026, 3, 31)
WEEKS = 8
# Weeks that each model learns from, and weeks before a forecast that its features cover.
LEARN_WEEKS = 26
YEAR = 52

# Units sold over so many weeks before the forecast.
FEATURES = {"units_4w": 4, "units_13w": 13, "units_52w": YEAR}
# How much evidence a weight needs to differ from 0, against the feature's own sum of squares.
RIDGE = 1e-2


def monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def weekly_sales(t: Tables, first: dt.date, weeks: int) -> DataFrame:
    """``product_id, week, items, units`` for weeks numbered from the Monday ``first``."""
    at = F.col("ordered_at_et")
    begin, end = (F.lit(d).cast("timestamp_ntz") for d in (first, first + dt.timedelta(weeks=weeks)))
    week = F.floor(F.datediff(F.to_date(at), F.lit(first)) / 7).cast("int")
    return t.order_items.filter((at >= begin) & (at < end)).groupBy("product_id", week.alias("week")).agg(
        F.count("*").alias("items"), F.sum("quantity").alias("units"))


def weekly_features(sales: DataFrame, weeks: int) -> DataFrame:
    """A row per product and week from ``YEAR`` on, with its features and ``units``, what was sold then.

    Weeks without sales have rows too.  Products without an item in the ``YEAR`` weeks before are left out.
    """
    zero = F.lit(0).cast("long")
    empty = F.transform(F.sequence(F.lit(YEAR), F.lit(weeks - 1)), lambda week: F.struct(
        week.alias("week"), zero.alias("items"), zero.alias("units")))
    # A product has one row for each week, so its list is short however much it sells.
    dense = sales.groupBy("product_id").agg(F.collect_list(F.struct("week", "items", "units")).alias("rows")).select(
        "product_id", F.inline(F.concat("rows", empty))).groupBy("product_id", "week").agg(
        F.sum("items").alias("items"), F.sum("units").alias("units"))
    by_week = Window.partitionBy("product_id").orderBy("week")

    def before(column: str, weeks: int) -> Column:
        return F.coalesce(F.sum(column).over(by_week.rangeBetween(-weeks, -1)), zero)

    return dense.select("product_id", "week", "units", before("items", YEAR).alias("known_items"), *(
        before("units", span).alias(name) for name, span in FEATURES.items())).filter(
        (F.col("week") >= YEAR) & (F.col("known_items") > 0)).drop("known_items")


def train(features: DataFrame, tested: list[int]) -> dict[int, list[float]]:
    """The weights of each tested week's model, from sums over the ``LEARN_WEEKS`` weeks before it."""
    inputs = [F.lit(1.0), *(F.col(name).cast("double") for name in FEATURES)]
    # Four times what the baseline missed, so that it is a whole number.
    missed = (F.col("units") * 4 - F.col("units_4w")).cast("double")
    size = len(inputs)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = features.groupBy("week").agg(*(F.sum(inputs[i] * inputs[j]) for i, j in pairs),
                                        *(F.sum(x * missed) for x in inputs)).collect()
    per_week = {row[0]: np.array(row[1:]) for row in sorted(sums)}
    weights = {}
    for week in tested:
        total = sum((per_week[w] for w in range(week - LEARN_WEEKS, week) if w in per_week),
                    np.zeros(len(pairs) + size))
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, total, strict=False):
            products[i, j] = products[j, i] = value
        # Features are brought to one scale first; one that is always 0 gets no weight.
        scale = np.sqrt(np.where(products.diagonal() > 0, products.diagonal(), 1.0))
        even = products / np.outer(scale, scale) + RIDGE * np.eye(size)
        weights[week] = (np.linalg.solve(even, total[len(pairs):] / scale) / scale / 4).tolist()
    return weights


def demand_forecast_backtest(t: Tables, end: dt.date = END, weeks: int = WEEKS) -> DataFrame:
    """Forecast the last ``weeks`` full weeks before midnight of ``end``, each as if it were still to come.

    One row per tested week and product with an item in the 52 weeks before.
    ``baseline_units`` is the mean of the four weeks before; forecasts are never negative.
    """
    learn = YEAR + LEARN_WEEKS
    first = monday(end) - dt.timedelta(weeks=learn + weeks)
    shared_dir(t.spark)
    features = weekly_features(weekly_sales(t, first, learn + weeks), learn + weeks).checkpoint()
    weights = train(features, list(range(learn, learn + weeks)))
    models = t.spark.createDataFrame(list(weights.items()), "week int, weights array<double>")
    forecast = F.col("units_4w") / 4 + F.col("weights")[0]
    for i, name in enumerate(FEATURES, 1):
        forecast += F.col("weights")[i] * F.col(name)
    return features.join(F.broadcast(models), "week").select(
        F.date_add(F.lit(first), F.col("week") * 7).alias("week_start_date"), "product_id",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        (F.col("units_4w") / 4).alias("baseline_units"), F.col("units").alias("actual_units"))


def run_demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast_backtest(Tables(spark, root))
