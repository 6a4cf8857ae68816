"""Backtested forecasts: right sums, no look ahead, and a smaller error than the baseline's."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deckhand.plans.backtest import END, demand_forecast_backtest
from deckhand.sources import Tables


def test_units_match_sql(spark, root, duck):
    found = {(r.week_start_date, r.product_id): (r.baseline_units, r.actual_units)
             for r in demand_forecast_backtest(Tables(spark, root)).collect()}
    rows = duck.execute("""
        WITH tested AS (SELECT DATE '2026-03-23' - 7 * i::INTEGER AS w FROM range(8) r(i))
        SELECT w, product_id, coalesce(sum(quantity) FILTER (ordered_at_et >= w - 28 AND ordered_at_et < w), 0) / 4,
          coalesce(sum(quantity) FILTER (ordered_at_et >= w), 0)::BIGINT
        FROM tested JOIN order_items ON ordered_at_et >= w - 364 AND ordered_at_et < w + 7
        GROUP BY ALL HAVING min(ordered_at_et) < w""").fetchall()
    assert found == {(w, p): (b, a) for w, p, b, a in rows}


@pytest.mark.parametrize("end", [END, dt.date(2026, 1, 4), dt.date(2025, 6, 30)])
def test_error_is_below_the_baseline(spark, root, end):
    error = [F.sum((F.col(c) - F.col("actual_units"))**2) for c in ("forecast_units", "baseline_units")]
    found = demand_forecast_backtest(Tables(spark, root), end)
    forecast, baseline = found.agg(*error).first()
    assert forecast < baseline
    assert found.filter("forecast_units IS NULL OR forecast_units < 0").isEmpty()
    assert found.agg(F.max("week_start_date")).first()[0] == {
        END: dt.date(2026, 3, 23), dt.date(2026, 1, 4): dt.date(2025, 12, 22)}.get(end, dt.date(2025, 6, 23))


def test_later_data_changes_no_forecast(spark, root):
    t = Tables(spark, root)
    whole = {(r.week_start_date, r.product_id): r.forecast_units for r in demand_forecast_backtest(t).collect()}
    for tested in sorted({week for week, _ in whole})[::3]:
        known = t.order_items.filter(F.col("ordered_at_et") < F.lit(tested).cast("timestamp_ntz")).repartition(5)
        cut = demand_forecast_backtest(Tables.of(spark, order_items=known)).filter(F.col("week_start_date") == tested)
        assert {r.product_id: r.forecast_units for r in cut.collect()} == {
            product: units for (week, product), units in whole.items() if week == tested}


def test_without_sales_there_is_nothing_to_test(spark, root):
    none = Tables.of(spark, order_items=Tables(spark, root).order_items.limit(0))
    assert demand_forecast_backtest(none).count() == 0
