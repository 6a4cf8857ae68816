"""The jobs this library offers, by name, with their default-parameter runners.

Each entry maps a job name to a runner ``(spark, root) -> DataFrame`` that reads the
tables under ``root`` and applies the job with its default parameters, and to the
DuckDB statement of the same result where one can state it exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deckhand.plans import (
    active_buyers, affinity, audiences, backtest, badges, baskets, competition, demand_model, demand_repair, forecast,
    price_index, price_outliers, pricing, program, program_effect, repurchase, sellers, stock, stockouts, tier_moves, visits,
)
from deckhand.sources import loads
from deckhand.streaming import events


@dataclass(frozen=True)
class Job:
    name: str
    run: Callable[[SparkSession, str], DataFrame]
    oracle_sql: str | None = None


JOBS: list[Job] = [
    Job("product_type_counts", affinity.run_product_type_counts, affinity.PRODUCT_TYPE_COUNTS_SQL),
    Job("classified_transactions", affinity.run_classified_transactions,
        affinity.CLASSIFIED_TRANSACTIONS_SQL),
    Job("buyer_affinity_by_gmv", affinity.run_buyer_affinity_by_gmv,
        affinity.BUYER_AFFINITY_BY_GMV_SQL),
    Job("buyer_affinity_by_orders", affinity.run_buyer_affinity_by_orders,
        affinity.BUYER_AFFINITY_BY_ORDERS_SQL),
    Job("buyer_purchase_history", audiences.run_buyer_purchase_history,
        audiences.BUYER_PURCHASE_HISTORY_SQL),
    Job("direct_order_values", audiences.run_direct_order_values, audiences.DIRECT_ORDER_VALUES_SQL),
    Job("recent_orders", audiences.run_recent_orders, audiences.RECENT_ORDERS_SQL),
    Job("contact_directory", audiences.run_contact_directory, audiences.CONTACT_DIRECTORY_SQL),
    Job("seller_gmv_cohorts", audiences.run_seller_gmv_cohorts, audiences.SELLER_GMV_COHORTS_SQL),
    Job("contacted_sellers", audiences.run_contacted_sellers, audiences.CONTACTED_SELLERS_SQL),
    Job("support_ticket_contacts", audiences.run_support_ticket_contacts),
    Job("open_deal_sellers", audiences.run_open_deal_sellers, audiences.OPEN_DEAL_SELLERS_SQL),
    Job("seller_survey_audience", audiences.run_seller_survey_audience,
        audiences.SELLER_SURVEY_AUDIENCE_SQL),
    Job("restock_plan", stock.run_restock_plan, stock.RESTOCK_PLAN_SQL),
    Job("seller_sell_through", stock.run_seller_sell_through, stock.SELLER_SELL_THROUGH_SQL),
    Job("session_conversion", visits.run_session_conversion, visits.SESSION_CONVERSION_SQL),
    Job("direct_seller_count", audiences.run_direct_seller_count, audiences.DIRECT_SELLER_COUNT_SQL),
    Job("roster_resolution", program.run_roster_resolution, program.ROSTER_RESOLUTION_SQL),
    Job("program_roster_sellers", program.run_program_roster_sellers,
        program.PROGRAM_ROSTER_SELLERS_SQL),
    Job("program_buyers", program.run_program_buyers, program.PROGRAM_BUYERS_SQL),
    Job("line_buyer_count", program.run_line_buyer_count, program.LINE_BUYER_COUNT_SQL),
    Job("cohort_order_amounts", program.run_cohort_order_amounts, program.COHORT_ORDER_AMOUNTS_SQL),
    Job("pre_post_summary", program.run_pre_post_summary, program.PRE_POST_SUMMARY_SQL),
    Job("seller_pre_post_lift", program.run_seller_pre_post_lift, program.SELLER_PRE_POST_LIFT_SQL),
    Job("program_daily_sales", program.run_program_daily_sales, program.PROGRAM_DAILY_SALES_SQL),
    Job("program_effect", program_effect.run_program_effect, program_effect.PROGRAM_EFFECT_SQL),
    Job("bought_together", baskets.run_bought_together, baskets.BOUGHT_TOGETHER_SQL),
    Job("filter_events", program.run_filter_events, program.FILTER_EVENTS_SQL),
    Job("filter_funnel", program.run_filter_funnel, program.FILTER_FUNNEL_SQL),
    Job("funnel_baseline", program.run_funnel_baseline, program.FUNNEL_BASELINE_SQL),
    Job("weekly_demand_features", forecast.run_weekly_demand_features,
        forecast.WEEKLY_DEMAND_FEATURES_SQL),
    Job("weekly_promo_features", forecast.run_weekly_promo_features),
    Job("weekly_view_features", forecast.run_weekly_view_features),
    Job("weekly_cart_features", forecast.run_weekly_cart_features, forecast.WEEKLY_CART_FEATURES_SQL),
    Job("weekly_model_table", forecast.run_weekly_model_table),
    Job("quarterly_demand_features", forecast.run_quarterly_demand_features),
    Job("price_dynamics", forecast.run_price_dynamics, forecast.PRICE_DYNAMICS_SQL),
    Job("quarterly_supply_features", forecast.run_quarterly_supply_features,
        forecast.QUARTERLY_SUPPLY_FEATURES_SQL),
    Job("quarterly_view_features", forecast.run_quarterly_view_features),
    Job("quarterly_cart_features", forecast.run_quarterly_cart_features),
    Job("quarterly_model_table", forecast.run_quarterly_model_table),
    Job("price_delta_same_seller", pricing.run_price_delta_same_seller,
        pricing.PRICE_DELTA_SAME_SELLER_SQL),
    Job("price_delta_any_seller", pricing.run_price_delta_any_seller,
        pricing.PRICE_DELTA_ANY_SELLER_SQL),
    Job("repurchase_pairs", pricing.run_repurchase_pairs, pricing.REPURCHASE_PAIRS_SQL),
    Job("price_premium", pricing.run_price_premium, pricing.PRICE_PREMIUM_SQL),
    Job("price_quartile_buckets", pricing.run_price_quartile_buckets,
        pricing.PRICE_QUARTILE_BUCKETS_SQL),
    Job("approx_price_quartiles", pricing.run_approx_price_quartiles),
    Job("buyer_cohort_retention", pricing.run_buyer_cohort_retention,
        pricing.BUYER_COHORT_RETENTION_SQL),
    Job("listing_competition", competition.run_listing_competition,
        competition.LISTING_COMPETITION_SQL),
    Job("sku_day_share", competition.run_sku_day_share, competition.SKU_DAY_SHARE_SQL),
    Job("competition_panel", competition.run_competition_panel, competition.COMPETITION_PANEL_SQL),
    Job("program_competition_panel", competition.run_program_competition_panel,
        competition.PROGRAM_COMPETITION_PANEL_SQL),
    Job("demand_competition_panel", competition.run_demand_competition_panel,
        competition.DEMAND_COMPETITION_PANEL_SQL),
    Job("high_demand_competition_panel", competition.run_high_demand_competition_panel,
        competition.HIGH_DEMAND_COMPETITION_PANEL_SQL),
    Job("seller_period_metrics", sellers.run_seller_period_metrics,
        sellers.SELLER_PERIOD_METRICS_SQL),
    Job("seller_profile", sellers.run_seller_profile),
    Job("seller_profile_refresh", sellers.run_seller_profile_refresh),
    Job("badge_combinations", badges.run_badge_combinations, badges.BADGE_COMBINATIONS_SQL),
    Job("badge_gmv_share", badges.run_badge_gmv_share, badges.BADGE_GMV_SHARE_SQL),
    Job("badge_lift", badges.run_badge_lift),
    Job("order_facts_load", loads.run_order_facts_load, loads.ORDER_FACTS_LOAD_SQL),
    Job("clickstream_load", loads.run_clickstream_load, loads.CLICKSTREAM_LOAD_SQL),
    Job("inventory_snapshot_merge", loads.run_inventory_snapshot_merge,
        loads.INVENTORY_SNAPSHOT_MERGE_SQL),
    Job("streaming_view_counts", events.streaming_view_counts, events.STREAMING_VIEW_COUNTS_SQL),
    Job("streaming_inventory_floor", events.streaming_inventory_floor,
        events.STREAMING_INVENTORY_FLOOR_SQL),
    Job("current_offers", events.run_current_offers, events.CURRENT_OFFERS_SQL),
    Job("streaming_funnel_sessions", events.streaming_funnel_sessions),
    Job("approx_distinct_viewers", events.run_approx_distinct_viewers),
    Job("weekly_features_incremental", forecast.run_weekly_features_incremental),
    Job("weekly_demand_forecast", demand_model.run_weekly_demand_forecast),
    Job("seller_price_index", price_index.run_seller_price_index, price_index.SELLER_PRICE_INDEX_SQL),
    Job("stockout_demand", stockouts.run_stockout_demand, stockouts.STOCKOUT_DEMAND_SQL),
    Job("repurchase_curve", repurchase.run_repurchase_curve, repurchase.REPURCHASE_CURVE_SQL),
    Job("weekly_demand_repair", demand_repair.run_weekly_demand_repair),
    Job("demand_forecast_backtest", backtest.run_demand_forecast_backtest),
    Job("active_buyers", active_buyers.run_active_buyers, active_buyers.ACTIVE_BUYERS_SQL),
    Job("listing_price_outliers", price_outliers.run_listing_price_outliers, price_outliers.LISTING_PRICE_OUTLIERS_SQL),
    Job("seller_tier_moves", tier_moves.run_seller_tier_moves, tier_moves.SELLER_TIER_MOVES_SQL),
    Job("table_preview", audiences.run_table_preview, audiences.TABLE_PREVIEW_SQL),
]


def by_name() -> dict[str, Job]:
    return {j.name: j for j in JOBS}
