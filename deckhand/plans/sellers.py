"""Seller period metrics and the wide seller profile.

Jobs
----
``seller_period_metrics``   per seller over a period: GMV and unit splits, game buckets,
                            first and last sale, selling days, order count.
``seller_profile``          one row per real seller: address, Y/N flags, period metrics, game
                            mix, year-on-year growth and program status.
``seller_profile_refresh``  rebuild the profile for a period and merge it by seller id into
                            the stored profile table; rerunning a period replaces its rows.

Items are joined to their seller order, both filtered to the period at the scan, and reduced
to one row per order and day, then to one per seller, so that no distinct count
copies item rows.  The profile joins the seller dimension to per-seller aggregates
(this period, SKUs, last year) and to the roster.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.columns import game_match, game_other, parse_loose_date
from deckhand.session import output_dir
from deckhand.sources import Tables

PERIOD_START = dt.date(2025, 4, 1)
PERIOD_END = dt.date(2026, 4, 1)
AS_OF = dt.date(2026, 4, 1)

# Output names of the game buckets, in output order.
GAME_COLUMNS = {"magic": "magic_gmv", "pokemon": "pokemon_gmv", "yugioh": "yugioh_gmv",
                "lorcana": "lorcana_gmv", "one_piece": "one_piece_gmv",
                "flesh_and_blood": "flesh_and_blood_gmv"}


def _in_period(col: str, start: dt.date, end: dt.date) -> Column:
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(col) < F.lit(end).cast("timestamp_ntz"))


def _year_before(day: dt.date) -> dt.date:
    """The same day a year earlier; 28 February for 29 February."""
    last = calendar.monthrange(day.year - 1, day.month)[1]
    return day.replace(year=day.year - 1, day=min(day.day, last))


def _period_items(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    orders = t.seller_orders.filter(
        _in_period("ordered_at_et", start, end)
        & ~F.coalesce(F.col("is_internal_seller"), F.lit(False))
    ).select(F.col("id").alias("seller_order_id"), "seller_id",
             F.col("is_marketplace_order").alias("so_marketplace"),
             F.col("is_direct_order").alias("so_direct"))
    items = t.order_items.filter(_in_period("ordered_at_et", start, end)).select(
        "seller_order_id", "product_line", "is_sealed", "is_direct_order", "quantity", "total_usd",
        "ordered_at_et", "product_condition_id")
    return items.join(orders, "seller_order_id")


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def seller_period_metrics(t: Tables, start: dt.date = PERIOD_START,
                          end: dt.date = PERIOD_END) -> DataFrame:
    """Per seller: GMV and unit splits, game GMVs, first and last sale, days and orders, and Direct GMV."""
    yes, no = F.lit(True), F.lit(False)
    sealed, singles = F.col("is_sealed") == yes, F.col("is_sealed") == no
    live = (F.col("so_marketplace") == yes) & (F.col("so_direct") == no)
    money = {
        "gmv": F.sum("total_usd"),
        "singles_gmv": _sum_if(singles, "total_usd"),
        "sealed_gmv": _sum_if(sealed, "total_usd"),
        "live_gmv": _sum_if(live, "total_usd"),
        **{name: _sum_if(game_match("product_line", b), "total_usd") for b, name in GAME_COLUMNS.items()},
        "other_gmv": _sum_if(game_other("product_line"), "total_usd"),
        "direct_gmv": _sum_if(F.col("is_direct_order") == yes, "total_usd"),
    }
    units = {"units": F.sum("quantity"), "singles_units": _sum_if(singles, "quantity"),
             "sealed_units": _sum_if(sealed, "quantity")}
    # Items arrive together by seller order.  Most orders give one row here, and those with items
    # of several days count once, on the first.
    order_days = _period_items(t, start, end).groupBy(
        "seller_id", "seller_order_id", F.to_date("ordered_at_et").alias("day")
    ).agg(*(total.alias(name) for name, total in {**money, **units}.items()),
          F.min("ordered_at_et").alias("first_sale_at"), F.max("ordered_at_et").alias("last_sale_at"),
    ).withColumn("is_first", F.col("day") == F.min("day").over(Window.partitionBy("seller_order_id")))

    def again(name: str) -> Column:
        return F.sum(name).cast("decimal(28,2)" if name in money else "bigint").alias(name)

    return order_days.groupBy("seller_id").agg(
        *map(again, ["gmv", "singles_gmv", "sealed_gmv", *units, "live_gmv", *GAME_COLUMNS.values(), "other_gmv"]),
        F.min("first_sale_at").alias("first_sale_at"),
        F.max("last_sale_at").alias("last_sale_at"),
        F.countDistinct("day").alias("selling_days"),
        F.count_if("is_first").alias("order_count"),
        again("direct_gmv"),
    )


def _yn(c: Column) -> Column:
    return F.when(c, "Y").otherwise("N")


def _address(s: str = "shipping_") -> Column:
    def part(n: str) -> Column:
        return F.coalesce(F.col(f"{s}{n}"), F.lit(""))

    street2 = F.when(F.col(f"{s}street_address_2").isNotNull(),
                     F.concat(F.lit(", "), F.col(f"{s}street_address_2"))).otherwise("")
    return F.trim(F.concat(part("street_address_1"), street2, F.lit(", "), part("city"),
                           F.lit(", "), part("state"), F.lit(" "), part("zipcode"), F.lit(", "),
                           part("country")))


def seller_profile(t: Tables, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """One row per seller that is neither an employee nor a test account (both exactly false)."""
    cur = seller_period_metrics(t, start, end)
    skus = _period_items(t, start, end).groupBy("seller_id").agg(
        F.countDistinct("product_condition_id").alias("skus_sold"))
    prior = _period_items(t, _year_before(start), _year_before(end)).groupBy("seller_id").agg(
        F.sum("total_usd").alias("prior_year_gmv"))
    roster = t.program_roster.select(
        F.col("seller_key"),
        parse_loose_date("wpn_activation_date").alias("wpn_activation_date"),
        parse_loose_date("wpn_deactivation_date").alias("wpn_deactivation_date"),
        "test_group",
    ).withColumn(
        "_in_period", F.col("wpn_activation_date").isNotNull()
        & (F.col("wpn_deactivation_date").isNull() | (F.col("wpn_deactivation_date") >= F.lit(start)))
    ).groupBy("seller_key").agg(
        F.max("_in_period").alias("_in_period"),
        F.min("wpn_activation_date").alias("wpn_activation_date"),
        F.max("wpn_deactivation_date").alias("wpn_deactivation_date"),
        F.max("test_group").alias("wpn_test_group"),
    )
    sellers = t.sellers.filter((F.col("is_employee") == F.lit(False))
                               & (F.col("is_test_seller") == F.lit(False)))
    base = sellers.select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller_name"),
        F.col("key").alias("seller_key"), _address().alias("full_business_address"),
        F.col("shipping_street_address_1").alias("address_street_1"),
        F.col("shipping_street_address_2").alias("address_street_2"),
        F.col("shipping_city").alias("address_city"),
        F.col("shipping_state").alias("address_state"),
        F.col("shipping_zipcode").alias("address_zip"),
        F.col("shipping_country").alias("address_country"),
        F.to_date("created_at_et").alias("date_joined"),
        F.col("status").alias("seller_status"),
        _yn(F.col("is_seller_live")).alias("seller_is_live_status"),
        _yn(F.col("is_direct")).alias("is_direct_seller"),
        _yn(F.col("is_gold_star")).alias("is_gold_star_seller"),
        _yn(F.col("is_certified_hobby_shop")).alias("is_certified_hobby_shop"),
        _yn(F.col("is_vip")).alias("is_vip_seller"),
        F.col("seller_segment").alias("seller_tier"),
        F.col("level").alias("seller_level"),
    )
    money = "decimal(28,2)"

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(money)

    total = z("gmv")
    prior_gmv = z("prior_year_gmv")

    def pct(c: str) -> Column:
        return F.when(total > 0, F.round(F.col(c) / total * 100, 1)).otherwise(F.lit(0)).cast("double")

    out = base.join(cur, "seller_id", "left").join(skus, "seller_id", "left").join(prior, "seller_id", "left") \
        .join(roster, "seller_key", "left")
    games = list(GAME_COLUMNS.values()) + ["other_gmv"]
    return out.select(
        "seller_id", "seller_name", "full_business_address", "address_street_1", "address_street_2",
        "address_city", "address_state", "address_zip", "address_country",
        total.alias("total_gmv"), z("sealed_gmv").alias("sealed_product_gmv"),
        z("singles_gmv").alias("singles_gmv"), z("direct_gmv").alias("direct_gmv"),
        z("live_gmv").alias("live_gmv"),
        F.coalesce(F.col("units"), F.lit(0)).alias("total_items_sold"),
        F.coalesce(F.col("sealed_units"), F.lit(0)).alias("sealed_items_sold"),
        F.coalesce(F.col("singles_units"), F.lit(0)).alias("cards_sold"),
        F.coalesce(F.col("skus_sold"), F.lit(0)).alias("skus_sold"),
        "date_joined", F.col("last_sale_at").alias("last_sale_date"),
        _yn(F.col("last_sale_at") >= F.date_sub(F.lit(as_of), 90).cast("timestamp_ntz"))
        .alias("active_last_90_days"),
        "seller_status", "seller_is_live_status",
        _yn(F.coalesce(F.col("_in_period"), F.lit(False))).alias("is_wpn_seller"),
        "is_direct_seller", _yn(z("live_gmv") > 0).alias("participates_in_live"),
        "is_gold_star_seller", "is_certified_hobby_shop", "is_vip_seller", "seller_tier",
        "seller_level",
        *[z(c).alias(c) for c in games],
        *[pct(c).alias(f"{c}_pct") for c in games],
        prior_gmv.alias("prior_year_gmv"),
        (total - prior_gmv).alias("yoy_gmv_change"),
        F.when(prior_gmv > 0, F.round((total - prior_gmv) / prior_gmv * 100, 1)).cast("double")
        .alias("yoy_gmv_growth_pct"),
        "selling_days", "order_count",
        "wpn_activation_date", "wpn_deactivation_date", "wpn_test_group",
    )


def refresh_seller_profile(t: Tables, table_dir: str, start: dt.date = PERIOD_START,
                           end: dt.date = PERIOD_END, as_of: dt.date = AS_OF) -> DataFrame:
    """Write this period's profile as partition ``period_end=<end>`` and return the merged table.

    The stored table is partitioned by ``period_end``; a refresh overwrites only its own
    partition (dynamic partition overwrite), so a rerun after a stop rewrites the same
    files instead of adding rows.  The merged profile keeps, per seller id, the row of
    the latest period that has one.
    """
    fresh = seller_profile(t, start, end, as_of).withColumn("period_end", F.lit(end))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_end").parquet(table_dir))
    return stored_seller_profile(t.spark, table_dir)


def stored_seller_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored profile merged by seller id: each seller's row from its latest period."""
    stored = spark.read.parquet(table_dir)
    cols = [c for c in stored.columns if c not in ("seller_id", "period_end")]
    latest = F.max_by(F.struct(*cols), F.col("period_end")).alias("row")
    return stored.groupBy("seller_id").agg(F.max("period_end").alias("period_end"), latest) \
        .select("seller_id", "row.*", "period_end")


def run_seller_period_metrics(spark: SparkSession, root: str) -> DataFrame:
    return seller_period_metrics(Tables(spark, root)).drop("direct_gmv")


def run_seller_profile(spark: SparkSession, root: str) -> DataFrame:
    return seller_profile(Tables(spark, root))


def run_seller_profile_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store last year's profile, then refresh with the current period over it."""
    t = Tables(spark, root)
    table_dir = output_dir(spark, "tables", "seller_profile", root)
    refresh_seller_profile(t, table_dir, dt.date(2024, 4, 1), dt.date(2025, 4, 1), dt.date(2025, 4, 1))
    return refresh_seller_profile(t, table_dir)


SELLER_PERIOD_METRICS_SQL = """
WITH so AS (
  SELECT id AS seller_order_id, seller_id, is_marketplace_order, is_direct_order AS so_direct
  FROM seller_orders
  WHERE ordered_at_et >= TIMESTAMP '2025-04-01' AND ordered_at_et < TIMESTAMP '2026-04-01'
    AND NOT coalesce(is_internal_seller, FALSE)
), x AS (
  SELECT so.seller_id, so.seller_order_id, so.is_marketplace_order, so.so_direct, i.product_line,
    lower(i.product_line) AS pl, i.is_sealed, i.quantity, i.total_usd, i.ordered_at_et
  FROM order_items i JOIN so ON so.seller_order_id = i.seller_order_id
  WHERE i.ordered_at_et >= TIMESTAMP '2025-04-01' AND i.ordered_at_et < TIMESTAMP '2026-04-01'
)
SELECT seller_id, CAST(sum(total_usd) AS DECIMAL(28,2)) AS gmv,
  CAST(sum(CASE WHEN is_sealed = FALSE THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS singles_gmv,
  CAST(sum(CASE WHEN is_sealed = TRUE THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS sealed_gmv,
  CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(CASE WHEN is_sealed = FALSE THEN quantity ELSE 0 END) AS BIGINT) AS singles_units,
  CAST(sum(CASE WHEN is_sealed = TRUE THEN quantity ELSE 0 END) AS BIGINT) AS sealed_units,
  CAST(sum(CASE WHEN is_marketplace_order = TRUE AND so_direct = FALSE THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS live_gmv,
  CAST(sum(CASE WHEN pl LIKE '%magic%' OR pl LIKE '%mtg%' THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS magic_gmv,
  CAST(sum(CASE WHEN pl LIKE '%pokemon%' THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS pokemon_gmv,
  CAST(sum(CASE WHEN pl LIKE '%yu-gi-oh%' OR pl LIKE '%yugioh%' OR pl LIKE '%ygo%' THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS yugioh_gmv,
  CAST(sum(CASE WHEN pl LIKE '%lorcana%' THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS lorcana_gmv,
  CAST(sum(CASE WHEN pl LIKE '%one piece%' THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS one_piece_gmv,
  CAST(sum(CASE WHEN pl LIKE '%flesh%' THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS flesh_and_blood_gmv,
  CAST(sum(CASE WHEN pl NOT LIKE '%magic%' AND pl NOT LIKE '%mtg%' AND pl NOT LIKE '%pokemon%'
    AND pl NOT LIKE '%yu-gi-oh%' AND pl NOT LIKE '%yugioh%' AND pl NOT LIKE '%ygo%'
    AND pl NOT LIKE '%lorcana%' AND pl NOT LIKE '%one piece%' AND pl NOT LIKE '%flesh%'
    THEN total_usd ELSE 0 END) AS DECIMAL(28,2)) AS other_gmv,
  min(ordered_at_et) AS first_sale_at, max(ordered_at_et) AS last_sale_at,
  count(DISTINCT ordered_at_et::DATE) AS selling_days, count(DISTINCT seller_order_id) AS order_count
FROM x GROUP BY seller_id
"""
