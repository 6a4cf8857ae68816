"""Declared schemas of the marketplace tables and a loader that applies them.

Every table is read with its declared ``StructType`` so that a file whose types
drift fails at the scan instead of deep inside a job, and so that Spark never
has to sample files to infer a schema.  Column pruning and predicate pushdown
still apply: a job that selects two columns reads two columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "sellers": _schema(
        ("id", _LONG), ("entity_id", _LONG), ("key", _STR), ("name", _STR),
        ("entity_name", _STR), ("status", _STR), ("seller_segment", _STR), ("level", _STR),
        ("is_seller_live", _BOOL), ("is_direct", _BOOL), ("is_gold_star", _BOOL),
        ("is_certified_hobby_shop", _BOOL), ("is_vip", _BOOL), ("is_employee", _BOOL),
        ("is_test_seller", _BOOL), ("is_internal_seller", _BOOL),
        ("created_at_et", _TS), ("joined_direct_at_et", _TS), ("opted_out_direct_at_et", _TS),
        ("contact_person_name", _STR), ("contact_email", _STR), ("contact_phone_number", _STR),
        ("shipping_street_address_1", _STR), ("shipping_street_address_2", _STR),
        ("shipping_city", _STR), ("shipping_state", _STR), ("shipping_zipcode", _STR),
        ("shipping_country", _STR),
    ),
    "program_roster": _schema(
        ("seller_key", _STR), ("wpn_activation_date", _STR),
        ("wpn_deactivation_date", _STR), ("test_group", _STR),
    ),
    "buyers": _schema(
        ("id", _LONG), ("email_address", _STR), ("external_user_id", _STR), ("created_at_et", _TS),
    ),
    "checkouts": _schema(
        ("id", _LONG), ("buyer_id", _LONG), ("ordered_at_et", _TS), ("status", _STR),
        ("channel", _STR), ("is_complete", _BOOL), ("subtotal_usd", _MONEY), ("total_usd", _MONEY),
    ),
    "seller_orders": _schema(
        ("id", _LONG), ("order_id", _LONG), ("seller_id", _LONG), ("buyer_id", _LONG),
        ("ordered_at_et", _TS), ("order_number", _STR), ("seller_order_status", _STR),
        ("is_complete", _BOOL), ("is_marketplace_order", _BOOL), ("is_direct_order", _BOOL),
        ("is_presale", _BOOL), ("has_refund", _BOOL), ("is_internal_seller", _BOOL),
        ("has_buyer_paid", _BOOL), ("order_amount_usd", _MONEY), ("product_amount_usd", _MONEY),
        ("shipping_usd", _MONEY), ("net_order_sales_usd", _MONEY),
        ("refunded_order_amount_no_tax_usd", _MONEY),
    ),
    "order_items": _schema(
        ("id", _LONG), ("order_id", _LONG), ("seller_order_id", _LONG), ("product_id", _LONG),
        ("product_condition_id", _LONG), ("quantity", _LONG), ("product_name", _STR),
        ("product_number", _STR), ("product_line", _STR), ("product_type", _STR),
        ("set_name", _STR), ("super_condition", _STR), ("is_direct_order", _BOOL),
        ("is_foil", _BOOL), ("is_sealed", _BOOL), ("ordered_at_et", _TS), ("updated_at_et", _TS),
        ("unit_price_usd", _MONEY), ("total_usd", _MONEY), ("unit_weight_oz", _MONEY),
        ("total_weight_oz", _MONEY),
    ),
    "seller_inventory_daily": _schema(
        ("date_et", _DATE), ("sku_id", _LONG), ("seller_id", _LONG), ("quantity", _LONG),
        ("reserve_quantity", _LONG), ("price_usd", _MONEY), ("channel", _STR),
        ("product_line", _STR), ("product_name", _STR), ("super_condition", _STR),
        ("is_seller_live", _BOOL), ("is_foil", _BOOL), ("is_sealed", _BOOL),
    ),
    "product_views": _schema(
        ("id", _STR), ("user_id", _STR), ("anonymous_id", _STR), ("product_id", _LONG),
        ("product_name", _STR), ("product_line", _STR), ("set_name", _STR),
        ("merch_category", _STR), ("merch_type", _STR), ("seller_key", _STR),
        ("seller_name", _STR), ("user_agent", _STR), ("application", _STR),
        ("pdp_listing_sort", _STR), ("seller_spotlight_quantity", _LONG),
        ("total_listings", _LONG), ("total_sellers", _LONG),
        ("is_lightly_played_available", _BOOL), ("is_moderately_played_available", _BOOL),
        ("is_near_mint_available", _BOOL), ("is_sealed", _BOOL), ("is_singles", _BOOL),
        ("new_pd_group", _BOOL), ("timestamp", _TS), ("original_timestamp", _TS),
        ("received_at", _TS), ("sent_at", _TS), ("uuid_ts", _TS),
    ),
    "cart_adds": _schema(
        ("id", _STR), ("cart_source", _STR), ("user_id", _STR), ("anonymous_id", _STR),
        ("product_line", _STR), ("product_name", _STR), ("items_added", _LONG),
        ("timestamp", _TS), ("received_at", _TS),
    ),
    "funnel_events": _schema(
        ("id", _STR), ("event_name", _STR), ("user_id", _STR), ("seller_filter", _STR),
        ("received_at", _TS),
    ),
    "support_tickets": _schema(
        ("ticket_id", _LONG), ("ticket_form_id", _STR), ("form_name", _STR), ("order_number", _STR),
        ("requester_email", _STR), ("account_email", _STR), ("received_at", _TS),
    ),
    "crm_engagements": _schema(
        ("engagement_id", _LONG), ("engagement_type", _STR), ("company_id", _LONG),
        ("outcome", _STR), ("created_at", _TS),
    ),
    "crm_deals": _schema(
        ("deal_id", _LONG), ("company_id", _LONG), ("deal_pipeline_id", _STR),
        ("deal_pipeline_stage_id", _STR), ("deal_name", _STR), ("created_at", _TS),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a spreadsheet export (for example the program roster) as text with a header.

    The declared schema is applied, so no sampling pass infers types; loose values such
    as dates stay text for the jobs to parse.
    """
    return spark.read.schema(SCHEMAS[name]).option("header", True).csv(path)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one table under ``root`` as a stream, with its declared schema.

    The table is ``<name>*.parquet``: single files, or folders of part files.  New ones
    join later micro-batches.  ``files_per_trigger`` limits a batch; by default it takes
    all files that are there.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


class Tables:
    """Named access to the source tables of one dataset.

    Built either over a folder of Parquet files (``Tables(spark, root)``) or over
    DataFrames supplied by the caller (``Tables.of(spark, orders=df, ...)``), which
    is how tests feed hand-made rows to the same job code.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._frames:
            return self._frames[name]
        if name not in SCHEMAS:
            raise AttributeError(f"unknown table {name!r}")
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied")
        df = read_table(self.spark, self.root, name)
        self._frames[name] = df
        return df
