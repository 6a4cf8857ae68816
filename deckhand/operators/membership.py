"""Program (store roster) membership.

The roster is a spreadsheet feed: keys may be upper case, padded or missing leading
zeros, dates are loose text, and a seller can be listed twice.  Jobs use one of
these readings of it, each chosen explicitly:

``listed``     the seller's key equals a roster key exactly; dates ignored.
``since``      ``listed``, and the activation is NULL or on or before the event day.
``current``    normalised key; ``as_of`` falls into one of the store's terms.  A store that
               left and joined again has several.
``at_event``   as ``current`` but tested at each order's own date.
``in_period``  ``listed``; an activation date, and no deactivation before the period start.

The roster is tiny next to the fact tables (one row per enrolled store), so joins
against it are broadcast; :func:`bounded_broadcast` checks that it really is small
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckhand.functions.columns import normalise_key, parse_loose_date

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged.

    Only for lookup-sized tables (roster, promotion lists, small summaries): the row
    count is one cheap job over a small input, and the check keeps a table that grew
    past expectations from being shipped whole to every executor.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def listed_sellers(roster: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct (seller_id, seller_key) of sellers whose key is on the roster exactly."""
    keys = roster.select(F.col("seller_key").alias("key")).filter(F.col("key").isNotNull())
    return (
        sellers.select(F.col("id").alias("seller_id"), "key")
        .join(keys, "key", "left_semi")
        .withColumnRenamed("key", "seller_key")
    )


def roster_activations(roster: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per roster row matched exactly to a seller: seller id, key and parsed dates."""
    rows = roster.select(
        F.col("seller_key"),
        parse_loose_date("wpn_activation_date").alias("activation_date"),
        parse_loose_date("wpn_deactivation_date").alias("deactivation_date"),
        F.col("wpn_activation_date"),
        F.col("wpn_deactivation_date"),
    )
    return sellers.select(F.col("id").alias("seller_id"), F.col("key").alias("seller_key")).join(
        rows, "seller_key")


def roster_terms(roster: DataFrame) -> DataFrame:
    """One row per normalised key with its ``terms``, an array of activation and deactivation dates.

    Rows without a key or an activation date are dropped.  Of rows with the same
    activation, the latest deactivation counts: a repeated row that lost its
    deactivation does not reopen a closed term, a later activation does.
    """
    return (
        roster.select(
            normalise_key("seller_key").alias("norm_key"),
            parse_loose_date("wpn_activation_date").alias("activation"),
            parse_loose_date("wpn_deactivation_date").alias("deactivation"),
        )
        .filter(F.col("norm_key").isNotNull() & F.col("activation").isNotNull())
        .groupBy("norm_key", "activation").agg(F.max("deactivation").alias("deactivation"))
        .groupBy("norm_key").agg(F.collect_list(F.struct("activation", "deactivation")).alias("terms"))
    )


def active_on(day: Column) -> Column:
    """Whether ``day`` falls into one of the ``terms`` of a row; false without any."""
    return F.coalesce(F.exists("terms", lambda term: (term["activation"] <= day) & (
        term["deactivation"].isNull() | (term["deactivation"] > day))), F.lit(False))


def current_members(roster: DataFrame, sellers: DataFrame, as_of: dt.date) -> DataFrame:
    """Seller ids in the program on ``as_of`` (``current`` reading)."""
    members = roster_terms(roster).filter(active_on(F.lit(as_of))).select("norm_key")
    return sellers.select(F.col("id").alias("seller_id"), normalise_key("key").alias("norm_key")) \
        .join(bounded_broadcast(members), "norm_key", "left_semi").select("seller_id")


def member_since(roster: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per roster-listed seller (exact key): the first day it counts as a program member.

    A roster row without a parsed activation makes the seller a member on every day
    (``member_from`` is NULL and ``always`` true); otherwise the earliest activation.
    """
    acts = roster_activations(roster, sellers)
    return acts.groupBy("seller_id").agg(
        F.max(F.col("activation_date").isNull()).alias("always"),
        F.min("activation_date").alias("member_from"),
    )


def member_on(day: Column) -> Column:
    """0/1 program flag on ``day`` for a row joined (left) to :func:`member_since`."""
    return F.when(F.coalesce(F.col("always"), F.lit(False)) | (F.col("member_from") <= day), 1) \
        .otherwise(0)
