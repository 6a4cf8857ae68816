"""Reports that promise an order come in it."""

from __future__ import annotations

from deckhand.plans.affinity import run_product_type_counts
from deckhand.plans.audiences import run_seller_gmv_cohorts
from deckhand.plans.program import run_seller_pre_post_lift

TIERS = ["Enterprise", "Professional", "Pre-Professional", "Hobbyist", None]


def test_product_types_by_count(spark, root):
    counts = [r.item_count for r in run_product_type_counts(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)


def test_tiers_from_the_top(spark, root):
    places = [TIERS.index(r.gmv_cohort) for r in run_seller_gmv_cohorts(spark, root).collect()]
    assert places == sorted(places)


def test_lifts_from_the_highest_unknown_last(spark, root):
    lifts = [r.lift for r in run_seller_pre_post_lift(spark, root).collect()]
    assert lifts == sorted(lifts, key=lambda x: (x is None, -(x or 0)))
