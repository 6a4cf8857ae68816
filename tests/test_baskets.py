"""Pairs of products in one basket, against counting them one by one."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from deckhand.plans.baskets import bought_together, pair_counts
from deckhand.sources import Tables


def by_hand(baskets: list[set[int]], k: int) -> list[tuple]:
    held = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in permutations(b, 2))
    out = []
    for product in held:
        lifted = sorted((-n, held[b], b) for (a, b), n in pairs.items()
                        if a == product and n * len(baskets) > held[a] * held[b])
        out += [(product, rank, b, -n, -n / held[product], -n * len(baskets) / (held[product] * other))
                for rank, (n, other, b) in enumerate(lifted[:k], 1)]
    return sorted(out)


def test_matches_counting_by_hand(spark):
    rng = random.Random(1)
    baskets = [set(rng.sample(range(40), rng.choice([1, 2, 3, 9]))) for _ in range(200)]
    # The last checkouts are not complete, or have no items.
    checkouts = [(i, True) for i in range(200)] + [(200, False), (201, None), (202, True)]
    items = [(i, p) for i, b in enumerate(baskets) for p in b for _ in range(rng.choice([1, 1, 3]))]
    items += [(200, 1), (200, 2), (201, 1), (201, 2), (999, 3)]
    t = Tables.of(spark, checkouts=spark.createDataFrame(checkouts, "id long, is_complete boolean"),
                  order_items=spark.createDataFrame(items, "order_id long, product_id long"))
    found = [tuple(r) for r in bought_together(t, k=4).collect()]
    assert sorted(found) == by_hand(baskets, 4)


def test_large_baskets_are_counted_whole(spark):
    sizes = (5000, 2000, 257, 256, 2, 1)
    baskets = spark.createDataFrame([(list(range(n)),) for n in sizes], "products array<long>")
    counts = pair_counts(baskets)
    # Two products are together in every basket that is large enough for the greater one.
    wrong = " + ".join(f"int(high < {n})" for n in sizes)
    assert counts.count() == 5000 * 4999 // 2
    assert counts.filter(f"orders_together <> {wrong}").isEmpty()
