"""Joins on grouping keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two aggregates on ``keys`` treating NULL as a value, keeping one copy of the keys.

    Group-by keys can be NULL (a NULL product id is its own group), and a plain equi-join
    would drop those groups; ``<=>`` keeps them and still plans as an equi-join.
    """
    renamed = right.select(*[right[k].alias(f"_r_{k}") for k in keys],
                           *[right[c] for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
