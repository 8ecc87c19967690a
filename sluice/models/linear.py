"""Applying learnt weights."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_DECIMALS = 5


def weighted_sum(weights: Iterable[float], features: Iterable[Column]) -> Column:
    """A linear model as a plain expression, which scores inside generated code.

    The last bits of a fitted weight depend on the order in which tasks finish. Dropping them
    makes the same input give the same scores.
    """
    terms = (
        round(float(w), WEIGHT_DECIMALS) * x
        for w, x in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(0.0))
