"""Model features that are available before departure."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def piecewise_linear_features(
    name: str, value: Column, knots: Sequence[float]
) -> dict[str, Column]:
    """Build a piecewise linear encoding of ``value`` that is constant outside the knot range.

    Each feature rises from 0 to 1 between adjacent knots. A missing-value indicator is included.
    """
    features = {f"{name}_missing": value.isNull()}
    for index, (low, high) in enumerate(pairwise(knots)):
        scaled_value = (value - low) / (high - low)
        features[f"{name}_{index}"] = F.least(
            F.greatest(scaled_value, F.lit(0)), F.lit(1)
        )
    return features


def seasonal_features(n_harmonics: int = 2) -> dict[str, Column]:
    """Build Fourier terms for yearly seasonality from the departure week.

    Unlike month indicators, these interpolate across gaps in the training data.
    """
    angle = F.weekofyear("scheduled_departure") * (2 * math.pi / 52)
    return {
        f"year_{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in range(1, n_harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    }
