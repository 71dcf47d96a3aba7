"""Estimates of a missing nutriscore_score from the other measures, by least squares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import parse_measure
from pantry.operators.numbering import stored
from pantry.operators.versions import latest_versions
from pantry.schemas import MEASURE_COLUMNS

TARGET = "nutriscore_score"
NUTRIENTS = [c for c in MEASURE_COLUMNS if c != TARGET]
#: Greatest value that 100 g of a product can have.
MAX_ENERGY, MAX_GRAMS = 900, 100


def _least_squares(examples: DataFrame) -> tuple[float, list[float]] | None:
    """Constant and weights with the least squared error; None without examples.

    Only sums over all examples reach the driver. The columns are centred and scaled first, so that
    the sums keep their precision; a column that never changes gets no weight.
    """
    columns = [*NUTRIENTS, TARGET]
    facts = examples.agg(F.count(F.lit(1)), *[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    if not facts[0]:
        return None
    means, spreads = np.array(facts[1::2]), np.array([s or 1.0 for s in facts[2::2]])
    scaled = [(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(columns, means, spreads, strict=True)]
    n = len(NUTRIENTS)
    pairs = [(i, j) for i in range(n) for j in range(i, n + 1)]
    sums = examples.agg(*[F.avg(scaled[i] * scaled[j]).alias(f"_{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((n + 1, n + 1))
    for (i, j), value in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = value
    weights = np.linalg.lstsq(products[:n, :n], products[:n, n], rcond=1e-12)[0] * spreads[n] / spreads[:n]
    return float(means[n] - weights @ means[:n]), weights.tolist()


def missing_nutriscore_estimates(export: DataFrame) -> DataFrame:
    """code, product_name and estimate for current product versions that lack only their nutriscore_score.

    A product counts if its other eight measures are present and possible for 100 g. Those with a
    finite score are the examples that the weights are fitted to. The estimate is null if there are none.
    """
    measures = [parse_measure(F.col(c)).cast("double").alias(c) for c in MEASURE_COLUMNS]
    usable = latest_versions(export, with_counts=False).select("code", "product_name", *measures)
    for c in NUTRIENTS:
        usable = usable.filter(F.col(c).between(0, MAX_ENERGY if c == "energy_kcal_100g" else MAX_GRAMS))
    usable = stored(usable, "usable-products")
    score = F.col(TARGET)
    missing = score.isNull() | F.isnan(score)
    fitted = _least_squares(usable.filter(~missing & (F.abs(score) < float("inf"))))
    estimate = F.lit(None).cast("double")
    if fitted:
        estimate = F.lit(fitted[0])
        for c, weight in zip(NUTRIENTS, fitted[1], strict=True):
            estimate = estimate + F.col(c) * F.lit(weight)
    return usable.filter(missing).select("code", "product_name", estimate.alias("estimate"))
