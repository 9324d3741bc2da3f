"""Models fitted from each sensor's exact sums of values and products.

The sums are aggregated map-side, so fitting takes one pass and high-volume sensors cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import moments
from gridsentry.functions.exact import to_thousandths
from gridsentry.schemas import METRICS
from gridsentry.sources.files import materialize_to_scratch

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_DISTANCE_SQ = 16.27


def scaled_covariances(readings: DataFrame, measurements: Sequence[str]) -> DataFrame:
    """Compute each sensor's ``reading_count``, ``mean_<x>`` and exact ``<x>_<y>`` for each pair.

    ``<x>_<y>`` is ``n(n - 1)`` times the sample covariance, in squared thousandths.
    """
    terms = moments.moment_terms(measurements)
    for pair in combinations(measurements, 2):
        terms |= moments.product_terms(*pair)
    pairs = combinations_with_replacement(measurements, 2)
    return (
        readings.withColumns({name: to_thousandths(name) for name in measurements})
        .groupBy("sensor_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(
            "sensor_id",
            F.col(moments.COUNT).alias("reading_count"),
            *(moments.mean(name).alias(f"mean_{name}") for name in measurements),
            *(moments.scaled_covariance(*pair).alias("_".join(pair)) for pair in pairs),
        )
    )


def thermal_fits(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line of temperature on current per sensor; null if current is constant."""
    xx = "current_current"
    xy = "current_temperature"
    yy = "temperature_temperature"
    # Doubles suffer catastrophic cancellation on a near-perfect fit; use decimals unless they overflow.
    exact_residual = f"double(try_multiply({xx}, {yy}) - try_multiply({xy}, {xy}))"
    scaled_residual = (
        f"nvl({exact_residual}, greatest(double({xx}) * {yy} - pow({xy}, 2), 0))"
    )
    return scaled_covariances(readings, ["current", "temperature"]).selectExpr(
        "sensor_id",
        "reading_count",
        f"try_divide(double({xy}), {xx}) AS slope",
        "mean_temperature - slope * mean_current AS intercept",
        f"sqrt(try_divide({scaled_residual}, {xx})) / reading_count / 1000 AS rmse",
        f"try_divide(pow({xy}, 2), double({xx}) * {yy}) AS r_squared",
    )


def joint_outliers(
    readings: DataFrame,
    threshold: float = OUTLIER_DISTANCE_SQ,
    min_readings: int = 30,
    min_determinant: float = 1e-6,
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from the sensor mean exceeds ``threshold``.

    Sensors are skipped if they have too few readings, or constant or nearly collinear metrics.
    """
    count = F.col("reading_count").cast("double")
    stddevs = {
        f"stddev_{name}": F.sqrt(F.try_divide(f"{name}_{name}", count * (count - 1)))
        / 1000
        for name in METRICS
    }
    correlations = {
        name: F.expr(f"try_divide({x}_{y}, sqrt({x}_{x}) * sqrt({y}_{y}))")
        for name, (x, y) in zip(("vc", "vt", "ct"), combinations(METRICS, 2))
    }
    sensor_stats = (
        scaled_covariances(readings, METRICS)
        .withColumns(stddevs | correlations)
        .withColumn(
            "determinant", F.expr("1 + 2 * vc * vt * ct - vc * vc - vt * vt - ct * ct")
        )
        .where((count >= min_readings) & (F.col("determinant") >= min_determinant))
    )
    z_scores = {
        name[0]: F.expr(f"try_divide({name} - mean_{name}, stddev_{name})")
        for name in METRICS
    }
    # The inverse of the correlation matrix is expanded in terms of its cofactors.
    distance_sql = """(
        (1 - ct * ct) * v * v + (1 - vt * vt) * c * c + (1 - vc * vc) * t * t
        + 2 * ((vt * ct - vc) * v * c + (vc * ct - vt) * v * t + (vc * vt - ct) * c * t)
    ) / determinant"""
    return (
        readings.join(materialize_to_scratch(sensor_stats), "sensor_id")
        .withColumns(z_scores)
        .select(
            "sensor_id", "time", *METRICS, F.expr(distance_sql).alias("distance_sq")
        )
        .where(F.col("distance_sq") > threshold)
    )
