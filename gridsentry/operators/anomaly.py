"""Anomaly detection: flag readings that deviate from their sensor's recent behaviour.

Detection has two steps. A *baseline* function attaches to each reading the exact sums of the
readings it is compared with, itself included. :func:`generate_alerts` then produces at most one
alert per reading and metric. The baselines differ only in which readings they include:

* :func:`trailing_baselines`: the lookback window up to the reading's time, for replaying history;
* :func:`compute_arrival_baselines`: readings stored as of its batch, as on the live write path;
* :func:`compute_open_ended_baselines`: the lookback window and all later readings, for bulk loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import moments
from gridsentry.functions.exact import from_thousandths, to_thousandths
from gridsentry.functions.moments import COUNT, moment_column_names, moment_terms
from gridsentry.functions.shapes import any_of, explode_metrics
from gridsentry.functions.times import HOUR, time_bucket, micros
from gridsentry.operators.joins import look_up, apply_bloom_filter
from gridsentry.operators.running import (
    with_open_ended_sums,
    plan_trailing_sum_slices,
    with_trailing_sums,
)
from gridsentry.operators.slices import Slices
from gridsentry.operators.visibility import ARRIVAL, AT, FLOOR, with_visible_sums
from gridsentry.schemas import ALERT_DECIMAL_TYPE, CRITICAL, METRICS, WARNING

# A baseline with zero variance in this metric is unusable and produces no alerts for any metric.
GATE_METRIC = "voltage"

# Columns common to all alerts, regardless of how they were generated.
ALERT_DETAILS = ("sensor_id", "metric", "value", "mean_1h", "stddev_1h", "severity")

_HISTORY_BATCH_ID = -(2**63)


@dataclass(frozen=True)
class DetectorConfig:
    """Lookback window, monitored metrics and alert thresholds in sample standard deviations."""

    lookback: timedelta = HOUR
    warning_sigmas: float = 2
    critical_sigmas: float = 3
    metrics: tuple[str, ...] = METRICS

    def __post_init__(self) -> None:
        if self.lookback <= timedelta(0):
            raise ValueError("the lookback must be positive")
        if not 0 < self.warning_sigmas <= self.critical_sigmas:
            raise ValueError("need 0 < warning_sigmas <= critical_sigmas")
        if not self.metrics or not set(self.metrics) <= set(METRICS):
            raise ValueError(f"metrics must be chosen from {METRICS}")

    @property
    def terms(self) -> dict[str, Column]:
        """The moment terms summed into a baseline, for the monitored metrics and ``GATE_METRIC``."""
        return moment_terms(dict.fromkeys((GATE_METRIC, *self.metrics)))


DEFAULT_DETECTOR = DetectorConfig()


def plan_time_slices(readings: DataFrame, *lookbacks: timedelta) -> Slices:
    """Plan time slices of high-volume sensors, for trailing baselines with any of ``lookbacks``."""
    return plan_trailing_sum_slices(
        _to_fixed_point(readings), ["sensor_id"], AT, list(map(micros, lookbacks))
    )


def trailing_baselines(
    readings: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    slices: Slices | None = None,
) -> DataFrame:
    """Compute the baseline at time ``t`` from the sensor's readings in ``(t - lookback, t]``."""
    slices = slices or plan_time_slices(readings, detector.lookback)
    return with_trailing_sums(
        _to_fixed_point(readings), slices, micros(detector.lookback), detector.terms
    )


def compute_open_ended_baselines(
    readings: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Compute the baseline at time ``t`` from all the sensor's readings after ``t - lookback``."""
    lookback_us = micros(detector.lookback)
    return with_open_ended_sums(
        _to_fixed_point(readings), ["sensor_id"], AT, lookback_us, detector.terms
    )


def compute_arrival_baselines(
    readings: DataFrame,
    history: DataFrame | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Compare a reading with those after ``t - lookback`` in its own and earlier batches.

    ``history`` is the :func:`condensed_history` of what was stored before all of ``readings``.
    The ``carry`` columns of the readings are passed through.
    """
    lookback_start, terms = (
        F.unix_micros("time") - micros(detector.lookback),
        detector.terms,
    )
    events = _to_fixed_point(
        readings,
        F.col("batch_id").alias(ARRIVAL),
        lookback_start.alias(FLOOR),
        *passthrough_cols,
    )
    stored_names = {name: f"_stored_{name}" for name in terms}
    if history is not None:
        history_events = history.withColumnsRenamed(stored_names).withColumn(
            ARRIVAL, F.lit(_HISTORY_BATCH_ID)
        )
        events = events.unionByName(history_events, allowMissingColumns=True)
        terms = {
            name: F.coalesce(stored_names[name], term) for name, term in terms.items()
        }
    baselines = with_visible_sums(events, ["sensor_id"], terms)
    return baselines.withColumnRenamed(ARRIVAL, "batch_id").drop(
        FLOOR, *stored_names.values()
    )


def get_lookback_starts(
    readings: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Return each sensor's ``earliest`` lookback start, in epoch microseconds, and a ``starts`` map.

    The map holds the ``first`` and ``last`` start for each hour in which a lookback starts.
    """
    start = F.unix_micros("time") - micros(detector.lookback)
    starts_by_hour = "map_from_entries(collect_list((hour, (first, last)))) AS starts"
    return (
        readings.groupBy("sensor_id", _floor_to_hour(start))
        .agg(F.min(start).alias("first"), F.max(start).alias("last"))
        .groupBy("sensor_id")
        .agg(F.min("first").alias("earliest"), F.expr(starts_by_hour))
    )


def compute_hourly_sums(readings: DataFrame) -> DataFrame:
    """Compute the moment sums that any detector may need, per sensor and hourly ``bucket``."""
    scaled_readings = _to_fixed_point(
        readings, time_bucket("time", HOUR).alias("bucket")
    )
    sums = (F.sum(term).alias(name) for name, term in moment_terms(METRICS).items())
    return scaled_readings.groupBy("bucket", "sensor_id").agg(*sums)


def aggregate_history(
    stored_readings: DataFrame,
    lookback_starts: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    precomputed_sums: DataFrame | None = None,
) -> DataFrame:
    """Pre-aggregate stored readings to the granularity required by :func:`get_lookback_starts`.

    Readings with no lookback start between them contribute to exactly the same baselines. Hours in
    which none of a sensor's lookbacks starts are therefore aggregated map-side, and only readings
    in the remaining hours are joined to the starts. The join key includes the hour, which spreads
    a high-volume sensor over many tasks. Readings before a sensor's earliest start are dropped.
    Hours with no lookback start may be passed as :func:`compute_hourly_sums` output in
    ``precomputed_sums`` instead of as ``stored_readings``.
    """
    terms = detector.terms
    join_keys = ["sensor_id", "hour"]
    start_ranges = lookback_starts.selectExpr(
        "sensor_id", "earliest", "explode(starts) AS (hour, span)"
    )
    candidates = apply_bloom_filter(
        _to_fixed_point(stored_readings, _floor_to_hour(F.unix_micros("time"))),
        start_ranges,
        join_keys,
    )
    partial_hour_sums = (
        look_up(candidates, start_ranges, join_keys)
        .where(f"{AT} > earliest")
        .groupBy(
            "sensor_id",
            F.expr(f"least(greatest({AT}, span.first), span.last + 1) AS {AT}"),
        )
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    hourly_sums = compute_hourly_sums(stored_readings)
    hourly_sums = (
        hourly_sums
        if precomputed_sums is None
        else hourly_sums.unionByName(precomputed_sums)
    )
    full_hour_sums = (
        look_up(
            hourly_sums.withColumn(AT, F.unix_micros("bucket")),
            lookback_starts,
            ["sensor_id"],
        )
        .where(f"{AT} > earliest AND NOT map_contains_key(starts, {AT})")
        .select(*partial_hour_sums.columns)
    )
    return partial_hour_sums.union(full_hour_sums)


def compute_baseline_statistics(
    baselines: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the baseline count, means and standard deviations per distinct sensor and time."""
    statistics = []
    for metric in detector.metrics:
        statistics.append(moments.mean(metric).alias(f"mean_{metric}"))
        statistics.append(moments.stddev(metric).alias(f"stddev_{metric}"))
    return baselines.dropDuplicates(["sensor_id", AT]).select(
        "sensor_id", F.timestamp_micros(AT).alias("time"), COUNT, *statistics
    )


def find_outliers(
    baselines: DataFrame, metrics: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Return one row per reading and metric beyond a threshold; ``sigmas`` is the highest exceeded.

    A floating-point prefilter discards most readings, so exact arithmetic runs only on the rest.
    """
    prefilters = {
        name: moments.may_exceed_sigmas(name, min(thresholds)) for name in metrics
    }

    def build_metric_columns(metric: str) -> dict[str, Column]:
        sums = dict(
            zip(moment_column_names("value"), map(F.col, moment_column_names(metric)))
        )
        return {"_is_suspect": prefilters[metric], "value": F.col(metric), **sums}

    highest_exceeded = F.coalesce(
        *(
            F.when(moments.exceeds_sigmas("value", threshold), threshold)
            for threshold in sorted(thresholds, reverse=True)
        )
    )
    sigmas = F.when(moments.has_variance(GATE_METRIC), highest_exceeded)
    cols_to_drop = [
        name for metric in METRICS for name in (metric, *moment_column_names(metric))
    ]
    # Both steps drop rows with generators. With filters, predicate pushdown would inline their long
    # expressions upstream, which slows planning and makes the loop too large for the JIT compiler.
    candidates = explode_metrics(
        metrics, build_metric_columns, only_if=any_of(prefilters.values())
    )
    return (
        baselines.select("*", F.timestamp_micros(AT).alias("time"), candidates)
        .where("_is_suspect")
        .withColumn("sigmas", F.explode(F.array_compact(F.array(sigmas))))
        .drop(AT, "_is_suspect", *cols_to_drop)
    )


def generate_alerts(
    baselines: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Generate an alert for each outlier, with its baseline mean and standard deviation."""
    thresholds = [detector.warning_sigmas, detector.critical_sigmas]
    is_critical = F.col("sigmas") == detector.critical_sigmas
    numeric_cols = {
        "value": F.col("value"),
        "mean_1h": moments.rounded_mean("value"),
        "stddev_1h": moments.rounded_stddev("value"),
    }
    return (
        find_outliers(baselines, detector.metrics, thresholds)
        .withColumns(
            {
                name: from_thousandths(col).cast(ALERT_DECIMAL_TYPE)
                for name, col in numeric_cols.items()
            }
        )
        .withColumn("severity", F.when(is_critical, CRITICAL).otherwise(WARNING))
        .drop(COUNT, "sigmas", *moment_column_names("value"))
    )


def replayed_alerts(
    readings: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Generate alerts by replaying history in event time; ``detected_at`` is the reading time."""
    alerts = generate_alerts(trailing_baselines(readings, detector), detector)
    return alerts.withColumn("detected_at", F.col("time"))


def bulk_alerts(
    readings: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Generate alerts treating all readings as one batch; ``detected_at`` is the reading time."""
    alerts = generate_alerts(compute_open_ended_baselines(readings, detector), detector)
    return alerts.withColumn("detected_at", F.col("time"))


def arrival_alerts(
    readings: DataFrame,
    history: DataFrame | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Generate alerts by scoring batches in order; ``detected_at`` is the batch arrival time."""
    passthrough_cols = [
        name for name in ("received_at", "line_id") if name in readings.columns
    ]
    alerts = generate_alerts(
        compute_arrival_baselines(readings, history, detector, passthrough_cols),
        detector,
    )
    return alerts.withColumnRenamed("received_at", "detected_at")


def _to_fixed_point(readings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return readings.select(
        "sensor_id",
        F.unix_micros("time").alias(AT),
        *(to_thousandths(metric).alias(metric) for metric in METRICS),
        *extra_cols,
    )


def _floor_to_hour(timestamp_us: Column) -> Column:
    return (timestamp_us - F.pmod(timestamp_us, F.lit(micros(HOUR)))).alias("hour")
