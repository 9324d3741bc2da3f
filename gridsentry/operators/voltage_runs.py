"""Detect runs of consecutive voltage readings: stuck values, sags and swells."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridsentry.functions.nominal import NOMINAL_VOLTS
from gridsentry.functions.shapes import first_matching_label
from gridsentry.functions.times import HOUR, MINUTE, elapsed_micros, micros
from gridsentry.operators.running import Total, with_neighbours, with_running_totals
from gridsentry.operators.slices import Slices


def find_stuck_runs(
    readings: DataFrame,
    min_timestamps: int = 3,
    min_duration: timedelta = 30 * MINUTE,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Find runs in which a sensor repeatedly reports the same voltage."""
    constant_voltage = F.when(F.min("voltage") == F.max("voltage"), F.min("voltage"))
    max_temperature = F.max("temperature").alias("temperature")
    return (
        _group_into_runs(
            readings,
            constant_voltage,
            [max_temperature],
            max_gap,
            singles=min_timestamps < 2,
        )
        .agg(
            F.max("time").alias("ended_at"),
            F.max("label").alias("voltage"),
            F.sum("reading_count").alias("reading_count"),
            F.max("temperature").alias("max_temperature"),
            F.count("*").alias("times"),
        )
        .where(F.col("times") >= min_timestamps)
        .where(elapsed_micros("started_at", "ended_at") >= micros(min_duration))
        .drop("times")
    )


def find_excursions(
    readings: DataFrame, tolerance: Decimal = Decimal("0.1"), max_gap: timedelta = HOUR
) -> DataFrame:
    """Find sags and swells beyond ``tolerance`` of the nominal voltage, with their recovery times."""
    kind = first_matching_label(
        {
            "sag": F.min("voltage") < NOMINAL_VOLTS * (1 - tolerance),
            "swell": F.max("voltage") > NOMINAL_VOLTS * (1 + tolerance),
        }
    )
    extremes = [F.min("voltage").alias("lowest"), F.max("voltage").alias("highest")]
    next_is_recovery = F.isnull("next.label") & (
        elapsed_micros("time", "next.time") < micros(max_gap)
    )
    return _group_into_runs(readings, kind, extremes, max_gap).agg(
        F.max("time").alias("ended_at"),
        F.max("label").alias("kind"),
        F.sum("reading_count").alias("reading_count"),
        F.expr("if(max(label) = 'sag', min(lowest), max(highest)) AS extreme_voltage"),
        F.max(F.when(next_is_recovery, F.col("next.time"))).alias("recovered_at"),
    )


def _group_into_runs(
    readings: DataFrame,
    label: Column,
    extra_aggs: Sequence[Column],
    max_gap: timedelta,
    singles: bool = True,
) -> GroupedData:
    """Group each sensor's distinct timestamps into runs with one label and gaps below ``max_gap``.

    ``label`` and ``extra_aggs`` aggregate the readings at each timestamp. A timestamp with a null
    label ends a run and is excluded. If ``singles`` is false, single-timestamp runs may be omitted.
    """
    slices = Slices.plan(readings, ["sensor_id"], "time")
    per_timestamp = slices.per_position(
        readings, label.alias("label"), F.count("*").alias("reading_count"), *extra_aggs
    )
    within_max_gap = elapsed_micros("previous.time", "time") < micros(max_gap)
    continues_run = (F.col("previous.label") == F.col("label")) & within_max_gap
    run_start = Total(F.max, F.when(continues_run, None).otherwise(F.col("time")))
    labelled = with_neighbours(per_timestamp, slices, ["label"]).where(
        "label IS NOT NULL"
    )
    if not singles:
        labelled = labelled.where("label IN (previous.label, next.label)")
    return with_running_totals(labelled, slices, {"started_at": run_start}).groupBy(
        "sensor_id", "started_at"
    )
