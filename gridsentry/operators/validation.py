"""Validate incoming rows against the store's constraints. Rows are labelled, never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import records
from gridsentry.functions.shapes import any_of, first_matching_label
from gridsentry.operators.joins import look_up
from gridsentry.schemas import (
    ALERT_DECIMAL_TYPE,
    ALERT_DECIMAL_COLUMNS,
    CRITICAL,
    MEASUREMENTS,
    METRIC_TEXT_LIMIT,
    METRICS,
    REGISTRY_TEXT_LIMITS,
    WARNING,
)

UNKNOWN_SENSOR = "unknown_sensor"
INSERTED = "inserted"


def validate_lines(
    lines: DataFrame, sensors: DataFrame, keep_payloads: Column | bool = False
) -> DataFrame:
    """Parse each feed line into typed columns, adding a rejection ``reason`` if it is invalid.

    The large raw ``payload`` is set to null for valid lines unless ``keep_payloads`` is true.
    """
    fields = ["time", "sensor_id", *MEASUREMENTS]
    raw_cols = {name: f"_record.{name}" for name in fields}
    typed_cols = {
        "time": records.as_timestamp(raw_cols["time"]),
        "sensor_id": records.as_string(raw_cols["sensor_id"]),
        **{
            name: records.as_decimal(raw_cols[name], data_type)
            for name, data_type in MEASUREMENTS.items()
        },
    }
    null_checks = (F.isnull(raw_cols[name]) for name in ("time", "sensor_id", *METRICS))
    overflow_checks = (
        F.isnotnull(raw_cols[name]) & F.isnull(name) for name in MEASUREMENTS
    )
    reason = first_matching_label(
        {
            "malformed": F.isnull("_record"),
            "missing_field": any_of(null_checks),
            "bad_time": F.isnull("time"),
            "bad_number": any_of(
                ~records.is_number(raw_cols[name]) for name in MEASUREMENTS
            ),
            "out_of_range": any_of(overflow_checks),
            UNKNOWN_SENSOR: F.isnull("_is_registered"),
        }
    )
    parsed_df = lines.withColumn(
        "_record", records.parse_json_object(F.col("payload"), fields)
    )
    flagged_df = _flag_existing_keys(
        parsed_df.withColumns(typed_cols), sensors, "sensor_id", "_is_registered"
    )
    return flagged_df.select(
        *lines.columns, *fields, reason.alias("reason")
    ).withColumn(
        "payload", F.when(F.isnotnull("reason") | keep_payloads, F.col("payload"))
    )


def validate_registrations(registrations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add each registration's ``outcome``, and the ``bad_column`` if it is invalid.

    If a new sensor has multiple valid registrations, only the earliest is inserted.
    """
    limits = REGISTRY_TEXT_LIMITS
    missing_col = first_matching_label({name: F.isnull(name) for name in limits})
    too_long_col = first_matching_label(
        {name: F.length(name) > limit for name, limit in limits.items()}
    )
    checked_df = registrations.withColumn(
        "bad_column", F.coalesce(missing_col, too_long_col)
    )
    first_valid_df = _first_per_key(
        checked_df.where(F.isnull("bad_column")), "sensor_id", "registration_id"
    )
    outcome = first_matching_label(
        {
            "missing_value": missing_col.isNotNull(),
            "too_long": too_long_col.isNotNull(),
            "already_registered": F.col("_is_registered"),
            "repeated": F.col("registration_id") > F.col("_first"),
            INSERTED: F.lit(True),
        }
    )
    flagged_df = _flag_existing_keys(checked_df, sensors, "sensor_id", "_is_registered")
    return look_up(flagged_df, first_valid_df, ["sensor_id"], "left").select(
        *registrations.columns, outcome.alias("outcome"), "bad_column"
    )


def validate_alert_imports(
    imports: DataFrame, alerts: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to each imported alert, or null if it is valid."""
    overflow_checks = (
        F.isnotnull(n) & F.col(n).try_cast(ALERT_DECIMAL_TYPE).isNull()
        for n in ALERT_DECIMAL_COLUMNS
    )
    required_cols = ("sensor_id", "metric", "value", "severity")
    reason = first_matching_label(
        {
            "missing_value": any_of(map(F.isnull, required_cols)),
            "too_long": F.length("metric") > METRIC_TEXT_LIMIT,
            "out_of_range": any_of(overflow_checks),
            "bad_severity": ~F.col("severity").isin(WARNING, CRITICAL),
            UNKNOWN_SENSOR: F.isnull("_is_registered"),
            "id_taken": F.col("_is_logged"),
        }
    )
    checked_df = _flag_existing_keys(imports, sensors, "sensor_id", "_is_registered")
    checked_df = _flag_existing_keys(
        checked_df, alerts, "alert_id", "_is_logged"
    ).withColumn("reason", reason)
    first_valid_df = _first_per_key(
        checked_df.where(F.isnull("reason")), "alert_id", "import_id"
    )
    duplicate_reason = F.when(F.col("import_id") > F.col("_first"), "id_taken")
    return look_up(checked_df, first_valid_df, ["alert_id"], "left").select(
        *imports.columns, F.coalesce("reason", duplicate_reason).alias("reason")
    )


def _flag_existing_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if ``key`` is in ``lookup_df`` (must be unique there), else null."""
    return look_up(
        df, lookup_df.select(key, F.lit(True).alias(flag_col)), [key], "left"
    )


def _first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(order_col).alias("_first"))
