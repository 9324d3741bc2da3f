"""Fault classification for periods of readings, trained on technicians' findings.

Features compare a period with the same sensor's readings just before and after it, and at the
same time on nearby days. A random forest predicts the finding from those features.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import moments
from gridsentry.functions.exact import to_thousandths
from gridsentry.functions.nominal import NOMINAL_VOLTS
from gridsentry.functions.times import DAY, HOUR, shift_time
from gridsentry.operators.joins import look_up, filter_near_periods
from gridsentry.operators.running import period_sums
from gridsentry.schemas import METRICS
from gridsentry.session import checkpoint

NEARBY_DAYS = (-3, -2, -1, 1, 2, 3)
FLANK_DURATION = 2 * HOUR

_FEATURES = {
    "voltage_from_nominal": f"nvl(voltage - {NOMINAL_VOLTS}, 0)",
    "voltage_from_flanks": "nvl(voltage - flank_voltage, 0)",
    "voltage_from_usual": "nvl(voltage - nvl(usual_voltage, flank_voltage), 0)",
    "current_to_flanks": "nvl(try_divide(current, flank_current), 1)",
    "current_to_usual": "nvl(try_divide(current, nvl(usual_current, flank_current)), 1)",
    "temperature_from_flanks": "nvl(temperature - flank_temperature, 0)",
    "temperature_from_usual": "nvl(temperature - nvl(usual_temperature, flank_temperature), 0)",
    "voltage_stddev": "nvl(voltage_stddev, -1)",
}


def extract_period_features(inspections: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the inspected period's ``reading_count`` and feature columns to each inspection."""
    start, end = F.col("starts_at"), F.col("ends_at")
    intervals = [
        ("own", start, end),
        ("flank", shift_time(start, -FLANK_DURATION), start),
        ("flank", end, shift_time(end, FLANK_DURATION)),
        *(
            ("usual", shift_time(start, DAY, days), shift_time(end, DAY, days))
            for days in NEARBY_DAYS
        ),
    ]
    stack_args = (
        column for role, *bounds in intervals for column in (F.lit(role), *bounds)
    )
    periods = inspections.select(
        "inspection_id",
        "sensor_id",
        F.stack(F.lit(len(intervals)), *stack_args).alias(
            "role", "starts_at", "ends_at"
        ),
    )
    readings = filter_near_periods(
        readings.select("sensor_id", "time", *METRICS), periods
    )
    scaled_readings = readings.withColumns(
        {metric: to_thousandths(metric) for metric in METRICS}
    )
    period_moments = period_sums(
        scaled_readings, periods, "sensor_id", moments.moment_terms(METRICS)
    )

    is_own, is_flank, is_usual = (
        F.col("role") == role for role in ("own", "flank", "usual")
    )
    aggregations = [
        F.sum(F.when(is_own, F.col(moments.COUNT)).otherwise(0)).alias("reading_count"),
        F.max(F.when(is_own, moments.stddev("voltage"))).alias("voltage_stddev"),
    ]
    for metric in METRICS:
        mean = moments.mean(metric)
        aggregations.append(F.max(F.when(is_own, mean)).alias(metric))
        aggregations.append(F.avg(F.when(is_flank, mean)).alias(f"flank_{metric}"))
        aggregations.append(F.median(F.when(is_usual, mean)).alias(f"usual_{metric}"))
    inspection_stats = period_moments.groupBy("inspection_id").agg(*aggregations)
    return inspections.join(inspection_stats, "inspection_id").selectExpr(
        *inspections.columns,
        "reading_count",
        *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
    )


def classify_faults(
    inspections: DataFrame,
    readings: DataFrame,
    training_cutoff: datetime,
    num_trees: int = 40,
) -> DataFrame:
    """Train on findings before ``training_cutoff`` and predict those of inspections from then on."""
    features = checkpoint(extract_period_features(inspections, readings))
    training = features.where(
        (F.col("starts_at") < training_cutoff) & F.isnotnull("finding")
    )
    holdout = features.where(F.col("starts_at") >= training_cutoff)

    min_label, max_label = training.agg(F.min("finding"), F.max("finding")).first()
    if min_label == max_label:
        predictions = holdout.withColumn(
            "predicted_finding", F.lit(min_label).cast("string")
        )
    else:
        predictions = _fit_forest(training, num_trees).transform(holdout)
    return predictions.select(
        "inspection_id", "finding", "reading_count", "predicted_finding"
    )


def _fit_forest(training: DataFrame, num_trees: int) -> PipelineModel:
    """Fit a random forest with balanced class weights, so healthy periods don't outweigh rare faults."""
    indexer = StringIndexer(
        inputCol="finding", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(training)
    # For reproducibility, weights are whole numbers so their sum is order-independent, and the
    # examples have a fixed partitioning and sort order because the forest samples by position.
    class_weights = training.groupBy("finding").agg(
        F.rint(2**32 / F.count("*")).alias("weight")
    )
    num_partitions = training.sparkSession.sparkContext.defaultParallelism
    examples = (
        indexer.transform(look_up(training, class_weights, ["finding"]))
        .repartition(num_partitions, "inspection_id")
        .sortWithinPartitions("inspection_id")
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(
            weightCol="weight", numTrees=num_trees, maxDepth=6, maxBins=64, seed=1
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_finding", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(examples)
