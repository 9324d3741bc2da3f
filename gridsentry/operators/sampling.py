"""Deterministic random sampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.operators.joins import look_up
from gridsentry.sources.files import materialize_to_scratch

_BUCKETS_PER_DRAW = 16


def sample_per_group(
    rows: DataFrame, key: str, columns: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group, uniformly and without replacement.

    Each group's rows are hashed into buckets and counted. The first stage uses the counts to set
    a quota per bucket, and the second selects the rows, so at most a sixteenth of a large group's
    rows are shuffled. ``weight`` scales the sample back up to the population.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(size * _BUCKETS_PER_DRAW)).alias(
        "_bucket"
    )
    rows = rows.select(key, *columns, bucket)
    bucket_keys = [key, "_bucket"]
    bucket_counts_df = materialize_to_scratch(
        rows.groupBy(*bucket_keys).agg(F.count("*").alias("_copies"))
    )
    # Prune buckets whose lowest random score is not selected, since none of their rows can be.
    candidate_buckets_df = _take_lowest_per_group(
        bucket_counts_df.withColumn(
            "_ticket", _exponential_spacing(F.lit(1), bucket_keys, seed)
        ),
        [key],
        size,
    )
    bucket_draws_df = _draw(candidate_buckets_df, [key], bucket_keys, size, seed)
    quotas_df = bucket_draws_df.groupBy(*bucket_keys).agg(F.count("*").alias("_quota"))

    row_keys = [*bucket_keys, *columns]
    grouped_candidates = look_up(
        rows, materialize_to_scratch(quotas_df), bucket_keys
    ).groupBy(*row_keys, "_quota")
    row_draws_df = _draw(
        grouped_candidates.agg(F.count("*").alias("_copies")),
        bucket_keys,
        row_keys,
        size,
        seed,
    )
    populations_df = bucket_counts_df.groupBy(key).agg(
        F.sum("_copies").alias("population")
    )
    weight = f"population / least(population, {size}) AS weight"
    sample_df = row_draws_df.where("_rank <= _quota").join(populations_df, key)
    return sample_df.selectExpr(key, *columns, "population", weight)


def _draw(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample from the ``_copies`` in each group, returning one ranked row per selected copy.

    Each copy gets an exponentially distributed score (``_ticket``), and the lowest are selected.
    Copies with the same ``id_cols`` would hash identically, so their scores are generated in
    ascending order by summing exponential spacings (Renyi, 1953). At most ``size`` can be
    selected, which bounds the cost of heavily duplicated rows.
    """
    score = F.sum(_exponential_spacing(F.col("_copy"), id_cols, seed))
    scored_df = counts_df.withColumn(
        "_copy", F.expr(f"explode(sequence(1, int(least(_copies, {size}))))")
    ).withColumn("_ticket", score.over(Window.partitionBy(*id_cols).orderBy("_copy")))
    return _take_lowest_per_group(scored_df, group_cols, size)


def _exponential_spacing(
    copy_index: Column, id_cols: Sequence[str], seed: int
) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols, copy_index), 11)
    return -F.log((bits + 1) / float(2**53)) / (F.col("_copies") - copy_index + 1)


def _take_lowest_per_group(
    scored_df: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy("_ticket"))
    return scored_df.withColumn("_rank", rank).where(F.col("_rank") <= size)
