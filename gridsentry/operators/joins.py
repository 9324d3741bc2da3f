"""Join helpers optimized for skewed keys and highly selective joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.times import HOUR, time_bucket, micros, shift_time
from gridsentry.sources.files import materialize_to_scratch

# Hours are bucketed modulo this value, which bounds the work for a period of any length.
_MAX_HOUR_BUCKETS = 4096

# Maximum Bloom filter size in 64-bit words, regardless of table size.
_BLOOM_FILTER_WORDS = 2**18


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` without sending all rows of a hot key to one task.

    Spark broadcasts the lookup table only if it is under the size threshold. Otherwise adaptive
    query execution splits the skewed partitions of ``df``, but only if both sides come directly
    from a shuffle, which is not the case after an aggregation or join on the same keys. Adding a
    hash of the keys to the join keys forces that shuffle.
    """
    cast_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    key_hash = F.hash(*cast_keys).alias("_key_hash")
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``lookup_df``, plus a few false positives.

    Each lookup key sets one bit and only the bitmap is broadcast, so ``df`` is not shuffled. Use
    this as a pre-filter before an exact join to a table that may be too large to broadcast.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS)).alias(
        "_word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.where(bit_mask.bitwiseAND(F.col("_bits")) != 0).drop("_word", "_bits")


def filter_near_periods(
    df: DataFrame, periods: DataFrame, lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Keep rows in the hours that overlap a period for their sensor or the ``lookback`` before it.

    ``periods`` run from ``starts_at`` to ``ends_at``. Their overall time range is pushed down to
    the scan. The result is materialized, so pass only the columns that are needed.
    """

    def to_epoch_hour(time_col: Column | str) -> Column:
        return (F.unix_micros(time_bucket(time_col, HOUR)) / micros(HOUR)).cast("long")

    start = shift_time("starts_at", -lookback)
    end = F.greatest("starts_at", "ends_at")
    bounds = periods.agg(F.min(F.unix_micros(start)), F.max(F.unix_micros(end))).first()
    hours = F.sequence(
        to_epoch_hour(start),
        F.least(to_epoch_hour(end), to_epoch_hour(start) + _MAX_HOUR_BUCKETS),
    )
    sensor_hours = (
        periods.select("sensor_id", F.explode(hours).alias("_hour"))
        .withColumn("_hour", F.pmod("_hour", F.lit(_MAX_HOUR_BUCKETS)))
        .distinct()
    )
    return materialize_to_scratch(
        df.where(
            F.col("time").between(
                *(F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
            )
        )
        .withColumn("_hour", F.pmod(to_epoch_hour("time"), F.lit(_MAX_HOUR_BUCKETS)))
        .join(materialize_to_scratch(sensor_hours), ["sensor_id", "_hour"], "semi")
        .drop("_hour")
    )
