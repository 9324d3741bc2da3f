"""Batch and streaming readers for landing folders."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.schemas import Table
from gridsentry.sources.files import create_scratch_folder

MICRO_BATCH_BYTES_SETTING = "spark.gridsentry.microBatchBytes"
DEFAULT_MICRO_BATCH_BYTES = 64 * 2**30

# By default, Spark ignores a new file whose timestamp is over a week older than the latest file's.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "1000000d"}
_BATCH_FILE_NAME = r"^([0-9]+)(\.[A-Za-z].*)?\.jsonl$"


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, *, in_steps: bool = False
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, regardless of file age.

    By default a micro-batch includes all available files, so input batches are never split or
    reordered. Scoring depends on this. A query whose result is independent of batch boundaries
    can set ``in_steps`` to process a backlog in micro-batches of bounded size.
    """
    reader = spark.readStream.schema(table.ddl).options(**_NO_FILE_AGE_LIMIT)
    if in_steps:
        max_bytes = spark.conf.get(
            MICRO_BATCH_BYTES_SETTING, str(DEFAULT_MICRO_BATCH_BYTES)
        )
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path).drop(*table.bookkeeping)


def read_json_lines(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read feed lines from ``.jsonl`` files, with the source ``file`` name and a null ``line_id``.

    Files are named ``<batch id>.jsonl``, with a suffix when adding to an existing batch, e.g.
    ``7.repaired.jsonl``. Lines from other files get a null ``batch_id`` and are quarantined
    downstream. ``received_at`` is the file's modification time.
    """
    reader = spark.readStream.options(**_NO_FILE_AGE_LIMIT) if streaming else spark.read
    file_name = F.col("_metadata.file_name")
    return reader.text(folder, pathGlobFilter="*.jsonl").select(
        F.lit(None).cast("long").alias("line_id"),
        F.regexp_extract(file_name, _BATCH_FILE_NAME, 1)
        .try_cast("long")
        .alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
        file_name.alias("file"),
    )


def assign_replay_batch(df: DataFrame, order_col: Column, num_batches: int) -> Column:
    """Return a zero-based batch index that splits ``df`` into batches of roughly equal size.

    Boundaries are approximate quantiles of the integer ``order_col``, so ties share a batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(((order_col > bound).cast("int") for bound in bounds or ()), F.lit(0))


def replay_in_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Replay stored rows in batches ordered by ``order_col``, for order-sensitive streams.

    All batches are staged in one pass. Each iteration then atomically publishes the next batch and
    yields a stream over the batches published so far.
    """
    folder = create_scratch_folder(df.sparkSession)
    batch_col = assign_replay_batch(df, order_col, num_batches)
    try:
        batched_df = df.withColumn("instalment", batch_col)
        batched_df.write.mode("append").partitionBy("instalment").parquet(
            folder.location
        )
        for batch_index in range(num_batches):
            if folder.exists(f"instalment={batch_index}"):
                folder.rename(f"instalment={batch_index}", f"landed-{batch_index}")
            yield df.sparkSession.readStream.schema(df.schema).parquet(
                folder.path("landed-*")
            )
    finally:
        folder.remove()
