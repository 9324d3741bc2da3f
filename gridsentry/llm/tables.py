"""Reader for corpus tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.session import apply_defaults

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, limiting Arrow batches to 4 MiB unless the session already sets a limit."""
    apply_defaults(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")
    return spark.read.parquet(f"{folder}/{name}.parquet")
