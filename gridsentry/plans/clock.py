"""Default as-of times for pipelines called without an explicit ``now``.

A live store uses the wall clock. An export is a static snapshot, so it uses a fixed timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from gridsentry.functions.times import HOUR, utc, wall_clock
from gridsentry.sources.exports import Export, TableSource, open_tables

# The export timestamp, and the time by which the feed pending at export has fully arrived.
EXPORTED_AT = utc("2025-04-15T14:20:00")
FEED_ENDS_AT = EXPORTED_AT + 3 * HOUR


def open_tables_at(
    spark: SparkSession, folder: str, now: datetime | None
) -> tuple[TableSource, datetime]:
    """Open a store or an export and return its tables with the as-of time for querying them."""
    tables = open_tables(spark, folder)
    return tables, now or (EXPORTED_AT if isinstance(tables, Export) else wall_clock())
