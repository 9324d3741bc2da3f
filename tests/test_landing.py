"""Test reading files from landing folders."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridsentry.jobs.ingest import ingest
from gridsentry.schemas import ALERTS, FEED, HOURLY_SUMMARY, READINGS, REJECTED_LINES
from gridsentry.sources.exports import Export
from gridsentry.sources.landing import (
    MICRO_BATCH_BYTES_SETTING,
    assign_replay_batch,
    read_json_lines,
)
from gridsentry.streaming.summaries import start_hourly_summary_stream
from tests.compare import assert_rows_equal
from tests.rows import to_arrow_table, line, reading


@pytest.fixture
def feed(tmp_path):
    """Create an empty landing folder."""
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def test_multi_file_export_is_streamed_in_bounded_micro_batches(
    spark, store, tmp_path, configure
):
    folder = tmp_path / "sensor_readings.parquet"
    folder.mkdir()
    for voltage in (229, 230, 234):
        pq.write_table(
            to_arrow_table(READINGS, [reading(voltage=voltage)]),
            folder / f"{voltage}.parquet",
        )
    configure(MICRO_BATCH_BYTES_SETTING, "1")
    readings = Export(spark, str(tmp_path)).stream(READINGS, in_steps=True)
    query = start_hourly_summary_stream(store, readings)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_rows_equal(
        store.read(HOURLY_SUMMARY).select("avg_voltage", "reading_count"), [(231, 3)]
    )


def test_all_files_are_processed_regardless_of_filename(
    spark, registered, feed, caplog
):
    for name in ("2025-04-15", "2025-04-16", "7", "7.more"):
        (feed / f"{name}.jsonl").write_text(line(1)["payload"])
        ingest(registered, read_json_lines(spark, str(feed)))
    assert_rows_equal(registered.read(READINGS).select("batch_id"), [(7,), (7,)])
    assert_rows_equal(
        registered.read(REJECTED_LINES).select("reason"), [("no_batch",)] * 2
    )
    assert caplog.text.count("gives no batch id") == 2


def test_replay_batches_preserve_order_and_do_not_split_ties(spark):
    df = spark.range(1000).selectExpr("greatest(id, 600) AS arrival")
    batches = df.groupBy(assign_replay_batch(df, F.col("arrival"), 4))
    ranges = sorted(batches.agg(F.min("arrival"), F.max("arrival")).collect())
    assert len(ranges) > 1
    assert all(prev[2] < curr[1] for prev, curr in zip(ranges, ranges[1:]))
