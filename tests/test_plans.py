"""Test queries that have a SQL equivalent against DuckDB, on typical and edge-case data."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest
from gridsentry.plans import (
    audits,
    audits_sql,
    dashboard,
    loading,
    loading_sql,
    upkeep,
    upkeep_sql,
)
from gridsentry.schemas import ALERTS
from tests.compare import assert_rows_equal, run_sql
from tests.rows import collect_dicts, read_export

ORDERED_QUERIES = {
    loading.initial_load,
    dashboard.recent_hourly_voltage,
    dashboard.recent_alerts,
    dashboard.active_alerts,
    audits.chunk_catalog,
}


def test_accepted_imports_keep_their_ids_or_get_unused_ones(spark, export):
    actual = loading.alert_log_append(spark, export).toArrow().sort_by("import_id")
    expected = run_sql(export, loading_sql.ACCEPTED_ALERT_IMPORTS).sort_by("import_id")
    assert_rows_equal(
        actual.drop_columns("alert_id"), expected.drop_columns("alert_id")
    )
    assert pc.all(pc.equal(actual["alert_id"], expected["alert_id"])).as_py()
    alert_ids = actual["alert_id"].to_pylist() + [
        row["alert_id"] for row in read_export(export, ALERTS)
    ]
    assert None not in alert_ids and len(set(alert_ids)) == len(alert_ids)


def test_compaction_keeps_all_rows_and_merges_only_closed_chunks(spark, export):
    chunks = upkeep.chunk_compaction(spark, export).toArrow()
    contents = chunks.drop_columns(["files_before", "files_after"])
    assert_rows_equal(contents, run_sql(export, upkeep_sql.CHUNK_CONTENTS))
    for chunk in chunks.to_pylist():
        assert chunk["files_after"] == (
            1 if chunk["is_closed"] else chunk["files_before"]
        )
    assert (
        pc.sum(chunks["files_after"]).as_py() < pc.sum(chunks["files_before"]).as_py()
    )


def test_approx_sensor_counts_are_within_tolerance(spark, export):
    estimates = collect_dicts(
        audits.approx_reporting_sensors(spark, export).orderBy("bucket")
    )
    exact_counts = (
        run_sql(export, audits_sql.EXACT_REPORTING_SENSORS)
        .sort_by("bucket")
        .to_pylist()
    )
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate.pop("bucket") == exact.pop("bucket")
        assert estimate.pop("reading_count") == exact.pop("reading_count")
        assert estimate == pytest.approx(exact, rel=0.05)
