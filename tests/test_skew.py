"""Test that skew-handling operators split hot keys into bounded slices without changing results."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.operators import visibility
from gridsentry.operators.components import find_connected_components
from gridsentry.operators.joins import look_up
from gridsentry.operators.quantiles import compute_medians
from gridsentry.operators.running import (
    Span,
    Total,
    with_open_ended_sums,
    running_totals,
    plan_trailing_sum_slices,
    with_trailing_sums,
    with_neighbours,
)
from gridsentry.operators.slices import FANOUT, SLICE, Slices, boundary_salt
from gridsentry.operators.visibility import with_visible_sums
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("thin_slices")


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed data: two thirds of the rows share a key, and a third of those a position."""
    return spark.range(120_000, numPartitions=24).selectExpr(
        "if(id % 3 > 0, 0, id % 1000) AS key",
        "if(id % 9 IN (1, 2), 500, pmod(hash(id), 20000) - 5000) AS position",
        "pmod(hash(id, 1), 100) - 30 AS value",
    )


def test_slices_are_bounded_and_ordered(rows):
    slices = Slices.plan(rows, ["key"], "position")
    assert slices.most_cuts > FANOUT
    salted_df = slices.assign(rows).withColumn("salt", boundary_salt())
    group_sizes = salted_df.groupBy("key", SLICE, "salt").count()
    assert group_sizes.agg(F.max("count")).first()[0] < 3000
    assert salted_df.where(f"key > 0 AND {SLICE} IS NOT NULL").isEmpty()

    slice_bounds = (
        salted_df.where("key = 0")
        .groupBy(SLICE)
        .agg(F.min("position"), F.max("position"))
    )
    ranges = sorted(slice_bounds.collect())
    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )
    assert all(low == high for slice_id, low, high in ranges if slice_id % 2)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_native_window_functions(rows, keys):
    key_window = Window.partitionBy(*keys)
    windows = {
        Span.UP_TO: key_window.orderBy("position"),
        Span.FROM: key_window.orderBy(F.desc("position")),
        Span.WHOLE: key_window,
    }
    value = F.expr("if(value > 60, hash(position, value), NULL)")
    totals = {
        f"{aggregate.__name__}_{frame.name}": Total(aggregate, value, frame)
        for aggregate in (F.sum, F.min, F.max)
        for frame in Span
    }
    window_exprs = {
        name: t.aggregate(value).over(windows[t.span]) for name, t in totals.items()
    }
    expected = rows.withColumns(window_exprs)
    assert_rows_equal(
        running_totals(rows, keys, "position", totals).select(*expected.columns),
        expected,
    )


def test_neighbours_match_lag_and_lead_across_slices(rows):
    slices = Slices.plan(rows, ["key"], "position")
    points = slices.per_position(rows, F.sum("value").alias("value"))
    point = F.struct("position", "value")
    ordered_window = Window.partitionBy("key").orderBy("position")
    expected = points.withColumns(
        {
            "previous": F.lag(point).over(ordered_window),
            "next": F.lead(point).over(ordered_window),
        }
    )
    select_exprs = ["key", "position", "string(previous)", "string(next)"]
    actual = with_neighbours(points, slices, ["value"])
    assert_rows_equal(
        actual.selectExpr(*select_exprs), expected.selectExpr(*select_exprs)
    )


@pytest.mark.parametrize("length", [1, 700])
def test_range_sums_match_cumulative_sum_differences(rows, length):
    slices = plan_trailing_sum_slices(rows, ["key"], "position", [length])
    sum_exprs = {"total": F.col("value")}
    key_window = Window.partitionBy("key")
    total = F.sum("value")
    cumulative_window = key_window.orderBy("position")
    expired_sum = F.zeroifnull(
        total.over(cumulative_window.rangeBetween(Window.unboundedPreceding, -length))
    )
    trailing_df = with_trailing_sums(rows, slices, length, sum_exprs)
    assert_rows_equal(
        trailing_df,
        rows.withColumn("total", total.over(cumulative_window) - expired_sum),
    )
    open_ended_df = with_open_ended_sums(rows, ["key"], "position", length, sum_exprs)
    assert_rows_equal(
        open_ended_df, rows.withColumn("total", total.over(key_window) - expired_sum)
    )


def test_lookup_uses_aqe_skew_join_even_against_an_aggregate(rows, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    key_counts = rows.groupBy("key").count()
    joined_df = look_up(rows, key_counts, ["key"])
    assert_rows_equal(joined_df, rows.join(key_counts, "key"))
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_medians_are_exact(rows):
    actual = compute_medians(rows, ["key"], "position").selectExpr(
        "key", "n", "double(median) AS median"
    )
    expected = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.median("position").alias("median")
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("distinct", [4, 5000])
def test_visible_sums_match_self_join(spark, distinct):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 4 > 0, 0, id % 40) AS key",
        f"bigint(pmod(hash(id, 1), {distinct})) AS arrival",
        f"bigint(pmod(hash(id, 2), {distinct})) AS at",
        f"if(id % 7 > 0, bigint(pmod(hash(id, 3), {distinct} + 2)) - 1, NULL) AS floor",
    )
    join_condition = "a.key = b.key AND b.arrival <= a.arrival AND b.at > a.floor"
    expected = (
        df.alias("a")
        .where("floor IS NOT NULL")
        .join(df.alias("b"), F.expr(join_condition), "left")
        .groupBy("a.id")
        .agg(F.expr("nvl(sum(b.id), 0) AS total"))
    )
    assert_rows_equal(
        with_visible_sums(df, ["key"], {"total": F.col("id")}).select("id", "total"),
        expected,
    )


def test_in_memory_slice_size_is_bounded_regardless_of_max_cuts(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id",
        "id % 9 div 8 AS key",
        "id div 5 AS arrival",
        "id - pmod(hash(id), 900) AS at",
    )
    df = df.withColumn("floor", F.col("at") - 300)
    sum_exprs = {"total": F.col("id")}
    expected = with_visible_sums(df, ["key"], sum_exprs).toArrow()
    monkeypatch.setattr("gridsentry.operators.slices.ROWS_IN_MEMORY", 200)
    monkeypatch.setattr("gridsentry.operators.slices.MAX_CUTS", 10)
    slices = Slices.plan(df, ["key"], "arrival", in_memory=True)
    assert slices.busy is None
    assert (
        slices.assign(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 400
    )
    assert_rows_equal(
        with_visible_sums(df, ["key"], sum_exprs).select(*expected.column_names),
        expected,
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(10, 510), 500)
    pairs = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    edges = spark.createDataFrame(map(sorted, pairs), "root long, node long")
    expected = [(node, 10) for node in range(11, 510)]
    expected += [(node, 1000) for node in (*range(1001, 1500), 2000)]
    assert_rows_equal(find_connected_components(edges).select("node", "root"), expected)


def test_hot_key_history_is_summed_but_excluded_from_per_slice_processing(spark):
    df = spark.range(3000).selectExpr(
        "0 AS key",
        "greatest(id - 2989, 0) AS arrival",
        "id AS at",
        "if(id >= 2990, id - 1000, NULL) AS floor",
    )
    with mock.patch.object(
        visibility, "_sums_in_slices", wraps=visibility._sums_in_slices
    ) as spy:
        actual = with_visible_sums(df, ["key"], {"total": F.lit(1)})
    assert_rows_equal(
        actual.select("at", "total"),
        [(event_time, 1000) for event_time in range(2990, 3000)],
    )
    assert spy.call_args.args[0].count() == 10
