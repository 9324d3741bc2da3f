"""Skew-tolerant running totals, lag/lead values and time-range sums.

Each is computed with a window within a slice, plus an offset derived from one summary row per
slice. There are at most three slices per boundary, so the offsets are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridsentry.operators.slices import SALT, SLICE, Slices, is_on_boundary


class Span(Enum):
    """The rows of a group that a total covers. Rows tied on position are always included."""

    UP_TO = "up to the row"
    FROM = "from the row on"
    WHOLE = "the whole group"


class Total(NamedTuple):
    """``aggregate`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` over ``span``."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    span: Span = Span.UP_TO


_MERGE_TEMPLATES = {
    F.sum: "coalesce({0} + {1}, {0}, {1})",
    F.min: "least({0}, {1})",
    F.max: "greatest({0}, {1})",
}


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, totals: Mapping[str, Total]
) -> DataFrame:
    """Add running totals per ``keys`` group, ordered by ``order_col``, slicing as needed."""
    return _compute_running_totals(df, Slices.plan(df, keys, order_col), totals)


def with_running_totals(
    df: DataFrame, slices: Slices, totals: Mapping[str, Total]
) -> DataFrame:
    """Add :func:`running_totals` to the output of :meth:`Slices.per_position`."""
    return _add_totals(df, df, slices, totals)


def with_neighbours(
    df: DataFrame, slices: Slices, columns: Sequence[str] = ()
) -> DataFrame:
    """Add structs ``previous`` and ``next`` with the position and ``columns`` of adjacent rows.

    ``df`` must be the output of :meth:`Slices.per_position`.
    """
    row_struct = F.struct(slices.position, *columns)
    slice_window = Window.partitionBy(*slices.groups).orderBy(slices.position)
    neighbours_df = df.withColumns(
        {
            "previous": F.lag(row_struct).over(slice_window),
            "next": F.lead(row_struct).over(slice_window),
        }
    )
    if not slices.has_cuts:
        return neighbours_df
    cross_slice_window = Window.partitionBy(*slices.keys).orderBy(SLICE)
    slice_edges_df = (
        _filter_sliced_groups(df, slices)
        .groupBy(*slices.groups)
        .agg(F.min(row_struct).alias("first"), F.max(row_struct).alias("last"))
        .select(
            *slices.groups,
            F.lag("last").over(cross_slice_window).alias("_before"),
            F.lead("first").over(cross_slice_window).alias("_after"),
        )
    )
    return (
        neighbours_df.join(F.broadcast(slice_edges_df), slices.groups, "left")
        .withColumns(
            {
                "previous": F.coalesce("previous", "_before"),
                "next": F.coalesce("next", "_after"),
            }
        )
        .drop("_before", "_after")
    )


def plan_trailing_sum_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, lengths: Sequence[int]
) -> Slices:
    """Plan slices for :func:`with_trailing_sums` over any of the given window lengths.

    That function adds a copy of each row shifted forward by the window length, so some rows are
    shifted in the same way before the boundaries are chosen.
    """
    random_offset = (
        f"array(0L, {', '.join(map(str, lengths))})[int(rand(0) * {len(lengths) + 1})]"
    )
    shifted_df = df.select(
        *keys, F.expr(f"{order_col} + {random_offset} AS {order_col}")
    )
    return Slices.plan(shifted_df, keys, order_col)


def with_trailing_sums(
    df: DataFrame, slices: Slices, length: int, terms: Mapping[str, Column]
) -> DataFrame:
    """Add the sums of integer ``terms`` over the group's rows in ``(p - length, p]``.

    A sliding frame would recompute every window. Each sum here is a difference of running sums,
    so the cost per row is independent of the number of rows in the window. In a sliced group a
    row may expire in a different slice, so a negated copy is added at its expiry position.
    """
    running_window = Window.partitionBy(*slices.keys).orderBy(slices.position)
    expired_window = running_window.rangeBetween(Window.unboundedPreceding, -length)
    sums = {name: F.sum(term) for name, term in terms.items()}
    unsliced_df = (
        _partition_unsliced_groups(df, slices)
        .withColumns(
            {name: total.over(running_window) for name, total in sums.items()}
            | {
                f"_expired_{name}": total.over(expired_window)
                for name, total in sums.items()
            }
        )
        .selectExpr(*df.columns, *(f"{n} - nvl(_expired_{n}, 0) AS {n}" for n in terms))
    )
    if not slices.has_cuts:
        return unsliced_df
    sign = F.expr("if(_is_twin, -1, 1)")
    totals = {name: Total(F.sum, term * sign) for name, term in terms.items()}
    return unsliced_df.unionByName(
        _totals_with_shifted_copies(df, slices, length, totals)
    )


def with_open_ended_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    length: int,
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of integer ``terms`` over all the group's rows after ``p - length``.

    In a sliced group, each row is counted via a copy shifted to the last position whose window
    includes it.
    """
    slices = plan_trailing_sum_slices(df, keys, order_col, [length - 1])
    descending_window = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    open_ended_window = descending_window.rangeBetween(
        Window.unboundedPreceding, length - 1
    )
    unsliced_df = _partition_unsliced_groups(df, slices).withColumns(
        {name: F.sum(term).over(open_ended_window) for name, term in terms.items()}
    )
    if not slices.has_cuts:
        return unsliced_df
    is_copy = F.col("_is_twin")
    totals = {
        name: Total(F.sum, F.when(is_copy, term), Span.FROM)
        for name, term in terms.items()
    }
    return unsliced_df.unionByName(
        _totals_with_shifted_copies(df, slices, length - 1, totals)
    )


def period_sums(
    df: DataFrame, periods: DataFrame, key: str, terms: Mapping[str, Column]
) -> DataFrame:
    """Add to each period the sums of integer ``terms`` over rows matching its key and time range.

    ``df`` must have a ``time`` column. ``periods`` must be distinct, and each covers
    ``[starts_at, ends_at)``. Subtracting the running sums at the two endpoints avoids a range
    join, regardless of how long the periods are or how much they overlap.
    """
    endpoints_df = periods.selectExpr(
        key,
        "struct(*) AS _period",
        "stack(2, -1, starts_at, 1, greatest(starts_at, ends_at)) AS (_sign, _end)",
    ).selectExpr(key, "unix_micros(_end) - 1 AS _at", "_period", "_sign")
    values_df = df.select(
        key,
        F.unix_micros("time").alias("_at"),
        *(term.alias(name) for name, term in terms.items()),
    )
    events_df = values_df.unionByName(endpoints_df, allowMissingColumns=True)
    return (
        running_totals(
            events_df, [key], "_at", {name: Total(F.sum, name) for name in terms}
        )
        .where("_sign IS NOT NULL")
        .groupBy("_period")
        .agg(*(F.expr(f"nvl(sum(_sign * {name}), 0) AS {name}") for name in terms))
        .select("_period.*", *terms)
    )


def _compute_running_totals(
    df: DataFrame, slices: Slices, totals: Mapping[str, Total]
) -> DataFrame:
    return _add_totals(slices.distribute(df), slices.assign(df), slices, totals)


def _add_totals(
    partitioned_df: DataFrame,
    assigned_df: DataFrame,
    slices: Slices,
    totals: Mapping[str, Total],
) -> DataFrame:
    """Compute totals within each slice and merge in the offsets from the other slices.

    Both inputs hold the same rows. Slice summaries use ``assigned_df`` to avoid a full shuffle.
    """
    partition_cols = (
        [*slices.groups, SALT] if SALT in partitioned_df.columns else slices.groups
    )
    local_totals_df = partitioned_df.withColumns(
        _window_aggregates(totals, partition_cols, slices.position)
    )
    if not slices.has_cuts:
        return local_totals_df
    merged_totals = {}
    for name, total in totals.items():
        offset_col = f"_carry_{name}"
        if total.span is Span.WHOLE:
            merged_totals[name] = F.coalesce(offset_col, name)
        else:
            merge_expr = _MERGE_TEMPLATES[total.aggregate].format(offset_col, name)
            merged_totals[name] = F.expr(f"if(_on_cut, {offset_col}, {merge_expr})")
    return (
        local_totals_df.join(
            F.broadcast(_compute_slice_offsets(assigned_df, slices, totals)),
            slices.groups,
            "left",
        )
        .withColumns(merged_totals)
        .drop(SLICE, SALT, "_on_cut", *(f"_carry_{name}" for name in totals))
    )


def _partition_unsliced_groups(df: DataFrame, slices: Slices) -> DataFrame:
    # Repartition first so the terms, which are wider than the input rows, are not shuffled.
    return slices.quiet_rows(df).repartition(slices.tasks, *slices.keys)


def _filter_sliced_groups(df: DataFrame, slices: Slices) -> DataFrame:
    return slices.busy_rows(df).where(f"{SLICE} IS NOT NULL")


def _totals_with_shifted_copies(
    df: DataFrame, slices: Slices, offset: int, totals: Mapping[str, Total]
) -> DataFrame:
    """Compute totals for sliced groups over their rows plus copies shifted by ``offset``."""
    order_col = slices.position
    with_copies_df = (
        slices.busy_rows(df)
        .withColumn("_is_twin", F.expr("explode(array(false, true))"))
        .withColumn(order_col, F.expr(f"{order_col} + if(_is_twin, {offset}, 0)"))
    )
    totals_df = _compute_running_totals(with_copies_df, slices, totals)
    return totals_df.where("NOT _is_twin").drop("_is_twin")


def _build_window_spec(
    partition_cols: Sequence[str], order_col: str, frame: Span
) -> WindowSpec:
    order = F.desc(order_col) if frame is Span.FROM else F.asc(order_col)
    window = Window.partitionBy(*partition_cols).orderBy(order)
    if frame is Span.WHOLE:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return window


def _window_aggregates(
    totals: Mapping[str, Total], partition_cols: Sequence[str], order_col: str
) -> dict[str, Column]:
    frames = {total.span for total in totals.values()}
    windows = {
        frame: _build_window_spec(partition_cols, order_col, frame) for frame in frames
    }
    return {
        name: total.aggregate(total.value).over(windows[total.span])
        for name, total in totals.items()
    }


def _compute_slice_offsets(
    df: DataFrame, slices: Slices, totals: Mapping[str, Total]
) -> DataFrame:
    """Return the other slices' contribution to each slice, or the full total for a boundary."""
    slice_totals_df = (
        _filter_sliced_groups(df, slices)
        .groupBy(*slices.groups)
        .agg(
            *(
                total.aggregate(total.value).alias(name)
                for name, total in totals.items()
            )
        )
        .withColumn("_on_cut", is_on_boundary())
    )
    frames = {total.span for total in totals.values()}
    inclusive_windows = {
        frame: _build_window_spec(slices.keys, SLICE, frame) for frame in frames
    }
    exclusive_windows = {
        frame: inclusive_windows[frame].rowsBetween(Window.unboundedPreceding, -1)
        for frame in frames
    }
    on_boundary, offsets = F.col("_on_cut"), {}
    for name, total in totals.items():
        aggregate = total.aggregate(name)
        offset = aggregate.over(inclusive_windows[total.span])
        if total.span is not Span.WHOLE:
            offset = F.when(on_boundary, offset).otherwise(
                aggregate.over(exclusive_windows[total.span])
            )
        offsets[f"_carry_{name}"] = offset
    return slice_totals_df.withColumns(offsets).drop(*totals)
