"""Point-in-time sums over the rows visible to each row when it arrived.

For every row this sums the rows of its group with ``arrival`` at most its own and ``at``
above its ``floor``. Late rows make arrival order differ from event-time order, so no window frame
expresses it, and a self-join would be quadratic per sensor. A group that fits in one task is
computed there in ``O(n log n)``. A larger group is split into arrival slices (``_turn``) and
event-time slices (``_band``), and a row's sum has three disjoint parts:

* rows in its own arrival slice;
* rows in earlier arrival slices, in the time slice that contains its floor;
* rows in earlier arrival slices, in later time slices. These are pre-aggregated per grid cell
  (arrival slice by time slice), which gives the same problem on far fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.batches import run_bounds, starts_of_runs, whole_groups
from gridsentry.operators.joins import look_up
from gridsentry.operators.slices import SALT, Slices, is_on_boundary, boundary_salt
from gridsentry.session import checkpoint
from gridsentry.sources.files import materialize_to_scratch

ARRIVAL, AT, FLOOR = "arrival", "at", "floor"


def with_visible_sums(
    rows: DataFrame, keys: Sequence[str], terms: Mapping[str, Column]
) -> DataFrame:
    """Add the sums of the integer ``terms`` over the rows visible to each row.

    ``rows`` must have the integer columns ``arrival``, ``at`` and ``floor``. A row with a null
    floor contributes to other rows' sums but is not returned.
    """
    arrival_slices = Slices.plan(rows, keys, ARRIVAL, in_memory=True)
    unskewed_rows = _sort_by_arrival(
        arrival_slices.quiet_rows(rows), keys, arrival_slices.tasks
    )
    unskewed_sums = _sums_in_groups(unskewed_rows, keys, terms)
    if not arrival_slices.has_cuts:
        return unskewed_sums
    skewed_rows = materialize_to_scratch(
        arrival_slices.assign(arrival_slices.busy_rows(rows), name="_turn")
    )
    skewed_sums = _sums_in_slices(
        _with_earlier_slice_sums(skewed_rows, keys, terms),
        arrival_slices,
        "_turn",
        terms,
    )
    total_exprs = (f"{name} + _earlier_{name} AS {name}" for name in terms)
    return unskewed_sums.unionByName(
        skewed_sums.selectExpr(*rows.columns, *total_exprs)
    )


def _with_earlier_slice_sums(
    rows: DataFrame, keys: Sequence[str], terms: Mapping[str, Column]
) -> DataFrame:
    """Add ``_earlier_<term>``: each row's sums over the slices that had fully arrived by then."""
    times = rows.select(*keys, F.explode(F.array(AT, F.coalesce(FLOOR, AT))).alias(AT))
    time_slices = Slices.plan(times, keys, AT, in_memory=True)
    last_complete_slice = F.when(is_on_boundary("_turn"), F.col("_turn")).otherwise(
        F.col("_turn") - 1
    )
    sliced_rows = (
        time_slices.assign(time_slices.assign(rows, AT, "_band"), FLOOR, "_floor_band")
        .fillna(0, ["_band", "_floor_band"])
        .withColumn("_last_seen", last_complete_slice)
    )

    # Explode each row into a data row in its own time slice and a query row in its floor's slice.
    # Only query rows are returned. A row with a null floor needs one only so that it can still
    # contribute to the sums within its own arrival slice.
    is_query = F.col("_asks")
    is_data_only = is_on_boundary("_turn") & F.isnull(FLOOR)
    query_flags = F.when(is_data_only, F.lit([False])).otherwise(F.lit([False, True]))
    exploded_rows = sliced_rows.withColumn("_asks", F.explode(query_flags)).withColumns(
        {
            "_own_arrival": F.col(ARRIVAL),
            "_own_floor": F.col(FLOOR),
            ARRIVAL: F.when(is_query, F.col("_last_seen")).otherwise(F.col("_turn")),
            FLOOR: F.when(is_query, F.coalesce(FLOOR, AT)),
            "_band": F.when(
                is_query & F.col(FLOOR).isNotNull(), F.col("_floor_band")
            ).otherwise(F.col("_band")),
        }
    )
    data_terms = {
        name: F.when(is_query, 0).otherwise(term) for name, term in terms.items()
    }
    floor_slice_sums = _sums_in_slices(
        exploded_rows, time_slices, "_band", data_terms
    ).withColumns({ARRIVAL: F.col("_own_arrival"), FLOOR: F.col("_own_floor")})
    later_slice_sums = _whole_cell_sums(sliced_rows, keys, terms)
    return look_up(
        floor_slice_sums, later_slice_sums, [*keys, "_last_seen", "_floor_band"], "left"
    ).selectExpr(
        *rows.columns, *(f"{name} + _far_{name} AS _earlier_{name}" for name in terms)
    )


def _whole_cell_sums(
    sliced_rows: DataFrame, keys: Sequence[str], terms: Mapping[str, Column]
) -> DataFrame:
    """Sum the fully visible cells into ``_far_<term>`` per ``_last_seen`` and ``_floor_band``."""
    sum_columns = [f"_cell_{name}" for name in terms]
    cells = checkpoint(
        sliced_rows.groupBy(*keys, "_turn", "_band", "_last_seen", "_floor_band").agg(
            *(F.sum(term).alias(f"_cell_{name}") for name, term in terms.items())
        )
    )
    cell_totals = cells.groupBy(
        *keys, F.col("_turn").alias(ARRIVAL), F.col("_band").alias(AT)
    ).agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_columns))
    query_rows = cells.selectExpr(
        *keys,
        f"_last_seen AS {ARRIVAL}",
        f"_floor_band AS {FLOOR}",
        f"_floor_band AS {AT}",
    ).distinct()
    grid = cell_totals.unionByName(query_rows, allowMissingColumns=True).fillna(
        0, sum_columns
    )
    return with_visible_sums(
        grid, keys, dict(zip(terms, map(F.col, sum_columns)))
    ).selectExpr(
        *keys,
        f"{ARRIVAL} AS _last_seen",
        f"{FLOOR} AS _floor_band",
        *(f"{name} AS _far_{name}" for name in terms),
    )


def _sums_in_slices(
    rows: DataFrame, slices: Slices, slice_column: str, terms: Mapping[str, Column]
) -> DataFrame:
    """Compute visible sums per slice. Boundary slices count as whole cells and add nothing here."""
    on_boundary = is_on_boundary(slice_column)
    interior_terms = {
        name: F.when(on_boundary, 0).otherwise(term) for name, term in terms.items()
    }
    salted_keys = [*slices.keys, slice_column, SALT]
    sorted_rows = _sort_by_arrival(
        rows.withColumn(SALT, boundary_salt(slice_column)), salted_keys, slices.tasks
    )
    # After the shuffle, give each boundary row its own group so that ties never pile up in memory.
    resalted_rows = sorted_rows.withColumn(
        SALT, F.when(on_boundary, F.monotonically_increasing_id()).otherwise(0)
    )
    return _sums_in_groups(resalted_rows, salted_keys, interior_terms).drop(SALT)


def _sort_by_arrival(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    # IDs often share a prefix. Sorting by a hash first separates groups without comparing full keys.
    sort_keys = F.xxhash64(*keys), *keys, ARRIVAL
    return rows.repartition(tasks, *keys).sortWithinPartitions(*sort_keys)


def _sums_in_groups(
    rows: DataFrame, keys: Sequence[str], terms: Mapping[str, Column]
) -> DataFrame:
    """Compute visible sums for groups that fit in one task, sorted by :func:`_sort_by_arrival`."""
    keys, term_names = list(keys), list(terms)

    def compute_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            is_query = table[FLOOR].is_valid().to_numpy()
            sums = sums_above_floor(
                starts_of_runs(table, keys),
                starts_of_runs(table, [ARRIVAL]),
                table[AT].to_numpy(),
                table[FLOOR].drop_null().to_numpy(),
                is_query,
                np.column_stack([table[name].to_numpy() for name in term_names]),
            )
            result = table.filter(is_query)
            for name, column in zip(term_names, sums.T):
                index = result.schema.get_field_index(name)
                result = result.set_column(index, result.field(index), pa.array(column))
            yield from result.to_batches()

    with_terms = rows.withColumns(
        {name: term.cast("long") for name, term in terms.items()}
    )
    return with_terms.mapInArrow(compute_sums, with_terms.schema)


def sums_above_floor(
    is_new_group: np.ndarray,
    is_new_arrival: np.ndarray,
    times: np.ndarray,
    floors: np.ndarray,
    is_query: np.ndarray,
    terms: np.ndarray,
) -> np.ndarray:
    """Return the visible sums for the ``is_query`` rows, given rows sorted by group and arrival.

    Each query covers a contiguous range of rows and sums those whose time rank meets a threshold.
    All queries traverse the rank bits together, as in a wavelet matrix: at each bit the rows are
    stably partitioned, and a query whose threshold bit is 0 adds all rows in its range with a 1.
    """
    group_start, _ = run_bounds(is_new_group)
    _, arrival_end = run_bounds(is_new_group | is_new_arrival)
    unique_times, time_codes = np.unique(times, return_inverse=True)
    offsets = group_start * (len(unique_times) + 1)
    sorted_codes = np.sort(offsets + time_codes)
    ranks = np.searchsorted(sorted_codes, offsets + time_codes) - group_start

    low = group_start[is_query]
    high = arrival_end[is_query]
    threshold_codes = offsets[is_query] + np.searchsorted(
        unique_times, floors, side="right"
    )
    threshold_ranks = np.searchsorted(sorted_codes, threshold_codes) - low
    # Switch to 1-based ranks so that the threshold comparison becomes > instead of >=.
    ranks += 1
    sums = np.zeros((len(low), terms.shape[1]), dtype=np.int64)
    prefix_sums = np.zeros((len(times) + 1, terms.shape[1]), dtype=np.int64)
    order = np.arange(len(times))
    for bit in reversed(
        range(int(threshold_ranks.max(initial=ranks.max())).bit_length())
    ):
        rank_bit_set = (ranks[order] >> bit & 1).astype(bool)
        zeros = order[~rank_bit_set]
        ones = order[rank_bit_set]
        ones_before = np.concatenate(([0], np.cumsum(rank_bit_set)))
        low_ones = ones_before[low]
        high_ones = ones_before[high]
        threshold_bit_set = (threshold_ranks >> bit & 1).astype(bool)
        np.cumsum(terms.take(ones, axis=0), axis=0, out=prefix_sums[1 : len(ones) + 1])
        sums += prefix_sums.take(
            np.where(threshold_bit_set, low_ones, high_ones), axis=0
        )
        sums -= prefix_sums.take(low_ones, axis=0)
        low = np.where(threshold_bit_set, len(zeros) + low_ones, low - low_ones)
        high = np.where(threshold_bit_set, len(zeros) + high_ones, high - high_ones)
        order = np.concatenate((zeros, ones))
    return sums
