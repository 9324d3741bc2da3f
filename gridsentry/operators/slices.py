"""Split skewed groups into ordered slices, so no window partition holds an entire hot key.

A window processes each group in a single task, and random salting would break the ordering.
Instead, sampling identifies oversized groups and their slice boundaries; other groups are not split.

Slices are numbered in order. An even slice lies strictly between two boundaries. An odd slice
holds the rows exactly on a boundary: they share one position (order column value), need no
sorting, and can be spread over any number of tasks. A hot position, such as one with many
duplicate rows, is sampled often and so becomes a boundary.

Boundaries only affect load balancing, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.sources.files import materialize_to_scratch

SLICE = "_slice"
SALT = "_salt"
SLICE_ROWS_SETTING = "spark.gridsentry.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Caps the per-slice data that is collected or broadcast, regardless of input size.
MAX_CUTS = 250_000
SAMPLES_PER_SLICE = 64

# Size limit for slices held in Python memory, which cannot spill to disk as a window can.
ROWS_IN_MEMORY = 1_000_000

# Boundaries are looked up from coarse to fine, so a row is joined to at most this many per level.
FANOUT = 32
STRIDES = tuple(FANOUT**level for level in range(4))


def is_on_boundary(slice_column: str = SLICE) -> Column:
    """Return whether a row lies exactly on a slice boundary."""
    return F.expr(f"{slice_column} % 2 <=> 1")


def boundary_salt(slice_column: str = SLICE) -> Column:
    """Return the input partition ID as a salt for boundary rows, keeping them spread out.

    Unlike a random salt, it is stable across task retries.
    """
    return F.when(is_on_boundary(slice_column), F.spark_partition_id()).otherwise(0)


@dataclass(frozen=True, eq=False)
class Slices:
    """A plan for splitting the groups of ``keys`` into ranges of the order column ``position``.

    ``busy`` lists the hot keys: the values of the first key in sliced groups. It is ``None`` if
    there are too many boundaries to collect and broadcast. ``has_floods`` indicates whether any
    single position has too many rows for one task.
    """

    keys: tuple[str, ...]
    position: str
    tasks: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    busy: Sequence | None = ()
    has_floods: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        *,
        in_memory: bool = False,
    ) -> Slices:
        """Choose slice boundaries for ``df``, whose keys and order column must not be null.

        This counts and samples ``df``, so it should be cheap to re-read. Slice size grows with the
        square root of the row count, which keeps both the size and number of slices small. The
        boundaries are materialized once, so every stage and retry uses the same ones.

        With ``in_memory``, slice size is capped at ``ROWS_IN_MEMORY``. The boundary count then
        grows with the input; beyond ``MAX_CUTS`` they stay in a table and use a regular join.
        """
        spark, row_count = df.sparkSession, df.count()
        min_slice_size = int(
            spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        cores = spark.sparkContext.defaultParallelism
        if not keys:
            # All rows form one group, so slicing is the only way to use every core.
            min_slice_size = min(min_slice_size, row_count // cores)
        slice_size = max(
            min_slice_size,
            4 * math.isqrt(row_count),
            row_count // MAX_CUTS,
            SAMPLES_PER_SLICE,
        )
        if in_memory:
            slice_size = min(slice_size, ROWS_IN_MEMORY)
        unsliced_plan = cls(
            tuple(keys), order_col, tasks=max(cores, row_count // (2 * slice_size))
        )
        if row_count <= slice_size:
            return unsliced_plan
        sample_df = df.select(*keys, order_col).sample(
            SAMPLES_PER_SLICE / slice_size, seed=1
        )
        boundaries_df = _build_boundary_table(sample_df, keys, order_col)
        if row_count // MAX_CUTS > slice_size:
            materialized_df = materialize_to_scratch(boundaries_df)
            max_boundaries, has_hot_positions = materialized_df.agg(
                F.max("_highest"), F.bool_or("_has_floods")
            ).first()
            sliced_plan = replace(
                unsliced_plan,
                cuts=materialized_df,
                most_cuts=max_boundaries,
                busy=None,
                has_floods=has_hot_positions,
            )
            return sliced_plan if max_boundaries else unsliced_plan
        arrow_table = boundaries_df.toArrow()
        if not arrow_table.num_rows:
            return unsliced_plan
        return replace(
            unsliced_plan,
            cuts=spark.createDataFrame(arrow_table, boundaries_df.schema),
            most_cuts=pc.max(arrow_table["_highest"]).as_py(),
            busy=arrow_table[keys[0]].unique().to_pylist() if keys else (),
            has_floods=pc.any(arrow_table["_has_floods"]).as_py(),
        )

    @property
    def has_cuts(self) -> bool:
        """Whether any group is sliced."""
        return self.cuts is not None

    @property
    def groups(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE] if self.has_cuts else list(self.keys)

    def assign(
        self, df: DataFrame, order_col: str | None = None, name: str = SLICE
    ) -> DataFrame:
        """Add each row's slice number as ``name``; it is null in unsliced groups."""
        if not self.has_cuts:
            return df.withColumn(name, F.expr("int(NULL)"))
        order_col = order_col or self.position
        df = df.withColumn("_passed", F.lit(0))
        join_keys = list(self.keys)
        for stride in reversed(
            [stride for stride in STRIDES if stride <= self.most_cuts]
        ):
            level_df = self.cuts.where(f"_stride = {stride}").select(
                *join_keys, "_cuts"
            )
            if join_keys:
                level_df = level_df if self.busy is None else F.broadcast(level_df)
                df = df.drop("_cuts").join(level_df, join_keys, "left")
            else:
                df = df.withColumn("_cuts", level_df.scalar())
            count_below = _count_boundaries_below(
                order_col, 0, min(FANOUT - 1, self.most_cuts // stride)
            )
            df = df.withColumn("_passed", F.expr(f"_passed + {stride} * {count_below}"))
            join_keys = [*self.keys, "_passed"]
        slice_number = (
            f"_passed * 2 + int(get(_cuts, _passed % {FANOUT}) <=> {order_col})"
        )
        in_sliced_group = "_cuts IS NOT NULL OR _passed > 0"
        df = df.withColumn(name, F.expr(f"if({in_sliced_group}, {slice_number}, NULL)"))
        return df.drop("_cuts", "_passed")

    def distribute(self, df: DataFrame) -> DataFrame:
        """Assign and repartition by slice; boundary rows get a ``SALT`` if any position is hot."""
        if not self.has_cuts:
            return df.repartition(self.tasks, *self.keys) if self.keys else df
        if not self.has_floods:
            return self.assign(df).repartition(self.tasks, *self.groups)
        salted_df = self.assign(df).withColumn(SALT, boundary_salt())
        return salted_df.repartition(self.tasks, *self.groups, SALT)

    def per_position(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group and position, partitioned by slice.

        If any position is hot, rows are aggregated before repartitioning. Otherwise, one shuffle
        serves both this aggregation and the downstream windows.
        """
        if not self.has_floods:
            return (
                self.distribute(df)
                .groupBy(*self.groups, self.position)
                .agg(*aggregates)
            )
        aggregated_df = df.groupBy(*self.keys, self.position).agg(*aggregates)
        return replace(self, has_floods=False).distribute(aggregated_df)

    def busy_rows(self, df: DataFrame) -> DataFrame:
        """Return rows whose first key is hot. Predicate pushdown lets the scan skip the rest."""
        if self.busy is None:
            return df.join(self.cuts, self.keys[0], "semi")
        return df.where(F.col(self.keys[0]).isin(*self.busy)) if self.keys else df

    def quiet_rows(self, df: DataFrame) -> DataFrame:
        """Return rows whose first key is not hot. None of their groups is sliced."""
        if self.busy is None:
            return df.join(self.cuts, self.keys[0], "anti")
        return df.where(~F.col(self.keys[0]).isin(*self.busy)) if self.has_cuts else df


def _build_boundary_table(
    sample_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """List every ``_stride``-th boundary after the first ``_passed``, per group and stride."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    half_slice_lead = F.lead(order_col, SAMPLES_PER_SLICE // 2).over(window)
    return (
        sample_df.withColumns(
            {"_rank": F.row_number().over(window), "_ahead": half_slice_lead}
        )
        .where(f"_rank % {SAMPLES_PER_SLICE} = 0 AND _ahead IS NOT NULL")
        .selectExpr(
            "*",
            f"int(_rank div {SAMPLES_PER_SLICE}) AS _number",
            f"explode(array{STRIDES}) AS _stride",
        )
        .where("_number % _stride = 0")
        .withColumn(
            "_passed", F.expr(f"_number - 1 - (_number - 1) % (_stride * {FANOUT})")
        )
        .groupBy(*keys, "_stride", "_passed")
        .agg(
            F.expr(f"sort_array(collect_list({order_col})) AS _cuts"),
            F.expr("max(_number) AS _highest"),
            F.expr(f"bool_or(_ahead = {order_col}) AS _has_floods"),
        )
    )


def _count_boundaries_below(order_col: str, low: int, high: int) -> str:
    """Build a SQL binary search over ``[low, high]`` counting the ``_cuts`` below ``order_col``."""
    if low == high:
        return str(low)
    mid = (low + high) // 2
    upper_expr = _count_boundaries_below(order_col, mid + 1, high)
    lower_expr = _count_boundaries_below(order_col, low, mid)
    return f"if(get(_cuts, {mid}) < {order_col}, {upper_expr}, {lower_expr})"
