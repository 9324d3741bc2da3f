"""Column expressions for combining conditions and unpivoting columns into rows."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def explode_metrics(
    metrics: Iterable[str],
    columns_fn: Callable[[str], Mapping[str, Column]],
    only_if: Column | bool = True,
) -> Column:
    """Unpivot to one row per metric, with its name in ``metric`` plus its ``columns_fn`` columns."""
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            *(value.alias(name) for name, value in columns_fn(metric).items()),
        )
        for metric in metrics
    )
    return F.inline(F.when(F.lit(only_if), F.array(*metric_structs)))
