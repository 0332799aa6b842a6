"""Range predicates that Spark can push down to a scan to skip row groups."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_RANGES = 32


def coarse_range_filter(
    value: Column,
    ranges: Iterable[tuple[int, int]],
    to_literal: Callable[[int], Column] = F.lit,
) -> Column:
    """Build a predicate covering the inclusive `ranges`, converting bounds with `to_literal`.

    Use it only for scan pruning: ranges separated by the smallest gaps are merged to limit the
    predicate's size, so values in those gaps also match.
    """
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    if not merged:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(merged)]
    bounds = (
        (merged[start][0], merged[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    )
    return reduce(
        or_, (value.between(to_literal(low), to_literal(high)) for low, high in bounds)
    )
