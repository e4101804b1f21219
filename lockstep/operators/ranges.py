"""Range joins and range sums between points and inclusive ranges, where both sides can be large.

Spark executes ``point between low and high`` as a nested loop join. These operators sort points and
range endpoints together instead, so the cost is one sort plus the size of the result. Ranges may
overlap, nest, be inverted or span all 64 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.ordered import BLOCK_COLUMN, Blocks, scan, sum_before


def join_ranges(
    points: DataFrame,
    point_column: str,
    ranges: DataFrame,
    low_column: str,
    high_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every distinct range that contains it and matches on ``within``, keeping both sides' columns.

    A *segment* is a sequence of points with no range endpoint between them. Each range is joined to the
    segments it covers. Segments are never empty, so no step has more rows than the input or the result.
    Points with equal values go to the same task, so pre-aggregate hot values before joining.
    """
    ranges = ranges.filter(f"{low_column} <= {high_column}")
    point_fields = ", ".join(
        f"`{column}`" for column in points.columns if column not in within
    )
    point_events = points.selectExpr(
        *within,
        f"{point_column} as _at",
        "0 as _side",
        f"struct({point_fields}) as _point",
    )
    blocks = Blocks.of(
        point_events.select("_at").union(ranges.select(low_column)), "_at"
    )
    ranges_by_block = blocks.assign(
        blocks.assign(ranges, low_column, "_first"), high_column, "_last"
    ).selectExpr(
        *within,
        f"struct({', '.join(ranges.columns)}) as _range",
        f"explode(sequence(_first, _last)) as {BLOCK_COLUMN}",
    )
    endpoints = ranges_by_block.selectExpr(
        "*",
        f"stack(2, _range.{low_column}, -1, _range.{high_column}, 1) as (_at, _side)",
    )

    partition_keys = [*within, BLOCK_COLUMN]
    over_clause = f"over (partition by {', '.join(partition_keys)} order by _at, _side)"
    events = (
        blocks.assign(point_events, "_at")
        .unionByName(endpoints, allowMissingColumns=True)
        .selectExpr("*", f"_side = 0 and lag(_side, 1, 0) {over_clause} != 0 as _opens")
        .selectExpr("*", f"count_if(_opens) {over_clause} as _segment")
    )
    covered_segments = (
        events.filter("_side != 0")
        .groupBy(*partition_keys, "_range")
        .agg(F.expr("min(_segment) as _before"), F.expr("max(_segment) as _last"))
        .filter("_last > _before")
        .selectExpr(
            *partition_keys,
            "_range",
            "explode(sequence(_before + 1, _last)) as _segment",
        )
    )
    return (
        events.filter("_side = 0")
        .drop("_range")
        .join(covered_segments, [*partition_keys, "_segment"])
        .select("_range.*", "_point.*")
    )


def sum_over_ranges(
    points: DataFrame,
    point_column: str,
    ranges: DataFrame,
    low_column: str,
    high_column: str,
    **measures: str,
) -> DataFrame:
    """Sum the integer ``measures`` over the points in each distinct range, returning 0 for empty ranges.

    Each sum is the difference of two prefix sums, so overlapping ranges add no extra cost.
    """
    point_events = points.selectExpr(
        f"{point_column} as _at",
        "0 as _side",
        *(f"bigint({expr}) as _{name}" for name, expr in measures.items()),
    )
    endpoints = ranges.selectExpr(
        "struct(*) as _range",
        f"stack(2, {low_column}, -1, {high_column}, 1) as (_at, _side)",
    )
    events = point_events.unionByName(endpoints, allowMissingColumns=True)
    prefix_sums = scan(
        events, "_at", "_side", **{name: sum_before(f"_{name}") for name in measures}
    )
    sign = f"if(_range.{low_column} <= _range.{high_column}, _side, 0)"
    return (
        prefix_sums.filter("_side != 0")
        .groupBy("_range")
        .agg(*(F.expr(f"sum({sign} * {name}) as {name}") for name in measures))
        .select("_range.*", *measures)
    )
