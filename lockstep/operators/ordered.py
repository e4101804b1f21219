"""Running totals, ranks and lag/lead lookups over an ordering too large for one task.

An unpartitioned window over a log or a key space would sort all rows in a single task. These
operators range-partition the rows into consecutive *blocks* instead. The window is evaluated per
block, and one summary row per block propagates the result across block boundaries. Results are
exact for any boundaries, which only affect how evenly the work is distributed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.skew import build_hot_key_condition
from lockstep.workspace import parallelism, is_broadcastable, rows_per_block

BLOCK_COLUMN = "_block"
MAX_BLOCKS = 65_536
_BLOCKS_PER_TASK = 4


def _is_small(frame: DataFrame) -> bool:
    return is_broadcastable(frame) and frame.count() <= rows_per_block(
        frame.sparkSession
    )


@dataclass(frozen=True)
class Blocks:
    """Quantile boundaries that partition a numeric column evenly, even if its values are sparse.

    The boundaries (``cuts``) are fixed once computed, so a retried task assigns each row to the same block.
    They apply to groups matching the SQL condition ``only``; other groups stay in a single block.
    """

    cuts: tuple[float, ...] = ()
    only: str = "true"

    @classmethod
    def of(cls, frame: DataFrame, column: str, row_count: int | None = None) -> Blocks:
        """Build up to ``MAX_BLOCKS`` blocks, or one for a small table. Pass ``row_count`` to avoid a count."""
        is_small = (
            _is_small(frame)
            if row_count is None
            else row_count <= rows_per_block(frame.sparkSession)
        )
        return cls() if is_small else cls(_compute_quantiles(frame, column))

    @classmethod
    def of_hot_groups(
        cls, frame: DataFrame, column: str, within: Sequence[str]
    ) -> Blocks:
        """Build blocks that split only the hot groups of a high-cardinality grouping."""
        hot_key_condition = (
            None if _is_small(frame) else build_hot_key_condition(frame, within)
        )
        return (
            cls()
            if hot_key_condition is None
            else cls(
                _compute_quantiles(frame.filter(hot_key_condition), column),
                hot_key_condition,
            )
        )

    def assign(
        self, frame: DataFrame, column: str, output_column: str = BLOCK_COLUMN
    ) -> DataFrame:
        splits = [-math.inf, *self.cuts, sys.float_info.max, math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=column, outputCol=output_column
        ).transform(frame)
        return bucketed.withColumn(
            output_column, F.expr(f"if({self.only}, int({output_column}), 0)")
        )


def _compute_quantiles(frame: DataFrame, column: str) -> tuple[float, ...]:
    num_blocks = min(_BLOCKS_PER_TASK * parallelism(frame.sparkSession), MAX_BLOCKS)
    return tuple(
        sorted(
            set(
                frame.approxQuantile(
                    column,
                    [i / num_blocks for i in range(1, num_blocks)],
                    0.25 / num_blocks,
                )
            )
        )
    )


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates for one ``scan`` output: the per-block aggregate, the window expression and their merge."""

    value: str
    per_block: str
    along: str
    merged: str

    def summary(self, sort_key: str) -> str:
        return self.per_block.format(v=self.value, order=sort_key)

    def over(self, window: str, value: str | None = None) -> str:
        return self.along.format(v=value or self.value, w=window)

    def merge(self, in_block: str, cross_block: str = "null") -> str:
        return self.merged.format(near=in_block, far=cross_block)


_PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


def sum_before(value: str) -> RunningAggregate:
    """Sum the SQL expression ``value`` over all preceding rows, defaulting to 0."""
    return RunningAggregate(
        value,
        "sum({v})",
        f"sum({{v}}) over ({{w}} {_PRECEDING_ROWS_FRAME})",
        "coalesce({near}, 0) + coalesce({far}, 0)",
    )


def max_before(value: str) -> RunningAggregate:
    """Take the maximum ``value`` over all preceding rows."""
    return RunningAggregate(
        value,
        "max({v})",
        f"max({{v}}) over ({{w}} {_PRECEDING_ROWS_FRAME})",
        "greatest({near}, {far})",
    )


def last_before(value: str) -> RunningAggregate:
    """Take the last non-null ``value`` before the current row."""
    return RunningAggregate(
        value,
        "max_by({v}, if(({v}) is null, null, {order}))",
        f"last({{v}}, true) over ({{w}} {_PRECEDING_ROWS_FRAME})",
        "coalesce({near}, {far})",
    )


def first_after(value: str) -> RunningAggregate:
    """Take the first non-null ``value`` after the current row."""
    return RunningAggregate(
        value,
        "min_by({v}, if(({v}) is null, null, {order}))",
        "lead({v}) ignore nulls over ({w})",
        "coalesce({near}, {far})",
    )


def scan(
    frame: DataFrame,
    *order: str,
    within: Sequence[str] = (),
    blocks: Blocks | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by ``order``, whose first column is numeric and partitioned into ``blocks``.

    Aggregates reset for each group of the non-null ``within`` columns. Groups can be any size,
    because they are also split across blocks. ``frame`` is read more than once, so compute the
    blocks from a cheaper table if it is expensive. Scans with the same ordering share a single
    shuffle if the blocks are assigned to ``frame`` before the first scan.
    """
    blocks = blocks or Blocks.of(frame, order[0])
    columns = [f"`{column}`" for column in frame.columns]
    if BLOCK_COLUMN not in frame.columns and (blocks.cuts or not within):
        frame = blocks.assign(frame, order[0])
    partition_keys = (
        [*within, BLOCK_COLUMN] if BLOCK_COLUMN in frame.columns else list(within)
    )
    block_window = (
        f"partition by {', '.join(partition_keys)} order by {', '.join(order)}"
    )
    if not blocks.cuts:
        output_exprs = (
            f"{aggregate.merge(aggregate.over(block_window))} as {name}"
            for name, aggregate in aggregates.items()
        )
        return frame.selectExpr(*columns, *output_exprs)

    in_block_exprs = (
        f"{aggregate.over(block_window)} as _near_{name}"
        for name, aggregate in aggregates.items()
    )
    output_exprs = (
        f"{aggregate.merge(f'_near_{name}', f'_far_{name}')} as {name}"
        for name, aggregate in aggregates.items()
    )
    cross_block_values = _carry_across_blocks(
        frame.filter(blocks.only), order, within, aggregates
    )
    return (
        frame.selectExpr("*", *in_block_exprs)
        .join(cross_block_values, partition_keys, "left")
        .selectExpr(*columns, *output_exprs)
    )


def _carry_across_blocks(
    frame: DataFrame,
    order: Sequence[str],
    within: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each block, compute what the other blocks in its group contribute to each aggregate."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    cross_block_window = (
        f"partition by {', '.join(within)} order by {BLOCK_COLUMN}"
        if within
        else f"order by {BLOCK_COLUMN}"
    )
    summary_exprs = (
        F.expr(f"{aggregate.summary(sort_key)} as _of_{name}")
        for name, aggregate in aggregates.items()
    )
    cross_block_exprs = (
        f"{aggregate.over(cross_block_window, f'_of_{name}')} as _far_{name}"
        for name, aggregate in aggregates.items()
    )
    cross_block_values = (
        frame.groupBy(*within, BLOCK_COLUMN)
        .agg(*summary_exprs)
        .selectExpr(*within, BLOCK_COLUMN, *cross_block_exprs)
    )
    # Without groups there is one summary per block, so the broadcast has at most MAX_BLOCKS narrow rows.
    return cross_block_values if within else F.broadcast(cross_block_values)


def with_rank(
    frame: DataFrame, column: str, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based rank ordered by a numeric column that is unique within each group."""
    return scan(frame, column, within=within, **{output_column: sum_before("1")})
