"""Streaming jobs over decoded changes. Batch boundaries may fall between any two offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.sources.versions import Version
from lockstep.streaming.consumer import (
    Consumer,
    record_new_transactions,
    union_with_buffered,
)

_MINUTE_MICROS = 60_000_000


class Deduplicator(Consumer[Version]):
    """Appends deduplicated changes to ``changes``. The ``ledger`` never expires, so late replays are also dropped."""

    def step(
        self, state: Version, batch: DataFrame, last_position: int | None
    ) -> Version:
        state, flagged_changes = record_new_transactions(state, batch)
        return state.append(
            changes=flagged_changes.filter("is_new").drop("is_new").distinct()
        )


class MinuteCounters(Consumer[Version]):
    """Maintains a ``metrics`` table counting applied changes, markers and replays per UTC minute.

    Windows are never finalized, so a late row is still counted in the minute of its timestamp.
    """

    def step(
        self, state: Version, batch: DataFrame, last_position: int | None
    ) -> Version:
        state, flagged_changes = record_new_transactions(state, batch)
        counter_conditions = {
            **{
                f"{op}s": f"is_new and key is not null and op = '{op}'"
                for op in ("insert", "update", "delete")
            },
            "markers": "is_new and marker_kind is not null",
            "replayed": "not is_new",
        }
        minute_expr = f"timestamp_micros(unix_micros(appended_at) - pmod(unix_micros(appended_at), {_MINUTE_MICROS}))"
        increments = (
            flagged_changes.selectExpr(
                f"{minute_expr} as minute_start",
                *(
                    f"if({condition}, 1L, 0L) as {name}"
                    for name, condition in counter_conditions.items()
                ),
                "log_offset as last_offset",
                "seq",
            )
            .distinct()
            .drop("seq")
        )
        return state.replace(
            metrics=union_with_buffered(state, "metrics", increments)
            .groupBy("minute_start")
            .agg(
                *(F.expr(f"sum({name}) as {name}") for name in counter_conditions),
                F.expr("max(last_offset) as last_offset"),
            )
        )
