"""Decode the raw log into complete transactions, individual changes, barriers and faults.

A delivered transaction and all its changes are assigned the offset of its last record, so
slicing the log by offset never splits a transaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.errors import HistoryLost
from lockstep.functions.envelope import may_contain_barrier
from lockstep.functions.rows import row_rule, build_typed_row
from lockstep.model import MAX_READ_BYTES, MIN_KEY, Fault, Job, Table
from lockstep.operators.changes import MARKER_COLUMNS, between
from lockstep.operators.envelopes import decode_envelopes, explode_envelopes
from lockstep.operators.ordered import Blocks, with_rank
from lockstep.operators.runs import (
    IS_SINGLE_FRAGMENT,
    RUNS_SCHEMA,
    SOURCE_COLUMNS,
    find_run_start,
    trace_runs,
)
from lockstep.workspace import empty, stage_with_metrics, is_broadcastable, stage


def first_offset(records: DataFrame) -> int:
    """Return the earliest retained offset, or 0 if the log is empty."""
    earliest_record = records.select("log_offset").orderBy("log_offset").first()
    return 0 if earliest_record is None else earliest_record.log_offset


def require_history(job: Job, oldest_offset: int) -> None:
    """Raise ``HistoryLost`` if records the job has not applied are no longer retained."""
    if job.next_offset < oldest_offset:
        raise HistoryLost(
            f"job {job.job_id} needs offset {job.next_offset}, but the log starts at {oldest_offset}"
        )


def with_batch_number(records: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no``, which groups the records into batches of ``batch_size`` in offset order."""
    ranked = with_rank(records, "log_offset", "batch_no")
    return ranked.withColumn("batch_no", F.expr(f"batch_no div {batch_size}"))


@dataclass(frozen=True)
class DecodedLog:
    """An offset range of the log, parsed once into staged tables shared by all its views."""

    parsed: DataFrame
    record_count: int
    fragment_count: int

    @classmethod
    def _of(cls, parsed: DataFrame) -> DecodedLog:
        return cls(
            *stage_with_metrics(
                parsed,
                "count_if(position = 0)",
                f"count_if(position = 0 and not {IS_SINGLE_FRAGMENT})",
            )
        )

    @classmethod
    def decode(
        cls,
        records: DataFrame,
        start: int | None = None,
        end: int | None = None,
        max_bytes: int = MAX_READ_BYTES,
    ) -> DecodedLog:
        """Parse the records needed to read the offset range ``[start, end)``."""
        required_records = between(
            records, MIN_KEY if start is None else find_run_start(records, start), end
        )
        return cls._of(explode_envelopes(decode_envelopes(required_records, max_bytes)))

    @classmethod
    def decode_headers(
        cls, records: DataFrame, max_bytes: int = MAX_READ_BYTES
    ) -> DecodedLog:
        """Validate the records and drop their changes, for transaction-level views."""
        return cls._of(
            decode_envelopes(records, max_bytes).selectExpr(
                "* except (changes)", "0 as position"
            )
        )

    @property
    def envelopes(self) -> DataFrame:
        """One row per record, with its validation result and header."""
        return self.parsed.filter("position = 0").drop("position")

    @cached_property
    def _runs(self) -> DataFrame:
        """The traced fragment sequences. Empty without fragments, since every valid record is then a delivery."""
        if not self.fragment_count:
            return empty(self.parsed.sparkSession, RUNS_SCHEMA)
        return stage(
            trace_runs(
                self.envelopes,
                Blocks.of(self.envelopes, "log_offset", self.record_count),
            )
        )

    def _delivered(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to complete transactions. Most consist of a single record and skip the join."""
        unfragmented = df.filter(IS_SINGLE_FRAGMENT).selectExpr(
            "*",
            "log_offset as first_offset",
            "log_offset as final_offset",
            "0L as first_seq",
        )
        fragment_positions = self._runs.filter("final_offset is not null").select(
            "log_offset", "first_offset", "final_offset", "first_seq"
        )
        return unfragmented.unionByName(
            df.filter(f"not {IS_SINGLE_FRAGMENT}").join(
                fragment_positions, "log_offset"
            )
        )

    @property
    def deliveries(self) -> DataFrame:
        """One row per complete transaction, including replays."""
        return self._delivered(self.envelopes.filter("is_final")).selectExpr(
            "final_offset",
            "first_offset",
            *SOURCE_COLUMNS,
            "int(fragment_index + 1) as fragment_count",
            "total_count as change_count",
        )

    @property
    def findings(self) -> DataFrame:
        """Valid records flagged for a broken, abandoned or pending fragment sequence."""
        return self._runs.filter("finding is not null").selectExpr(
            "log_offset",
            "finding",
            "lsn",
            "fragment_index",
            "finding not in ('pending', 'abandoned') as is_fault",
        )

    @cached_property
    def raw_changes(self) -> DataFrame:
        """One row per delivered change, with its untyped ``cells`` (null if the change has no row)."""
        return self._delivered(self.parsed).selectExpr(
            "final_offset as log_offset",
            "int(first_seq + position) as seq",
            *(
                "first_offset",
                "total_count",
                *SOURCE_COLUMNS,
                "op",
                "schema_id",
                "cells",
                *MARKER_COLUMNS,
            ),
        )

    def changes(self, table: Table) -> DataFrame:
        """Return ``raw_changes`` with a typed ``key`` and ``row``, and the ``rule`` each invalid row violates."""
        return self.raw_changes.selectExpr(
            "*", f"{build_typed_row(table)} as row"
        ).selectExpr(
            "*",
            f"row.`{table.key}` as key",
            f"if(cells is null, null, {row_rule(table)}) as rule",
        )

    def hazards(self, changes: DataFrame) -> DataFrame:
        """Return all potential faults: invalid records, broken fragment sequences and the typed ``changes``.

        A row with a non-null ``rule`` stops every job. Other rows stop only the jobs for which
        ``check_source_identity`` reports a mismatch.
        """
        invalid_records = self.parsed.filter("verdict != 'ok'").selectExpr(
            "log_offset", "verdict as rule"
        )
        fragment_faults = self.findings.filter("is_fault").select(
            "log_offset", "finding"
        )
        change_identities = changes.select(
            "log_offset", "rule", "system_id", "generation", "schema_id"
        )
        return invalid_records.union(fragment_faults).unionByName(
            change_identities, allowMissingColumns=True
        )


class ChangeLog:
    """The retained log records, decoded lazily so jobs working between barriers parse only what they need."""

    def __init__(self, records: DataFrame, max_record_bytes: int = MAX_READ_BYTES):
        self.records = records
        self.max_record_bytes = max_record_bytes
        self._decoded: dict[tuple[int | None, int | None], DecodedLog] = {}
        self._lock = Lock()

    @cached_property
    def oldest_offset(self) -> int:
        return first_offset(self.records)

    def covering(self, start: int | None = None, end: int | None = None) -> DecodedLog:
        """Return a decoded log covering at least ``[start, end)``. A small log is parsed in full and cached."""
        if is_broadcastable(self.records):
            start = end = None
        with self._lock:
            for (cached_start, cached_end), decoded in self._decoded.items():
                covers_start = cached_start is None or (
                    start is not None and cached_start <= start
                )
                if covers_start and (
                    cached_end is None or (end is not None and end <= cached_end)
                ):
                    return decoded
            decoded = self._decoded[start, end] = DecodedLog.decode(
                self.records, start, end, self.max_record_bytes
            )
            return decoded

    @cached_property
    def barrier_markers(self) -> DataFrame:
        """All delivered barriers, as a DataFrame of changes.

        A text search prefilters the log to the few records that may contain a barrier. This is enough
        unless a barrier is part of a multi-record transaction, whose other fragments must also be read.
        """
        is_barrier = "marker_kind = 'barrier'"
        if not is_broadcastable(self.records):
            candidate_records = self.records.filter(may_contain_barrier("record_value"))
            barriers = DecodedLog.decode(
                candidate_records, max_bytes=self.max_record_bytes
            ).parsed.filter(is_barrier)
            if barriers.filter(f"not {IS_SINGLE_FRAGMENT}").isEmpty():
                return barriers.withColumnRenamed("position", "seq")
        return self.covering().raw_changes.filter(is_barrier)


def check_source_identity(
    system_id: Column, generation: Column, schema_id: Column
) -> Column:
    """Return the first part of the pinned identity that a change does not match, or null. Markers have no schema."""
    return (
        F.when(generation != F.col("generation"), "generation")
        .when(system_id != F.col("system_id"), "system")
        .when(schema_id != F.col("schema_id"), "schema")
    )


def find_first_faults(
    potential_faults: DataFrame, jobs: Sequence[Job]
) -> list[Fault | None]:
    """Find each job's first fault at or after its checkpoint in one pass. Intended for a small number of jobs."""

    def build_first_fault_expr(job: Job) -> Column:
        rule = F.coalesce("rule", check_source_identity(*map(F.lit, job.identity)))
        is_unread_fault = F.expr(f"log_offset >= {job.next_offset}") & rule.isNotNull()
        return F.min(F.when(is_unread_fault, F.struct("log_offset", rule)))

    return [
        fault and Fault(*fault)
        for fault in potential_faults.agg(*map(build_first_fault_expr, jobs)).first()
    ]


def find_mismatched_deliveries(log: DecodedLog, job: Job) -> DataFrame:
    """Deliveries from another generation, system or schema than ``job`` has pinned."""
    actual_value = "case rule when 'generation' then generation when 'system' then system_id else schema_id end"
    return (
        log.raw_changes.withColumn(
            "rule", check_source_identity(*map(F.lit, job.identity))
        )
        .filter("rule is not null")
        .groupBy(
            "log_offset", "lsn", F.col("total_count").alias("change_count"), "rule"
        )
        .agg(F.expr(f"min_by({actual_value}, seq) as found"))
    )
