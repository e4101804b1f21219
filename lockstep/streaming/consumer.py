"""Base consumer for streaming jobs: exactly-once processing in bounded, individually published steps."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Generic, Self, TypeVar

from pyspark.sql import DataFrame

from lockstep.errors import ReplicationError, StaleWriter, StoppedAtFault
from lockstep.model import MIN_KEY
from lockstep.operators.changes import (
    TRANSACTION_KEY_COLUMNS,
    find_replayed_transactions,
    flag_new_changes,
    get_new_transactions,
    summarize_transactions,
)
from lockstep.sources.ledger import read_candidate_entries, with_bloom_filters
from lockstep.sources.versions import Version
from lockstep.streaming.admission import (
    RECORDS_PER_STEP,
    admit_in_steps,
    admit_in_single_step,
)
from lockstep.workspace import scratch_scope, stage

State = TypeVar("State", bound=Version)


class Consumer(ABC, Generic[State]):
    """A ``foreachBatch`` function for a source ordered by its ``position`` column.

    A batch is processed in one step or, if ``max_records`` is set, in steps of at most that many new
    positions. Each step is published with its last seen position, and later batches drop rows up to and
    including it. Reprocessing a batch is therefore idempotent, and a stream can even be restarted from an
    earlier position with a new Spark checkpoint. Each step starts from the folder's latest version and
    is retried if the owner publishes another version concurrently.
    """

    position = "log_offset"

    def __init__(self, state: State, max_records: int | None = None):
        self.state = state
        self.max_records = max_records
        self.max_bytes: int | None = None
        self.stopped_by: ReplicationError | None = None

    def limit_bytes(self, max_bytes: int | None) -> Self:
        """Set a per-step byte limit for a raw log consumer. Only a step's last record may cross ``max_bytes``."""
        if max_bytes is not None:
            if max_bytes < 1:
                raise ValueError("a step must take at least one byte")
            self.max_records = self.max_records or RECORDS_PER_STEP
        self.max_bytes = max_bytes
        return self

    @abstractmethod
    def step(self, state: State, batch: DataFrame, last_position: int | None) -> State:
        """Return the unpublished state after ``batch``, which is empty only initially or if the job ``is_behind``."""

    def begin(self, retained: DataFrame) -> None:
        """Inspect the oldest rows retained by the source before any are consumed."""

    def is_behind(self) -> bool:
        """Return whether there is pending work even without new rows."""
        return not self.state.number

    def needed(self, unseen: DataFrame) -> tuple[DataFrame, int]:
        """Return the backlog rows that the job needs and its first unprocessed position."""
        return unseen, MIN_KEY

    def __call__(self, batch: DataFrame, batch_id: int | None = None) -> None:
        self.state = self.state.reopened()
        if batch_id == 0:
            self.begin(batch)
        if self.max_records is None:
            return admit_in_single_step(
                self.state.spark, self._unseen(batch), self.position, self._take
            )
        backlog, first_new_position = self.needed(self._unseen(batch))
        admit_in_steps(
            self.state.spark,
            backlog,
            self.position,
            self._take,
            self.max_records,
            first_new_position,
            self.max_bytes,
        )

    def _unseen(self, batch: DataFrame) -> DataFrame:
        last_seen = self.state.facts.get("seen_through")
        return batch.filter(
            f"{self.position} {'is not null' if last_seen is None else f'> {last_seen}'}"
        )

    def _take(self, batch: DataFrame, last_position: int | None) -> None:
        while True:
            base_state = self.state = self.state.reopened()
            try:
                self._consume(batch, last_position)
                if self.state is base_state or not self.is_behind():
                    return
            except StaleWriter:
                if base_state.reopened() is base_state:
                    raise

    def _consume(self, batch: DataFrame, last_position: int | None) -> None:
        last_seen = self.state.facts.get("seen_through")
        last_position = max(
            (
                position
                for position in (last_seen, last_position)
                if position is not None
            ),
            default=None,
        )
        if last_position != last_seen or self.is_behind():
            with scratch_scope(self.state.spark):
                self._publish(
                    self.step(
                        self.state.with_fault(None), self._unseen(batch), last_position
                    ),
                    last_position,
                )

    def _publish(self, state: State, last_position: int | None) -> None:
        """Publish ``state``. On a fault, publish the progress before it once, then raise so Spark redelivers the batch."""
        if not state.fault or state.fault != self.state.fault:
            self.state = with_bloom_filters(
                state if state.fault else state.note(seen_through=last_position)
            ).publish()
        if state.fault:
            self.stopped_by = StoppedAtFault(
                f"{state.folder.path} stopped: {state.fault}"
            )
            raise self.stopped_by


def union_with_buffered(state: Version, table_name: str, batch: DataFrame) -> DataFrame:
    """Union ``batch`` with any rows that earlier steps buffered in ``table_name``."""
    return (
        state.read(table_name).unionByName(batch)
        if table_name in state.tables
        else batch
    )


def record_new_transactions(
    state: State, changes: DataFrame
) -> tuple[State, DataFrame]:
    """Append new transactions to the ``ledger`` table. Return the state and ``changes`` with an ``is_new`` flag."""
    transactions = stage(summarize_transactions(changes))
    replays = find_replayed_transactions(
        transactions, read_candidate_entries(state, transactions)
    )
    entries = (
        get_new_transactions(transactions, replays)
        .drop("last_offset")
        .sortWithinPartitions(*TRANSACTION_KEY_COLUMNS)
    )
    return state.append(ledger=entries), flag_new_changes(changes, replays)
