"""Access to a source table that keeps receiving writes during a backfill."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from lockstep.model import Job, Table
from lockstep.operators.messages import MARKER_TABLE
from lockstep.sources.jdbc import Database


class LiveSource(Protocol):
    """Source interface for an online backfill. Markers must reach the log in order with the table's changes."""

    def records(self) -> DataFrame:
        """Return the current contents of the change log."""

    def keys(self) -> DataFrame:
        """Return the current values of the table's key column."""

    def scan(self, chunks: DataFrame) -> DataFrame:
        """Return the table's current rows within the key ranges of ``chunks``."""

    def mark(self, job: Job, kind: str, chunks: DataFrame) -> None:
        """Commit a ``low`` or ``high`` marker for each of ``chunks``."""

    def barrier(self, job: Job) -> str:
        """Commit a barrier marker and return its id."""


@dataclass(frozen=True)
class JdbcSource:
    """A database table whose changes are captured to a log together with those of its marker table."""

    database: Database
    table: Table
    records: Callable[[], DataFrame]

    def keys(self) -> DataFrame:
        return self.database.read(self.table).select(self.table.key)

    def scan(self, chunks: DataFrame) -> DataFrame:
        """Read each chunk with one short query, running at most ``connections`` queries concurrently."""
        return self.database.scan(self.table, _collect_chunk_ranges(chunks)).coalesce(
            self.database.connections
        )

    def mark(self, job: Job, kind: str, chunks: DataFrame) -> None:
        self._insert_markers(job, kind, _collect_chunk_ranges(chunks))

    def barrier(self, job: Job) -> str:
        [marker_id] = self._insert_markers(job, "barrier", [(0, 0)])
        return marker_id

    def _insert_markers(
        self, job: Job, kind: str, ranges: Sequence[tuple[int, int]]
    ) -> list[str]:
        marker_ids = [f"{job.job_id}:{kind}:{uuid.uuid4().hex}" for _ in ranges]
        insert_sql = f'INSERT INTO "{self.table.namespace}"."{MARKER_TABLE}" VALUES (?, ?, ?, ?, ?, ?, CURRENT_TIMESTAMP)'
        with self.database.transaction() as transaction:
            for marker_id, (low, high) in zip(marker_ids, ranges):
                transaction.execute(
                    insert_sql, marker_id, job.job_id, job.attempt, kind, low, high
                )
        return marker_ids


def _collect_chunk_ranges(chunks: DataFrame) -> list[tuple[int, int]]:
    """Collect the key ranges of one batch of chunks to the driver. The backfill bounds the batch size."""
    return sorted((chunk.chunk_min, chunk.chunk_max) for chunk in chunks.collect())
