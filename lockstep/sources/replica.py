"""A stored replica: its rows, its ledger of applied transactions, its chunks and its checkpoint."""

from __future__ import annotations

import dataclasses
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.errors import (
    DestinationNotEmpty,
    Inactive,
    NotReady,
    SchemaMismatch,
    StaleWriter,
)
from lockstep.model import Job, Table
from lockstep.operators.changes import TRANSACTION_KEY_COLUMNS
from lockstep.operators.compare import require_same_schema
from lockstep.operators.lookup import KeySet, fetch
from lockstep.operators.merge import apply_edits
from lockstep.operators.windows import WINDOW_KEY_COLUMNS
from lockstep.sources import schemas
from lockstep.sources.ranged import RangePartitionedRows, ranges_for
from lockstep.sources.versions import PARTS_DIR, VERSIONS_DIR, Parts
from lockstep.workspace import stage

LEDGER_SCHEMA = "generation string, lsn string, xid bigint"
CHUNKS_SCHEMA = (
    "job_id string, attempt string, chunk_min bigint, chunk_max bigint, status string"
)

# A multi-step job records chunk progress in these tables to avoid rewriting its manifest.
_STATUS_TABLES = {"open_chunks": "scanning", "finished_chunks": "completed"}


class Replica(RangePartitionedRows):
    """The state of one replication job.

    A batch job publishes the rows as a plain Parquet table. A stream cannot rewrite the table for
    every micro-batch, so each *step* appends edits for the keys it changed, and ``rows`` merges them
    on read until the owner compacts them with ``fold``. ``facts["unfolded"]`` counts uncompacted steps.
    A table larger than one range is range-partitioned, and compaction rewrites only the ranges with edits.
    """

    @classmethod
    def create(cls, spark: SparkSession, path: str, table: Table, job: Job) -> Self:
        """Create an empty, unpublished replica. ``path`` may contain this job's plan, but no rows."""
        latest = cls.latest(spark, path)
        is_in_use = latest.number and (
            latest.job.job_id != job.job_id
            or latest.step
            or latest.tables["rows"].paths
        )
        if is_in_use or set(latest.folder.names()) - {VERSIONS_DIR, PARTS_DIR}:
            raise DestinationNotEmpty(f"{path} is not empty")
        row_type = f"struct<{schemas.rows(table)}>"
        edits_schema = f"key bigint, op string, row {row_type}, step bigint, origin string, log_offset bigint"
        metadata = {
            "table": dataclasses.asdict(table),
            "job": dataclasses.asdict(job),
            "totals": {},
        }
        return latest.note(**metadata, step=0, unfolded=0).replace(
            rows=Parts(table.schema),
            edits=Parts(StructType.fromDDL(edits_schema)),
            ledger=Parts(StructType.fromDDL(LEDGER_SCHEMA)),
            chunks=Parts(StructType.fromDDL(CHUNKS_SCHEMA)),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the latest published version in ``path``."""
        latest = cls.latest(spark, path)
        if not latest.number:
            raise NotReady(f"{path} holds no replica")
        return latest

    @classmethod
    def adopt(
        cls,
        path: str,
        table: Table,
        job: Job,
        rows: DataFrame,
        ledger: DataFrame | None = None,
        chunks: DataFrame | None = None,
    ) -> Self:
        """Import a job's externally stored state, or open its replica if it has already published to ``path``."""
        latest = cls.latest(rows.sparkSession, path)
        if latest.number:
            if latest.job.job_id != job.job_id:
                raise DestinationNotEmpty(f"{path} belongs to job {latest.job.job_id}")
            if latest.table != table:
                raise SchemaMismatch(f"{path} holds another layout of {table.name}")
            return latest
        replica = cls.create(rows.sparkSession, path, table, job)
        require_same_schema(rows, replica.rows)
        replica = replica.replace(rows=rows)
        if ledger is not None:
            replica = replica.with_ledger_entries(ledger)
        return (
            replica
            if chunks is None
            else replica.replace(chunks=chunks.select(*replica.chunks.columns))
        )

    @property
    def table(self) -> Table:
        return Table.from_dict(self.facts["table"])

    @property
    def key(self) -> str:
        return self.facts["table"]["key"]

    @property
    def job(self) -> Job:
        return Job(**self.facts["job"])

    @property
    def step(self) -> int:
        return self.facts["step"]

    @property
    def rows(self) -> DataFrame:
        return self._merged("rows", "edits", self.facts["unfolded"])

    @property
    def traced_rows(self) -> DataFrame:
        """Each ``row`` with the ``origin`` (log or scan) and ``log_offset`` of its latest edit. Compaction discards both."""
        edits = _get_latest_edits(self.read("edits"), self.facts["unfolded"])
        base_rows = self.read("rows").selectExpr(
            f"`{self.key}` as key", "struct(*) as row"
        )
        upserts = edits.filter("op != 'delete'").select("row", "origin", "log_offset")
        return upserts.unionByName(
            base_rows.join(edits, "key", "left_anti").select("row"),
            allowMissingColumns=True,
        )

    @property
    def retired_rows(self) -> DataFrame | None:
        """A snapshot of the table replaced by the last promotion, as of that promotion."""
        if "retired_rows" not in self.tables:
            return None
        return self._merged(
            "retired_rows", "retired_edits", self.facts["retired_unfolded"]
        )

    @property
    def ledger(self) -> DataFrame:
        return self.read("ledger")

    @property
    def chunks(self) -> DataFrame:
        chunks = self.read("chunks")
        for name, status in _STATUS_TABLES.items():
            if self.holds(name):
                joined = chunks.join(
                    self.read(name).selectExpr(
                        *WINDOW_KEY_COLUMNS, f"'{status}' as noted"
                    ),
                    WINDOW_KEY_COLUMNS,
                    "left",
                )
                chunks = joined.withColumn(
                    "status", F.coalesce("noted", "status")
                ).drop("noted")
        return chunks

    def require_active(self) -> None:
        if not self.job.active:
            raise Inactive(f"job {self.job.job_id} is inactive")

    def fetch(self, keys: KeySet) -> DataFrame:
        """Return the current rows for ``keys``, applying uncompacted edits to the base rows."""
        base_rows = super().fetch(keys)
        num_steps = self.facts["unfolded"]
        if not num_steps:
            return base_rows
        return apply_edits(
            base_rows,
            _get_latest_edits(fetch(self.read("edits"), "key", keys), num_steps),
            self.key,
        )

    def _merged(self, base_table: str, edits_table: str, num_steps: int) -> DataFrame:
        rows = self.read(base_table)
        return (
            apply_edits(
                rows, _get_latest_edits(self.read(edits_table), num_steps), self.key
            )
            if num_steps
            else rows
        )

    def with_job(self, **changes: Any) -> Self:
        """Update the checkpoint. Its offset must never decrease."""
        job = dataclasses.replace(self.job, **changes)
        if job.next_offset < self.job.next_offset:
            raise StaleWriter(
                f"job {job.job_id} cannot move back from {self.job.next_offset} to {job.next_offset}"
            )
        return self.note(job=dataclasses.asdict(job))

    def next_step(self) -> Self:
        """Begin a step, which may add one set of edits and any number of ledger entries."""
        return self.note(step=self.step + 1)

    def with_edits(self, edits: DataFrame) -> Self:
        """Append edits, at most one ``(key, op, row, log_offset)`` per key. ``origin`` defaults to ``"log"``."""
        if "origin" not in edits.columns:
            edits = edits.withColumn("origin", F.lit("log"))
        edits = edits.withColumn("step", F.expr(f"{self.step}L")).select(
            *self.tables["edits"].schema.names
        )
        return self.append(edits=edits).note(unfolded=self.facts["unfolded"] + 1)

    def with_ledger_entries(self, entries: DataFrame) -> Self:
        """Append to the ledger. Files are sorted so that lookups can skip most Parquet pages."""
        return self.append(
            ledger=entries.select(*TRANSACTION_KEY_COLUMNS, "xid").sortWithinPartitions(
                *TRANSACTION_KEY_COLUMNS
            )
        )

    def with_manifest(self, chunks: DataFrame | Parts) -> Self:
        """Replace the chunk manifest and clear all recorded progress."""
        cleared_tables = {
            name: Parts(self.tables[name].schema)
            for name in _STATUS_TABLES
            if name in self.tables
        }
        return self.replace(chunks=chunks, **cleared_tables).note(frontier=None)

    def swap_in(self, other: Replica) -> Self:
        """Retire the current rows and serve those of ``other``. The files are shared, not copied."""
        return (
            self.replace(
                retired_rows=self.tables["rows"], retired_edits=self.tables["edits"]
            )
            .note(retired_unfolded=self.facts["unfolded"])
            .with_rows_of(other)
            .replace(edits=other.tables["edits"])
            .note(unfolded=other.facts["unfolded"], step=max(self.step, other.step))
        )

    def fold(self, ranges: int | None = None) -> Self:
        """Compact all edits into the base table. If ``ranges`` is given, repartition into that many ranges.

        Rows that a promotion left in another job's directory are fully rewritten, removing the dependency on it.
        """
        if not self.facts["unfolded"] and not ranges:
            return self
        edits = _get_latest_edits(self.read("edits"), self.facts["unfolded"])
        if self.holds("rows"):
            # Stage the edits so that Spark knows their size and can avoid shuffling the much larger base table.
            edits = stage(edits)
        compacted = self.replace(edits=Parts(self.tables["edits"].schema)).note(
            unfolded=0
        )
        owns_files = all(
            path.startswith(f"{self.folder.path}/")
            for path in self.tables["rows"].paths
        )
        if self.is_in_ranges and owns_files and not ranges:
            return compacted.with_patch(edits)
        base_rows = self.read("rows")
        rows = apply_edits(base_rows, edits, self.key)
        if not ranges and ranges_for(base_rows) == 1:
            return compacted.replace(rows=rows)
        return compacted.laid_out(rows, ranges or ranges_for(base_rows))


def _get_latest_edits(edits: DataFrame, num_steps: int) -> DataFrame:
    latest_edit = F.max_by(F.struct(*edits.drop("key").columns), "step").alias("last")
    return (
        edits
        if num_steps <= 1
        else edits.groupBy("key").agg(latest_edit).select("key", "last.*")
    )
