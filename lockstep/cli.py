"""Command-line interface for running jobs with ``python -m lockstep`` or ``spark-submit``.

Inputs are Parquet paths. Each command prints one JSON object. The exit status is 0 on success,
1 if the job stopped at a fault or found differences, and 2 if it was rejected or an input is missing.
"""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lockstep.commands import CommandResult, run_command
from lockstep.errors import NotReady, ReplicationError
from lockstep.model import MAX_READ_BYTES, MAX_WRITE_BYTES, Job, Source, Table
from lockstep.operators import compare
from lockstep.operators.catalog import load_table
from lockstep.operators.changes import find_fence_gates, to_keyed_rows
from lockstep.operators.chunks import CHUNK_ROWS
from lockstep.operators.keys import require_primary_key
from lockstep.operators.log import ChangeLog
from lockstep.plans import (
    backfill,
    capture,
    discovery,
    gates,
    phases,
    planning,
    promote,
    quiet,
    replicate,
    restart,
    retention,
    verify,
)
from lockstep.plans.promote import MAX_DELTA_KEYS
from lockstep.sources import schemas
from lockstep.sources.aligned import AlignedTable, choose_num_buckets, compare_all
from lockstep.sources.jdbc import Database
from lockstep.sources.ranged import KeyedTable
from lockstep.sources.replica import Replica
from lockstep.streaming import feeds
from lockstep.streaming.admission import RECORDS_PER_STEP
from lockstep.streaming.backfill import InitialLoad
from lockstep.streaming.log import ChangeApplier
from lockstep.streaming.relay import Relay
from lockstep.workspace import create_literal_table, write_table

# Defaults tuned for wide tables and values of up to 1 MB. Explicit Spark configuration takes precedence.
SPARK_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.windowExec.buffer.in.memory.threshold": "128",
}


class Commands:
    """CLI subcommands. Each public method defines a command, and its parameters define the options."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def describe(
        self, catalog: str, name: str, namespace: str = "public"
    ) -> CommandResult:
        """Print the JSON definition of a source table from a catalog export."""
        columns_df = (
            self.spark.read.schema(schemas.CATALOG)
            .parquet(catalog)
            .filter("db_side = 'source'")
        )
        return asdict(load_table(columns_df, namespace, name)), True

    def capture(
        self,
        table: str,
        system_id: str,
        messages: str,
        log: str,
        generation: str = "gen:0",
        max_record_bytes: int = MAX_WRITE_BYTES,
    ) -> CommandResult:
        """Append committed transactions to a change log directory."""
        messages_df = self.spark.read.schema(schemas.MESSAGES).parquet(messages)
        source = Source(system_id, generation)
        captured_log = capture.capture(
            messages_df,
            _read_table_file(table),
            source,
            log,
            max_record_bytes=max_record_bytes,
        )
        return dict(captured_log.facts), captured_log.fault is None

    def plan(
        self,
        job_id: str,
        table: str,
        system_id: str,
        source: str,
        replica: str,
        generation: str = "gen:0",
        chunk_rows: int = CHUNK_ROWS,
        max_record_bytes: int = MAX_READ_BYTES,
    ) -> CommandResult:
        """Start a job and write its chunk manifest."""
        table_def = _read_table_file(table)
        job = replace(
            Job.fresh(job_id, table_def, Source(system_id, generation)),
            max_record_bytes=max_record_bytes,
        )
        return _build_job_report(
            planning.plan_backfill(
                job, table_def, self._rows(source), replica, chunk_rows
            )
        )

    def load(self, replica: str, log: str, manifest: str, scans: str) -> CommandResult:
        """Backfill a planned replica from its completed chunk scans and the change log."""
        target = Replica.open(self.spark, replica)
        chunks_df = self.spark.read.schema(schemas.CHUNKS).parquet(manifest)
        scans_df = self._scans(scans, target.table)
        return _build_job_report(
            backfill.initial_load(
                target.job,
                target.table,
                self._records(log),
                chunks_df,
                scans_df,
                replica,
            )
        )

    def resume(
        self, replica: str, system_id: str, log: str, scans: str, source: str = ""
    ) -> CommandResult:
        """Restart a stopped job as a new attempt. Source rows are required if it stopped during planning."""
        target = Replica.open(self.spark, replica)
        inputs = self._log(log, target), self._scans(scans, target.table)
        return _build_job_report(
            restart.restart(
                target, *inputs, system_id, rows=self._rows(source) if source else None
            )
        )

    def catch_up(self, replica: str, log: str) -> CommandResult:
        """Apply the change log starting from the replica's checkpoint."""
        return _build_job_report(
            replicate.catch_up(Replica.open(self.spark, replica), self._records(log))
        )

    def follow(
        self,
        replica: str,
        log: str,
        checkpoint: str,
        every: str = "",
        max_records: int = RECORDS_PER_STEP,
        max_bytes: int = 0,
    ) -> CommandResult:
        """Stream a log to a replica in bounded batches, at an interval such as '10 seconds' or until caught up."""
        return _run_consumer(
            ChangeApplier(Replica.open(self.spark, replica)),
            log,
            checkpoint,
            every,
            max_records,
            max_bytes,
        )

    def stream_load(
        self,
        replica: str,
        log: str,
        manifest: str,
        scans: str,
        checkpoint: str,
        every: str = "",
        max_records: int = RECORDS_PER_STEP,
        max_bytes: int = 0,
    ) -> CommandResult:
        """Run a streaming backfill of a planned replica while its chunks are still being scanned."""
        target = Replica.open(self.spark, replica)
        chunks_df = self.spark.read.schema(schemas.CHUNKS).parquet(manifest)
        loader = InitialLoad.open(
            target.job,
            target.table,
            chunks_df,
            lambda: self._scans(scans, target.table),
            replica,
        )
        return _run_consumer(loader, log, checkpoint, every, max_records, max_bytes)

    def relay(
        self,
        table: str,
        system_id: str,
        messages: str,
        initial_rows: str,
        log: str,
        replica: str,
        checkpoint: str,
    ) -> CommandResult:
        """Capture new message files into a log, apply them to the replica and expire the consumed records."""
        relay = Relay(
            _read_table_file(table),
            Source(system_id),
            self._rows(initial_rows),
            log,
            replica,
        )
        with relay.running(
            self.spark.readStream.schema(schemas.MESSAGES).parquet(messages), checkpoint
        ) as wait:
            wait()
        report, succeeded = _build_job_report(relay.replica)
        return {
            **report,
            "capture": dict(relay.log.facts),
        }, succeeded and not relay.log.fault

    def gate(self, replicas: str, offset: int) -> CommandResult:
        """Set or move the gate (pause offset) for running or stopped jobs. Replica paths are comma-separated."""
        return _build_jobs_report(gates.set_gate(self._replicas(replicas), offset))

    def clear_gate(self, replicas: str) -> CommandResult:
        """Clear the gate so that paused jobs can resume."""
        return _build_jobs_report(gates.clear_gate(self._replicas(replicas)))

    def fold(self, replica: str, ranges: int = 0) -> CommandResult:
        """Compact streamed changes into a replica's table, optionally partitioning it into this many key ranges."""
        return (
            _build_job_report(
                replicate.compact_stream(Replica.open(self.spark, replica), ranges)
            )[0],
            True,
        )

    def trim(self, log: str, replicas: str, output: str) -> CommandResult:
        """Write a new log, dropping records that are no longer needed by any of the given replicas."""
        consumers = self._replicas(replicas)
        captured_log = capture.CapturedLog.latest(self.spark, log)
        jobs_df = create_literal_table(
            self.spark, [asdict(consumer.job) for consumer in consumers], schemas.JOBS
        )
        trimmed_log = retention.trim_log(
            captured_log if captured_log.number else self._log(log, *consumers),
            jobs_df,
            output,
        )
        return {"cut": trimmed_log.facts["cut"]}, True

    def expire(self, log: str, replicas: str) -> CommandResult:
        """Expire log records in place once all given replicas have consumed them, and list removable directories."""
        captured_log = capture.CapturedLog.latest(self.spark, log)
        if not captured_log.number:
            raise NotReady(f"{log} holds no log")
        updated_log, unused_dirs = retention.expire_records(
            captured_log, [consumer.job for consumer in self._replicas(replicas)]
        )
        return {"cut": updated_log.facts.get("cut"), "unused": unused_dirs}, True

    def discover(
        self,
        url: str,
        namespace: str,
        name: str,
        job_id: str,
        replica: str,
        chunk_rows: int = CHUNK_ROWS,
    ) -> CommandResult:
        """Plan a job's chunks in the source database over JDBC, or resume interrupted planning."""
        database = Database(self.spark, url)
        return _build_job_report(
            discovery.discover_in_database(
                database, namespace, name, job_id, replica, chunk_rows
            )
        )

    def store(
        self, source: str, key: str, table: str, ranges: int = 0
    ) -> CommandResult:
        """Write a table partitioned by key range to support in-place updates."""
        keyed_table = KeyedTable.store(self._rows(source), key, table, ranges)
        return {
            "version": keyed_table.number,
            "ranges": len(keyed_table.range_folders),
        }, True

    def patch(self, table: str, upserts: str = "", deletes: str = "") -> CommandResult:
        """Apply upserts and deletes to a stored table, rewriting only the affected range partitions."""
        before = KeyedTable.open(self.spark, table)
        after = before.patch(
            *(
                self._rows(path) if path else before.rows.limit(0)
                for path in (upserts, deletes)
            )
        )
        rewritten_ranges = {
            range_id
            for range_id, _ in after.range_folders.items()
            ^ before.range_folders.items()
        }
        return {
            "version": after.number,
            "rewritten_ranges": len(rewritten_ranges),
        }, True

    def split(self, table: str, range_rows: int = 0) -> CommandResult:
        """Split the range partitions of a stored table or replica that exceed twice their target size."""
        version = Replica.latest(self.spark, table)
        before = (
            version if "job" in version.facts else KeyedTable.open(self.spark, table)
        )
        if not before.is_in_ranges:
            raise NotReady(f"{table} is not laid out in key ranges")
        after = before.split_ranges(range_rows or None)
        split_ranges = before.range_folders.items() - after.range_folders.items()
        return {
            "version": after.number,
            "split_ranges": len(split_ranges),
            "ranges": len(after.range_folders),
        }, True

    def align(
        self, source: str, key: str, output: str, buckets: int = 0
    ) -> CommandResult:
        """Write a table bucketed by key. Tables with the same bucket count can be compared without a shuffle."""
        source_df = self._rows(source)
        return {
            "buckets": AlignedTable.store(
                source_df, key, output, buckets or choose_num_buckets(source_df)
            ).buckets
        }, True

    def compare_aligned(self, source: str, copy: str) -> CommandResult:
        """Count the equal, missing, extra and changed rows of two aligned (bucketed) tables."""
        tables = (
            {path: AlignedTable.open(self.spark, path)} for path in (source, copy)
        )
        diff_summary = compare_all(self.spark, *tables).first()
        return diff_summary.asDict(), diff_summary.first_id is None

    def copy_table(
        self, url: str, namespace: str, name: str, replica: str, key: str = "id"
    ) -> CommandResult:
        """Copy a database table over JDBC. The table must have no concurrent writes."""
        return _build_job_report(
            quiet.copy_database_table(
                Database(self.spark, url), namespace, name, replica, key
            )
        )

    def copy(
        self,
        job_id: str,
        source: str,
        key: str,
        replica: str,
        chunk_rows: int = CHUNK_ROWS,
    ) -> CommandResult:
        """Copy a table that has no concurrent writes."""
        source_df = self._rows(source)
        table = Table.from_schema("files", source_df.schema, key)
        job = Job.fresh(job_id, table, Source("files"))
        return _build_job_report(
            quiet.copy_quiet_table(job, table, source_df, replica, chunk_rows)
        )

    def compare(self, source: str, copy: str, key: str) -> CommandResult:
        """Compare two tables cell by cell. Either path may be a replica directory."""
        dfs = self._rows(source), self._rows(copy)
        for df in dfs:
            require_primary_key(df, key)
        diff_summary = compare.summarize_diff(*dfs, key).first()
        return diff_summary.asDict(), diff_summary.is_equal

    def verify(
        self, replica: str, log: str, frozen: str, fence: str = "validation"
    ) -> CommandResult:
        """Compare a replica with the source snapshot taken at a barrier."""
        target = Replica.open(self.spark, replica)
        change_log = self._log(log, target)
        [gate] = find_fence_gates(
            change_log.barrier_markers, fence, since=target.job.next_offset
        )
        result = verify.verify_at_gate(target, change_log, gate, self._rows(frozen))
        diff_count = None if result.differences is None else result.differences.count()
        return {**vars(result), "differences": diff_count}, result.status == "equal"

    def promote(
        self,
        serving: str,
        candidate: str,
        log: str,
        at_validation: str,
        at_promotion: str,
        max_delta_keys: int = MAX_DELTA_KEYS,
    ) -> CommandResult:
        """Validate a rebuilt replica at two barriers and promote it to serving."""
        replicas = [Replica.open(self.spark, path) for path in (serving, candidate)]
        result = promote.promote(
            *replicas,
            *self._fenced(replicas, log, at_validation, at_promotion),
            max_delta_keys,
        )
        return asdict(result), result.outcome == "promoted"

    def cut_over(
        self,
        serving: str,
        candidate: str,
        log: str,
        at_validation: str,
        at_promotion: str,
        timeout: float = 3600.0,
    ) -> CommandResult:
        """Validate and promote a rebuilt replica while both jobs are streaming, pausing them at the barriers."""
        replicas = [Replica.open(self.spark, path) for path in (serving, candidate)]
        change_log, fences = self._fenced(replicas, log, at_validation, at_promotion)
        result, _ = gates.cut_over(*replicas, change_log, fences, timeout=timeout)
        return asdict(result), result.outcome == "promoted"

    def validate(
        self, serving: str, candidate: str, log: str, frozen: str
    ) -> CommandResult:
        """Fully compare a rebuilt replica at the next validation barrier, save the proof and pause both jobs there."""
        replicas = [Replica.open(self.spark, path) for path in (serving, candidate)]
        result = phases.validate(
            *replicas, self._log(log, *replicas), self._rows(frozen)
        ).promotion
        return asdict(result), result.outcome == "validated"

    def swap(
        self,
        serving: str,
        candidate: str,
        log: str,
        frozen: str,
        max_delta_keys: int = MAX_DELTA_KEYS,
    ) -> CommandResult:
        """Recheck a validated replica on the keys changed up to the next promotion barrier, then promote it."""
        replicas = [Replica.open(self.spark, path) for path in (serving, candidate)]
        version = KeyedTable.latest(self.spark, frozen)
        snapshot = version if "key" in version.facts else self._rows(frozen)
        result = phases.finish(
            *replicas,
            self._log(log, *replicas),
            snapshot,
            max_delta_keys=max_delta_keys,
        ).promotion
        return asdict(result), result.outcome == "promoted"

    def status(self, replica: str) -> CommandResult:
        """Show a replica's checkpoint."""
        return _build_job_report(Replica.open(self.spark, replica))

    def export(self, replica: str, output: str) -> CommandResult:
        """Write a replica's rows to a new directory as a plain Parquet table."""
        stored_replica = Replica.open(self.spark, replica)
        stored_replica.rows.write.parquet(output)
        return _build_job_report(stored_replica)[0], True

    def query(self, name: str, data_dir: str, output: str) -> CommandResult:
        """Write the result of a built-in query, such as reports.lag_report, to a new directory."""
        try:
            query_fn = pkgutil.resolve_name(f"lockstep.queries.{name}")
        except (AttributeError, ImportError, ValueError):
            raise NotReady(f"there is no query {name}") from None
        return {
            "query": name,
            "rows": write_table(query_fn(self.spark, data_dir), output).count(),
        }, True

    def _replicas(self, paths: str) -> list[Replica]:
        return [Replica.open(self.spark, path) for path in paths.split(",")]

    def _log(self, path: str, *consumers: Replica) -> ChangeLog:
        return ChangeLog(
            self._records(path),
            min(consumer.job.max_record_bytes for consumer in consumers),
        )

    def _fenced(
        self, replicas: Sequence[Replica], log_path: str, *snapshot_paths: str
    ) -> tuple[ChangeLog, promote.Fences]:
        change_log = self._log(log_path, *replicas)
        start_offset = max(replica.job.next_offset for replica in replicas)
        return change_log, promote.Fences.find(
            change_log, *map(self._rows, snapshot_paths), start_offset
        )

    def _rows(self, path: str) -> DataFrame:
        version = Replica.latest(self.spark, path)
        if not version.number:
            return self.spark.read.parquet(path)
        return version.rows if "job" in version.facts else version.read("rows")

    def _records(self, path: str) -> DataFrame:
        captured_log = capture.CapturedLog.latest(self.spark, path)
        return (
            captured_log.records
            if captured_log.number
            else self.spark.read.schema(schemas.RECORDS).parquet(path)
        )

    def _scans(self, path: str, table: Table) -> DataFrame:
        return to_keyed_rows(
            self.spark.read.schema(schemas.scans(table)).parquet(path), table
        )


def _read_table_file(path: str) -> Table:
    return Table.from_dict(json.loads(Path(path).read_text()))


def _run_consumer(
    consumer: ChangeApplier,
    log_path: str,
    checkpoint: str,
    every: str,
    max_records: int,
    max_bytes: int,
) -> CommandResult:
    consumer.state.require_active()
    consumer.limit_bytes(max_bytes or None)
    feeds.await_stop(
        feeds.follow(log_path, consumer, checkpoint, every, max_records), consumer
    )
    return _build_job_report(consumer.state)


def _build_job_report(replica: Replica) -> CommandResult:
    state = {"totals": dict(replica.totals), "fault": replica.facts.get("fault")}
    return {
        "version": replica.number,
        **asdict(replica.job),
        **state,
    }, not replica.fault


def _build_jobs_report(replicas: Sequence[Replica]) -> CommandResult:
    return {"jobs": [_build_job_report(replica)[0] for replica in replicas]}, True


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(Commands, argv, ReplicationError, SPARK_DEFAULTS)
