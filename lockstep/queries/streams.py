"""Streaming jobs run against the stored tables. Most restart after every micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import HistoryLost
from lockstep.model import ANY_ROW_BYTES, MIN_KEY, Job
from lockstep.operators.changes import get_barriers, between, find_fence_gates
from lockstep.operators.log import ChangeLog, first_offset, require_history
from lockstep.operators.ordered import with_rank
from lockstep.operators.skew import salted_join
from lockstep.plans import gates, promote
from lockstep.plans.capture import CapturedLog
from lockstep.plans.replicate import compact_stream
from lockstep.plans.verify import require_before_gates
from lockstep.queries.warehouse import (
    ACCOUNT_COLUMNS,
    ACCOUNTS,
    ACCOUNTS_SOURCE,
    CAPTURE_SOURCE,
    WIDGETS,
    Warehouse,
    empty_if_job_unavailable,
    with_account_totals,
)
from lockstep.sources.replica import Replica
from lockstep.sources.versions import Version
from lockstep.streaming.admission import RECORD_BYTES_EXPR
from lockstep.streaming.backfill import Backfill, FrontierTracker, InitialLoad
from lockstep.streaming.changes import Deduplicator, MinuteCounters
from lockstep.streaming.consumer import Consumer, State
from lockstep.streaming.feeds import (
    await_idle,
    await_stop,
    drain,
    follow,
    follow_log,
    iter_published_steps,
    replay,
    split_by_position,
)
from lockstep.streaming.log import ChangeApplier, TransactionAssembler, Capture
from lockstep.streaming.relay import Relay
from lockstep.workspace import empty

logger = getLogger(__name__)


def _replay_table(
    warehouse: Warehouse,
    table: DataFrame,
    state: State,
    consumer_factory: Callable[[State], Consumer],
) -> State:
    """Replay ``table`` to one consumer, reloading its state for each batch, and return the final state."""
    [consumer] = replay(
        table, [lambda: consumer_factory(state.reopened())], warehouse.output("stream")
    )
    return consumer.state


def stream_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the ``widgets`` messages as a stream and return the published transactions."""
    warehouse = Warehouse(spark, data_dir)
    log = CapturedLog.latest(spark, warehouse.output("log"))
    consumer_factory = partial(
        Capture, table=WIDGETS, source=CAPTURE_SOURCE, max_record_bytes=ANY_ROW_BYTES
    )
    return _replay_table(warehouse, warehouse.messages, log, consumer_factory).commits


def stream_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble a stream of log fragments and return the complete transactions."""
    warehouse = Warehouse(spark, data_dir)
    assembled = _replay_table(
        warehouse,
        warehouse.records,
        Version.latest(spark, warehouse.output("transactions")),
        TransactionAssembler,
    )
    return (
        assembled.read("changes")
        .groupBy(
            F.col("log_offset").alias("final_offset"),
            "first_offset",
            "generation",
            "lsn",
        )
        .agg(
            F.expr("int(max(log_offset - first_offset) + 1) as fragment_count"),
            F.expr("count(schema_id) as row_count"),
            F.expr("count_if(schema_id is null) as marker_count"),
        )
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived changes as a stream, regardless of how late replays arrive."""
    warehouse = Warehouse(spark, data_dir)
    deduplicated = _replay_table(
        warehouse,
        warehouse.archive,
        Version.latest(spark, warehouse.output("changes")),
        Deduplicator,
    )
    return deduplicated.read("changes").select(
        "log_offset", "seq", "lsn", "op", "row.*", "marker_id"
    )


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applied changes, markers and replays per minute from the change stream."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.archive.select(
        "log_offset",
        "seq",
        "generation",
        "lsn",
        "xid",
        "op",
        "key",
        "marker_kind",
        "appended_at",
    )
    return _replay_table(
        warehouse,
        changes,
        Version.latest(spark, warehouse.output("metrics")),
        MinuteCounters,
    ).read("metrics")


@empty_if_job_unavailable(ACCOUNT_COLUMNS)
def stream_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate job ``live`` and stream the raw log into its replica, stopping at the first fault."""
    warehouse = Warehouse(spark, data_dir)
    replica = warehouse.replica("live").with_job(active=True)
    require_history(replica.job, first_offset(warehouse.records))
    return _replay_table(warehouse, warehouse.records, replica, ChangeApplier).rows


_STEP_COLUMNS = "step_no bigint, record_count bigint, applied_count bigint, skipped_count bigint, next_offset bigint"


def _compute_step_size(warehouse: Warehouse, replica: Replica, num_steps: int) -> int:
    """Return the records per step needed to drain a job's backlog in ``num_steps``, with a minimum of 100."""
    return max(
        math.ceil(
            between(warehouse.records, replica.job.next_offset, None).count()
            / num_steps
        ),
        100,
    )


@empty_if_job_unavailable(
    f"{_STEP_COLUMNS}, row_count bigint, balance_sum decimal(38, 0)"
)
def drain_backlog(
    spark: SparkSession,
    data_dir: str,
    job_id: str = "shadow",
    max_records: int | None = None,
) -> DataFrame:
    """Drain a job's backlog in steps of ``max_records`` (default: 10%, at least 100) and report each published step."""
    warehouse = Warehouse(spark, data_dir)
    replica = warehouse.replica(job_id)
    step_size = max_records or _compute_step_size(warehouse, replica, 10)
    return _build_step_reports(
        drain(
            replica,
            warehouse.path("log_records"),
            warehouse.output("stream"),
            step_size,
        ),
        _STEP_COLUMNS,
    )


@empty_if_job_unavailable(
    f"{_STEP_COLUMNS}, byte_count bigint, row_count bigint, balance_sum decimal(38, 0)"
)
def drain_by_bytes(
    spark: SparkSession,
    data_dir: str,
    job_id: str = "shadow",
    max_bytes: int | None = None,
) -> DataFrame:
    """Drain a job's backlog in steps of about ``max_bytes``, so bulk transactions don't cause oversized steps.

    Defaults to a sixth of the backlog's bytes, excluding records over the job's size limit. Reports each published step.
    """
    warehouse = Warehouse(spark, data_dir)
    replica = warehouse.replica(job_id)
    if max_bytes is None:
        record_sizes = between(
            warehouse.records, replica.job.next_offset, None
        ).selectExpr(f"{RECORD_BYTES_EXPR} as bytes")
        readable_sizes = record_sizes.filter(f"bytes <= {replica.job.max_record_bytes}")
        [max_bytes] = readable_sizes.selectExpr(
            "greatest((sum(bytes) + 5) div 6, 1)"
        ).first()
    drained_replica = drain(
        replica,
        warehouse.path("log_records"),
        warehouse.output("stream"),
        max_bytes=max_bytes,
    )
    return _build_step_reports(drained_replica, f"{_STEP_COLUMNS}, byte_count bigint")


def _build_step_reports(replica: Replica, schema: str) -> DataFrame:
    steps = list(iter_published_steps(replica))
    reports = [
        {
            "step_no": step_no,
            "record_count": step_counts["records"],
            "applied_count": step_counts["applied"],
            "skipped_count": step_counts["skipped"],
            "next_offset": version.job.next_offset,
            "byte_count": step_counts["bytes"],
        }
        for step_no, (version, step_counts) in enumerate(steps)
    ]
    return with_account_totals(
        replica.spark, reports, schema, [version.rows for version, _ in steps]
    )


@empty_if_job_unavailable(f"state string, {ACCOUNT_COLUMNS}")
def fold_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ``live`` up to the validation barrier while it streams, and return the new base and current rows."""
    warehouse = Warehouse(spark, data_dir)
    replica = warehouse.replica("live")
    log = ChangeLog(warehouse.records)
    replica.require_active()
    require_history(replica.job, log.oldest_offset)
    [gate] = find_fence_gates(log.barrier_markers, "validation")
    gate = gate if gate is None else max(gate, replica.job.next_offset)
    consumer = ChangeApplier(
        replica.with_job(gate=gate), _compute_step_size(warehouse, replica, 4)
    )
    query = follow(
        warehouse.path("log_records"),
        consumer,
        warehouse.output("stream"),
        every="0 seconds",
    )
    try:
        if gate is not None:
            gates.compact_below_gate(
                consumer.state, gate, wait=partial(await_stop, query, consumer, 0.1)
            )
        await_idle(query, consumer)
    finally:
        query.stop()
    compacted = (
        replica.reopened() if gate is not None else compact_stream(replica.reopened())
    )
    rows_by_state = {"base": compacted.read("rows"), "current": compacted.rows}
    return reduce(
        DataFrame.union,
        (
            rows.select(F.lit(state).alias("state"), "*")
            for state, rows in rows_by_state.items()
        ),
    )


def replicate_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate ``widgets`` while expiring consumed log records, and return each row with its last transaction."""
    warehouse = Warehouse(spark, data_dir)
    relay = Relay(
        WIDGETS,
        CAPTURE_SOURCE,
        warehouse.widgets,
        warehouse.output("log"),
        warehouse.output("widgets"),
    )
    relay.replay(warehouse.messages, warehouse.output("stream"))
    ranked_commits = with_rank(
        relay.log.commit_offsets.select("log_offset"), "log_offset", "tx_no"
    )
    traced_rows = relay.replica.traced_rows.select("row.*", "log_offset")
    changed_rows = salted_join(
        traced_rows.filter("log_offset is not null"),
        ranked_commits,
        ["log_offset"],
        spread_by=["id"],
    )
    unchanged_rows = traced_rows.filter("log_offset is null")
    return changed_rows.unionByName(unchanged_rows, allowMissingColumns=True).select(
        *WIDGETS.names, "tx_no", "log_offset"
    )


def stream_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one log to ``live`` and ``shadow`` independently, pausing both at the last barrier."""
    warehouse = Warehouse(spark, data_dir)
    log = ChangeLog(warehouse.records)
    gate = get_barriers(log.barrier_markers).selectExpr("max(gate)").first()[0]
    consumer_factories = []
    for replica in warehouse.known_replicas("live", "shadow"):
        try:
            require_history(replica.job, log.oldest_offset)
            gated_replica = replica.with_job(active=True, gate=gate)
            consumer_factories.append(
                lambda gated_replica=gated_replica: ChangeApplier(
                    gated_replica.reopened()
                )
            )
        except HistoryLost as exc:
            logger.warning("one job is not fed: %s", exc)
    paused_replicas = (
        [
            consumer.state
            for consumer in replay(
                warehouse.records, consumer_factories, warehouse.output("stream")
            )
        ]
        if consumer_factories
        else []
    )
    return reduce(
        DataFrame.union,
        (
            replica.rows.select(F.lit(replica.job.job_id), "*")
            for replica in paused_replicas
        ),
        empty(spark, f"job_id string, {ACCOUNT_COLUMNS}"),
    )


_STAGE_COLUMNS = "stage string, job_id string, next_offset bigint"


@empty_if_job_unavailable(
    f"{_STAGE_COLUMNS}, row_count bigint, balance_sum decimal(38, 0), diffs bigint"
)
def stream_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote ``shadow`` to replace ``live`` while both stream, and report table totals at each gate and at the end.

    The stored log is republished in segments, so the streams tail a growing log.
    """
    warehouse = Warehouse(spark, data_dir)
    replicas = [
        warehouse.replica(job_id, with_chunks=True) for job_id in ("live", "shadow")
    ]
    log = ChangeLog(warehouse.records)
    fences = promote.Fences.find(
        log, warehouse.snapshot("validation"), warehouse.snapshot("promotion")
    )
    promote.require_promotable(*replicas)
    require_before_gates(replicas, log, *fences.gates)

    republished_log = Version.latest(spark, warehouse.output("log"))
    republished_log = republished_log.append(
        records=between(warehouse.records, MIN_KEY, fences.validation_gate - 1)
    ).publish()
    consumers = [ChangeApplier(replica.publish()) for replica in replicas]
    with ExitStack() as stack:
        queries = []
        for consumer in consumers:
            queries.append(
                follow_log(
                    republished_log.folder.path,
                    consumer,
                    warehouse.output("stream"),
                    every="0 seconds",
                )
            )
            stack.callback(queries[-1].stop)

        def await_all_idle() -> None:
            for query, consumer in zip(queries, consumers):
                await_idle(query, consumer)

        await_all_idle()
        gates.set_gate(replicas, fences.validation_gate)
        for segment in split_by_position(
            between(warehouse.records, fences.validation_gate - 1, None),
            "log_offset",
            2,
        ):
            republished_log = republished_log.append(records=segment).publish()
        _, gate_results = gates.cut_over(*replicas, log, fences, wait=await_all_idle)
        await_all_idle()

    final_results = [
        gates.GateComparison("end", replica, None)
        for replica in map(Replica.reopened, replicas)
        if replica.job.active
    ]
    stages = [
        {**vars(result.replica.job), "stage": result.fence, "diffs": result.diffs}
        for result in gate_results + final_results
    ]
    totals = with_account_totals(
        spark,
        stages,
        f"{_STAGE_COLUMNS}, diffs bigint",
        [result.replica.rows for result in gate_results + final_results],
    )
    return totals.selectExpr("* except (diffs)", "diffs")


def stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the backfill of job ``live`` on the change stream, starting from an empty table."""
    warehouse = Warehouse(spark, data_dir)
    chunks = (
        warehouse.manifest_of("live")
        .filter("status = 'completed'")
        .withColumn("status", F.lit("pending"))
    )
    job = Job.fresh("live", ACCOUNTS, ACCOUNTS_SOURCE, next_offset=MIN_KEY)
    replica = Replica.adopt(
        warehouse.output("live"),
        ACCOUNTS,
        job,
        empty(spark, ACCOUNTS.schema),
        chunks=chunks,
    )
    return _replay_table(
        warehouse,
        warehouse.archive,
        replica,
        partial(Backfill, read_scans=lambda: warehouse.scans),
    ).rows


@empty_if_job_unavailable(f"{ACCOUNT_COLUMNS}, origin string, written_offset bigint")
def stream_initial_load(
    spark: SparkSession, data_dir: str, job_id: str = "shadow"
) -> DataFrame:
    """Run a job's initial load in one stream from the raw log, and return each row with its origin and write offset."""
    warehouse = Warehouse(spark, data_dir)
    completed_chunks = warehouse.manifests.filter("status = 'completed'")
    consumer_factory = partial(
        InitialLoad.open,
        warehouse.job(job_id),
        ACCOUNTS,
        completed_chunks,
        lambda: warehouse.scans,
        warehouse.output(job_id),
    )
    [consumer] = replay(
        warehouse.records, [consumer_factory], warehouse.output("stream")
    )
    return consumer.state.traced_rows.selectExpr(
        "row.*", "origin", "log_offset as written_offset"
    )


def stream_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the backfill of job ``live``, recording its key frontier each time a chunk completes."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.archive.select(
        "log_offset", "marker_kind", "job_id", "attempt", "chunk_min", "chunk_max"
    )
    progress = Version.latest(spark, warehouse.output("frontier"))
    consumer_factory = partial(
        FrontierTracker, read_manifest=lambda: warehouse.manifest_of("live")
    )
    return _replay_table(warehouse, changes, progress, consumer_factory).read(
        "progress"
    )
