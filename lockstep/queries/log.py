"""Queries that read, validate and write the raw ``accounts`` change log."""

from __future__ import annotations

from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.model import MAX_WRITE_BYTES
from lockstep.operators import envelopes
from lockstep.operators.changes import get_barriers, between, find_fence_gates
from lockstep.operators.fleet import (
    get_readable_jobs,
    slice_deliveries,
    with_waiting_jobs,
)
from lockstep.operators.log import (
    ChangeLog,
    DecodedLog,
    first_offset,
    find_mismatched_deliveries,
    with_batch_number,
    require_history,
)
from lockstep.plans import retention
from lockstep.queries.warehouse import (
    ACCOUNTS,
    CAPTURE_SOURCE,
    Warehouse,
    empty_if_job_unavailable,
)
from lockstep.sources import schemas
from lockstep.sources.versions import Version
from lockstep.workspace import write_table

logger = getLogger(__name__)

RECORDS_PER_BATCH = 100
CHANGES_PER_RECORD = 1_000


@empty_if_job_unavailable(
    "batch_no bigint, first_offset bigint, last_offset bigint, record_count int, value_bytes bigint"
)
def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bounded batches that job ``reload`` would read, starting from its checkpoint."""
    tables = Warehouse(spark, data_dir)
    job = tables.job("reload")
    records = tables.records
    require_history(job, first_offset(records))
    record_sizes = between(records, job.next_offset, None).selectExpr(
        "log_offset", "octet_length(record_value) as bytes"
    )
    return (
        with_batch_number(record_sizes, RECORDS_PER_BATCH)
        .groupBy("batch_no")
        .agg(
            F.expr("min(log_offset) as first_offset"),
            F.expr("max(log_offset) as last_offset"),
            F.expr("int(count(*)) as record_count"),
            F.expr("coalesce(sum(bytes), 0) as value_bytes"),
        )
    )


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived changes as a keyed, ordered log and return its records."""
    tables = Warehouse(spark, data_dir)
    records = envelopes.encode_changes(
        tables.archive, ACCOUNTS, CAPTURE_SOURCE.system_id, CHANGES_PER_RECORD
    )
    log = Version.latest(spark, tables.output("log")).append(records=records).publish()
    record_sizes = log.read("records").selectExpr(
        "log_offset", "record_key", "octet_length(record_value) as value_bytes"
    )
    if oversized_count := write_table(
        record_sizes.filter(f"value_bytes > {MAX_WRITE_BYTES}"),
        tables.output("oversized"),
    ).count():
        logger.warning(
            "%d records hold a single change and still exceed %d bytes",
            oversized_count,
            MAX_WRITE_BYTES,
        )
    return log.read("records").withColumnRenamed("log_offset", "new_offset")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation result and header, and quarantine invalid records with their raw value."""
    tables = Warehouse(spark, data_dir)
    decoded = DecodedLog.decode_headers(tables.records).envelopes
    write_table(envelopes.get_rejected_records(decoded), tables.output("quarantine"))
    return decoded.drop("rejected_value")


def assemble_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete transaction deliveries, excluding abandoned and orphaned fragments."""
    return DecodedLog.decode_headers(Warehouse(spark, data_dir).records).deliveries


def check_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid, abandoned and pending fragment sequences, flagging those that stop a job."""
    return DecodedLog.decode_headers(Warehouse(spark, data_dir).records).findings


def explode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per delivered change, in source order."""
    tables = Warehouse(spark, data_dir)
    changes = DecodedLog.decode(tables.records).changes(ACCOUNTS)
    flattened = changes.select(
        "log_offset",
        "seq",
        "generation",
        "lsn",
        "op",
        "row.*",
        "marker_id",
        "marker_kind",
    )
    return write_table(flattened, tables.output("changes"))


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged rows that are invalid for ``accounts``, each with the first rule it violates."""
    changes = DecodedLog.decode(Warehouse(spark, data_dir).records).changes(ACCOUNTS)
    return changes.filter("rule is not null").select("log_offset", "seq", "lsn", "rule")


@empty_if_job_unavailable(
    "log_offset bigint, lsn string, change_count bigint, rule string, found string"
)
def check_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries from another generation, system or schema than job ``live`` has pinned."""
    tables = Warehouse(spark, data_dir)
    job = tables.job("live")
    return find_mismatched_deliveries(DecodedLog.decode(tables.records), job)


def find_barriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each barrier marker to its exact log offset."""
    return get_barriers(ChangeLog(Warehouse(spark, data_dir).records).barrier_markers)


def slice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete transactions between each active job's checkpoint and the promotion barrier."""
    tables = Warehouse(spark, data_dir)
    log = ChangeLog(tables.records)
    [promotion_offset] = find_fence_gates(log.barrier_markers, "promotion")
    deliveries = log.covering(end=promotion_offset).deliveries.select(
        "final_offset", "first_offset", "lsn", "change_count"
    )
    return slice_deliveries(
        deliveries, get_readable_jobs(tables.jobs, log.oldest_offset), promotion_offset
    )


def trim_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without records that no active job needs, and count the waiting jobs per retained record."""
    tables = Warehouse(spark, data_dir)
    records = tables.read("log_records", f"{schemas.RECORDS}, appended_at timestamp")
    trimmed = retention.trim_log(ChangeLog(records), tables.jobs, tables.output("log"))
    retained_records = trimmed.records.selectExpr(
        "* except (record_value)", "bigint(octet_length(record_value)) as value_bytes"
    )
    return with_waiting_jobs(retained_records, trimmed.read("holding_jobs"))
