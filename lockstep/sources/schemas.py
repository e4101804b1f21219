"""Explicit schemas for the library's inputs. Schemas are never inferred from files."""

from __future__ import annotations

from lockstep.model import Table

_CELLS = "array<struct<tag: string, text: string>>"
_CHUNK = "job_id string, attempt string, chunk_min bigint, chunk_max bigint"

MESSAGES = f"""
    msg_no bigint, msg_type string, xid bigint, commit_lsn string, commit_time timestamp, relation_id bigint,
    relation struct<
        schema_name: string, table_name: string, replica_identity: string,
        cols: array<struct<name: string, type_oid: bigint, is_key: boolean>>>,
    old_kind string, old_cells {_CELLS}, new_cells {_CELLS}"""

RECORDS = "log_offset bigint, record_key string, record_value string"

JOBS = """
    job_id string, dest_table string, system_id string, generation string, schema_id string, attempt string,
    upper_bound bigint, discovery_cursor bigint, discovery_complete boolean, next_offset bigint, active boolean"""

CHUNKS = f"{_CHUNK}, status string, worker_id string, lease_start timestamp, updated_at timestamp, error_message string"

LEDGERS = (
    "job_id string, generation string, lsn string, xid bigint, applied_at timestamp"
)

CATALOG = """
    db_side string, schema_name string, table_name string, replica_identity string, ordinal int,
    column_name string, type_name string, type_oid bigint, is_nullable boolean, is_key boolean"""


def rows(table: Table) -> str:
    return ", ".join(
        f"`{field.name}` {field.spark_type.simpleString()}" for field in table.fields
    )


def archive(table: Table) -> str:
    """Return the DDL schema for decoded changes to ``table``, one row per delivered change or marker."""
    return f"""
        log_offset bigint, seq int, generation string, lsn string, xid bigint, op string, {rows(table)},
        marker_id string, marker_kind string, {_CHUNK}, appended_at timestamp"""


def scans(table: Table) -> str:
    """Return the DDL schema for rows of ``table`` as read by each chunk scan."""
    return f"{_CHUNK}, {rows(table)}"
