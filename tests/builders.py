"""Test data builders. All names, LSNs and values are synthetic."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lockstep import Job, Replica, Source
from lockstep.operators.changes import to_keyed_rows
from lockstep.operators.messages import MARKER_FIELDS
from lockstep.queries.warehouse import ACCOUNTS
from lockstep.sources import schemas
from lockstep.sources.replica import CHUNKS_SCHEMA

SOURCE = Source("system-1")
JOB = Job.fresh("copy", ACCOUNTS, SOURCE)


def table(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def row_multiset(result):
    """Return a Counter of the rows in a DataFrame or Arrow table, with timestamps in microseconds."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in arrow_table.columns
    ]
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    )


def make_accounts(spark, owners):
    return table(
        spark, [(key, owner, 0) for key, owner in owners.items()], ACCOUNTS.schema
    )


def collect_owners(accounts_df):
    """Collect accounts into an ``{id: owner}`` dict, asserting that the IDs are unique."""
    pairs = [(row.id, row.owner) for row in accounts_df.collect()]
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def replica(spark, path, rows=None, job=JOB, chunks=None):
    return Replica.adopt(
        path, ACCOUNTS, job, make_accounts(spark, rows or {}), chunks=chunks
    )


def make_manifest(spark, ranges, status="completed", job=JOB):
    return table(
        spark,
        [(job.job_id, job.attempt, low, high, status) for low, high in ranges],
        CHUNKS_SCHEMA,
    )


def scans(spark, rows_by_chunk, job=JOB):
    """Create a DataFrame of scanned rows from ``{(low, high): {key: owner}}``."""
    rows = [
        (job.job_id, job.attempt, *chunk, key, owner, 0)
        for chunk, owners in rows_by_chunk.items()
        for key, owner in owners.items()
    ]
    return to_keyed_rows(table(spark, rows, schemas.scans(ACCOUNTS)), ACCOUNTS)


def write(key, owner="x", op="update"):
    cells = [{"Kind": 1, "Int": key}, {"Kind": 2, "Text": owner}, {"Kind": 1}]
    return {"Op": op, "SchemaID": ACCOUNTS.fingerprint, "Row": {"Values": cells}}


def delete(key):
    return write(key, op="delete")


def marker(kind, chunk=(0, 0), job=JOB, attempt=None):
    attempt = attempt or job.attempt
    fields = {
        "Kind": kind,
        "JobID": job.job_id,
        "Attempt": attempt,
        "ChunkMin": chunk[0],
        "ChunkMax": chunk[1],
    }
    return {"Op": "insert", "Marker": {"ID": f"{attempt}:{kind}:{chunk}", **fields}}


def envelope(
    lsn, *changes, index=0, final=True, total=None, system=SOURCE.system_id, **overrides
):
    source = {"Generation": SOURCE.generation, "SystemID": system, "XID": 7, "LSN": lsn}
    return {
        "Version": 2,
        "Source": source,
        "FragmentIndex": index,
        "Final": final,
        "Count": len(changes),
        "TotalCount": total or len(changes),
        "Changes": [{"Source": source, **change} for change in changes],
        **overrides,
    }


def commits(*changes):
    """Wrap each change in its own transaction envelope."""
    return [envelope(f"0/{index}", change) for index, change in enumerate(changes)]


def records(spark, envelopes):
    """Create log records from envelopes or raw values, given as a list (offsets from 0) or a dict keyed by offset."""
    entries = envelopes.items() if isinstance(envelopes, dict) else enumerate(envelopes)
    rows = [
        (offset, None, json.dumps(value) if isinstance(value, dict) else value)
        for offset, value in entries
    ]
    return table(spark, rows, schemas.RECORDS)


def archive(spark, envelopes):
    """Create a DataFrame of decoded changes from single-record transactions, with offsets starting at 0."""
    rows = []
    for offset, txn in enumerate(envelopes):
        for seq, change in enumerate(txn["Changes"]):
            cells = change.get("Row", {}).get("Values")
            marker_fields = change.get("Marker")
            row_values = (
                (cells[0]["Int"], cells[1]["Text"], 0) if cells else (None,) * 3
            )
            marker_values = marker_fields.values() if marker_fields else ()
            rows.append(
                (
                    offset,
                    seq,
                    SOURCE.generation,
                    txn["Source"]["LSN"],
                    7,
                    change["Op"],
                    *row_values,
                    *marker_values,
                )
            )
    return to_keyed_rows(table(spark, rows, schemas.archive(ACCOUNTS)), ACCOUNTS)


def relation(relation_id=1, name="accounts", **overrides):
    fields = MARKER_FIELDS if name == "sync_marker" else ACCOUNTS.fields
    columns = [
        {"name": field.name, "type_oid": field.type_oid, "is_key": field.name == "id"}
        for field in fields
    ]
    metadata = {
        "schema_name": "public",
        "table_name": name,
        "replica_identity": "f",
        "cols": columns,
        **overrides,
    }
    return {"msg_type": "relation", "relation_id": relation_id, "relation": metadata}


def cells(*values):
    """Convert values to tagged cells. None becomes a null cell, and dicts pass through unchanged."""
    return [
        (
            v
            if isinstance(v, dict)
            else {"tag": "n"} if v is None else {"tag": "t", "text": str(v)}
        )
        for v in values
    ]


def insert(key, owner="x", **overrides):
    return {
        "msg_type": "insert",
        "relation_id": 1,
        "new_cells": cells(key, owner, 0),
        **overrides,
    }


def transaction(lsn, *rows):
    return [
        {"msg_type": "begin", "xid": 7},
        *rows,
        {"msg_type": "commit", "commit_lsn": lsn},
    ]


def messages(spark, stream):
    """Create a DataFrame of replication messages numbered 0, 10, 20 and so on."""
    return table(
        spark,
        [{"msg_no": 10 * n, **message} for n, message in enumerate(stream)],
        schemas.MESSAGES,
    )
