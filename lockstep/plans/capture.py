"""CDC capture: convert replication messages into an ordered log of complete, validated transactions."""

from __future__ import annotations

import logging
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.errors import DestinationNotEmpty, SourceChanged
from lockstep.model import MAX_WRITE_BYTES, Fault, Source, Table
from lockstep.operators.envelopes import encode_messages, pack_records
from lockstep.operators.messages import (
    MAX_TRANSACTION_ROWS,
    get_latest_relations,
    inspect_messages,
)
from lockstep.sources import schemas
from lockstep.sources.versions import Parts, Version
from lockstep.workspace import stage_with_metrics

logger = logging.getLogger(__name__)

_TABLES = {
    "records": schemas.RECORDS,
    "commits": "commit_no bigint, commit_lsn string, xid bigint, inserts bigint, updates bigint, deletes bigint, "
    "markers bigint",
    "commit_offsets": "commit_no bigint, log_offset bigint",
}


class CapturedLog(Version):
    """A change log stored in a folder. Each commit is recorded atomically with its final fragment.

    The log also stores the state needed for a restart: the current relation messages and any
    messages received after the last published commit.
    """

    @property
    def records(self) -> DataFrame:
        """The records that have not expired."""
        records = self.read("records")
        retention_cutoff = self.facts.get("cut")
        return (
            records
            if retention_cutoff is None
            else records.filter(f"log_offset >= {retention_cutoff}")
        )

    @property
    def commits(self) -> DataFrame:
        """One row per published transaction, with row message counts by type."""
        return self.read("commits")

    @property
    def commit_offsets(self) -> DataFrame:
        """The last ``log_offset`` of each published transaction, whether or not its records have expired."""
        return self.read("commit_offsets")

    def started(self, table: Table, source: Source) -> Self:
        """Return this log, initialized for ``table`` if necessary. Raise if capture cannot resume from it."""
        identity = {**asdict(source), "schema_id": table.fingerprint}
        if self.facts.get("identity", identity) != identity:
            raise SourceChanged(
                f"{self.folder.path} was captured from {self.facts['identity']}"
            )
        if "end_offset" in self.facts:
            return self
        if self.tables:
            raise DestinationNotEmpty(
                f"{self.folder.path} holds tables, but not the state of a capture"
            )
        tables = {
            name: Parts(StructType.fromDDL(schema)) for name, schema in _TABLES.items()
        }
        return self.replace(**tables).note(identity=identity, end_offset=0)

    def continuing(self, other: CapturedLog) -> Self:
        """Return this log with a copy of the state needed to resume capture where ``other`` stopped."""
        metadata_keys = (
            "identity",
            "end_offset",
            "handled_through",
            "seen_through",
            "fault",
        )
        tables = {
            name: other.read(name)
            for name in ("commits", "commit_offsets", "carried")
            if name in other.tables
        }
        return self.replace(**tables).note(
            **{name: other.facts[name] for name in metadata_keys if name in other.facts}
        )


def capture(
    messages: DataFrame,
    table: Table,
    source: Source,
    log_folder: str,
    max_rows: int = MAX_TRANSACTION_ROWS,
    max_record_bytes: int = MAX_WRITE_BYTES,
) -> CapturedLog:
    """Append every transaction that commits before the first fault to the log in ``log_folder``.

    Messages processed by an earlier run are skipped, so ``messages`` may be a full replay or an
    incremental batch. An oversized row is written to its own record of at most ``max_record_bytes``.
    With ``ANY_ROW_BYTES`` no row is rejected, but readers must use the same limit.
    """
    log = CapturedLog.latest(messages.sparkSession, log_folder)
    return extend_log(
        log, messages, table, source, max_rows, max_record_bytes
    ).publish()


def extend_log(
    log: CapturedLog,
    messages: DataFrame,
    table: Table,
    source: Source,
    max_rows: int = MAX_TRANSACTION_ROWS,
    max_record_bytes: int = MAX_WRITE_BYTES,
) -> CapturedLog:
    """Append ``messages`` to ``log`` and return the new state without publishing it."""
    log = log.started(table, source)
    last_processed_no = log.facts.get("handled_through")
    if last_processed_no is not None:
        messages = log.read("carried").unionByName(
            messages.filter(f"msg_no > {last_processed_no}")
        )

    fault_position_sql = "if(fault is null, null, msg_no)"
    encoded, position, rule = stage_with_metrics(
        encode_messages(
            inspect_messages(messages, table, max_rows), table, source, max_record_bytes
        ),
        f"min({fault_position_sql})",
        f"min_by(fault, {fault_position_sql})",
    )
    fault = rule and Fault(position, rule)
    log = log.with_fault(fault)
    if fault:
        logger.warning("capture of %s stopped: %s", table.name, fault)
        encoded = encoded.filter(f"msg_no < {fault.position}")

    last_positions = encoded.selectExpr(
        "max(msg_no)", "max(msg_no) filter (where msg_type = 'commit')"
    )
    last_msg_no, last_commit_no = last_positions.first()
    is_up_to_date = last_msg_no is None or (
        last_processed_no is not None and last_msg_no <= last_processed_no
    )
    if is_up_to_date:
        return log

    changes = encoded.filter(F.col("commit_no") <= last_commit_no)
    end_offset = log.facts["end_offset"]
    is_committed = F.coalesce(F.col("msg_no") <= last_commit_no, F.lit(False))
    carryover = get_latest_relations(messages.filter(is_committed)).unionByName(
        messages.filter(~is_committed & (F.col("msg_no") <= last_msg_no))
    )
    records, commits, carryover = log.write(
        records=pack_records(changes, end_offset),
        commits=_summarize_commits(changes),
        carried=carryover,
    )
    written_records = records.read(log.spark)
    offsets = written_records.groupBy("commit_no").agg(
        F.expr("max(log_offset) as log_offset")
    )
    return (
        log.append(records=records, commits=commits, commit_offsets=offsets)
        .replace(carried=carryover)
        .note(
            handled_through=last_msg_no, end_offset=end_offset + written_records.count()
        )
    )


def _summarize_commits(changes: DataFrame) -> DataFrame:
    return changes.groupBy(
        "commit_no", F.col("lsn").alias("commit_lsn"), F.col("begin_xid").alias("xid")
    ).agg(
        *(
            F.expr(f"count_if(not is_marker and msg_type = '{op}') as {op}s")
            for op in ("insert", "update", "delete")
        ),
        F.expr("count_if(is_marker) as markers"),
    )
