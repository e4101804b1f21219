"""Capture ``widgets`` replication messages into a log and apply it to a typed replica."""

from __future__ import annotations

from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.cells import ROW_IMAGE, text_bytes
from lockstep.model import MAX_WRITE_BYTES
from lockstep.operators import canonical, messages
from lockstep.operators.log import DecodedLog
from lockstep.operators.ordered import with_rank
from lockstep.operators.packing import pack, summarize_fragments
from lockstep.operators.skew import salted_join
from lockstep.plans.capture import capture
from lockstep.plans.replicate import replicate
from lockstep.queries.warehouse import CAPTURE_SOURCE, WIDGETS, Warehouse
from lockstep.workspace import stage, write_table

logger = getLogger(__name__)

# Estimated overhead per change on top of its text values, used to size records without encoding them.
FRAMING_BYTES = 600


def capture_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every transaction before the first fault into a log, and read its changes back."""
    warehouse = Warehouse(spark, data_dir)
    log = DecodedLog.decode(
        capture(
            warehouse.messages, WIDGETS, CAPTURE_SOURCE, warehouse.output("log")
        ).records
    )
    transaction_numbers = with_rank(
        log.envelopes.filter("is_final").select("log_offset"), "log_offset", "tx_no"
    )
    cells_expr = "transform(cells, cell -> coalesce(string(cell.number), cell.text))"
    return salted_join(
        log.raw_changes, transaction_numbers, ["log_offset"], spread_by=["seq"]
    ).selectExpr(
        "tx_no",
        "seq",
        "lsn",
        "xid",
        "op",
        f"{cells_expr} as cells",
        "marker_id",
        "log_offset",
    )


def replicate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate ``widgets`` through a log, up to the first fault or type conversion failure."""
    warehouse = Warehouse(spark, data_dir)
    _, replica = replicate(
        warehouse.messages,
        WIDGETS,
        CAPTURE_SOURCE,
        warehouse.widgets,
        warehouse.output("widgets"),
    )
    return replica.rows


def frame_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each committed row message with its transaction and sequence number."""
    framed = messages.frame_messages(Warehouse(spark, data_dir).messages)
    return framed.filter("commit_no is not null").selectExpr(
        "msg_no",
        "begin_no",
        "commit_no",
        "begin_xid as xid",
        "lsn as commit_lsn",
        "seq",
        "total_count",
    )


def check_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nested begins, commits without a begin or an LSN, and rows outside a transaction."""
    framed = messages.frame_messages(Warehouse(spark, data_dir).messages)
    return framed.filter("framing_rule is not null").selectExpr(
        "msg_no", "framing_rule as rule", "previous_no"
    )


def check_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each relation message in the stream against the pinned schema."""
    return messages.check_relations(Warehouse(spark, data_dir).messages, WIDGETS)


def resolve_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row message with the relation metadata in effect when it was sent."""
    resolved = messages.with_relation_digests(
        Warehouse(spark, data_dir).messages, WIDGETS
    )
    return resolved.filter(messages.IS_ROW).selectExpr(
        "msg_no",
        "relation_id",
        "described.msg_no as described_at",
        "described.schema_name",
        "described.table_name",
        "described.column_count",
    )


def decode_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode row messages into named columns and quarantine those that cannot be decoded."""
    warehouse = Warehouse(spark, data_dir)
    decoded = stage(
        messages.decode_messages(warehouse.messages, WIDGETS)
        .filter(messages.IS_ROW)
        .select("msg_no", "msg_type", "is_marker", "image", "row_rule")
    )
    write_table(
        decoded.filter("row_rule is not null").drop("is_marker"),
        warehouse.output("undecodable-messages"),
    )
    return messages.extract_named_cells(decoded, WIDGETS).select(
        "msg_no", "op", "row.*"
    )


def fill_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unchanged TOAST values omitted from each update, restored from its old image where possible."""
    return messages.find_unchanged_cells(Warehouse(spark, data_dir).messages)


def check_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that the log cannot represent, such as truncates or primary key updates."""
    inspected = messages.inspect_messages(Warehouse(spark, data_dir).messages, WIDGETS)
    return inspected.selectExpr("msg_no", "msg_type", "operation_rule as rule").filter(
        "rule is not null"
    )


def extract_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the committed control markers interleaved with the data rows."""
    inspected = messages.inspect_messages(Warehouse(spark, data_dir).messages, WIDGETS)
    return (
        messages.get_committed_markers(inspected)
        .selectExpr("msg_no", "lsn as commit_lsn", "op", "marker.*")
        .withColumnRenamed("marker_kind", "kind")
    )


def fragment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how to split each transaction into log records. Report and exclude those with an oversized change."""
    warehouse = Warehouse(spark, data_dir)
    change_sizes = stage(
        messages.frame_messages(
            warehouse.messages.selectExpr(
                "*", f"{FRAMING_BYTES} + {text_bytes(f'({ROW_IMAGE})')} as size_bytes"
            )
        )
        .filter("commit_no is not null")
        .selectExpr(
            "commit_no",
            "seq",
            "total_count",
            "size_bytes",
            f"{MAX_WRITE_BYTES} as budget",
        )
    )
    rejected = write_table(
        change_sizes.filter("size_bytes > budget")
        .groupBy("commit_no")
        .agg(F.expr("max(size_bytes) as largest_bytes")),
        warehouse.output("rejected-transactions"),
    )
    if rejected_count := rejected.count():
        logger.warning(
            "%d transactions hold a change that is larger than a log record",
            rejected_count,
        )
    packed = pack(change_sizes.join(rejected, "commit_no", "left_anti"), "commit_no")
    return summarize_fragments(
        packed, "commit_no", first_seq="min(seq)", size_bytes="sum(size_bytes)"
    ).select(
        "commit_no",
        "fragment_index",
        "first_seq",
        "change_count",
        "size_bytes",
        "total_count",
        "is_final",
    )


def to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize ``widgets`` to the source database's canonical text format and to staging payloads."""
    return canonical.to_canonical(Warehouse(spark, data_dir).widgets, WIDGETS)


def from_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each full-width row image into typed columns, listing those that cannot be converted losslessly."""
    images = (
        Warehouse(spark, data_dir)
        .messages.filter(messages.IS_ROW)
        .selectExpr("msg_no", f"{ROW_IMAGE} as image")
        .filter(F.array_size("image") == len(WIDGETS.fields))
    )
    return canonical.from_cells(images, "image", WIDGETS).select(
        "msg_no", "row.*", "bad_columns"
    )
