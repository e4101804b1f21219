"""Publish a full snapshot of a replica at each barrier, and compute audit totals for the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.rules import find_bound_index
from lockstep.operators.changes import (
    LOG_ORDER,
    get_barriers,
    between,
    find_replayed_transactions,
    filter_new_changes,
    to_keyed_rows,
    get_latest_changes,
    get_new_transactions,
    summarize_transactions,
)
from lockstep.plans.replicate import get_seen_transactions
from lockstep.sources.replica import Replica
from lockstep.sources.versions import PARTS_DIR, SPLIT_COLUMN, VERSIONS_DIR
from lockstep.workspace import empty, stage

# Number of versions written in one pass over the rows, and therefore the number of gates fetched at a time.
VERSIONS_PER_PASS = 32

_SUM_TYPE = "decimal(38, 0)"
_PARTS_SCHEMA = (
    "struct<parts: array<struct<prefix: string, first: bigint, last: bigint>>>"
)
_VERSION_FILE_SCHEMA = f"""number bigint, tables struct<rows: {_PARTS_SCHEMA}, ledger: {_PARTS_SCHEMA}>,
    facts struct<unfolded: bigint, job: struct<next_offset: bigint, last_lsn: string>>"""


def publish_at_barriers(
    replica: Replica, changes: DataFrame, versions_per_pass: int = VERSIONS_PER_PASS
) -> Replica:
    """Apply the archived ``changes``, publishing a version at each barrier gate and at the end of the archive.

    Each version is a standalone snapshot that reflects exactly the changes below its offset, so a restart
    resumes from the latest one.
    """
    replica, pending_changes = replica.fold().publish(), between(
        changes, replica.job.next_offset, None
    )
    transactions = stage(summarize_transactions(pending_changes))
    replayed = find_replayed_transactions(
        transactions, get_seen_transactions(replica, changes)
    )
    new_changes = filter_new_changes(pending_changes, replayed)
    ledger_entries = get_new_transactions(transactions, replayed)
    gates = stage(
        get_barriers(changes)
        .select("gate")
        .union(transactions.selectExpr("max(last_offset) + 1"))
        .distinct()
    )
    if replica.job.gate is not None:
        gates = gates.filter(f"gate <= {replica.job.gate}")
    while (
        next_gates := gates.filter(f"gate > {replica.job.next_offset}")
        .orderBy("gate")
        .take(versions_per_pass)
    ):
        replica = _publish_pass(
            replica, new_changes, ledger_entries, [row.gate for row in next_gates]
        )
    return replica


def _publish_pass(
    replica: Replica, changes: DataFrame, ledger_entries: DataFrame, gates: list[int]
) -> Replica:
    version = F.expr(find_bound_index("log_offset", [gate - 1 for gate in gates]))
    changes, ledger_entries = (
        between(df, replica.job.next_offset, gates[-1]).withColumn("version", version)
        for df in (changes, ledger_entries)
    )
    snapshots = replica.write_split(
        "rows", _explode_rows_by_version(replica, changes, len(gates))
    )
    ledgers = replica.write_split(
        "ledger",
        ledger_entries.select(
            *replica.ledger.columns, F.col("version").alias(SPLIT_COLUMN)
        ),
    )
    last_lsns = dict(
        changes.groupBy("version").agg(F.expr(f"max_by(lsn, {LOG_ORDER})")).collect()
    )
    for index, gate in enumerate(gates):
        next_state = replica.next_step().with_job(
            next_offset=gate, last_lsn=last_lsns.get(index, replica.job.last_lsn)
        )
        replica = (
            next_state.replace(rows=snapshots[index])
            .append(ledger=ledgers[index])
            .publish()
        )
    return replica


def _explode_rows_by_version(
    replica: Replica, changes: DataFrame, num_versions: int
) -> DataFrame:
    """Return one copy of each row for each of the ``num_versions`` versions in which it is valid."""
    latest_changes = stage(get_latest_changes(changes, "version"))
    first_changes = latest_changes.groupBy("key").agg(F.expr("min(version) as until"))
    base_rows = to_keyed_rows(replica.rows, replica.table).join(
        first_changes, "key", "left"
    )
    base_rows = base_rows.selectExpr("row", "0 as version", "until")
    changed_rows = latest_changes.selectExpr(
        "*", "lead(version) over (partition by key order by version) as until"
    )
    intervals = base_rows.union(
        changed_rows.filter("op != 'delete'").select(*base_rows.columns)
    ).fillna(num_versions, ["until"])
    return intervals.filter("version < until").select(
        "row.*", F.expr("explode(sequence(version, until - 1))").alias(SPLIT_COLUMN)
    )


def summarize_versions(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Return the row count, ledger count and ``column`` total of each fully compacted version in ``path``.

    Spark reads the version files and all the rows they reference, so the totals reflect the data actually written.
    """
    replica = Replica.open(spark, path)
    version_files = spark.read.schema(_VERSION_FILE_SCHEMA).json(
        f"{replica.folder.path}/{VERSIONS_DIR}/*.json"
    )
    versions = version_files.filter("facts.unfolded = 0").selectExpr(
        "number as version", "facts.job.*", "tables.*"
    )
    row_totals = _sum_by_version(
        replica,
        versions,
        "rows",
        row_count="1",
        total=f"cast(`{column}` as {_SUM_TYPE})",
    )
    ledger_totals = _sum_by_version(replica, versions, "ledger", ledger_count="1")
    return (
        versions.join(row_totals, "version", "left")
        .join(ledger_totals, "version", "left")
        .select(
            "version", "next_offset", "row_count", "total", "ledger_count", "last_lsn"
        )
        .fillna(0)
    )


def _sum_by_version(
    replica: Replica, versions: DataFrame, table_name: str, **measures: str
) -> DataFrame:
    """Sum ``measures`` over the parts of ``table_name`` referenced by each version."""
    schema = replica.tables[table_name].schema
    rows = empty(replica.spark, schema).withColumn("_part", F.lit(""))
    if any(
        entry.startswith(f"{table_name}-") for entry in replica.folder.names(PARTS_DIR)
    ):
        reader = replica.spark.read.schema(schema).option("recursiveFileLookup", True)
        rows = reader.parquet(f"{replica.folder.path}/{PARTS_DIR}/{table_name}-*")
        rows = rows.withColumn(
            "_part", F.regexp_extract("_metadata.file_path", f".*/({PARTS_DIR}/.*)/", 1)
        )
    part_totals = rows.groupBy("_part").agg(
        *(F.expr(f"sum({expr}) as {alias}") for alias, expr in measures.items())
    )
    version_parts = versions.selectExpr(
        "version", f"inline({table_name}.parts)"
    ).selectExpr(
        "version",
        "explode(transform(sequence(first, last), number -> prefix || number)) as _part",
    )
    return (
        version_parts.join(part_totals, "_part")
        .groupBy("version")
        .agg(*(F.sum(alias).alias(alias) for alias in measures))
    )
