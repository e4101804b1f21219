"""Queries for replays, scan windows, evictions and row history over the ``accounts`` change archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.operators import changes, windows
from lockstep.operators.changes import TRANSACTION_KEY_COLUMNS, between, drop_replays
from lockstep.operators.skew import salted_join
from lockstep.operators.windows import WINDOW_KEY_COLUMNS
from lockstep.plans.backfill import update_staging
from lockstep.queries.warehouse import Warehouse, empty_if_job_unavailable
from lockstep.sources.ledger import read_candidate_entries, with_bloom_filters
from lockstep.sources.versions import Version
from lockstep.workspace import parallelism, stage, write_table


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deliveries for job ``standby`` and write its ledger with the new transactions added."""
    tables = Warehouse(spark, data_dir)
    ledger = tables.ledger_of("standby").select("generation", "lsn", "xid")
    classified = stage(changes.classify_deliveries(tables.archive, ledger))
    write_table(
        ledger.union(classified.filter("verdict = 'new'").select(*ledger.columns)),
        tables.output("ledger"),
    )
    return classified.drop("xid")


@empty_if_job_unavailable(
    "log_offset bigint, generation string, lsn string, applied_at timestamp"
)
def find_late_replays(
    spark: SparkSession, data_dir: str, job_id: str = "standby"
) -> DataFrame:
    """Return a job's unread deliveries of already applied transactions, with the time each was applied.

    The job's ledger is range-partitioned by time to match the file layout of a streaming write.
    Per-file Bloom filters determine which files must be read.
    """
    tables = Warehouse(spark, data_dir)
    unread_changes = between(tables.archive, tables.job(job_id).next_offset, None)
    deliveries = stage(
        unread_changes.select("log_offset", *TRANSACTION_KEY_COLUMNS).distinct()
    )
    entries = tables.ledger_of(job_id).select(*TRANSACTION_KEY_COLUMNS, "applied_at")
    partitioned = entries.repartitionByRange(
        4 * parallelism(spark), "applied_at", "lsn"
    ).sortWithinPartitions("lsn")
    ledger = with_bloom_filters(
        Version.latest(spark, tables.output("ledger"))
        .append(ledger=partitioned)
        .written()
    ).publish()
    candidates = read_candidate_entries(ledger, deliveries)
    replays = salted_join(
        deliveries,
        entries.limit(0) if candidates is None else candidates,
        TRANSACTION_KEY_COLUMNS,
        ["log_offset"],
    )
    return replays.select("log_offset", *TRANSACTION_KEY_COLUMNS, "applied_at")


def collapse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest change per key, keeping deletes as tombstones."""
    deduplicated = changes.deduplicate_row_changes(
        drop_replays(Warehouse(spark, data_dir).archive), "op", "row"
    )
    return changes.get_latest_changes(deduplicated, change_count="count(*)").selectExpr(
        "key as id",
        "op",
        "row.owner",
        "row.balance_cents",
        "log_offset",
        "seq",
        "change_count",
    )


def row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every committed version of each row with the log offset range in which it was valid."""
    return changes.build_row_versions(
        drop_replays(Warehouse(spark, data_dir).archive)
    ).selectExpr(
        "key as id", "from_offset", "to_offset", "row.owner", "row.balance_cents"
    )


def replay_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a consumer without transaction deduplication would corrupt."""
    return changes.find_keys_corrupted_by_replay(
        Warehouse(spark, data_dir).archive
    ).withColumnRenamed("key", "id")


def pair_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan window with its low and high offsets and its state (closed, open or faulty)."""
    return windows.pair_markers(drop_replays(Warehouse(spark, data_dir).archive))


def touched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in each chunk that changed while its scan window was open."""
    deduplicated = drop_replays(Warehouse(spark, data_dir).archive)
    valid_windows = stage(
        windows.pair_markers(deduplicated).filter("state != 'faulty'")
    )
    return windows.find_keys_changed_in_windows(
        deduplicated, valid_windows
    ).withColumnRenamed("key", "id")


def _get_closed_window_candidates(tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    deduplicated = drop_replays(tables.archive)
    return deduplicated, windows.get_candidates(
        tables.scans,
        stage(windows.pair_markers(deduplicated).filter("state = 'closed'")),
    )


def evict_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scanned rows with no changes during their window, and the offset at which they take effect."""
    flagged = windows.flag_evictions(
        *_get_closed_window_candidates(Warehouse(spark, data_dir))
    )
    return flagged.filter("not evicted").select(
        *WINDOW_KEY_COLUMNS, "row.*", "high_offset"
    )


def race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a snapshot load without eviction would overwrite or reinsert after a delete."""
    return windows.find_races(
        *_get_closed_window_candidates(Warehouse(spark, data_dir))
    ).selectExpr(
        *WINDOW_KEY_COLUMNS,
        "key as id",
        "harm",
        "scanned_row.balance_cents as scanned_balance",
        "right_row.balance_cents as right_balance",
        "change_offset",
        "healed",
    )


def stage_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table for unfinished chunks, quarantining rows outside their chunk's key range."""
    tables = Warehouse(spark, data_dir)
    staged = update_staging(
        tables.archive, tables.scans, tables.manifests, tables.output("staging")
    )
    return staged.read("candidates").selectExpr(
        *WINDOW_KEY_COLUMNS, "key as id", "row.owner", "row.balance_cents", "evicted"
    )


def reconcile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chunk scans of job ``live`` with the archived changes and write the resulting table."""
    tables = Warehouse(spark, data_dir)
    deduplicated = drop_replays(tables.archive)
    completed_windows = stage(
        windows.get_completed_windows(
            windows.pair_markers(deduplicated), tables.manifest_of("live")
        )
    )
    reconciled = windows.reconcile(
        deduplicated,
        windows.get_candidates(
            tables.scans.filter("job_id = 'live'"), completed_windows
        ),
    )
    return write_table(
        reconciled.filter("op != 'delete'").select("row.*", "origin"),
        tables.output("accounts"),
    )
