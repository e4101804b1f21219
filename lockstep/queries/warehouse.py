"""The tables of a deployment that replicates ``accounts`` and ``widgets``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce, wraps
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import HistoryLost, NotReady, UnsupportedTable
from lockstep.model import Field, Job, Source, Table
from lockstep.operators.changes import to_keyed_rows
from lockstep.sources import schemas
from lockstep.sources.replica import Replica
from lockstep.workspace import empty, new_output_path, create_literal_table

logger = getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

ACCOUNTS = Table(
    "accounts",
    (
        Field("id", "int8", nullable=False),
        Field("owner", "text", nullable=False),
        Field("balance_cents", "int8", nullable=False),
    ),
)
WIDGETS = Table(
    "widgets",
    (
        Field("id", "int8", nullable=False),
        Field("name", "text", nullable=False),
        Field("qty", "int4"),
        Field("price", "numeric", precision=12, scale=2),
        Field("created", "timestamptz"),
        Field("tags", "jsonb"),
        Field("data", "bytea"),
        Field("active", "bool"),
        Field("note", "varchar"),
    ),
)
ACCOUNT_COLUMNS = schemas.rows(ACCOUNTS)

# The database that the jobs on accounts have pinned, and the name under which new logs are written.
ACCOUNTS_SOURCE = Source("7419000000000004242")
CAPTURE_SOURCE = Source("source-1")


@dataclass(frozen=True)
class Warehouse:
    """Reads ``<folder>/<table>.parquet`` with its declared schema."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def output(self, purpose: str) -> str:
        return new_output_path(self.spark, purpose)

    @property
    def messages(self) -> DataFrame:
        """The parsed replication messages of ``widgets``."""
        return self.read("wal_messages", schemas.MESSAGES)

    @property
    def widgets(self) -> DataFrame:
        """The source table just before the first message."""
        return self.read("widgets", schemas.rows(WIDGETS))

    @property
    def widgets_replica(self) -> DataFrame:
        return self.read("widgets_replica", schemas.rows(WIDGETS))

    @property
    def records(self) -> DataFrame:
        """The retained, raw stretch of the log of ``accounts``."""
        return self.read("log_records", schemas.RECORDS)

    @property
    def archive(self) -> DataFrame:
        """The older, decoded stretch of the log of ``accounts``."""
        return to_keyed_rows(
            self.read("account_changes", schemas.archive(ACCOUNTS)), ACCOUNTS
        )

    @property
    def scans(self) -> DataFrame:
        return to_keyed_rows(
            self.read("scanned_rows", schemas.scans(ACCOUNTS)), ACCOUNTS
        )

    @property
    def jobs(self) -> DataFrame:
        return self.read("sync_jobs", schemas.JOBS)

    @property
    def manifests(self) -> DataFrame:
        return self.read("job_chunks", schemas.CHUNKS)

    @property
    def ledgers(self) -> DataFrame:
        return self.read("applied_txs", schemas.LEDGERS)

    @property
    def replicas(self) -> DataFrame:
        """Each job's copy of ``accounts`` at its checkpoint."""
        return self.read("replica_rows", f"job_id string, {ACCOUNT_COLUMNS}")

    def catalog(self, side: str | None = None) -> DataFrame:
        columns = self.read("catalog_columns", schemas.CATALOG)
        return columns if side is None else columns.filter(F.col("db_side") == side)

    @property
    def snapshots(self) -> DataFrame:
        return self.read("account_snapshots", f"fence string, {ACCOUNT_COLUMNS}")

    def snapshot(self, fence: str) -> DataFrame:
        """The source's ``accounts``, frozen at the ``validation`` or the ``promotion`` barrier."""
        return self.snapshots.filter(F.col("fence") == fence).drop("fence")

    def job(self, job_id: str) -> Job:
        found = self.jobs.filter(F.col("job_id") == job_id).first()
        if found is None:
            raise NotReady(f"there is no job {job_id}")
        return Job(**found.asDict())

    def rows_of(self, job_id: str) -> DataFrame:
        return self.replicas.filter(F.col("job_id") == job_id).drop("job_id")

    def ledger_of(self, job_id: str) -> DataFrame:
        return self.ledgers.filter(F.col("job_id") == job_id)

    def manifest_of(self, job_id: str) -> DataFrame:
        return self.manifests.filter(F.col("job_id") == job_id)

    def replica(self, job_id: str, with_chunks: bool = False) -> Replica:
        """A job's stored state, set to publish to a fresh folder."""
        chunks = self.manifest_of(job_id) if with_chunks else None
        return Replica.adopt(
            self.output(job_id),
            ACCOUNTS,
            self.job(job_id),
            self.rows_of(job_id),
            self.ledger_of(job_id),
            chunks,
        )

    def known_replicas(self, *job_ids: str, with_chunks: bool = False) -> list[Replica]:
        """The ``replica`` of each job that exists. The others are logged."""
        found = []
        for job_id in job_ids:
            try:
                found.append(self.replica(job_id, with_chunks))
            except NotReady as refusal:
                logger.warning("%s", refusal)
        return found


def with_account_totals(
    spark: SparkSession,
    reports: Sequence[Mapping],
    columns: str,
    tables: Sequence[DataFrame],
) -> DataFrame:
    """A few ``reports``, each followed by the ``row_count`` and ``balance_sum`` of its table of accounts."""
    lines = [{**report, "line": line} for line, report in enumerate(reports)]
    numbered = create_literal_table(spark, lines, f"{columns}, line int")
    balances = (
        rows.select(F.lit(line), "balance_cents") for line, rows in enumerate(tables)
    )
    totals = (
        reduce(
            DataFrame.union, balances, empty(spark, "line int, cents decimal(38, 0)")
        )
        .groupBy("line")
        .agg(F.expr("count(*) as row_count"), F.expr("sum(cents) as balance_sum"))
    )
    return (
        numbered.join(totals, "line", "left")
        .drop("line")
        .fillna(0, ["row_count", "balance_sum"])
    )


def empty_if_job_unavailable(columns: str) -> Callable[[Query], Query]:
    """Make a query log the reason and return no rows when its job is missing or cannot run."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except (NotReady, HistoryLost, UnsupportedTable) as refusal:
                logger.warning("%s was refused: %s", query.__name__, refusal)
                return empty(spark, columns)

        return run

    return decorate
