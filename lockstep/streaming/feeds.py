"""Helpers for running a consumer on an ordered stream, a log folder or a stored table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lockstep.errors import NotReady
from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.plans.capture import CapturedLog
from lockstep.plans.gates import GATE_NOTICES
from lockstep.sources import schemas
from lockstep.sources.replica import Replica
from lockstep.sources.versions import VERSIONS_DIR, Parts
from lockstep.streaming.admission import RECORDS_PER_STEP
from lockstep.streaming.consumer import Consumer
from lockstep.streaming.log import ChangeApplier


def start(
    stream: DataFrame,
    consumer: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``consumer`` with the trigger interval ``every``, or until it catches up if no interval is given.

    When resuming from an existing ``checkpoint``, the source must detect data loss, as the Kafka source does.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(consumer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def with_gate_notifications(stream: DataFrame, replica: Replica) -> DataFrame:
    """Add an all-null row to ``stream`` whenever the gate of a published job changes.

    This triggers a batch, so the job releases its buffered records immediately even if its source is idle.
    """
    notifications = replica.spark.readStream.text(
        f"{replica.folder.path}/{VERSIONS_DIR}", pathGlobFilter=GATE_NOTICES
    )
    return stream.unionByName(notifications.select(), allowMissingColumns=True)


def follow_log(
    log_folder: str,
    consumer: Consumer,
    checkpoint: str,
    every: str | None = None,
    max_records: int | None = None,
) -> StreamingQuery:
    """Run ``consumer`` on the records that capture publishes to ``log_folder``.

    The stream watches the folder's version files because Spark could list its Parquet files partially
    written or out of order. After the first batch, only new parts are read. A backlog is processed in
    steps of at most ``max_records``, which defaults to the consumer's own limit or else one million.
    """
    spark = consumer.state.spark
    log, processed_paths = CapturedLog.latest(spark, log_folder), set()
    if not log.number:
        raise NotReady(f"{log_folder} holds no log")

    def process_new_parts(notifications: DataFrame, _: int) -> None:
        nonlocal log, processed_paths
        previous_log, log = log, log.reopened()
        if log.facts.get("cut") != previous_log.facts.get("cut"):
            consumer.begin(log.records)
        paths = log.tables["records"].paths
        consumer(
            Parts(
                StructType.fromDDL(schemas.RECORDS),
                tuple(p for p in paths if p not in processed_paths),
            ).read(spark)
        )
        processed_paths = set(paths)

    notifications = spark.readStream.text(
        f"{log.folder.path}/{VERSIONS_DIR}", pathGlobFilter="*.json"
    )
    return start(
        _prepare_stream(notifications, consumer, log.records, max_records),
        process_new_parts,
        checkpoint,
        every,
    )


def follow_files(
    path: str,
    consumer: Consumer,
    checkpoint: str,
    every: str | None = None,
    max_records: int | None = None,
) -> StreamingQuery:
    """Run ``consumer`` as in ``follow_log``, but on a plain Parquet file or folder of records.

    Records present at startup may be in any order. Files that arrive later must continue the log in order.
    """
    spark, (folder, _, name) = consumer.state.spark, path.rstrip("/").rpartition("/")
    # The streaming file source accepts a single file only through a glob pattern.
    stream = spark.readStream.schema(schemas.RECORDS).parquet(
        f"{folder or '.'}/{{{name}}}"
    )
    stream = _prepare_stream(
        stream, consumer, spark.read.schema(schemas.RECORDS).parquet(path), max_records
    )
    return start(stream, lambda batch, _: consumer(batch), checkpoint, every)


def follow(
    log_path: str,
    consumer: Consumer,
    checkpoint: str,
    every: str | None = None,
    max_records: int | None = None,
) -> StreamingQuery:
    """Dispatch to ``follow_log`` if ``log_path`` contains a captured log, otherwise to ``follow_files``."""
    is_captured = CapturedLog.latest(consumer.state.spark, log_path).number
    return (follow_log if is_captured else follow_files)(
        log_path, consumer, checkpoint, every, max_records
    )


def _prepare_stream(
    stream: DataFrame, consumer: Consumer, retained: DataFrame, max_records: int | None
) -> DataFrame:
    """Set the consumer's step limit, run its retention check and return the stream it should read."""
    if max_records is not None and max_records < 1:
        raise ValueError("a step must take at least one record")
    consumer.state = consumer.state.reopened()
    consumer.max_records = max_records or consumer.max_records or RECORDS_PER_STEP
    consumer.begin(retained)
    if not isinstance(consumer.state, Replica):
        return stream
    consumer.state = consumer.state.publish()
    return with_gate_notifications(stream, consumer.state)


def drain(
    replica: Replica,
    log_path: str,
    checkpoint: str,
    max_records: int = RECORDS_PER_STEP,
    max_bytes: int | None = None,
) -> Replica:
    """Process the backlog at ``log_path``, publishing the replica in steps bounded by ``max_records`` and ``max_bytes``.

    The limits control only the publish frequency: a larger transaction is still applied atomically. An
    interrupted run resumes after its last step. Raises if the job is inactive or required history is lost.
    Stops at the first fault and reports it in ``Replica.fault``.
    """
    consumer = ChangeApplier(replica.reopened()).limit_bytes(max_bytes)
    consumer.state.require_active()
    await_stop(
        follow(log_path, consumer, checkpoint, max_records=max_records), consumer
    )
    return consumer.state


def iter_published_steps(replica: Replica) -> Iterator[tuple[Replica, Counter[str]]]:
    """Yield each replica version in which the stream read records, with that step's increase in the totals."""
    previous_totals: Counter[str] = Counter()
    for version in Replica.history(replica.spark, replica.folder.path):
        if (step_counts := version.totals - previous_totals)["records"]:
            yield version, step_counts
        previous_totals = version.totals


def replay(
    table: DataFrame,
    consumer_factories: Sequence[Callable[[], Consumer]],
    folder: str,
    batches: int = 3,
) -> list[Consumer]:
    """Stream a stored table to independent consumers, in order and in roughly equal ``batches``.

    Use this to reprocess an archive with bounded work per step. Each batch is written to an inbox
    directory under ``folder``. Every consumer is then restored from its stored state and runs its own
    query until it catches up. A consumer that stops at a fault does not block the others.
    """
    consumers = [factory() for factory in consumer_factories]
    for consumer in consumers:
        consumer.begin(table)
    inbox_path = f"{folder}/inbox"
    for batch in split_by_position(table, consumers[0].position, batches):
        active_indices = [
            index for index, consumer in enumerate(consumers) if not consumer.stopped_by
        ]
        if not active_indices:
            break
        batch.write.mode("append").parquet(inbox_path)
        stream = table.sparkSession.readStream.schema(table.schema).parquet(inbox_path)
        queries = {}
        try:
            for index in active_indices:
                consumers[index] = consumer_factories[index]()
                queries[index] = start(
                    stream, consumers[index], f"{folder}/progress-{index}"
                )
            for index, query in queries.items():
                await_stop(query, consumers[index])
        finally:
            for query in queries.values():
                query.stop()
    return consumers


def split_by_position(
    table: DataFrame, position_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``table`` into at most ``num_batches`` contiguous ``position_column`` ranges with similar row counts."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    quantiles = (
        table.approxQuantile(position_column, probabilities, 0.1 / num_batches)
        if probabilities
        else []
    )
    upper_bounds = sorted(
        {int(quantile) for quantile in quantiles if quantile < MAX_KEY}
    )
    lower_bounds = [MIN_KEY, *(bound + 1 for bound in upper_bounds)]
    return [
        table.filter(f"{position_column} between {low} and {high}")
        for low, high in zip(lower_bounds, [*upper_bounds, MAX_KEY])
    ]


def await_stop(
    query: StreamingQuery, consumer: Consumer, timeout: float | None = None
) -> None:
    """Wait for a query to terminate. Faults are reported in ``consumer.stopped_by``; other failures raise."""
    try:
        query.awaitTermination(timeout)
    except StreamingQueryException:
        if not consumer.stopped_by:
            raise


def await_idle(query: StreamingQuery, consumer: Consumer) -> None:
    """Wait until a running query has processed all available data, or has stopped as in ``await_stop``."""
    try:
        query.processAllAvailable()
    except StreamingQueryException:
        await_stop(query, consumer)
