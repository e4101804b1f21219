"""Concurrent capture and replication over one log, kept bounded by expiring records the replica has consumed."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from lockstep.model import ANY_ROW_BYTES, Job, Source, Table
from lockstep.plans.capture import CapturedLog
from lockstep.plans.retention import find_expired_parts, drop_consumed_records
from lockstep.sources.replica import Replica
from lockstep.streaming.feeds import await_idle, follow_log, split_by_position, start
from lockstep.streaming.log import ChangeApplier, Capture


class CaptureWithRetention(Capture):
    """Capture that expires the records consumed by its ``reader`` as part of publishing each batch."""

    def __init__(self, log: CapturedLog, table: Table, source: Source, reader: Replica):
        super().__init__(log, table, source, reader.job.max_record_bytes)
        self.reader = reader
        self.expired: deque[str] = deque()

    def step(
        self, state: CapturedLog, batch: DataFrame, last_position: int | None
    ) -> CapturedLog:
        self.reader = self.reader.reopened()
        return super().step(
            drop_consumed_records(state, [self.reader.job]), batch, last_position
        )

    def _publish(self, state: CapturedLog, last_position: int | None) -> None:
        previous_state = self.state
        try:
            super()._publish(state, last_position)
        finally:
            self.expired.extend(find_expired_parts(previous_state, self.state))

    def free_expired(self) -> None:
        """Delete the files of expired records, but only those written by this process."""
        while self.expired:
            self.state.remove_own_part(self.expired.popleft())


class _PurgingReader(ChangeApplier):
    """Purges expired files between batches, when it has none of them open."""

    def __init__(self, capture: CaptureWithRetention):
        super().__init__(capture.reader, check_replays=False)
        self.capture = capture

    def __call__(self, batch: DataFrame, batch_id: int | None = None) -> None:
        super().__call__(batch, batch_id)
        self.capture.free_expired()


class Relay:
    """Replicates ``table`` from its source messages to ``destination`` through the log in ``log_folder``.

    ``initial_rows`` is a snapshot of the source table just before the first message and is ignored on
    restart. The replica reads changes only from the log and must be its only reader. The ledger is retained
    after records expire, so a redelivered transaction is skipped even if its first delivery has expired.
    Either query may stop at a fault, which is reported in ``log.fault`` or ``replica.fault``. If the replica
    stops, capture continues and the log retains the unconsumed records.
    """

    def __init__(
        self,
        table: Table,
        source: Source,
        initial_rows: DataFrame,
        log_folder: str,
        destination: str,
    ):
        job = replace(
            Job.fresh(table.name, table, source), max_record_bytes=ANY_ROW_BYTES
        )
        replica = Replica.adopt(destination, table, job, initial_rows).publish()
        log = (
            CapturedLog.latest(replica.spark, log_folder)
            .started(table, source)
            .publish()
        )
        self._capture = CaptureWithRetention(log, table, source, replica)

    @property
    def log(self) -> CapturedLog:
        return self._capture.state.reopened()

    @property
    def replica(self) -> Replica:
        return self._capture.reader.reopened()

    @contextmanager
    def running(
        self, messages: DataFrame, checkpoint_root: str, every: str = "0 seconds"
    ) -> Iterator[Callable[[], None]]:
        """Run the capture and replica queries on a message stream, with separate checkpoints, until the context exits.

        Yields a function that blocks until both queries have processed all available data.
        """
        capture = self._capture
        reader = _PurgingReader(self._capture)
        capture.stopped_by = None
        with ExitStack() as stack:
            stack.callback(capture.free_expired)
            replica_query = follow_log(
                capture.state.folder.path, reader, f"{checkpoint_root}/replica", every
            )
            stack.callback(replica_query.stop)
            capture_query = start(
                messages, capture, f"{checkpoint_root}/capture", every
            )
            stack.callback(capture_query.stop)

            def wait_until_idle() -> None:
                await_idle(capture_query, capture)
                await_idle(replica_query, reader)

            yield wait_until_idle

    def replay(self, messages: DataFrame, folder: str, batches: int = 3) -> None:
        """Replay stored messages in roughly equal ``batches`` via an inbox under ``folder``, restarting after each."""
        inbox_path = f"{folder}/inbox"
        for batch in split_by_position(messages, Capture.position, batches):
            batch.write.mode("append").parquet(inbox_path)
            with self.running(
                messages.sparkSession.readStream.schema(messages.schema).parquet(
                    inbox_path
                ),
                folder,
            ) as wait_until_idle:
                wait_until_idle()
            if self.log.fault:
                break
