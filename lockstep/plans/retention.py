"""Log retention: limit the log's size by expiring records that no job still needs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.errors import DestinationNotEmpty
from lockstep.model import ANY_ROW_BYTES, MIN_KEY, Job
from lockstep.operators.changes import between
from lockstep.operators.fleet import get_readable_jobs
from lockstep.operators.log import ChangeLog, DecodedLog
from lockstep.operators.runs import find_run_start
from lockstep.plans.capture import CapturedLog
from lockstep.sources.versions import FILE_PATH_EXPR, Parts

logger = logging.getLogger(__name__)

# Initial size (in offsets) and growth factor of the window searched for a delivery before a checkpoint.
_INITIAL_LOOKBACK = 4_096
_LOOKBACK_GROWTH_FACTOR = 64


def trim_log(log: ChangeLog | CapturedLog, jobs: DataFrame, folder: str) -> CapturedLog:
    """Publish the ``records`` that are still needed, unchanged, as a new log in ``folder``.

    Records are retained for active jobs whose checkpoint has not expired. The cutoff is the first
    record of the last delivery that all those jobs have consumed, so no transaction is split and
    none of them loses its history. If there is no such job or delivery, nothing expires. The cutoff
    is stored in ``facts["cut"]`` and the jobs in the ``holding_jobs`` table. ``log`` is not modified.

    Capture can resume in ``folder`` if ``log`` is a ``CapturedLog``; otherwise it rejects that folder.
    """
    trimmed = CapturedLog.latest(jobs.sparkSession, folder)
    if trimmed.number and "cut" not in trimmed.facts:
        raise DestinationNotEmpty(f"{folder} is written by another job")
    if isinstance(log, CapturedLog):
        if trimmed.facts.get("end_offset", MIN_KEY) > log.facts.get(
            "end_offset", MIN_KEY
        ):
            raise DestinationNotEmpty(f"capture has carried on in {folder}")
        trimmed = trimmed.continuing(log)
        log = ChangeLog(log.records, ANY_ROW_BYTES)
    elif "end_offset" in trimmed.facts:
        raise DestinationNotEmpty(f"{folder} is written by capture")
    readable_jobs = get_readable_jobs(jobs, log.oldest_offset).select(
        "job_id", "next_offset"
    )
    slowest_job = readable_jobs.orderBy("next_offset", "job_id").first()
    cutoff = (
        log.oldest_offset
        if slowest_job is None
        else _find_last_delivery_start(log, slowest_job.next_offset)
    )
    logger.info(
        "the log is cut at %d; the slowest job that holds it is %s",
        cutoff,
        slowest_job and slowest_job.job_id,
    )
    return (
        trimmed.replace(
            records=between(log.records, cutoff, None), holding_jobs=readable_jobs
        )
        .note(cut=cutoff)
        .publish()
    )


def expire_records(
    log: CapturedLog, consumers: Sequence[Job]
) -> tuple[CapturedLog, list[str]]:
    """Expire records that all ``consumers`` have read, in place and without copying. Capture can keep running.

    Returns the log and the directories it no longer references, which their owner can delete.
    """
    before = log.reopened()
    after = before.update(lambda latest: drop_consumed_records(latest, consumers))
    return after, find_expired_parts(before, after)


def drop_consumed_records(log: CapturedLog, consumers: Sequence[Job]) -> CapturedLog:
    """Return the unpublished log, trimmed to the start of the last run its slowest active consumer has begun.

    Parts that end before the cutoff are dropped, and ``records`` filters out the remaining expired records.
    Consumers whose checkpoint has already expired are ignored. If no others remain, nothing expires.
    """
    oldest_offset = log.facts.get("cut", MIN_KEY)
    checkpoints = [
        job.next_offset
        for job in consumers
        if job.active and job.next_offset >= oldest_offset
    ]
    if (
        not checkpoints
        or not log.holds("records")
        or (cutoff := find_run_start(log.records, min(checkpoints))) <= oldest_offset
    ):
        return log
    files = (
        between(log.read("records"), cutoff, None).selectExpr(FILE_PATH_EXPR).distinct()
    )
    required_paths = {
        f"{log.folder.path}/{file.rpartition('/')[0]}" for (file,) in files.collect()
    }
    parts = log.tables["records"]
    retained_paths = tuple(
        path
        for path in parts.paths
        if path in required_paths or not path.startswith(f"{log.folder.path}/")
    )
    return log.replace(records=Parts(parts.schema, retained_paths)).note(cut=cutoff)


def find_expired_parts(before: CapturedLog, after: CapturedLog) -> list[str]:
    """Return the record directories referenced by log version ``before`` but not by ``after``."""
    return sorted(
        set(before.tables["records"].paths) - set(after.tables["records"].paths)
    )


def _find_last_delivery_start(log: ChangeLog, end_offset: int) -> int:
    """Find the last delivery's start, searching backwards from ``end_offset`` to avoid parsing expiring records."""
    start_offset = end_offset
    lookback = _INITIAL_LOOKBACK
    while start_offset > log.oldest_offset:
        start_offset = max(end_offset - lookback, log.oldest_offset)
        lookback = lookback * _LOOKBACK_GROWTH_FACTOR
        deliveries = DecodedLog.decode_headers(
            between(log.records, start_offset, end_offset), log.max_record_bytes
        ).deliveries
        if (
            delivery_start := deliveries.selectExpr("max(first_offset)").first()[0]
        ) is not None:
            return delivery_start
    return log.oldest_offset
