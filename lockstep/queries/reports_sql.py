"""DuckDB reference SQL for the ``reports`` queries."""

from lockstep.queries.changes_sql import (
    CHUNK_KEY_COLUMNS,
    DEDUPLICATED_ARCHIVE,
    SCAN_WINDOWS,
)
from lockstep.queries.chunks_sql import NEXT_ATTEMPT_SQL, MIN_KEY_SQL
from lockstep.queries.log_sql import APPLIED_CHANGES

BACKFILLED_JOBS = """
backfilled AS (
    SELECT job_id FROM sync_jobs JOIN (
        SELECT job_id, bool_or(status = 'completed') AS done FROM job_chunks GROUP BY job_id, chunk_min, chunk_max
    ) USING (job_id)
    WHERE discovery_complete GROUP BY job_id HAVING bool_and(done))"""

RESTART_PREFLIGHT_RESULTS = f"""
SELECT job_id, unfinished,
       CASE WHEN schema_id <> '6612914aad29f41f' THEN 'schema_drift'
            WHEN system_id <> '7419000000000004242' THEN 'source_changed'
            WHEN NOT active THEN 'inactive'
            WHEN next_offset < log_start THEN 'history_lost'
            WHEN NOT discovery_complete THEN 'discover'
            WHEN unfinished = 0 AND NOT reaches_bound THEN 'short_manifest'
            WHEN unfinished = 0 THEN 'resume'
            WHEN raised IS NULL THEN 'bad_attempt'
            ELSE 'new_attempt' END AS verdict,
       CASE verdict WHEN 'resume' THEN attempt WHEN 'new_attempt' THEN raised END AS next_attempt
FROM (
    SELECT *, {NEXT_ATTEMPT_SQL} AS raised, (SELECT min(log_offset) FROM log_records) AS log_start,
           (SELECT count(*) FROM job_chunks c
            WHERE c.job_id = j.job_id AND c.attempt = j.attempt AND status <> 'completed') AS unfinished,
           EXISTS (FROM job_chunks c
                   WHERE c.job_id = j.job_id AND status = 'completed' AND chunk_max >= upper_bound) AS reaches_bound
    FROM sync_jobs j)"""

PROMOTION_PREFLIGHT_RESULTS = f"""WITH {BACKFILLED_JOBS},
jobs AS (
    SELECT *, job_id IN (FROM backfilled) AS is_backfilled,
           (SELECT list((column_name, type_name, type_oid, is_nullable, is_key) ORDER BY ordinal) FROM catalog_columns
            WHERE db_side = 'destination' AND schema_name = 'public' AND table_name = dest_table) AS layout
    FROM sync_jobs)
SELECT j.job_id,
       CASE WHEN NOT (j.active AND l.active) THEN 'inactive'
            WHEN (j.system_id, j.generation, j.schema_id) <> (l.system_id, l.generation, l.schema_id) THEN 'identity'
            WHEN least(j.next_offset, l.next_offset) < (SELECT min(log_offset) FROM log_records) THEN 'history_lost'
            WHEN NOT (j.is_backfilled AND l.is_backfilled) THEN 'not_backfilled'
            WHEN j.layout IS NULL OR j.layout IS DISTINCT FROM l.layout THEN 'layout'
            ELSE 'ready' END AS verdict,
       greatest(j.next_offset, l.next_offset) AS common_offset
FROM jobs j JOIN jobs l ON l.job_id = 'live' AND j.job_id <> 'live'"""

KEY_FRONTIERS = f"""
WITH ranges AS (
    SELECT *, bool_and(done) OVER (PARTITION BY job_id ORDER BY chunk_min, chunk_max) AS is_leading
    FROM (SELECT job_id, chunk_min, chunk_max, bool_or(status = 'completed') AS done
          FROM job_chunks c JOIN sync_jobs j USING (job_id)
          WHERE status = 'completed' OR c.attempt = j.attempt GROUP BY ALL))
SELECT job_id, count(done) AS range_count, count(*) FILTER (done) AS done_count,
       count(*) FILTER (is_leading) AS leading_count,
       coalesce(max(chunk_max) FILTER (is_leading), {MIN_KEY_SQL}) AS completed_through,
       completed_through >= upper_bound AS reached_bound
FROM sync_jobs LEFT JOIN ranges USING (job_id) GROUP BY job_id, upper_bound"""

CHUNK_COUNTS = """
SELECT job_id, attempt, status, count(*) AS chunk_count, count(error_message) AS error_count,
       EXISTS (FROM sync_jobs j WHERE j.job_id = c.job_id AND j.attempt = c.attempt) AS is_current,
       EXISTS (FROM job_chunks o
               WHERE o.job_id = c.job_id AND o.attempt = c.attempt AND o.status <> 'completed') AS attempt_unfinished
FROM job_chunks c GROUP BY job_id, attempt, status"""

_WINDOW_METRICS = f"""{DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS},
measured AS (
    SELECT {CHUNK_KEY_COLUMNS}, w.low_offset, w.high_offset, count(c.id) AS candidates, count(*) FILTER (NOT c.evicted) AS survivors
    FROM windows w JOIN completed USING ({CHUNK_KEY_COLUMNS}) LEFT JOIN candidates c USING ({CHUNK_KEY_COLUMNS})
    WHERE w.state = 'closed' GROUP BY ALL)"""

CHUNK_METRICS = f"""WITH {_WINDOW_METRICS}
SELECT {CHUNK_KEY_COLUMNS}, candidates, survivors,
       (SELECT count(*) FROM writes WHERE log_offset BETWEEN low_offset AND high_offset) AS changes_in_window
FROM measured"""

JOB_TOTALS = f"""WITH {_WINDOW_METRICS},
spans AS (
    SELECT job_id, min(log_offset) + 1 AS gate, next_offset FROM clean JOIN sync_jobs USING (job_id)
    WHERE marker_kind = 'barrier' GROUP BY ALL)
SELECT s.job_id,
       (SELECT count(*) FROM writes WHERE log_offset >= gate AND log_offset < next_offset) AS changes_applied,
       count(m.job_id) AS chunks_completed, coalesce(sum(candidates), 0)::BIGINT AS candidates_seen,
       coalesce(sum(survivors), 0)::BIGINT AS survivors_written
FROM spans s LEFT JOIN measured m ON m.job_id = s.job_id AND low_offset >= gate AND high_offset < next_offset
GROUP BY s.job_id, gate, next_offset"""

REACHED_CHECKPOINTS = f"""WITH RECURSIVE {APPLIED_CHANGES},
seen AS (SELECT reader AS job_id, max(log_offset) + 1 AS reached, count(DISTINCT log_offset) AS n FROM read GROUP BY 1),
taken AS (
    SELECT reader AS job_id, arg_max(lsn, log_offset) AS lsn, count(DISTINCT log_offset) AS n FROM applied GROUP BY 1)
SELECT job_id, coalesce(reached, s.next_offset) AS next_offset, taken.lsn AS last_lsn,
       coalesce(taken.n, 0) AS applied_count, coalesce(seen.n, 0) - applied_count AS skipped_count, stop_offset
FROM stops s LEFT JOIN seen USING (job_id) LEFT JOIN taken USING (job_id), gates
WHERE active AND s.next_offset >= log_start"""

JOB_LAGS = """
SELECT job_id, earliest_offset, end_offset, greatest(end_offset - next_offset, 0) AS offset_lag,
       (SELECT count(*) FROM log_records WHERE log_offset >= next_offset) AS records_behind,
       offset_lag > 10000 AS over_limit, next_offset < earliest_offset AS history_lost
FROM sync_jobs, (
    SELECT coalesce(min(log_offset), 0) AS earliest_offset, coalesce(max(log_offset) + 1, 0) AS end_offset
    FROM log_records)"""

LEDGER_FINDINGS = """
WITH logged AS (SELECT generation, lsn, min(log_offset) AS first_offset FROM account_changes GROUP BY ALL),
spans AS (
    SELECT job_id, min(first_offset) AS start, next_offset
    FROM applied_txs JOIN logged USING (generation, lsn) JOIN sync_jobs USING (job_id) GROUP BY ALL)
SELECT job_id, generation, lsn, first_offset, if(t.xid IS NULL, 'unrecorded', 'ahead') AS finding
FROM (FROM spans JOIN logged ON first_offset >= start) LEFT JOIN applied_txs t USING (job_id, generation, lsn)
WHERE (t.xid IS NULL) = (first_offset < next_offset)"""

TRAFFIC_SINCE_BARRIERS = """
SELECT b.marker_id, gate, count(c.id) AS change_count, count(DISTINCT c.id) AS approx_keys
FROM (SELECT marker_id, min(log_offset) + 1 AS gate FROM account_changes
      WHERE marker_kind = 'barrier' AND marker_id IS NOT NULL GROUP BY ALL) b
LEFT JOIN (SELECT DISTINCT log_offset, seq, id FROM account_changes WHERE op IN ('insert', 'update', 'delete')) c
  ON c.log_offset >= gate
GROUP BY ALL"""

TIMED_CHUNKS = f"""
SELECT {CHUNK_KEY_COLUMNS}, count(DISTINCT id) AS row_count, (epoch_us(updated_at) - epoch_us(lease_start)) / 1e6 AS seconds,
       updated_at
FROM job_chunks JOIN scanned_rows USING ({CHUNK_KEY_COLUMNS})
WHERE status = 'completed' AND updated_at > lease_start AND id BETWEEN chunk_min AND chunk_max GROUP BY ALL"""

SUGGESTED_CHUNK_SIZES = f"""
SELECT *, floor(least(1e6, greatest(1, median_rows * least(2, greatest(0.5, 1 / median_seconds)))))::BIGINT
              AS suggested_rows
FROM (SELECT job_id, count(*) AS chunks, median(row_count) AS median_rows, median(seconds) AS median_seconds
      FROM ({TIMED_CHUNKS}) GROUP BY job_id)"""

# Per-transaction apply latencies, from which the percentiles are computed.
APPLY_DELAYS = """
SELECT applied_txs.job_id, epoch_us(applied_at) - epoch_us(appended_at) AS delay
FROM applied_txs JOIN (
    FROM account_changes QUALIFY row_number() OVER (PARTITION BY generation, lsn ORDER BY log_offset, seq) = 1
) USING (generation, lsn)"""
