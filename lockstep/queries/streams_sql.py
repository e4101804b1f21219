"""DuckDB reference SQL for the final results of the ``streams`` queries, computed without micro-batching."""

from lockstep.model import MAX_READ_BYTES
from lockstep.queries.capture_sql import PUBLISHED_MESSAGES
from lockstep.queries.changes_sql import CHUNK_KEY_COLUMNS, DEDUPLICATED_ARCHIVE
from lockstep.queries.chunks_sql import MIN_KEY_SQL
from lockstep.queries.log_sql import APPLIED_CHANGES, DELIVERED_CHANGES
from lockstep.queries.replicas_sql import (
    LATEST_ROWS,
    SHADOW_CHANGES_FROM_BARRIER,
    TABLES_AT_GATES,
)
from lockstep.queries.reports_sql import BACKFILLED_JOBS
from lockstep.queries.verification_sql import TABLES_AT_FENCES
from lockstep.streaming.admission import RECORDS_PER_STEP

PUBLISHED_TRANSACTIONS = f"""WITH {PUBLISHED_MESSAGES}
SELECT commit_no, commit_lsn, xid,
       count(*) FILTER (table_name = 'widgets' AND msg_type = 'insert') AS inserts,
       count(*) FILTER (table_name = 'widgets' AND msg_type = 'update') AS updates,
       count(*) FILTER (table_name = 'widgets' AND msg_type = 'delete') AS deletes,
       count(*) FILTER (table_name = 'sync_marker') AS markers
FROM published GROUP BY ALL"""

ASSEMBLED_TRANSACTIONS = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT final_offset, first_offset, d.generation, d.lsn, fragment_count,
       count(*) FILTER (has_row) AS row_count, count(*) FILTER (NOT has_row) AS marker_count
FROM deliveries d JOIN logged ON log_offset = final_offset GROUP BY ALL"""

FIRST_DELIVERED_CHANGES = f"""WITH {DEDUPLICATED_ARCHIVE}
SELECT log_offset, seq, lsn, op, id, owner, balance_cents, marker_id FROM clean"""

MINUTE_COUNTERS = """
SELECT date_trunc('minute', appended_at) AS minute_start,
       count(*) FILTER (is_first AND id IS NOT NULL AND op = 'insert') AS inserts,
       count(*) FILTER (is_first AND id IS NOT NULL AND op = 'update') AS updates,
       count(*) FILTER (is_first AND id IS NOT NULL AND op = 'delete') AS deletes,
       count(*) FILTER (is_first AND marker_kind IS NOT NULL) AS markers,
       count(*) FILTER (NOT is_first) AS replayed, max(log_offset) AS last_offset
FROM (SELECT DISTINCT *, log_offset = min(log_offset) OVER (PARTITION BY generation, lsn) AS is_first
      FROM account_changes)
GROUP BY ALL"""

TABLES_AT_LAST_BARRIER = f"""WITH RECURSIVE {APPLIED_CHANGES},
barrier_gates AS (SELECT min(log_offset) + 1 AS gate FROM logged WHERE marker_kind = 'barrier' GROUP BY marker_id),
wanted AS (
    SELECT job_id AS label, job_id, (SELECT max(gate) FROM barrier_gates) AS gate FROM sync_jobs, gates
    WHERE job_id IN ('live', 'shadow') AND next_offset >= log_start), {TABLES_AT_GATES}
SELECT label AS job_id, id, owner, balance_cents FROM tables"""

# Row versions written by the ``clean`` changes and by one job's completed chunks.
_FIRST_WINDOWS = f"""
writes AS (FROM clean WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')),
markers AS (FROM clean SEMI JOIN (FROM job_chunks WHERE job_id = '{{}}' AND status = 'completed') USING ({CHUNK_KEY_COLUMNS})),
windows AS (
    SELECT {CHUNK_KEY_COLUMNS}, min(l.log_offset) AS low_offset, min(h.log_offset) AS high_offset
    FROM markers l JOIN markers h USING ({CHUNK_KEY_COLUMNS})
    WHERE l.marker_kind = 'low' AND h.marker_kind = 'high' AND (h.log_offset, h.seq) > (l.log_offset, l.seq)
    GROUP BY ALL),
versions AS (
    SELECT id, owner, balance_cents, op, log_offset, seq, 'log' AS origin FROM writes
    UNION ALL
    SELECT id, owner, balance_cents, 'insert', high_offset, 0, 'scan' FROM scanned_rows s JOIN windows USING ({CHUNK_KEY_COLUMNS})
    WHERE id BETWEEN chunk_min AND chunk_max
      AND NOT EXISTS (FROM writes w WHERE w.id = s.id AND w.log_offset BETWEEN low_offset AND high_offset))"""

STREAMED_BACKFILL = (
    f"WITH {DEDUPLICATED_ARCHIVE}, {_FIRST_WINDOWS.format('live')} {LATEST_ROWS}"
)

FRONTIER_HISTORY = f"""
WITH ranges AS (
    SELECT chunk_min, chunk_max, min(m.log_offset) FILTER (status = 'completed') AS finished
    FROM job_chunks LEFT JOIN (FROM account_changes WHERE marker_kind = 'high') m USING ({CHUNK_KEY_COLUMNS})
    WHERE job_id = 'live' GROUP BY ALL),
moments AS (
    SELECT log_offset, chunk_max, (finished <= log_offset) IS TRUE AS done,
           bool_and(done) OVER (PARTITION BY log_offset ORDER BY chunk_min, chunk_max) AS is_leading
    FROM (SELECT DISTINCT finished AS log_offset FROM ranges WHERE finished IS NOT NULL), ranges)
SELECT log_offset, count(*) FILTER (done) AS done_count,
       coalesce(max(chunk_max) FILTER (is_leading), {MIN_KEY_SQL}) AS completed_through
FROM moments GROUP BY log_offset"""

CUTOVER_STAGES = f"""WITH RECURSIVE {TABLES_AT_FENCES}, {BACKFILLED_JOBS},
fit AS (
    SELECT stops.* FROM stops, gates
    WHERE job_id IN ('live', 'shadow') AND active AND job_id IN (FROM backfilled)
      AND next_offset BETWEEN log_start AND validation_gate AND validation_gate <= promotion_gate
    QUALIFY count(*) OVER (PARTITION BY system_id, generation, schema_id) = 2),
waits AS (
    SELECT fence, job_id, label, gate, (SELECT count(*) FROM wrong WHERE label = w.label) AS diffs
    FROM wanted w SEMI JOIN fit USING (job_id)
    WHERE fence IS NOT NULL AND NOT EXISTS (FROM fit WHERE stop_offset < gate)),
verdict AS (SELECT count(*) = 2 AS swapped FROM waits WHERE job_id = 'shadow' AND diffs = 0),
last_rows AS (
    FROM (
        SELECT reader AS job_id, id, balance_cents, op, log_offset, seq FROM applied, gates, verdict
        WHERE id IS NOT NULL AND NOT (swapped AND log_offset < promotion_gate)
        UNION ALL
        SELECT job_id, id, balance_cents, 'insert', NULL, NULL FROM replica_rows, verdict WHERE NOT swapped
        UNION ALL
        SELECT 'live', id, balance_cents, 'insert', NULL, NULL FROM tables, verdict
        WHERE swapped AND label = 'shadow@promotion')
    QUALIFY row_number() OVER (PARTITION BY job_id, id ORDER BY log_offset DESC NULLS LAST, seq DESC) = 1
        AND op <> 'delete'),
stages AS (
    FROM waits
    UNION ALL
    SELECT 'end', job_id, job_id,
           coalesce((SELECT max(log_offset) + 1 FROM read WHERE reader = fit.job_id), next_offset), NULL
    FROM fit, verdict WHERE job_id = 'live' OR NOT swapped)
SELECT fence AS stage, job_id, gate AS next_offset, count(id) AS row_count,
       coalesce(sum(balance_cents), 0)::DECIMAL(38, 0) AS balance_sum, diffs
FROM stages LEFT JOIN (
    SELECT label, id, balance_cents FROM tables UNION ALL SELECT job_id, id, balance_cents FROM last_rows) USING (label)
GROUP BY fence, job_id, gate, diffs"""

_PENDING_RECORDS = f"""{APPLIED_CHANGES},
job AS (SELECT stops.* FROM stops, gates WHERE job_id = 'shadow' AND active AND next_offset >= log_start),
waiting AS (
    SELECT log_offset, stop_offset, coalesce(strlen(record_value), 0) AS bytes,
           row_number() OVER (ORDER BY log_offset) - 1 AS place
    FROM log_records, job WHERE log_offset >= next_offset)"""

# What each step publishes, given a ``backlog`` CTE that assigns a step_no to every pending record.
_STEP_REPORTS = f"""
wanted AS (
    SELECT step_no AS label, 'shadow' AS job_id, min(log_offset) AS start, max(log_offset) + 1 AS gate,
           count(*) AS record_count, sum(bytes)::BIGINT AS byte_count
    FROM backlog WHERE (log_offset >= stop_offset) IS NOT TRUE GROUP BY step_no), {TABLES_AT_GATES},
outcomes AS (
    SELECT DISTINCT log_offset, log_offset IN (SELECT log_offset FROM applied WHERE reader = 'shadow') AS is_applied
    FROM read WHERE reader = 'shadow')
SELECT label AS step_no, record_count,
       (SELECT count(*) FROM outcomes WHERE log_offset >= start AND log_offset < gate AND is_applied) AS applied_count,
       (SELECT count(*) FROM outcomes WHERE log_offset >= start AND log_offset < gate AND NOT is_applied)
           AS skipped_count,
       coalesce((SELECT max(log_offset) + 1 FROM outcomes WHERE log_offset < gate), (SELECT next_offset FROM job))
           AS next_offset,
       byte_count,
       (SELECT count(*) FROM tables WHERE label = w.label) AS row_count,
       (SELECT coalesce(sum(balance_cents), 0)::DECIMAL(38, 0) FROM tables WHERE label = w.label) AS balance_sum
FROM wanted w"""

DRAINED_STEPS = f"""SELECT * EXCLUDE (byte_count) FROM (WITH RECURSIVE {_PENDING_RECORDS},
backlog AS (SELECT *, place // greatest((count(*) OVER () + 9) // 10, 100) AS step_no FROM waiting), {_STEP_REPORTS})"""

STEPS_BY_BYTES = f"""WITH RECURSIVE {_PENDING_RECORDS},
budget AS (SELECT greatest((sum(bytes) + 5) // 6, 1) AS max_bytes FROM waiting WHERE bytes <= {MAX_READ_BYTES}),
backlog AS (
    SELECT *, dense_rank() OVER (ORDER BY place // {RECORDS_PER_STEP}, bytes_before // max_bytes) - 1 AS step_no
    FROM (SELECT *, sum(bytes) OVER (ORDER BY log_offset) - bytes AS bytes_before FROM waiting), budget),
{_STEP_REPORTS}"""

COMPACTED_STATES = f"""WITH RECURSIVE {APPLIED_CHANGES},
wanted AS (
    SELECT label, job_id, if(label = 'base', validation_gate, NULL) AS gate
    FROM sync_jobs, gates, (VALUES ('base'), ('current')) s(label)
    WHERE job_id = 'live' AND active AND next_offset >= log_start), {TABLES_AT_GATES}
SELECT label AS state, id, owner, balance_cents FROM tables"""

TRACED_INITIAL_LOAD = f"""WITH RECURSIVE {DELIVERED_CHANGES}, {SHADOW_CHANGES_FROM_BARRIER},
{_FIRST_WINDOWS.format('shadow')}
SELECT id, owner, balance_cents, origin, log_offset AS written_offset FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, seq DESC) = 1 AND op <> 'delete'"""
