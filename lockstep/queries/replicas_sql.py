"""DuckDB reference SQL for the ``replicas`` queries, plus CTEs shared with other SQL modules."""

from lockstep.queries.changes_sql import (
    CHUNK_KEY_COLUMNS,
    DEDUPLICATED_ARCHIVE,
    SCAN_WINDOWS,
)
from lockstep.queries.chunks_sql import DISCOVERED_CHUNKS, NEXT_ATTEMPT_SQL, MIN_KEY_SQL
from lockstep.queries.log_sql import APPLIED_CHANGES, DELIVERED_CHANGES, READ_CHANGES
from lockstep.queries.warehouse import ACCOUNTS, ACCOUNTS_SOURCE

# The latest row per key in ``versions``, excluding deleted keys. Previously stored rows have a null offset.
LATEST_ROWS = """
SELECT id, owner, balance_cents FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC NULLS LAST, seq DESC) = 1 AND op <> 'delete'"""

# For each (label, job_id, gate) in ``wanted``, the job's table with changes before the gate offset applied.
# A null gate applies all changes.
TABLES_AT_GATES = """
tables AS (
    SELECT label, id, owner, balance_cents FROM (
        SELECT label, id, owner, balance_cents, op, log_offset, seq
        FROM wanted w JOIN applied ON reader = w.job_id WHERE id IS NOT NULL AND (log_offset >= gate) IS NOT TRUE
        UNION ALL
        SELECT label, id, owner, balance_cents, 'insert', NULL, NULL FROM wanted JOIN replica_rows USING (job_id))
    QUALIFY row_number() OVER (PARTITION BY label, id ORDER BY log_offset DESC NULLS LAST, seq DESC) = 1
        AND op <> 'delete')"""

_STANDBY_CTES = f"""{DEDUPLICATED_ARCHIVE},
job AS (FROM sync_jobs WHERE job_id = 'standby'),
ledger AS (FROM applied_txs WHERE job_id = 'standby'),
fresh AS (FROM clean ANTI JOIN ledger USING (generation, lsn) WHERE log_offset >= (SELECT next_offset FROM job)),
versions AS (
    SELECT id, owner, balance_cents, op, log_offset, seq FROM fresh
    WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
    UNION ALL
    SELECT id, owner, balance_cents, 'insert', NULL, NULL FROM replica_rows SEMI JOIN job USING (job_id))"""

# Defines ``clean``: the deduplicated changes that job ``shadow`` reads when starting from scratch.
SHADOW_CHANGES_FROM_BARRIER = f"""
readers AS (
    SELECT * REPLACE (
        (SELECT min(log_offset) + 1 FROM logged WHERE marker_kind = 'barrier' AND job_id = 'shadow') AS next_offset)
    FROM sync_jobs WHERE job_id = 'shadow'), {READ_CHANGES},
clean AS (FROM read WHERE NOT is_replay)"""

LOADED_SHADOW = f"""WITH RECURSIVE {DELIVERED_CHANGES}, {SHADOW_CHANGES_FROM_BARRIER}, {SCAN_WINDOWS},
versions AS (
    SELECT id, owner, balance_cents, op, log_offset, seq FROM writes
    UNION ALL
    SELECT id, owner, balance_cents, 'insert', high_offset, 0
    FROM survivors SEMI JOIN completed USING ({CHUNK_KEY_COLUMNS}) WHERE job_id = 'shadow')
{LATEST_ROWS}"""

RESUMED_RELOAD = f"""WITH RECURSIVE {APPLIED_CHANGES},
clean AS (FROM applied WHERE reader = 'reload'), {SCAN_WINDOWS},
job AS (SELECT sync_jobs.* FROM sync_jobs, gates WHERE job_id = 'reload' AND next_offset >= log_start),
redone AS (
    SELECT job_id, chunk_min, chunk_max, {NEXT_ATTEMPT_SQL} AS attempt
    FROM job j JOIN job_chunks USING (job_id, attempt) WHERE status <> 'completed'),
versions AS (
    FROM (
        SELECT id, owner, balance_cents, op, log_offset, seq FROM writes
        UNION ALL
        SELECT id, owner, balance_cents, 'insert', high_offset, 0 FROM survivors SEMI JOIN redone USING ({CHUNK_KEY_COLUMNS})
        UNION ALL
        SELECT id, owner, balance_cents, 'insert', NULL, NULL FROM replica_rows WHERE job_id = 'reload')
    WHERE EXISTS (FROM job) AND NOT EXISTS (FROM redone WHERE attempt IS NULL))
{LATEST_ROWS}"""

RESTARTED_JOBS = f"""WITH RECURSIVE {APPLIED_CHANGES},
stored AS (SELECT {CHUNK_KEY_COLUMNS} FROM sync_jobs JOIN job_chunks USING (job_id, attempt) WHERE status <> 'completed'),
todo AS (FROM stored UNION SELECT {CHUNK_KEY_COLUMNS} FROM ({DISCOVERED_CHUNKS})),
judged AS (
    SELECT *, if(job_id IN (SELECT job_id FROM todo), {NEXT_ATTEMPT_SQL}, attempt) AS new_attempt,
           CASE WHEN schema_id <> '{ACCOUNTS.fingerprint}' THEN 'schema_drift'
                WHEN system_id <> '{ACCOUNTS_SOURCE.system_id}' THEN 'source_changed'
                WHEN NOT active THEN 'inactive'
                WHEN next_offset < log_start THEN 'history_lost'
                WHEN job_id NOT IN (SELECT job_id FROM todo) AND NOT EXISTS (
                    FROM job_chunks c WHERE c.job_id = j.job_id AND status = 'completed' AND chunk_max >= upper_bound)
                    THEN 'short_manifest'
                WHEN job_id IN (SELECT job_id FROM todo) AND {NEXT_ATTEMPT_SQL} IS NULL THEN 'bad_attempt'
                ELSE 'restarted' END AS outcome
    FROM sync_jobs j, gates),
restarted AS (SELECT job_id AS reader, new_attempt FROM judged WHERE outcome = 'restarted'),
closed AS (
    SELECT reader, chunk_min, chunk_max, min(log_offset) AS low_offset, max(log_offset) AS high_offset
    FROM applied a JOIN restarted USING (reader) SEMI JOIN todo USING (job_id, chunk_min, chunk_max)
    WHERE marker_kind <> 'barrier' AND job_id = reader AND a.attempt = new_attempt
    GROUP BY reader, chunk_min, chunk_max HAVING list(marker_kind ORDER BY log_offset, seq) = ['low', 'high']),
held AS (
    FROM (
        SELECT reader AS job_id, id, balance_cents, op, log_offset, seq
        FROM applied SEMI JOIN restarted USING (reader) WHERE id IS NOT NULL
        UNION ALL
        SELECT job_id, id, balance_cents, 'insert', high_offset, 0
        FROM closed w JOIN restarted USING (reader) JOIN scanned_rows s USING (chunk_min, chunk_max)
        WHERE job_id = reader AND attempt = new_attempt AND id BETWEEN chunk_min AND chunk_max AND NOT EXISTS (
            FROM applied a WHERE a.reader = w.reader AND a.id = s.id AND log_offset BETWEEN low_offset AND high_offset)
        UNION ALL
        SELECT job_id, id, balance_cents, 'insert', NULL, NULL FROM replica_rows)
    QUALIFY row_number() OVER (PARTITION BY job_id, id ORDER BY log_offset DESC NULLS LAST, seq DESC) = 1
        AND op <> 'delete')
SELECT job_id, outcome, if(outcome = 'restarted', new_attempt, attempt) AS attempt,
       if(outcome = 'restarted',
          (SELECT count(*) FROM todo WHERE job_id = j.job_id) - (SELECT count(*) FROM closed WHERE reader = j.job_id),
          (SELECT count(*) FROM stored WHERE job_id = j.job_id)) AS unfinished,
       coalesce((SELECT max(log_offset) + 1 FROM read SEMI JOIN restarted USING (reader) WHERE reader = j.job_id),
                next_offset) AS next_offset,
       (SELECT count(*) FROM held WHERE job_id = j.job_id) AS row_count,
       (SELECT coalesce(sum(balance_cents), 0)::DECIMAL(38, 0) FROM held WHERE job_id = j.job_id) AS balance_sum
FROM judged j"""

CAUGHT_UP_LIVE = f"""WITH RECURSIVE {APPLIED_CHANGES},
wanted AS (
    SELECT job_id AS label, job_id, NULL::BIGINT AS gate FROM sync_jobs, gates
    WHERE job_id = 'live' AND next_offset >= log_start), {TABLES_AT_GATES}
SELECT id, owner, balance_cents FROM tables"""

CAUGHT_UP_STANDBY = f"WITH {_STANDBY_CTES} {LATEST_ROWS}"

STANDBY_VERSIONS = f"""WITH {_STANDBY_CTES},
positions AS (
    FROM (SELECT min(log_offset) + 1 AS position FROM account_changes WHERE marker_kind = 'barrier' GROUP BY marker_id
          UNION SELECT max(log_offset) + 1 FROM account_changes)
    WHERE position > (SELECT next_offset FROM job)),
held AS (
    FROM positions JOIN versions ON (log_offset >= position) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY position, id ORDER BY log_offset DESC NULLS LAST, seq DESC) = 1
        AND op <> 'delete')
SELECT position AS next_offset,
       (SELECT count(*) FROM held WHERE position = p.position) AS row_count,
       (SELECT coalesce(sum(balance_cents), 0)::DECIMAL(38, 0) FROM held WHERE position = p.position) AS balance_sum,
       (SELECT count(*) FROM ledger)
           + (SELECT count(DISTINCT (generation, lsn)) FROM fresh WHERE log_offset < position) AS ledger_count,
       (SELECT arg_max(lsn, (log_offset, seq)) FROM fresh WHERE log_offset < position) AS last_lsn
FROM positions p"""

COPIED_ORDER_CHUNKS = f"""
WITH pages AS (
    SELECT max(o_orderkey) AS chunk_max, count(*) AS row_count
    FROM (SELECT o_orderkey, (row_number() OVER (ORDER BY o_orderkey) - 1) // 1000 AS page FROM orders) GROUP BY page
    UNION ALL SELECT 0, 0 WHERE NOT EXISTS (FROM orders))
SELECT coalesce(lag(chunk_max) OVER (ORDER BY chunk_max) + 1, {MIN_KEY_SQL}) AS chunk_min, chunk_max,
       row_count AS source_rows, row_count AS copied_rows, 0::BIGINT AS differing_rows, 'completed' AS status
FROM pages"""

MERGED_WIDGETS = "SELECT * FROM widgets UNION ALL SELECT * FROM widgets_replica ANTI JOIN widgets USING (id)"

SPLIT_RANGES = """
WITH stored AS (SELECT id FROM replica_rows WHERE job_id = 'reload'),
pages AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) // ((count(*) OVER () + 15) // 16) AS page FROM stored),
bounds AS (SELECT max(id) AS max_key FROM pages GROUP BY page QUALIFY page < max(page) OVER ()),
grown AS (FROM stored UNION SELECT id FROM account_snapshots WHERE fence = 'validation'),
placed AS (
    SELECT id, (SELECT count(*) FROM bounds WHERE max_key < id) AS old_range, (count(*) OVER () + 15) // 16 AS size
    FROM grown),
cut AS (
    SELECT id, old_range, count(*) OVER (PARTITION BY old_range) > 2 * size AS rewritten,
           (row_number() OVER (PARTITION BY old_range ORDER BY id) - 1) // size AS page
    FROM placed)
SELECT min(id) AS min_id, max(id) AS max_id, count(*) AS row_count, rewritten
FROM cut GROUP BY old_range, rewritten, if(rewritten, page, 0)"""

STANDBY_WITHOUT_DELETED_KEYS = """
SELECT id, owner, balance_cents FROM replica_rows ANTI JOIN (FROM account_changes WHERE op = 'delete') USING (id)
WHERE job_id = 'standby'"""
