"""DuckDB SQL equivalents of the ``changes`` queries, plus CTEs shared with other modules."""

CHUNK_KEY_COLUMNS = "job_id, attempt, chunk_min, chunk_max"

# The change archive with replays and duplicate rows removed.
DEDUPLICATED_ARCHIVE = """
clean AS (
    SELECT DISTINCT * FROM account_changes QUALIFY log_offset = min(log_offset) OVER (PARTITION BY generation, lsn))"""

# CTEs that derive row changes, scan windows and candidates from ``clean``, with explicit eviction logic.
SCAN_WINDOWS = f"""
writes AS (FROM clean WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')),
windows AS (
    SELECT {CHUNK_KEY_COLUMNS}, count(*) AS marker_count,
           min(log_offset) FILTER (marker_kind = 'low') AS low_offset,
           min(log_offset) FILTER (marker_kind = 'high') AS high_offset,
           CASE list(marker_kind ORDER BY log_offset, seq)
               WHEN ['low', 'high'] THEN 'closed' WHEN ['low'] THEN 'open' ELSE 'faulty' END AS state
    FROM clean
    WHERE marker_kind <> 'barrier' AND job_id IS NOT NULL AND attempt IS NOT NULL
      AND chunk_min IS NOT NULL AND chunk_max IS NOT NULL
    GROUP BY {CHUNK_KEY_COLUMNS}),
completed AS (SELECT {CHUNK_KEY_COLUMNS} FROM job_chunks WHERE status = 'completed'),
touches AS (
    SELECT w.job_id, w.attempt, w.chunk_min, w.chunk_max, c.id, c.log_offset, c.seq, c.op, c.owner, c.balance_cents
    FROM windows w JOIN writes c ON c.id BETWEEN w.chunk_min AND w.chunk_max
    WHERE c.log_offset >= w.low_offset AND (w.state = 'open' OR w.state = 'closed' AND c.log_offset <= w.high_offset)),
candidates AS (
    SELECT s.*, w.state, w.high_offset, t.id IS NOT NULL AS evicted
    FROM (SELECT DISTINCT * FROM scanned_rows WHERE id BETWEEN chunk_min AND chunk_max) s
    JOIN windows w USING ({CHUNK_KEY_COLUMNS})
    LEFT JOIN (SELECT DISTINCT {CHUNK_KEY_COLUMNS}, id FROM touches) t USING ({CHUNK_KEY_COLUMNS}, id)),
survivors AS (FROM candidates WHERE state = 'closed' AND NOT evicted)"""

DELIVERY_VERDICTS = """
SELECT log_offset, generation, lsn, min(log_offset) OVER (PARTITION BY generation, lsn) AS first_offset, change_count,
       CASE WHEN log_offset > first_offset THEN 'replay' WHEN job_id IS NULL THEN 'new' ELSE 'applied' END AS verdict
FROM (SELECT log_offset, generation, lsn, count(DISTINCT seq) AS change_count FROM account_changes GROUP BY ALL)
LEFT JOIN (FROM applied_txs WHERE job_id = 'standby') USING (generation, lsn)"""

LATEST_CHANGES = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS}
SELECT id, op, owner, balance_cents, log_offset, seq, count(*) OVER (PARTITION BY id) AS change_count
FROM writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, seq DESC) = 1"""

ROW_VERSIONS = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS}
SELECT id, log_offset AS from_offset, lead(log_offset) OVER (PARTITION BY id ORDER BY log_offset) AS to_offset,
       owner, balance_cents
FROM (FROM writes QUALIFY seq = max(seq) OVER (PARTITION BY id, log_offset))
QUALIFY op <> 'delete'"""

KEYS_CORRUPTED_BY_REPLAY = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS},
sound AS (FROM writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, seq DESC) = 1),
naive AS (
    FROM account_changes WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, seq DESC) = 1)
SELECT id,
       CASE WHEN s.op = 'delete' AND n.op = 'delete' THEN NULL
            WHEN s.op = 'delete' THEN 'revived_delete'
            WHEN n.op = 'delete' THEN 'lost_row'
            WHEN s.owner IS DISTINCT FROM n.owner OR s.balance_cents IS DISTINCT FROM n.balance_cents
                THEN 'stale_overwrite' END AS harm,
       s.log_offset AS right_offset, n.log_offset AS naive_offset, n.lsn AS replayed_lsn
FROM sound s JOIN naive n USING (id) WHERE harm IS NOT NULL"""

PAIRED_MARKERS = f"WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS} SELECT * FROM windows"

KEYS_CHANGED_IN_WINDOWS = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS}
SELECT {CHUNK_KEY_COLUMNS}, id, count(*) AS touch_count, min(log_offset) AS first_offset FROM touches GROUP BY ALL"""

SURVIVORS = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS}
SELECT {CHUNK_KEY_COLUMNS}, id, owner, balance_cents, high_offset FROM survivors"""

STAGED_CANDIDATES = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS}
SELECT * FROM (
    SELECT {CHUNK_KEY_COLUMNS}, id, owner, balance_cents, evicted FROM candidates WHERE state <> 'faulty'
    UNION
    SELECT {CHUNK_KEY_COLUMNS}, id, NULL, NULL, true FROM touches ANTI JOIN candidates USING ({CHUNK_KEY_COLUMNS}, id)
) ANTI JOIN completed USING ({CHUNK_KEY_COLUMNS})"""

RACES = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS},
undone AS (FROM touches QUALIFY row_number() OVER (PARTITION BY {CHUNK_KEY_COLUMNS}, id ORDER BY log_offset DESC, seq DESC) = 1)
SELECT {CHUNK_KEY_COLUMNS}, id, if(u.op = 'delete', 'revived_delete', 'stale_overwrite') AS harm,
       c.balance_cents AS scanned_balance, if(u.op = 'delete', NULL, u.balance_cents) AS right_balance,
       u.log_offset AS change_offset,
       EXISTS (FROM writes w WHERE w.id = c.id AND w.log_offset > c.high_offset) AS healed
FROM candidates c JOIN undone u USING ({CHUNK_KEY_COLUMNS}, id)
WHERE c.state = 'closed'
  AND (u.op = 'delete' OR u.owner IS DISTINCT FROM c.owner OR u.balance_cents IS DISTINCT FROM c.balance_cents)"""

RECONCILED_ACCOUNTS = f"""WITH {DEDUPLICATED_ARCHIVE}, {SCAN_WINDOWS}
SELECT id, owner, balance_cents, origin FROM (
    SELECT id, owner, balance_cents, 'log' AS origin, op, log_offset, seq FROM writes
    UNION ALL
    SELECT id, owner, balance_cents, 'scan', 'insert', high_offset, 0
    FROM survivors SEMI JOIN completed USING ({CHUNK_KEY_COLUMNS}) WHERE job_id = 'live')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, seq DESC) = 1 AND op <> 'delete'"""

LATE_REPLAYS = """
SELECT DISTINCT log_offset, c.generation, c.lsn, applied_at
FROM sync_jobs j JOIN account_changes c ON log_offset >= next_offset
JOIN applied_txs t ON (t.job_id, t.generation, t.lsn) = (j.job_id, c.generation, c.lsn)
WHERE j.job_id = 'standby'"""
