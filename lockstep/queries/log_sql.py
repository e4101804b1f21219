"""DuckDB SQL equivalents of the ``log`` queries, plus CTEs shared with other modules."""

_SOURCE_SCHEMA = '{"Generation": "VARCHAR", "SystemID": "VARCHAR", "XID": "BIGINT", "LSN": "VARCHAR"}'
_ENVELOPE_SCHEMA = f"""{{
    "Version": "BIGINT", "Source": {_SOURCE_SCHEMA}, "SchemaID": "VARCHAR", "FragmentIndex": "BIGINT", "Final": "BOOLEAN",
    "Count": "BIGINT", "TotalCount": "BIGINT",
    "Changes": [{{
        "Op": "VARCHAR", "SchemaID": "VARCHAR", "Source": {_SOURCE_SCHEMA},
        "Row": {{"Values": [{{"Kind": "BIGINT", "Int": "BIGINT", "Text": "VARCHAR"}}]}},
        "Marker": {{"ID": "VARCHAR", "Kind": "VARCHAR", "JobID": "VARCHAR", "Attempt": "VARCHAR",
                   "ChunkMin": "BIGINT", "ChunkMax": "BIGINT"}}}}]}}"""

# CTEs that find records in which a known field has the wrong JSON type.
_TYPE_CHECK_CTES = r"""
documents AS (
    SELECT log_offset, strlen(record_value) AS bytes, if(json_valid(record_value), record_value, 'null')::JSON AS doc
    FROM log_records),
nodes AS (
    SELECT log_offset, regexp_replace(n.fullkey, '\[\d+\]', '#', 'g')[2:] AS place, n.type, n.atom
    FROM documents, json_tree(doc) n WHERE n.type <> 'NULL'),
mistyped AS (
    SELECT log_offset FROM nodes WHERE CASE
        WHEN place SIMILAR TO '(\.Changes#)?(\.SchemaID|\.Source\.(Generation|SystemID|LSN))'
            OR place SIMILAR TO '\.Changes#\.(Op|Row\.Values#\.Text|Marker\.(ID|Kind|JobID|Attempt))'
            THEN type <> 'VARCHAR'
        WHEN place SIMILAR TO '\.(Version|FragmentIndex|Count|TotalCount)|(\.Changes#)?\.Source\.XID'
            OR place SIMILAR TO '\.Changes#\.(Row\.Values#\.(Kind|Int)|Marker\.Chunk(Min|Max))'
            THEN type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(atom::VARCHAR AS BIGINT) IS NULL
        WHEN place = '.Final' THEN type <> 'BOOLEAN'
        WHEN place IN ('.Changes', '.Changes#.Row.Values') THEN type <> 'ARRAY'
        WHEN place SIMILAR TO '\.Source|\.Changes#(\.Source|\.Marker|\.Row(\.Values#)?)?' THEN type <> 'OBJECT' END)"""

_ENVELOPE_CTES = f"""{_TYPE_CHECK_CTES},
parsed AS (SELECT log_offset, bytes, json_type(doc) AS root, from_json(doc, '{_ENVELOPE_SCHEMA}') AS e FROM documents),
headers AS (
    SELECT *, coalesce(e.Version, 0) AS version, coalesce(e.Source.SystemID, '') AS system_id,
           coalesce(e.Source.Generation, '') AS generation, coalesce(e.Source.LSN, '') AS lsn,
           coalesce(e.Source.XID, 0) AS xid, if(version = 1, 0, coalesce(e.FragmentIndex, 0)) AS fragment_index,
           version = 1 OR coalesce(e.Final, false) AS is_final, coalesce(e.Count, 0) AS change_count,
           if(version = 1, change_count, coalesce(e.TotalCount, 0)) AS total_count, coalesce(e.Changes, []) AS items
    FROM parsed),
envelopes AS MATERIALIZED (
    SELECT *, CASE
        WHEN bytes > 1048576 THEN 'too_large'
        WHEN root <> 'OBJECT' OR log_offset IN (FROM mistyped) THEN 'malformed'
        WHEN version NOT IN (1, 2) THEN 'version'
        WHEN system_id = '' OR generation = '' OR lsn = '' THEN 'identity'
        WHEN change_count < 1 OR change_count <> len(items) THEN 'count'
        WHEN fragment_index < 0 OR total_count < change_count THEN 'fragment'
        WHEN len([c FOR c IN items IF coalesce(c.Source.SystemID, '') <> system_id OR coalesce(c.Source.XID, 0) <> xid
            OR coalesce(c.Source.Generation, '') <> generation OR coalesce(c.Source.LSN, '') <> lsn]) > 0
            THEN 'change_source'
        WHEN len([c FOR c IN items IF c.Row IS NULL AND c.Marker IS NULL]) > 0 THEN 'no_payload'
        WHEN len([c FOR c IN items IF c.SchemaID <> '' AND e.SchemaID <> '' AND c.SchemaID <> e.SchemaID]) > 0
            THEN 'schema_mix'
        ELSE 'ok' END AS verdict
    FROM headers)"""

# Traverses fragment sequences one record at a time. Requires WITH RECURSIVE.
DELIVERED_CHANGES = f"""{_ENVELOPE_CTES},
valid AS (SELECT * FROM envelopes WHERE verdict = 'ok'),
walk(log_offset, first_offset, first_seq) AS (
    SELECT log_offset, log_offset, 0::BIGINT FROM valid WHERE fragment_index = 0
    UNION ALL
    SELECT b.log_offset, w.first_offset, w.first_seq + a.change_count
    FROM walk w JOIN valid a USING (log_offset) JOIN valid b ON b.log_offset = a.log_offset + 1
    WHERE NOT a.is_final AND b.fragment_index = a.fragment_index + 1 AND b.total_count = a.total_count
      AND (b.system_id, b.generation, b.lsn, b.xid) = (a.system_id, a.generation, a.lsn, a.xid)),
run_ends AS (
    SELECT * FROM walk JOIN valid USING (log_offset)
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY first_offset)),
deliveries AS (
    SELECT log_offset AS final_offset, first_offset, system_id, generation, lsn, xid,
           (fragment_index + 1)::INT AS fragment_count, total_count AS change_count
    FROM run_ends WHERE is_final AND first_seq + run_ends.change_count = total_count),
neighbours AS (SELECT log_offset, lead(log_offset) OVER (ORDER BY log_offset) AS next_record FROM log_records),
findings AS (
    SELECT log_offset, 'orphan' AS finding FROM valid ANTI JOIN walk USING (log_offset)
    UNION ALL
    SELECT log_offset, 'wrong_total' FROM run_ends WHERE is_final AND first_seq + change_count <> total_count
    UNION ALL
    SELECT log_offset, if(next_record IS NULL, 'pending', 'abandoned')
    FROM run_ends JOIN neighbours USING (log_offset) WHERE NOT is_final
    UNION ALL
    SELECT v.log_offset, 'interrupted'
    FROM run_ends r JOIN neighbours n USING (log_offset) JOIN valid v ON v.log_offset = n.next_record
    WHERE NOT r.is_final AND v.version = 1),
listed AS (
    SELECT d.final_offset, d.change_count, d.system_id, d.generation, d.lsn, unnest(v.items) AS c,
           w.first_seq + generate_subscripts(v.items, 1) - 1 AS seq
    FROM deliveries d JOIN walk w USING (first_offset) JOIN valid v ON v.log_offset = w.log_offset),
logged AS MATERIALIZED (
    SELECT final_offset AS log_offset, seq::INT AS seq, change_count, system_id, generation, lsn,
           coalesce(c.Op, '') AS op, c.Row IS NOT NULL AS has_row, coalesce(c.SchemaID, '') AS schema_id,
           [coalesce(v.Kind, 0) FOR v IN coalesce(c.Row.Values, [])] AS kinds,
           if(kinds[1] = 1, coalesce(c.Row.Values[1].Int, 0), NULL) AS id,
           if(kinds[2] = 2, coalesce(c.Row.Values[2].Text, ''), NULL) AS owner,
           if(kinds[3] = 1, coalesce(c.Row.Values[3].Int, 0), NULL) AS balance_cents,
           if(c.Marker IS NULL, NULL, coalesce(c.Marker.ID, '')) AS marker_id,
           if(c.Marker IS NULL, NULL, coalesce(c.Marker.Kind, '')) AS marker_kind,
           coalesce(c.Marker.JobID, '') AS job_id, coalesce(c.Marker.Attempt, '') AS attempt,
           coalesce(c.Marker.ChunkMin, 0) AS chunk_min, coalesce(c.Marker.ChunkMax, 0) AS chunk_max,
           has_row AND (op NOT IN ('insert', 'update', 'delete') OR kinds <> [1, 2, 1]) AS unsound
    FROM listed),
gates AS (
    SELECT (SELECT coalesce(min(log_offset), 0) FROM log_records) AS log_start,
           min(log_offset + 1) FILTER (starts_with(attempt, 'validation')) AS validation_gate,
           min(log_offset + 1) FILTER (starts_with(attempt, 'promotion')) AS promotion_gate
    FROM logged WHERE marker_kind = 'barrier')"""

# The changes that each job in ``readers`` (same schema as sync_jobs) reads before its first fault.
READ_CHANGES = """
faults AS (
    SELECT r.job_id, f.log_offset FROM readers r JOIN (
        SELECT log_offset FROM envelopes WHERE verdict <> 'ok'
        UNION ALL SELECT log_offset FROM findings WHERE finding NOT IN ('pending', 'abandoned')
    ) f ON f.log_offset >= r.next_offset
    UNION ALL
    SELECT r.job_id, c.log_offset FROM readers r JOIN logged c ON c.log_offset >= r.next_offset
    WHERE c.unsound OR c.system_id <> r.system_id OR c.generation <> r.generation
       OR c.has_row AND c.schema_id <> r.schema_id),
stops AS (SELECT *, (SELECT min(log_offset) FROM faults f WHERE f.job_id = r.job_id) AS stop_offset FROM readers r),
read AS (
    SELECT s.job_id AS reader, c.*,
           c.log_offset > min(c.log_offset) OVER (PARTITION BY s.job_id, c.generation, c.lsn) AS is_replay
    FROM stops s JOIN logged c ON c.log_offset >= s.next_offset AND (c.log_offset >= s.stop_offset) IS NOT TRUE)"""

# The changes that each stored job applies: those it reads, excluding replays and transactions already in its ledger.
APPLIED_CHANGES = f"""{DELIVERED_CHANGES},
readers AS (FROM sync_jobs), {READ_CHANGES},
applied AS MATERIALIZED (
    SELECT * FROM read c WHERE NOT is_replay AND NOT EXISTS (
        FROM applied_txs t WHERE t.job_id = c.reader AND t.generation = c.generation AND t.lsn = c.lsn))"""

LOG_BATCHES = """
SELECT batch_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*)::INT AS record_count,
       coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes
FROM (SELECT r.*, (row_number() OVER (ORDER BY log_offset) - 1) // 100 AS batch_no
      FROM log_records r JOIN sync_jobs j ON j.job_id = 'reload' AND r.log_offset >= j.next_offset
      WHERE j.next_offset >= (SELECT min(log_offset) FROM log_records))
GROUP BY batch_no"""

# Selects all record columns except the value, because the exact JSON serialization is unspecified.
REPUBLISHED_HEADERS = """
WITH RECURSIVE transactions AS (
    SELECT log_offset, generation, lsn, xid, count(*)::INT AS total_count,
           list(400 + 6 * strlen(concat(generation, lsn, op, owner, marker_id, marker_kind, job_id, attempt))
                ORDER BY seq) AS sizes
    FROM (SELECT DISTINCT * FROM account_changes
          WHERE marker_kind IS NOT NULL OR id IS NOT NULL AND op IN ('insert', 'update', 'delete'))
    GROUP BY log_offset, generation, lsn, xid),
placed AS (
    SELECT *, 1 AS place, 0 AS fragment_index, 1 AS held, sizes[1]::BIGINT AS used FROM transactions
    UNION ALL
    SELECT log_offset, generation, lsn, xid, total_count, sizes, place + 1, fragment_index + is_full::INT,
           if(is_full, 0, held) + 1, if(is_full, 0, used) + sizes[place + 1]
    FROM (SELECT *, held = 1000 OR used + sizes[place + 1] > 921600 AS is_full FROM placed WHERE place < total_count))
SELECT row_number() OVER (ORDER BY log_offset, generation, lsn, xid, fragment_index) - 1 AS new_offset,
       'source-1:' || generation || ':' || lsn AS record_key, fragment_index, count(*)::INT AS change_count,
       total_count, max(place) = total_count AS is_final
FROM placed GROUP BY log_offset, generation, lsn, xid, fragment_index, total_count"""

ENVELOPE_VERDICTS = f"""WITH {_ENVELOPE_CTES}
SELECT a.log_offset, a.verdict, b.version::INT AS version, b.system_id, b.generation, b.lsn, b.xid,
       b.fragment_index, b.is_final, b.change_count, b.total_count
FROM envelopes a LEFT JOIN (FROM envelopes WHERE verdict = 'ok') b USING (log_offset)"""

DELIVERIES = f"WITH RECURSIVE {DELIVERED_CHANGES} SELECT * FROM deliveries"

FRAGMENT_FINDINGS = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT log_offset, finding, lsn, fragment_index, finding IN ('orphan', 'wrong_total', 'interrupted') AS is_fault
FROM findings JOIN valid USING (log_offset)"""

EXPLODED_CHANGES = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT log_offset, seq, generation, lsn, op, id, owner, balance_cents, marker_id, marker_kind FROM logged"""

INVALID_ROWS = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT log_offset, seq, lsn,
       CASE WHEN op NOT IN ('insert', 'update', 'delete') THEN 'operation'
            WHEN len(kinds) <> 3 THEN 'width'
            WHEN kinds[1] = 0 THEN 'null_key'
            WHEN kinds[1] <> 1 THEN 'key_type'
            WHEN 0 IN (kinds[2], kinds[3]) THEN 'null_value'
            ELSE 'cell_kind' END AS rule
FROM logged WHERE unsound"""

MISMATCHED_DELIVERIES = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT log_offset, lsn, change_count,
       CASE WHEN c.generation <> j.generation THEN 'generation'
            WHEN c.system_id <> j.system_id THEN 'system' ELSE 'schema' END AS rule,
       CASE rule WHEN 'generation' THEN c.generation WHEN 'system' THEN c.system_id ELSE c.schema_id END AS found
FROM logged c JOIN sync_jobs j ON j.job_id = 'live'
WHERE c.generation <> j.generation OR c.system_id <> j.system_id OR has_row AND c.schema_id <> j.schema_id
QUALIFY seq = min(seq) OVER (PARTITION BY log_offset)"""

BARRIER_OFFSETS = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT marker_id, log_offset + 1 AS gate, job_id, attempt, lsn,
       count(DISTINCT log_offset) OVER (PARTITION BY marker_id) AS deliveries
FROM logged WHERE marker_kind = 'barrier'
QUALIFY row_number() OVER (PARTITION BY marker_id ORDER BY log_offset, seq) = 1"""

DELIVERIES_PER_JOB = f"""WITH RECURSIVE {DELIVERED_CHANGES}
SELECT job_id, final_offset, first_offset, lsn, change_count
FROM gates, sync_jobs j JOIN deliveries ON final_offset >= j.next_offset
WHERE j.active AND j.next_offset >= log_start AND (final_offset >= promotion_gate) IS NOT TRUE"""

RETAINED_RECORDS = f"""WITH RECURSIVE {DELIVERED_CHANGES},
holding AS (SELECT next_offset FROM sync_jobs, gates WHERE active AND next_offset >= log_start),
cut AS (SELECT max(first_offset) AS cut FROM deliveries WHERE final_offset < (SELECT min(next_offset) FROM holding))
SELECT log_offset, record_key, appended_at, strlen(record_value) AS value_bytes,
       (SELECT count(*) FROM holding WHERE next_offset <= log_offset) AS waiting_jobs
FROM log_records, cut WHERE (log_offset < cut) IS NOT TRUE"""
