"""DuckDB SQL equivalents of the queries in ``verification``."""

from lockstep.queries.log_sql import APPLIED_CHANGES, DELIVERED_CHANGES
from lockstep.queries.replicas_sql import TABLES_AT_GATES
from lockstep.queries.reports_sql import BACKFILLED_JOBS

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)"
    for name in ("name", "qty", "price", "created", "tags", "data", "active", "note")
)

_WIDGET_DIFF_KINDS = f"""
kinds AS (
    SELECT id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS unequal,
           CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
                WHEN unequal <> '' THEN 'changed' END AS kind
    FROM widgets s FULL JOIN widgets_replica r USING (id))"""

# Classifies the difference between source account ``s`` and replica account ``r``; NULL if they match.
_ACCOUNT_DIFF_KIND = """
CASE WHEN s.id IS NOT NULL AND r.id IS NULL THEN 'missing'
     WHEN s.id IS NULL AND r.id IS NOT NULL THEN 'extra'
     WHEN s.owner IS DISTINCT FROM r.owner OR s.balance_cents IS DISTINCT FROM r.balance_cents THEN 'changed' END"""

_DELTA = """
delta AS (
    SELECT id, count(*) AS change_count, max(log_offset) AS last_offset FROM logged, gates
    WHERE id IS NOT NULL AND log_offset >= validation_gate AND log_offset < promotion_gate GROUP BY id)"""

# CTEs for both replicas at both fences, the ids that differ from the source at each fence,
# and the jobs that can reach both fences.
TABLES_AT_FENCES = f"""{APPLIED_CHANGES}, {_DELTA},
wanted AS (
    SELECT job_id || '@' || fence AS label, job_id, fence,
           if(fence = 'validation', validation_gate, promotion_gate) AS gate
    FROM (VALUES ('live'), ('shadow')) j(job_id), (VALUES ('validation'), ('promotion')) f(fence), gates
    UNION ALL SELECT 'live@end', 'live', NULL, NULL), {TABLES_AT_GATES},
wrong AS (
    SELECT label, id FROM (FROM wanted JOIN account_snapshots USING (fence)) s FULL JOIN tables r USING (label, id)
    WHERE {_ACCOUNT_DIFF_KIND} IS NOT NULL AND (label LIKE '%@validation' OR id IN (SELECT id FROM delta))),
able AS (
    SELECT stops.* FROM stops, gates
    WHERE job_id IN ('live', 'shadow') AND next_offset BETWEEN log_start AND validation_gate
      AND validation_gate <= promotion_gate AND (stop_offset < promotion_gate) IS NOT TRUE)"""

REPLICA_VERIFICATION_RESULT = f"""WITH {_WIDGET_DIFF_KINDS},
found AS (SELECT min(id) AS first_id, arg_min(kind, id) AS first_kind FROM kinds WHERE kind IS NOT NULL)
SELECT (SELECT count(*) FROM widgets) AS source_count, (SELECT count(*) FROM widgets_replica) AS replica_count,
       first_id, first_kind, (SELECT count(*) FROM kinds WHERE first_id IS NULL OR id < first_id) AS equal_rows_before,
       first_id IS NULL AS is_equal
FROM found"""

DIFFERING_WIDGETS = f"""WITH {_WIDGET_DIFF_KINDS}
SELECT id, kind, if(kind = 'changed', unequal, NULL) AS changed_columns FROM kinds WHERE kind IS NOT NULL"""

DRIFT_RANGES = f"""WITH {_WIDGET_DIFF_KINDS}
SELECT min(id) AS min_id, max(id) AS max_id, count(*) FILTER (kind = 'missing') AS missing_count,
       count(*) FILTER (kind = 'extra') AS extra_count, count(*) FILTER (kind = 'changed') AS changed_count
FROM (SELECT *, count(*) FILTER (kind IS NULL) OVER (ORDER BY id) AS stretch FROM kinds)
WHERE kind IS NOT NULL GROUP BY stretch"""

REPAIR_CHANGES = f"""WITH {_WIDGET_DIFF_KINDS}
SELECT if(kind = 'missing', 'insert', 'update') AS op, w.* FROM widgets w JOIN kinds USING (id) WHERE kind IS NOT NULL
UNION ALL
SELECT 'delete', w.* FROM widgets_replica w JOIN kinds USING (id) WHERE kind = 'extra'"""

ROW_COUNTS = """
SELECT *, replica_count - source_count AS difference, difference = 0 AS counts_equal
FROM (SELECT job_id, (SELECT count(*) FROM account_snapshots WHERE fence = 'validation') AS source_count,
             (SELECT count(*) FROM replica_rows r WHERE r.job_id = j.job_id) AS replica_count
      FROM sync_jobs j)"""

DIFFERENCES_AT_BARRIER = f"""WITH RECURSIVE {APPLIED_CHANGES}, {BACKFILLED_JOBS},
wanted AS (
    SELECT job_id AS label, job_id, validation_gate AS gate FROM stops, gates
    WHERE job_id IN ('live', 'shadow') AND active AND job_id IN (FROM backfilled)
      AND next_offset BETWEEN log_start AND validation_gate AND (stop_offset < validation_gate) IS NOT TRUE),
{TABLES_AT_GATES}
SELECT label AS job_id, id, {_ACCOUNT_DIFF_KIND} AS kind, s.owner AS source_owner, s.balance_cents AS source_balance,
       r.owner AS replica_owner, r.balance_cents AS replica_balance
FROM (FROM wanted JOIN account_snapshots ON fence = 'validation') s FULL JOIN tables r USING (label, id)
WHERE kind IS NOT NULL"""

MISMATCH_CAUSES = f"""WITH RECURSIVE {APPLIED_CHANGES},
pending AS (
    SELECT id, count(*) AS n FROM applied, gates WHERE reader = 'live' AND log_offset < validation_gate GROUP BY id),
found AS (
    SELECT id, {_ACCOUNT_DIFF_KIND} AS kind
    FROM (FROM account_snapshots WHERE fence = 'validation') s
    FULL JOIN (FROM replica_rows WHERE job_id = 'live') r USING (id))
SELECT id, kind, coalesce(n, 0) AS pending_changes, if(n > 0, 'lag', 'drift') AS cause
FROM found LEFT JOIN pending USING (id) WHERE kind IS NOT NULL"""

KEYS_BETWEEN_FENCES = (
    f"WITH RECURSIVE {DELIVERED_CHANGES}, {_DELTA} SELECT * FROM delta"
)

RECHECKED_KEYS = f"""WITH RECURSIVE {DELIVERED_CHANGES}, {_DELTA}
SELECT d.id, coalesce({_ACCOUNT_DIFF_KIND}, 'equal') AS status,
       s.balance_cents AS source_balance, r.balance_cents AS replica_balance
FROM delta d
LEFT JOIN account_snapshots s ON s.id = d.id AND s.fence = 'promotion'
LEFT JOIN replica_rows r ON r.id = d.id AND r.job_id = 'shadow'"""

REPLICA_DISAGREEMENTS = f"""WITH RECURSIVE {APPLIED_CHANGES},
wanted AS (SELECT job_id AS label, *, max(next_offset) OVER () AS gate FROM stops WHERE job_id IN ('live', 'shadow')),
{TABLES_AT_GATES}
SELECT id, CASE WHEN r.id IS NULL THEN 'live_only' WHEN s.id IS NULL THEN 'shadow_only' ELSE 'changed' END AS kind,
       s.balance_cents AS live_balance, r.balance_cents AS shadow_balance, (SELECT max(gate) FROM wanted) AS gate
FROM (FROM tables WHERE label = 'live') s FULL JOIN (FROM tables WHERE label = 'shadow') r USING (id)
WHERE {_ACCOUNT_DIFF_KIND} IS NOT NULL
  AND (SELECT count(*) FROM wanted, gates WHERE next_offset >= log_start AND (stop_offset < gate) IS NOT TRUE) = 2"""

PROMOTION_OUTCOMES = f"""WITH RECURSIVE {TABLES_AT_FENCES}, {BACKFILLED_JOBS},
counts AS (
    SELECT job_id AS candidate, (SELECT count(*) FROM wrong WHERE label = job_id || '@validation') AS full_diffs,
           (SELECT count(*) FROM delta) AS delta_keys,
           (SELECT count(*) FROM wrong WHERE label = job_id || '@promotion') AS delta_diffs
    FROM able WHERE active AND job_id IN (FROM backfilled)
    QUALIFY count(*) OVER (PARTITION BY system_id, generation, schema_id) = 2)
SELECT candidate, validation_gate, promotion_gate, full_diffs, delta_keys, delta_diffs,
       CASE WHEN full_diffs IS NULL THEN 'not_ready' WHEN full_diffs > 0 THEN 'full_mismatch'
            WHEN delta_keys > 100000 THEN 'too_many_keys' WHEN delta_diffs > 0 THEN 'delta_mismatch'
            ELSE 'promoted' END AS outcome
FROM (VALUES ('live'), ('shadow')) c(candidate) LEFT JOIN counts USING (candidate), gates"""

RESYNCED_TABLES = f"""WITH RECURSIVE {TABLES_AT_FENCES},
later AS (
    SELECT applied.* FROM applied, gates WHERE reader = 'live' AND id IS NOT NULL AND log_offset >= promotion_gate
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, seq DESC) = 1),
outcomes AS (
    SELECT false AS swapped, 'public' AS role, id, owner, balance_cents FROM tables WHERE label = 'live@end'
    UNION ALL SELECT true, 'retired', id, owner, balance_cents FROM tables WHERE label = 'live@promotion'
    UNION ALL SELECT true, 'public', id, owner, balance_cents FROM later WHERE op <> 'delete'
    UNION ALL
    SELECT true, 'public', id, owner, balance_cents FROM tables ANTI JOIN later USING (id)
    WHERE label = 'shadow@promotion')
SELECT role, id, owner, balance_cents FROM outcomes
WHERE (SELECT count(*) FROM able) = 2 AND swapped = (SELECT count(*) = 0 FROM wrong WHERE label LIKE 'shadow@%')"""

PHASED_PROMOTION = f"""WITH RECURSIVE {TABLES_AT_FENCES}, {BACKFILLED_JOBS},
fit AS (
    FROM able WHERE active AND job_id IN (FROM backfilled)
    QUALIFY count(*) OVER (PARTITION BY system_id, generation, schema_id) = 2),
listed_keys AS (
    SELECT 'validation' AS phase, id FROM wrong WHERE label = 'shadow@validation'
    UNION ALL
    SELECT 'promotion', id FROM delta WHERE NOT EXISTS (FROM wrong WHERE label = 'shadow@validation')),
compared AS (
    SELECT phase, k.id, coalesce({_ACCOUNT_DIFF_KIND}, 'equal') AS status, r.owner, r.balance_cents
    FROM listed_keys k
    LEFT JOIN account_snapshots s ON s.id = k.id AND s.fence = phase
    LEFT JOIN tables r ON r.id = k.id AND r.label = 'shadow@' || phase
    WHERE EXISTS (FROM fit))
SELECT *, bool_and(status = 'equal') OVER () AND count(*) OVER () <= 100000 AS promoted FROM compared"""

STORED_PAIR_COUNTS = f"""
WITH pairs AS (FROM (SELECT DISTINCT job_id FROM replica_rows), (SELECT DISTINCT fence FROM account_snapshots)),
kinds AS (
    SELECT job_id, fence, id, {_ACCOUNT_DIFF_KIND} AS kind
    FROM (FROM pairs JOIN account_snapshots USING (fence)) s
    FULL JOIN (FROM pairs JOIN replica_rows USING (job_id)) r USING (job_id, fence, id))
SELECT job_id, fence, count(*) FILTER (kind IS NULL) AS equal_count,
       count(*) FILTER (kind = 'missing') AS missing_count, count(*) FILTER (kind = 'extra') AS extra_count,
       count(*) FILTER (kind = 'changed') AS changed_count, min(id) FILTER (kind IS NOT NULL) AS first_id
FROM kinds GROUP BY job_id, fence"""

PATCHED_RANGES = f"""WITH {_WIDGET_DIFF_KINDS},
pages AS (
    SELECT max(id) AS last_id
    FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // ((count(*) OVER () + 63) // 64) AS page
          FROM widgets_replica)
    GROUP BY page QUALIFY page < max(page) OVER ()),
placed AS (SELECT id, kind, (SELECT count(*) FROM pages WHERE last_id < id)::INT AS range_no FROM kinds),
flagged AS (SELECT id, range_no, count(kind) OVER (PARTITION BY range_no) > 0 AS rewritten FROM placed)
SELECT * FROM widgets JOIN flagged USING (id)"""
