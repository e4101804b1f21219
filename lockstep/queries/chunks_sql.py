"""DuckDB SQL equivalents of the ``chunks`` queries."""

from lockstep.model import MIN_KEY
from lockstep.queries.catalog_sql import TABLE_VERDICTS

MIN_KEY_SQL = f"({MIN_KEY})::BIGINT"

_SOURCE_CTE = "source AS (SELECT id, owner, balance_cents FROM account_snapshots WHERE fence = 'validation')"

NEXT_ATTEMPT_SQL = """if(j.attempt SIMILAR TO 'gen:[0-9]{1,9}:attempt:[0-9]{1,9}',
    'gen:' || try_cast(split_part(j.attempt, ':', 2) AS INT)
        || ':attempt:' || (try_cast(split_part(j.attempt, ':', 4) AS INT) + 1), NULL)"""

FRESH_MANIFEST = f"""WITH {_SOURCE_CTE},
pages AS (
    SELECT chunk_no, max(id) AS chunk_max, count(*) AS row_count
    FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 1000 AS chunk_no FROM source) GROUP BY chunk_no
    UNION ALL SELECT 0, 0, 0 WHERE NOT EXISTS (FROM source))
SELECT chunk_no, coalesce(lag(chunk_max) OVER (ORDER BY chunk_no) + 1, {MIN_KEY_SQL}) AS chunk_min, chunk_max, row_count,
       max(chunk_max) OVER () AS upper_bound, 'gen:0:attempt:0' AS attempt, 'pending' AS status
FROM pages
WHERE EXISTS (FROM ({TABLE_VERDICTS}) WHERE schema_name = 'public' AND table_name = 'accounts' AND verdict = 'ok')"""

WIDGETS_IN_RANGE = "SELECT * FROM widgets WHERE id BETWEEN -12 AND 9007199254740993"

UNFINISHED_CHUNK_ROWS = f"""WITH {_SOURCE_CTE}
SELECT job_id, attempt, chunk_min, chunk_max, source.*
FROM sync_jobs JOIN job_chunks USING (job_id, attempt) JOIN source ON id BETWEEN chunk_min AND chunk_max
WHERE active AND discovery_complete AND status <> 'completed' AND id <= upper_bound"""

KEY_PAGES = """
SELECT job_id, page_no, min(id) AS min_id, max(id) AS max_id, count(*) AS row_count
FROM (SELECT job_id, id, (row_number() OVER (PARTITION BY job_id ORDER BY id) - 1) // 1000 AS page_no
      FROM replica_rows JOIN sync_jobs USING (job_id) WHERE id <= upper_bound)
GROUP BY job_id, page_no"""

DISCOVERED_CHUNKS = f"""WITH {_SOURCE_CTE},
jobs AS (FROM sync_jobs WHERE NOT discovery_complete AND (discovery_cursor >= upper_bound) IS NOT TRUE),
pages AS (
    SELECT job_id, max(id) AS chunk_max, count(*) AS row_count
    FROM (SELECT job_id, id, (row_number() OVER (PARTITION BY job_id ORDER BY id) - 1) // 1000 AS page_no
          FROM jobs JOIN source ON id <= upper_bound AND (id <= discovery_cursor) IS NOT TRUE)
    GROUP BY job_id, page_no),
ends AS (
    FROM pages UNION ALL
    SELECT job_id, upper_bound, 0 FROM jobs j
    WHERE NOT EXISTS (FROM pages p WHERE p.job_id = j.job_id AND p.chunk_max = j.upper_bound))
SELECT job_id, attempt,
       coalesce(lag(chunk_max) OVER (PARTITION BY job_id ORDER BY chunk_max) + 1, discovery_cursor + 1, {MIN_KEY_SQL})
           AS chunk_min,
       chunk_max, row_count
FROM ends JOIN jobs USING (job_id)"""

EQUAL_WIDTH_CHUNKS = """
SELECT start::BIGINT AS chunk_min, least(start + 999, highest)::BIGINT AS chunk_max, count(*) AS row_count
FROM (SELECT id - (id::HUGEINT - min(id) OVER ()) % 1000 AS start, max(id) OVER () AS highest FROM widgets)
GROUP BY start, highest"""

COVERAGE_VIOLATIONS = f"""
WITH ranges AS (
    SELECT *, lag(chunk_max::HUGEINT) OVER w AS previous, lead(chunk_max) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT job_id, upper_bound, chunk_min, chunk_max
          FROM sync_jobs LEFT JOIN job_chunks USING (job_id) WHERE discovery_complete)
    WINDOW w AS (PARTITION BY job_id ORDER BY chunk_min, chunk_max))
SELECT job_id, chunk_min, chunk_max, rule
FROM ranges, LATERAL (VALUES
    ('empty', chunk_min IS NULL),
    ('wrong_start', previous IS NULL AND chunk_min <> {MIN_KEY_SQL}),
    ('inverted', chunk_min > chunk_max),
    ('gap', chunk_min > previous + 1),
    ('overlap', chunk_min <= previous),
    ('wrong_end', is_last AND chunk_max <> upper_bound)) rules(rule, broken)
WHERE broken"""

CHUNK_SIZES = f"""WITH {_SOURCE_CTE}
SELECT chunk_min, chunk_max, count(id) AS row_count, coalesce(sum(96 + strlen(owner)), 0)::BIGINT AS size_bytes,
       row_count > 1000000 OR size_bytes > 268435456 AS over_limit
FROM (SELECT DISTINCT chunk_min, chunk_max FROM job_chunks WHERE job_id = 'live')
LEFT JOIN source ON id BETWEEN chunk_min AND chunk_max
GROUP BY chunk_min, chunk_max"""

HALVED_CHUNKS = f"""WITH RECURSIVE {_SOURCE_CTE},
ranges(chunk_min, chunk_max) AS (
    SELECT chunk_min, chunk_max FROM job_chunks WHERE job_id = 'standby' AND chunk_min <= chunk_max
    UNION
    SELECT unnest([chunk_min, middle + 1]), unnest([middle, chunk_max])
    FROM (SELECT chunk_min, chunk_max, (min(id) + (max(id)::HUGEINT - min(id)) // 2)::BIGINT AS middle
          FROM ranges JOIN source ON id BETWEEN chunk_min AND chunk_max
          GROUP BY chunk_min, chunk_max HAVING count(*) > 1 AND sum(96 + strlen(owner)) > 4096))
SELECT chunk_min, chunk_max, count(id) AS row_count, coalesce(sum(96 + strlen(owner)), 0)::BIGINT AS size_bytes
FROM ranges LEFT JOIN source ON id BETWEEN chunk_min AND chunk_max
GROUP BY chunk_min, chunk_max HAVING row_count <= 1 OR size_bytes <= 4096"""

RESTART_MANIFESTS = f"""
WITH redone AS (
    SELECT job_id, {NEXT_ATTEMPT_SQL} AS next_attempt, chunk_min, chunk_max
    FROM sync_jobs j JOIN job_chunks USING (job_id, attempt)
    WHERE active AND status <> 'completed' AND next_attempt IS NOT NULL),
completed AS (
    SELECT job_id, attempt, chunk_min, chunk_max, status FROM job_chunks
    WHERE status = 'completed' AND job_id IN (SELECT job_id FROM redone))
SELECT * FROM completed
UNION ALL SELECT *, 'pending' FROM redone ANTI JOIN completed USING (job_id, chunk_min, chunk_max)"""
