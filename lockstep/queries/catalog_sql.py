"""DuckDB reference SQL for the ``catalog`` queries."""

from lockstep.model import TYPE_OIDS

_SUPPORTED_TYPES = ", ".join(f"'{name}:{oid}'" for name, oid in TYPE_OIDS.items())

TABLE_VERDICTS = f"""
SELECT schema_name, table_name, count(*) AS column_count,
       count(*) FILTER (type_name || ':' || type_oid NOT IN ({_SUPPORTED_TYPES})) AS unsupported_count,
       if(count(*) FILTER (is_key) = 1, max(column_name) FILTER (is_key), NULL) AS key_column,
       CASE WHEN schema_name NOT SIMILAR TO '[A-Za-z_][A-Za-z0-9_]*'
                OR table_name NOT SIMILAR TO '[A-Za-z_][A-Za-z0-9_]*' THEN 'bad_name'
            WHEN bool_or(replica_identity <> 'f') THEN 'replica_identity'
            WHEN count(*) FILTER (is_key) = 0 THEN 'no_key'
            WHEN count(*) FILTER (is_key) > 1 THEN 'composite_key'
            WHEN unsupported_count > 0 THEN 'unsupported_type'
            WHEN bool_or(is_key AND type_oid <> 20) THEN 'key_type'
            WHEN bool_or(is_key AND is_nullable) THEN 'nullable_key'
            ELSE 'ok' END AS verdict
FROM catalog_columns WHERE db_side = 'source' GROUP BY schema_name, table_name"""

SCHEMA_FINGERPRINTS = """
SELECT db_side, schema_name, table_name,
       if((schema_name || table_name || arg_min(replica_identity, ordinal) || string_agg(column_name || type_name, ''))
              SIMILAR TO '[A-Za-z0-9_]*',
          left(sha256(printf(
              '{"namespace":"%s","table":"%s","replica_identity":"%s","columns":[%s]}',
              schema_name, table_name, arg_min(replica_identity, ordinal),
              string_agg(printf(
                  '{"ordinal":%d,"name":"%s","type_name":"%s","type_oid":%d,"nullable":%s,"primary_key":%s}',
                  ordinal, column_name, type_name, type_oid, is_nullable, is_key), ',' ORDER BY ordinal))), 16),
          NULL) AS fingerprint
FROM catalog_columns GROUP BY db_side, schema_name, table_name"""

SCHEMA_DIFFERENCES = """
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY db_side, schema_name, table_name ORDER BY ordinal))::INT AS column_no,
           count(DISTINCT db_side) OVER (PARTITION BY schema_name, table_name) = 2 AS paired
    FROM catalog_columns WHERE db_side IN ('source', 'destination'))
SELECT schema_name, table_name, column_no,
       CASE WHEN d.column_name IS NULL THEN 'missing_column'
            WHEN s.column_name IS NULL THEN 'extra_column'
            WHEN s.column_name <> d.column_name THEN 'name'
            WHEN s.type_name <> d.type_name OR s.type_oid <> d.type_oid THEN 'type'
            WHEN s.is_nullable <> d.is_nullable THEN 'nullable'
            WHEN s.is_key <> d.is_key THEN 'key' END AS difference,
       s.column_name AS source_column, d.column_name AS dest_column
FROM (FROM ranked WHERE paired AND db_side = 'source') s
FULL JOIN (FROM ranked WHERE paired AND db_side = 'destination') d USING (schema_name, table_name, column_no)
WHERE difference IS NOT NULL
UNION ALL
SELECT schema_name, table_name, 0, if(db_side = 'source', 'missing_table', 'extra_table'), NULL, NULL
FROM ranked WHERE NOT paired AND column_no = 1"""

KEY_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
       count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
       count({key}) - count(DISTINCT {key}) AS surplus_rows,
       coalesce(max({key}), 0) AS upper_bound, count(*) = count(DISTINCT {key}) AS is_keyed
FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""
    for table, key in (
        ("orders", "o_orderkey"),
        ("lineitem", "l_orderkey"),
        ("events", "event_id"),
    )
)
