"""DuckDB reference SQL for the ``capture`` queries."""

# Join each message to the previous and next transaction boundary; ``framed`` contains the committed rows.
_FRAMING_CTES = """
boundaries AS (SELECT msg_no, msg_type, xid, commit_lsn FROM wal_messages WHERE msg_type IN ('begin', 'commit')),
placed AS (
    SELECT m.msg_no, m.msg_type, m.commit_lsn, m.msg_type IN ('insert', 'update', 'delete') AS is_row,
           p.msg_no AS previous_no, coalesce(p.msg_type = 'begin', false) AS inside, p.xid,
           n.msg_no AS next_no, n.msg_type AS next_type, n.commit_lsn AS next_lsn
    FROM wal_messages m
    ASOF LEFT JOIN boundaries p ON m.msg_no > p.msg_no
    ASOF LEFT JOIN boundaries n ON m.msg_no < n.msg_no),
framed AS (
    SELECT msg_no, previous_no AS begin_no, next_no AS commit_no, xid, next_lsn AS commit_lsn,
           (row_number() OVER (PARTITION BY next_no ORDER BY msg_no) - 1)::INT AS seq,
           (count(*) OVER (PARTITION BY next_no))::INT AS total_count
    FROM placed WHERE is_row AND inside AND next_type = 'commit'),
misframed AS (
    SELECT msg_no,
           CASE WHEN msg_type = 'begin' AND inside THEN 'nested_begin'
                WHEN msg_type = 'commit' AND NOT inside THEN 'stray_commit'
                WHEN msg_type = 'commit' AND coalesce(commit_lsn, '') = '' THEN 'no_lsn'
                WHEN is_row AND NOT inside THEN 'stray_row' END AS rule,
           previous_no
    FROM placed WHERE rule IS NOT NULL)"""

# Decode each row message with its relation metadata, row image and first failed validation rule.
_DECODING_CTES = """
layouts(table_name, names, oids) AS (VALUES
    ('widgets', ['id', 'name', 'qty', 'price', 'created', 'tags', 'data', 'active', 'note'],
     [20, 25, 23, 1700, 1184, 3802, 17, 16, 1043]),
    ('sync_marker', ['id', 'job_id', 'attempt', 'kind', 'chunk_min_id', 'chunk_max_id', 'created_at'],
     [25, 25, 25, 25, 20, 20, 1184])),
relations AS (
    SELECT msg_no, relation_id, relation.schema_name, relation.table_name, l.oids,
           len(relation.cols)::INT AS column_count,
           CASE WHEN relation.schema_name IS DISTINCT FROM 'public' THEN 'schema'
                WHEN l.table_name IS NULL THEN 'table'
                WHEN l.table_name = 'widgets' AND relation.replica_identity IS DISTINCT FROM 'f'
                    THEN 'replica_identity'
                WHEN len(relation.cols) IS DISTINCT FROM len(l.names) THEN 'column_count'
                WHEN [c.name FOR c IN relation.cols] IS DISTINCT FROM l.names THEN 'column_name'
                WHEN [c.type_oid FOR c IN relation.cols] IS DISTINCT FROM l.oids THEN 'column_type'
                WHEN relation.cols[1].is_key IS NOT TRUE THEN 'key_flag'
                ELSE 'ok' END AS verdict
    FROM wal_messages m LEFT JOIN layouts l ON l.table_name = m.relation.table_name
    WHERE msg_type = 'relation'),
images AS (
    SELECT msg_no, msg_type, relation_id, old_kind, old_cells,
           CASE WHEN msg_type = 'delete' THEN old_cells
                WHEN msg_type = 'update' AND old_kind = 'O' AND len(old_cells) = len(new_cells)
                    THEN list_transform(new_cells, lambda c, i: if(c.tag = 'u', old_cells[i], c))
                ELSE new_cells END AS image,
           [if(c.tag = 't', c.text, NULL) FOR c IN image] AS texts,
           coalesce(list_sum([strlen(c.text) FOR c IN image]), 0)::BIGINT AS bytes
    FROM wal_messages WHERE msg_type IN ('insert', 'update', 'delete')),
decoded AS (
    SELECT i.*, r.msg_no AS described_at, r.schema_name, r.table_name, r.column_count,
           CASE WHEN r.verdict IS DISTINCT FROM 'ok' THEN 'no_relation'
                WHEN r.table_name = 'widgets' AND msg_type <> 'insert' AND old_kind = 'K' THEN 'key_only'
                WHEN image IS NULL OR (len(image) <> r.column_count
                    AND NOT (r.table_name = 'sync_marker' AND msg_type = 'delete' AND len(image) = 1)) THEN 'width'
                WHEN len([c FOR c IN image IF (c.tag = 'n' OR c.tag = 't' AND c.text IS NOT NULL) IS NOT TRUE]) > 0
                    THEN 'cell'
                WHEN len(list_filter(texts, lambda t, n: t IS NOT NULL AND r.oids[n] IN (20, 23)
                    AND NOT (regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL))) > 0
                    THEN 'integer'
                WHEN r.table_name = 'widgets' AND msg_type = 'update' AND old_cells IS NOT NULL
                    AND old_cells[1].text IS DISTINCT FROM image[1].text THEN 'key_change'
                WHEN r.table_name = 'sync_marker'
                    AND len([t FOR t IN texts[1:if(msg_type = 'delete', 1, 6)] IF t IS NULL]) > 0 THEN 'marker_field'
                WHEN bytes > 921600 THEN 'oversized' END AS rule
    FROM images i ASOF LEFT JOIN relations r ON i.relation_id = r.relation_id AND i.msg_no > r.msg_no)"""

# The row messages of the transactions that commit before the first fault.
PUBLISHED_MESSAGES = f"""{_FRAMING_CTES}, {_DECODING_CTES},
unrepresentable AS (
    SELECT msg_no, msg_type, coalesce(rule, 'too_many_rows') AS rule
    FROM decoded LEFT JOIN framed USING (msg_no) WHERE decoded.rule IS NOT NULL OR seq >= 1000000
    UNION ALL
    SELECT msg_no, msg_type, 'unsupported' FROM wal_messages
    WHERE msg_type NOT IN ('begin', 'commit', 'relation', 'insert', 'update', 'delete')),
message_faults AS (
    SELECT msg_no FROM misframed UNION ALL SELECT msg_no FROM unrepresentable
    UNION ALL SELECT msg_no FROM relations WHERE verdict <> 'ok'),
published AS (
    SELECT * FROM framed JOIN decoded USING (msg_no)
    WHERE (commit_no >= (SELECT min(msg_no) FROM message_faults)) IS NOT TRUE)"""

# Cast nine-column row images to typed columns. Non-canonical text becomes null.
_TYPED_CTE = r"""
typed AS (
    SELECT msg_no, image,
           if(regexp_full_match(texts[1], '[+-]?[0-9]+'), try_cast(texts[1] AS BIGINT), NULL) AS id,
           texts[2] AS name,
           if(regexp_full_match(texts[3], '[+-]?[0-9]+'), try_cast(texts[3] AS INT), NULL) AS qty,
           if(regexp_full_match(texts[4], '-?\d{1,10}\.\d\d'), try_cast(texts[4] AS DECIMAL(12, 2)), NULL) AS price,
           if(regexp_full_match(texts[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\+00')
                  AND try_cast(texts[5][1:19] AS TIMESTAMP)::VARCHAR = texts[5][1:19],
              try_cast(texts[5] AS TIMESTAMPTZ), NULL) AS created,
           texts[6] AS tags,
           unhex(if(regexp_full_match(texts[7], '\\x([0-9a-f]{2})*'), texts[7][3:], NULL)) AS data,
           CASE WHEN texts[8] IN ('t', 'true') THEN true WHEN texts[8] IN ('f', 'false') THEN false END AS active,
           texts[9] AS note,
           array_to_string(list_filter(
               ['id', 'name', 'qty', 'price', 'created', 'tags', 'data', 'active', 'note'],
               lambda c, n: image[n].tag IS DISTINCT FROM 'n' AND [
                   id IS NULL, name IS NULL, qty IS NULL, price IS NULL, created IS NULL,
                   tags IS NULL, data IS NULL, active IS NULL, note IS NULL][n]), ',') AS bad_columns
    FROM images WHERE len(image) = 9)"""

FRAMED_ROWS = f"WITH {_FRAMING_CTES} SELECT * FROM framed"

FRAMING_VIOLATIONS = f"WITH {_FRAMING_CTES} SELECT * FROM misframed"

RELATION_VERDICTS = f"WITH {_DECODING_CTES} SELECT msg_no, relation_id, table_name, verdict FROM relations"

ROW_DESCRIPTIONS = f"""WITH {_DECODING_CTES}
SELECT msg_no, relation_id, described_at, schema_name, table_name, column_count FROM decoded"""

NAMED_CELLS = f"""WITH {_DECODING_CTES}
SELECT msg_no, msg_type AS op, texts[1]::BIGINT AS id, texts[2] AS name, texts[3]::BIGINT AS qty, texts[4] AS price,
       texts[5] AS created, texts[6] AS tags, texts[7] AS data, texts[8] AS active, texts[9] AS note
FROM decoded WHERE rule IS NULL AND table_name = 'widgets'"""

FILLED_CELLS = """
SELECT msg_no, n::INT AS cell_no,
       (old_kind = 'O' AND len(old_cells) = len(new_cells)
           AND (old_cells[n].tag = 'n' OR old_cells[n].tag = 't' AND old_cells[n].text IS NOT NULL)) IS TRUE AS filled,
       if(filled AND old_cells[n].tag = 't', old_cells[n].text, NULL) AS cell_text
FROM (SELECT *, generate_subscripts(new_cells, 1) AS n FROM wal_messages WHERE msg_type = 'update')
WHERE new_cells[n].tag = 'u'"""

UNREPRESENTABLE_MESSAGES = f"WITH {PUBLISHED_MESSAGES} SELECT * FROM unrepresentable"

COMMITTED_MARKERS = f"""WITH {_FRAMING_CTES}, {_DECODING_CTES}
SELECT msg_no, commit_lsn, msg_type AS op, kept[1] AS marker_id, kept[2] AS job_id, kept[3] AS attempt,
       kept[4] AS kind, kept[5]::BIGINT AS chunk_min, kept[6]::BIGINT AS chunk_max
FROM (SELECT *, if(msg_type = 'delete', texts[1:1], texts) AS kept FROM decoded) JOIN framed USING (msg_no)
WHERE rule IS NULL AND table_name = 'sync_marker'"""

GREEDY_FRAGMENTS = f"""WITH RECURSIVE {_FRAMING_CTES}, {_DECODING_CTES},
laid_out AS (
    SELECT commit_no, seq, total_count, sum(600 + bytes) OVER (PARTITION BY commit_no ORDER BY seq) AS end_byte
    FROM framed JOIN images USING (msg_no)
    QUALIFY max(600 + bytes) OVER (PARTITION BY commit_no) <= 921600),
cuts(commit_no, total_count, fragment_index, first_seq, last_seq, start_byte, end_byte) AS (
    SELECT DISTINCT commit_no, total_count, -1, 0, 0, 0::HUGEINT, 0::HUGEINT FROM laid_out
    UNION ALL
    SELECT c.commit_no, c.total_count, c.fragment_index + 1, min(seq), max(seq), c.end_byte, max(l.end_byte)
    FROM cuts c JOIN laid_out l
      ON l.commit_no = c.commit_no AND l.end_byte > c.end_byte AND l.end_byte <= c.end_byte + 921600
    GROUP BY c.commit_no, c.total_count, c.fragment_index, c.end_byte)
SELECT commit_no, fragment_index, first_seq, last_seq - first_seq + 1 AS change_count,
       (end_byte - start_byte)::BIGINT AS size_bytes, total_count, last_seq + 1 = total_count AS is_final
FROM cuts WHERE fragment_index >= 0"""

TYPED_CELLS = f"WITH {_DECODING_CTES}, {_TYPED_CTE} SELECT * EXCLUDE (image) FROM typed"

# Record boundaries are unspecified, so this returns every column of the captured log except the offset.
CAPTURED_CHANGES = f"""WITH {PUBLISHED_MESSAGES}
SELECT dense_rank() OVER (ORDER BY commit_no) - 1 AS tx_no, seq, commit_lsn AS lsn, coalesce(xid, 0) AS xid,
       msg_type AS op,
       if(table_name = 'widgets',
          list_transform(texts, lambda t, n: if(n IN (1, 3), try_cast(t AS BIGINT)::VARCHAR, t)), NULL) AS cells,
       if(table_name = 'widgets', NULL, texts[1]) AS marker_id
FROM published"""

# The formatting of the JSON payload is unspecified, so this returns only the text columns.
CANONICAL_WIDGETS = r"""
SELECT id, name, qty::VARCHAR AS qty, price::VARCHAR AS price,
       make_timestamp(epoch_us(created))::VARCHAR || '+00' AS created,
       tags, '\x' || lower(hex(data)) AS data, active::VARCHAR AS active, note
FROM widgets"""

_LAST_WRITES = f"""{PUBLISHED_MESSAGES}, {_TYPED_CTE},
kept AS (SELECT * FROM published QUALIFY commit_no = min(commit_no) OVER (PARTITION BY commit_lsn)),
writes AS (SELECT commit_no, msg_type, typed.* FROM kept JOIN typed USING (msg_no) WHERE table_name = 'widgets'),
last_writes AS (
    SELECT * FROM writes
    WHERE (commit_no >= (SELECT min(commit_no) FROM writes WHERE id IS NULL OR name IS NULL OR bad_columns <> ''))
        IS NOT TRUE
    QUALIFY msg_no = max(msg_no) OVER (PARTITION BY id))"""

REPLICATED_WIDGETS = f"""WITH {_LAST_WRITES}
SELECT * FROM widgets ANTI JOIN last_writes USING (id)
UNION ALL
SELECT id, name, qty, price, created, tags, data, active, note FROM last_writes WHERE msg_type <> 'delete'"""

# Record boundaries are unspecified, so this returns every column of the relayed table except the offset.
RELAYED_WIDGETS = f"""WITH {_LAST_WRITES},
numbers AS (SELECT commit_no, row_number() OVER (ORDER BY commit_no) - 1 AS tx_no FROM published GROUP BY commit_no)
SELECT *, NULL::BIGINT AS tx_no FROM widgets ANTI JOIN last_writes USING (id)
UNION ALL
SELECT id, name, qty, price, created, tags, data, active, note, tx_no
FROM last_writes JOIN numbers USING (commit_no) WHERE msg_type <> 'delete'"""
