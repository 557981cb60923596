WITH parsed AS MATERIALIZED (
    SELECT line_id, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS doc
    FROM feed_lines
), fields AS MATERIALIZED (
    SELECT line_id, name, json_type(doc, name) AS type, json_extract_string(doc, name) AS text,
           CASE WHEN type IS NULL OR type = 'NULL' THEN true
                WHEN name = 'content' THEN type = 'VARCHAR'
                WHEN name = 'ts' THEN try_cast(text AS TIMESTAMP) >= TIMESTAMP '0001-01-01'
                    AND regexp_full_match(
                        text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                ELSE type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
           END IS TRUE AS valid
    FROM parsed, unnest(['interaction_id', 'post_id', 'user_id', 'ts', 'content']) AS names(name)
), records AS (
    SELECT line_id, bool_and(valid) AS valid, map(list(name), list(text)) AS field
    FROM fields GROUP BY line_id
), judged AS MATERIALIZED (
    SELECT line_id, field, json_extract_string(doc, 'type') AS record_type,
           CASE WHEN json_type(doc) != 'OBJECT' THEN 'malformed'
                WHEN (record_type IN ('post', 'like', 'comment')) IS NOT TRUE THEN 'unknown_type'
                WHEN NOT valid OR field['post_id'] IS NULL OR field['ts'] IS NULL
                    OR (record_type != 'post' AND field['interaction_id'] IS NULL) THEN 'bad_field'
                ELSE 'ok' END AS status
    FROM parsed JOIN records USING (line_id)
)
SELECT line_id, status, record_type,
       try_cast(field['interaction_id'] AS BIGINT) AS interaction_id,
       try_cast(field['post_id'] AS BIGINT) AS post_id,
       try_cast(field['user_id'] AS BIGINT) AS user_id,
       try_cast(field['ts'] AS TIMESTAMP) AS ts,
       field['content'] AS content
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status != 'ok'
