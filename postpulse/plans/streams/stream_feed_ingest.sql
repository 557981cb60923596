SELECT coalesce(record_type, status) AS outcome,
       count(*) AS n_lines,
       count(DISTINCT (if(status = 'ok', NULL, line_id),
                       interaction_id, post_id, user_id, ts, content)) AS n_stored,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ($ingest_feed_lines)
GROUP BY outcome
