WITH lines AS MATERIALIZED ($feed_additions),
days AS MATERIALIZED (
    SELECT feed_day, count(*) AS n_lines, count(*) FILTER (status != 'ok') AS n_rejected,
           count(*) FILTER (adds_post) AS n_new_posts,
           count(*) FILTER (adds_reaction) AS n_new_interactions
    FROM lines GROUP BY feed_day
), held AS MATERIALIZED (
    SELECT feed_day, p.* FROM days JOIN ($grown_posts) p ON since <= feed_day
), got AS MATERIALIZED (
    SELECT feed_day, post_id, kind, ts, user_id, held.since IS NULL AS waits
    FROM days JOIN ($grown_reactions) r ON r.since <= feed_day LEFT JOIN held USING (feed_day, post_id)
), pairs AS (
    SELECT feed_day AS grp, count(*) FILTER (kind = 'like') AS likes,
           count(*) FILTER (kind = 'comment') AS comments
    FROM held LEFT JOIN got USING (feed_day, post_id) GROUP BY feed_day, post_id
), features AS (
    SELECT p.feed_day, p.post_id, coalesce(length(content), 0) AS x1, count(r.ts) AS x2
    FROM held p
    LEFT JOIN got r ON r.feed_day = p.feed_day AND r.user_id = p.user_id AND r.ts < p.created_at
    WHERE p.since = p.feed_day GROUP BY ALL
), popular AS MATERIALIZED (
    FROM features, (SELECT DISTINCT b0, b1, b2 FROM ($scored_examples))
    WHERE b0 + b1 * x1 + b2 * x2 > 0
)
SELECT d.*, (SELECT count(*) FROM got WHERE waits AND feed_day = d.feed_day) AS n_waiting,
       s.* EXCLUDE (grp),
       (SELECT count(*) FROM popular WHERE feed_day = d.feed_day) AS n_predicted_popular
FROM days d JOIN ($pair_statistics) s ON grp = feed_day
