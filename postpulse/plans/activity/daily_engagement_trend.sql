WITH happenings AS (
    SELECT ts::DATE AS activity_date, kind, user_id FROM ($received_reactions)
    UNION ALL
    SELECT created_at::DATE, 'post', NULL FROM posts
), calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
        AS activity_date
    FROM happenings
), daily AS (
    SELECT activity_date,
           count(*) FILTER (kind = 'post') AS n_posts,
           count(*) FILTER (kind = 'like') AS likes,
           count(*) FILTER (kind = 'comment') AS comments,
           count(DISTINCT user_id) AS n_actors
    FROM calendar LEFT JOIN happenings USING (activity_date) GROUP BY activity_date
)
SELECT *, avg(likes + comments) OVER (ORDER BY activity_date ROWS 6 PRECEDING) AS engagement_7d_mean
FROM daily
