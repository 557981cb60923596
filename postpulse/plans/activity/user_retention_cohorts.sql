WITH active AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS week FROM posts
    UNION
    SELECT user_id, date_trunc('week', ts)::DATE FROM ($reactions)
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, max(max(week)) OVER () AS last_week
    FROM active WHERE user_id IS NOT NULL GROUP BY user_id
), followed AS (
    SELECT user_id, cohort_week, unnest(range((last_week - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM cohorts
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS n_active,
       count(week) / count(*) AS retention
FROM followed f LEFT JOIN active a ON a.user_id = f.user_id AND week = cohort_week + 7 * weeks_since
GROUP BY cohort_week, weeks_since
