-- Every decoded line with its day, and whether it adds a post or an interaction to the tables.
WITH dated AS (
    SELECT *, coalesce(nullif(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), ''), 'undated') AS feed_day,
           record_type = 'post' AS is_post, if(is_post, post_id, interaction_id) AS id
    FROM ($ingest_feed_lines) JOIN feed_lines USING (line_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_post, id ORDER BY feed_day, line_id) = 1 AS wins
    FROM dated
)
SELECT *, wins AND is_post AND id NOT IN (SELECT post_id FROM posts) AS adds_post,
       wins AND NOT is_post AND id NOT IN (SELECT interaction_id FROM interactions) AS adds_reaction
FROM ranked
