-- Each polled post's latest reading, with null for an unknown counter.
SELECT post_id, reading_id, read_at,
       if(likes >= 0, likes, NULL) AS likes,
       if(comments >= 0, comments, NULL) AS comments
FROM counter_readings
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY read_at DESC, reading_id DESC) = 1
