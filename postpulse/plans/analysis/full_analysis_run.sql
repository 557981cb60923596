WITH summary AS ($engagement_statistics_report),
tests AS ($likes_comments_relationship_report)
SELECT n_posts,
       (SELECT stddev FROM summary WHERE metric = 'likes') AS stddev_likes,
       (SELECT stddev FROM summary WHERE metric = 'comments') AS stddev_comments,
       (SELECT n_cutoff_outliers FROM summary WHERE metric = 'likes') AS n_like_outliers,
       wider, more_concentrated, more_symmetric,
       (SELECT estimate FROM tests WHERE test = 'correlation') AS r,
       (SELECT p_value FROM tests WHERE test = 'paired') AS paired_p_value,
       (SELECT p_value FROM tests WHERE test = 'student') AS student_p_value,
       accuracy, precision, recall
FROM ($compare_distributions), ($popularity_prediction_run)
WHERE period = 'all'
