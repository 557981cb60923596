SELECT n, estimate AS mean_diff, t_stat, dof, p_value
FROM ($likes_comments_relationship_report)
WHERE test = 'paired'
