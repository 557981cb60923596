SELECT n, estimate AS r, t_stat, dof, p_value
FROM ($likes_comments_relationship_report)
WHERE test = 'correlation'
