-- Every post twice: under 'all' and under its month.
SELECT *, unnest(['all', strftime(created_at, '%Y-%m')]) AS period FROM ($post_counts)
