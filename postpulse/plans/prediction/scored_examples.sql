-- All examples, scored by the popularity model.
WITH design AS MATERIALIZED (
    SELECT *, 0 AS model, content_length AS x1, prior_engagement AS x2, 0 AS x3,
           1 AS weight, 0 AS penalty, split AS role
    FROM ($examples)
)
SELECT * FROM ($scored_design)
