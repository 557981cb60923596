-- The isotonic fit is the slope of the lower convex hull of the running totals of posts and labels.
WITH RECURSIVE scored AS MATERIALIZED ($scored_examples),
totals AS MATERIALIZED (
    SELECT logit, sum(count(*)) OVER (ORDER BY logit)::BIGINT AS n,
           sum(sum(label)) OVER (ORDER BY logit)::BIGINT AS n_popular
    FROM scored WHERE split = 'train' GROUP BY logit
), hull AS (
    SELECT 0::BIGINT AS n, 0::BIGINT AS n_popular, NULL::DOUBLE AS chance
    UNION ALL
    SELECT t.n, t.n_popular, (t.n_popular - h.n_popular) / (t.n - h.n) AS slope
    FROM hull h JOIN totals t ON t.n > h.n
    QUALIFY row_number() OVER (ORDER BY slope, t.n DESC) = 1
), curve AS MATERIALIZED (
    SELECT logit, chance FROM totals t ASOF JOIN hull h ON t.n <= h.n
), corrected AS (
    SELECT post_id, label, probability,
           coalesce(a.chance + (b.chance - a.chance) * (s.logit - a.logit) / (b.logit - a.logit),
                    a.chance, b.chance) AS calibrated_probability
    FROM (FROM scored WHERE split = 'test') s
    ASOF LEFT JOIN curve a ON s.logit >= a.logit
    ASOF LEFT JOIN curve b ON s.logit < b.logit
)
SELECT *, (round(calibrated_probability, 9) > 0.5)::INT AS prediction,
       avg(-ln(greatest(abs(1 - label - probability), 1e-6))) OVER () AS log_loss_before,
       avg(-ln(greatest(abs(1 - label - calibrated_probability), 1e-6))) OVER () AS log_loss_after
FROM corrected
