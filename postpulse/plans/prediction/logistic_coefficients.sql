-- Newton's method for each model of the enclosing statement's
-- design(model, x1, x2, x3, label, weight, penalty, role), on its rows of role 'train'.
-- Centring takes out the intercept, and Cramer's rule solves for the three slopes. A constant
-- feature is held at 0.
WITH RECURSIVE train AS MATERIALIZED (SELECT * FROM design WHERE role = 'train'),
newton(model, step, b0, b1, b2, b3, ridge1, ridge2, ridge3) AS (
    SELECT model, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE,
           if(min(x1) = max(x1), 1, sum(penalty) * var_samp(x1)),
           if(min(x2) = max(x2), 1, sum(penalty) * var_samp(x2)),
           if(min(x3) = max(x3), 1, sum(penalty) * var_samp(x3))
    FROM train GROUP BY model
    UNION ALL
    SELECT model, step + 1, b0 + g / w - m1 * d1 - m2 * d2 - m3 * d3, b1 + d1, b2 + d2, b3 + d3,
           ridge1, ridge2, ridge3
    FROM (
        SELECT *,
               h22 * h33 - h23 * h23 AS c11, h13 * h23 - h12 * h33 AS c12,
               h12 * h23 - h13 * h22 AS c13, h11 * h33 - h13 * h13 AS c22,
               h12 * h13 - h11 * h23 AS c23, h11 * h22 - h12 * h12 AS c33,
               h11 * c11 + h12 * c12 + h13 * c13 AS determinant,
               (c11 * g1 + c12 * g2 + c13 * g3) / determinant AS d1,
               (c12 * g1 + c22 * g2 + c23 * g3) / determinant AS d2,
               (c13 * g1 + c23 * g2 + c33 * g3) / determinant AS d3
        FROM (
            SELECT model, step, b0, b1, b2, b3, ridge1, ridge2, ridge3,
                   sum(v) AS w, sum(e) AS g,
                   sum(v * x1) / w AS m1, sum(v * x2) / w AS m2, sum(v * x3) / w AS m3,
                   sum(e * x1) - g * m1 - ridge1 * b1 AS g1,
                   sum(e * x2) - g * m2 - ridge2 * b2 AS g2,
                   sum(e * x3) - g * m3 - ridge3 * b3 AS g3,
                   sum(v * x1 * x1) - w * m1 * m1 + ridge1 AS h11,
                   sum(v * x2 * x2) - w * m2 * m2 + ridge2 AS h22,
                   sum(v * x3 * x3) - w * m3 * m3 + ridge3 AS h33,
                   sum(v * x1 * x2) - w * m1 * m2 AS h12,
                   sum(v * x1 * x3) - w * m1 * m3 AS h13,
                   sum(v * x2 * x3) - w * m2 * m3 AS h23
            FROM (
                SELECT *, 1 / (1 + exp(-(b0 + b1 * x1 + b2 * x2 + b3 * x3))) AS p,
                       weight * p * (1 - p) AS v, weight * (label - p) AS e
                FROM newton JOIN train USING (model)
                WHERE step < 20
            )
            GROUP BY model, step, b0, b1, b2, b3, ridge1, ridge2, ridge3
        )
    )
)
SELECT model, b0, b1, b2, b3 FROM newton WHERE step = 20
