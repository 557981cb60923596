-- The enclosing statement's design rows, each scored by its own model.
SELECT *, b0 + b1 * x1 + b2 * x2 + b3 * x3 AS logit,
       1 / (1 + exp(-logit)) AS probability,
       (probability > 0.5)::INT AS prediction,
       if(logit > 40, logit, ln(1 + exp(logit))) - label * logit AS loss
FROM design JOIN ($logistic_coefficients) USING (model)
