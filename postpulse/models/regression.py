"""Log-log least squares regression that predicts a post's engagement."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError
from postpulse.functions.numeric import sample_variance
from postpulse.operators.examples import FEATURES, is_test, is_train


def engagement_regression(examples: DataFrame) -> DataFrame:
    """Regress ln(1 + engagement) on ln(1 + feature) over the train split and evaluate on the test split.

    Returns one row with both split sizes, the coefficients, and the test `rmse` and `r_squared`.
    The log transform keeps outliers, such as viral or very long posts, from dominating the fit.
    """
    log_examples = examples.select(
        "split", *[F.log1p(c).alias(c) for c in (*FEATURES, "engagement")]
    )
    train = log_examples.filter(is_train())
    if train.isEmpty():
        raise NothingToLearnError("there are no training rows")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train)
    model = LinearRegression(labelCol="engagement", solver="normal").fit(assembled)
    length_coef, history_coef = map(float, model.coefficients)

    target = F.when(is_test(), F.col("engagement"))
    predicted = (
        model.intercept
        + length_coef * F.col("content_length")
        + history_coef * F.col("prior_engagement")
    )
    squared_error = (target - predicted) ** 2
    total_sum_of_squares = sample_variance(target) * (F.count(target) - 1)
    return log_examples.agg(
        F.count_if(is_train()).alias("n_train"),
        F.count(target).alias("n_test"),
        F.lit(model.intercept).alias("intercept"),
        F.lit(length_coef).alias("length_coefficient"),
        F.lit(history_coef).alias("history_coefficient"),
        F.sqrt(F.avg(squared_error)).alias("rmse"),
        (1 - F.try_divide(F.sum(squared_error), total_sum_of_squares)).alias(
            "r_squared"
        ),
    )
