"""Logistic regression whose result is a plain column expression."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.scratch import checkpoint

# The first day that the models know nothing of, unless they are told another.
CUTOFF = date(2018, 1, 1)


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    outcome: Column,
    merge_equal: bool = True,
) -> Column:
    """Learn the chance of the boolean ``outcome`` from non-null ``features``, and return it as an expression of them.

    Scoring with the expression stays in generated code. Equal examples are trained on once, with a
    weight. If only one outcome occurs there is nothing to learn, and its smoothed rate is returned.
    Where few examples are equal, store them and turn off ``merge_equal``: they are then read where they lie.
    """
    values = [feature.cast("double") for feature in features]
    names = [f"x{index}" for index in range(len(values))]
    rows = examples.select(*values, outcome.cast("double")).toDF(*names, "label")
    rows = (
        rows.groupBy(*names, "label").count()
        if merge_equal
        else rows.withColumn("count", F.lit(1))
    )
    training = rows.select(
        array_to_vector(F.array(*names)).alias("features"), "label", "count"
    )
    training = checkpoint(training) if merge_equal else training
    n_by_label = dict(training.groupBy("label").sum("count").collect())
    if len(n_by_label) < 2:
        return F.lit((n_by_label.get(1.0, 0) + 1) / (sum(n_by_label.values()) + 2))
    # Newton steps reach the optimum in a few passes, so the fit doesn't depend on how the rows are laid
    # out. With weights that add up to 1 they start from even odds, where they are stable.
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="share", regParam=1e-4
    )
    model = regression.fit(
        training.withColumn("share", F.col("count") / sum(n_by_label.values()))
    )
    margin = sum(
        (float(weight) * value for weight, value in zip(model.coefficients, values)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))
