"""Logistic regression from earlier cases to later ones."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, count, count_if, exp, lit, zip_with

from fillflow.models.convergence import require_convergence
from fillflow.sources.scratch import materialize

MOST_STEPS = 500

_TOLERANCE = 1e-7


def _fit(
    training: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    penalty: float,
) -> PipelineModel:
    """Fit with one weight per value of each category. A value first seen later has no weight."""
    codes = [f"{name}_code" for name in categories]
    indicators = [f"{name}_indicator" for name in categories]
    encoding = [
        StringIndexer(inputCols=categories, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=indicators),
    ]
    stages = [
        *(encoding if categories else []),
        VectorAssembler(inputCols=[*numbers, *indicators], outputCol="features"),
        LogisticRegression(
            regParam=penalty, standardization=False, tol=_TOLERANCE, maxIter=MOST_STEPS
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    require_convergence(
        "logistic regression", model.stages[-1].summary.totalIterations, MOST_STEPS
    )
    return model


def _with_probability(cases: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the weights as an expression.

    The fitted regression itself cannot always be sent to executors: its training summary holds the
    session, which is no longer serializable once any query in it has been observed.
    """
    *encoding, regression = model.stages
    weights = lit(regression.coefficients.toArray().tolist())
    terms = zip_with(
        vector_to_array(col("features")), weights, lambda x, weight: x * weight
    )
    margin = aggregate(
        terms, lit(regression.intercept), lambda total, term: total + term
    )
    probability = (1 / (1 + exp(-margin))).alias("probability")
    return PipelineModel(encoding).transform(cases).select(*cases.columns, probability)


def fit_and_predict(
    cases: DataFrame,
    is_training: Column,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
    weight_spread: float = 1.0,
) -> DataFrame:
    """Fit on the training cases and return the others with the ``probability`` of ``label``.

    Each weight is expected to lie within about ``weight_spread`` of 0, which keeps rare categories
    from counting for much. Training cases that do not show both outcomes teach nothing but their
    smoothed share.
    """
    cases = materialize(cases)
    positives, total = (
        cases.filter(is_training).agg(count_if(label), count("*")).first()
    )
    if positives in (0, total):
        smoothed_share = (positives + 1) / (total + 2)
        return cases.filter(~is_training).withColumn("probability", lit(smoothed_share))

    training = cases.filter(is_training).withColumn("label", col(label).cast("double"))
    model = _fit(training, numbers, categories, penalty=1 / (total * weight_spread**2))
    return _with_probability(cases.filter(~is_training), model)
