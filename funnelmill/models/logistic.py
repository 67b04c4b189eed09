"""Logistic regression with a fixed prior, shared by the binary classifiers."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from funnelmill.scaling.frames import union_all
from funnelmill.sources.files import Location
from funnelmill.sources.scratch import materialize

# Floating-point summation order across tasks is nondeterministic. Rounding keeps scores reproducible.
_SCORE_DIGITS = 6


def fit(
    examples: DataFrame,
    vectorizer: Transformer,
    model_location: Location,
    prior_strength: float,
    max_steps: int = 2_000,
) -> None:
    """Train a model to predict the boolean ``label`` column from the other columns, and save it to a new directory.

    ``vectorizer`` transforms those columns into ``features``. Each coefficient has a Gaussian prior with variance
    1 / ``prior_strength`` (L2 regularisation), which shrinks the coefficients of rare features and has less effect
    as the data grows. Raises ``ArithmeticError`` if the fit has not converged after ``max_steps`` iterations.
    """
    weighted_examples = examples.groupBy(*examples.columns).agg(
        count("*").cast("double").alias("weight")
    )
    # A half-weight pseudo-example per class keeps the fit well defined on single-class or empty input.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS label", "0.5D AS weight"
    )
    training = materialize(
        union_all([weighted_examples, pseudo_examples])
        .fillna(0)
        .withColumn("label", col("label").cast("double"))
    )
    total_weight = training.agg(F.sum("weight")).first()[0]
    l2_penalty = prior_strength / total_weight
    solver_params = {"maxIter": max_steps, "tol": 1e-5}
    estimator = LogisticRegression(
        weightCol="weight", regParam=l2_penalty, standardization=False, **solver_params
    )
    model = estimator.fit(vectorizer.transform(training))
    if model.summary.totalIterations >= max_steps:
        raise ArithmeticError(f"the fit did not converge in {max_steps} steps")
    model.save(model_location.path)


def score(
    df: DataFrame, vectorizer: Transformer, model_location: Location
) -> DataFrame:
    """Add ``score``, the saved model's predicted probability of the positive class."""
    scored = LogisticRegressionModel.load(model_location.path).transform(
        vectorizer.transform(df)
    )
    return scored.select(
        *df.columns,
        F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS).alias("score"),
    )
