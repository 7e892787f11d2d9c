"""Logistic regression on categorical and numeric features, shared by all binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions.numbers import sum_or_zero
from lousa.session import checkpoint


def categorical_features(*expressions: str) -> Column:
    """Encode SQL expressions as an array of categorical features, with null as its own category."""
    encoded = (
        f"concat('{i}=', nvl(string({expr}), ''))" for i, expr in enumerate(expressions)
    )
    return F.expr(f"array({', '.join(encoded)})")


def aggregate_examples(
    examples: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Group examples that match after rounding to one decimal, with their count as ``weight``.

    Every example still contributes, but training iterates over a table of bounded size.
    """
    rounded = (F.round(name, 1).alias(name) for name in numeric_columns)
    return examples.groupBy("label", "traits", *rounded).agg(
        F.count("*").alias("weight")
    )


def predict_probability(
    examples: DataFrame,
    inference_df: DataFrame,
    numeric_columns: Sequence[str],
    n_slots: int = 1024,
    max_iterations: int = 20,
) -> DataFrame:
    """Train on weighted ``examples`` and add the predicted ``probability`` to ``inference_df``.

    The target is the boolean ``label``. Both inputs need ``traits``, an array of categorical
    features hashed into ``n_slots`` buckets, and non-null ``numeric_columns`` of roughly unit
    scale. The model has a fixed size, and each iteration is one aggregation over all examples. If
    either class is missing from the examples, every row gets the Laplace-smoothed positive rate.
    """
    vectorize = PipelineModel(
        [
            HashingTF(
                numFeatures=n_slots, binary=True, inputCol="traits", outputCol="slots"
            ),
            VectorAssembler(
                inputCols=["slots", *numeric_columns], outputCol="features"
            ),
        ]
    ).transform
    training_df = checkpoint(
        vectorize(examples).selectExpr("features", "double(label) AS label", "weight")
    )
    n_examples, n_positive = training_df.agg(
        sum_or_zero("weight"), sum_or_zero(F.expr("IF(label = 1, weight, 0)"))
    ).first()
    if n_positive in (0, n_examples):
        return inference_df.withColumn(
            "probability", F.lit((n_positive + 1) / (n_examples + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        maxIter=max_iterations,
        regParam=1 / n_examples,
        standardization=False,
        tol=1e-4,
    )
    scored = estimator.fit(training_df).transform(vectorize(inference_df))
    return scored.select(
        *inference_df.columns, vector_to_array("probability")[1].alias("probability")
    )
