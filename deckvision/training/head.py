"""Transfer learning with one forward pass: fit only the classification head on stored features."""

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

log = logging.getLogger(__name__)

REG_PARAM = 1e-3

# Each iteration is a pass over the features. The solver stops early once the loss converges.
MAX_ITERATIONS, TOLERANCE = 200, 1e-4


def _features_to_vectors(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(col("features")))


def fit_head(
    features_df: DataFrame, num_classes: int, max_iterations: int = MAX_ITERATIONS
) -> LogisticRegressionModel:
    """Fit the classification head with MLlib's multinomial logistic regression.

    This is equivalent to training a dense layer with cross-entropy loss. Logs a warning if the
    solver reaches ``max_iterations`` before converging.
    """
    if features_df.isEmpty():
        raise ValueError("there are no usable train samples to fit a layer to")
    # Declare the class count so that classes missing from the samples still get an output.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    estimator = LogisticRegression(
        family="multinomial", regParam=REG_PARAM, maxIter=max_iterations, tol=TOLERANCE
    )
    head = estimator.fit(_features_to_vectors(features_df).select(label, "features"))
    if head.summary.totalIterations >= max_iterations:
        log.warning("the last layer has not converged in %d iterations", max_iterations)
    return head


def predict_with_head(
    features_df: DataFrame, head: LogisticRegressionModel
) -> DataFrame:
    """Replace the ``features`` column with the predicted class, ``pred``."""
    passthrough_cols = [name for name in features_df.columns if name != "features"]
    predictions_df = head.transform(_features_to_vectors(features_df))
    return predictions_df.select(
        *passthrough_cols, col("prediction").cast("int").alias("pred")
    )


def head_to_tensors(head: LogisticRegressionModel, layer: str) -> dict[str, np.ndarray]:
    """Return the fitted coefficients as the weight and bias tensors of the named dense layer."""
    return {
        f"{layer}.weight": head.coefficientMatrix.toArray(),
        f"{layer}.bias": head.interceptVector.toArray(),
    }
