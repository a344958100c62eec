"""Predict class probabilities from numeric features with MLlib."""

from collections.abc import Sequence

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from skyloom.runtime import materialize


def with_probabilities(
    df: DataFrame,
    classifier: ProbabilisticClassifier,
    *,
    keep: Sequence[str],
    features: Sequence[str],
    label: str,
    n_classes: int,
) -> DataFrame:
    """Fit on the `train` split and return the `keep` columns and probability array `chances`.

    `label` is a zero-based class index, and `features` must not be null. If there are no
    training rows, the class probabilities are uniform.
    """
    examples_df = materialize(
        df.selectExpr(
            *keep, f"double({label}) as label", f"array({', '.join(features)}) as x"
        )
    )
    examples_df = examples_df.withColumn("features", array_to_vector(examples_df["x"]))
    train_df = examples_df.where("split = 'train'")
    if train_df.isEmpty():
        return examples_df.selectExpr(
            *keep, f"array_repeat(1d / {n_classes}, {n_classes}) as chances"
        )
    # Declare the class count so the output includes classes absent from the training data.
    train_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
    scored_df = classifier.fit(train_df).transform(examples_df)
    return scored_df.select(*keep, vector_to_array("probability").alias("chances"))
