"""Logistic regression on log-transformed non-negative inputs, persisted to a directory."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledger_risk.sources.filesystem import replacing
from ledger_risk.sources.scratch import checkpoint


def _assemble_features(inputs: Sequence[str]) -> Column:
    # Clamp totals that overflowed to infinity to the largest finite double.
    log_exprs = [
        f"log1p(least(greatest({expr}, 0), {sys.float_info.max}D))" for expr in inputs
    ]
    return array_to_vector(F.expr(f"array({', '.join(log_exprs)})")).alias("features")


@dataclass(frozen=True)
class Classifier:
    """A binary classifier defined by its input features and label column.

    Attributes:
        inputs: SQL feature expressions; nulls and negative values are treated as 0.
        label: The boolean column to predict.
        penalty: The L2 regularisation strength.
    """

    inputs: Sequence[str]
    label: str
    penalty: float = 0.02

    def train(self, examples: DataFrame, model_dir: str) -> None:
        """Fit the model and save it, overwriting any existing model."""
        observed = examples.select(
            _assemble_features(self.inputs), col(self.label).cast("double"), lit(1.0)
        )
        # One low-weight synthetic row per class keeps the model defined if any class is missing.
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            _assemble_features(["0"] * len(self.inputs)),
            col("id").cast("double"),
            lit(0.01),
        )
        training_df = checkpoint(
            observed.union(prior).toDF("features", "label", "weight")
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=self.penalty, family="binomial"
        )
        with replacing(examples.sparkSession, model_dir) as output_path:
            estimator.fit(training_df).save(output_path)

    def predict(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Load the saved model and add the positive-class `probability` to each row."""
        model = LogisticRegressionModel.load(model_dir)
        predictions = model.transform(df.select("*", _assemble_features(self.inputs)))
        probability = vector_to_array(col("probability"))[1]
        return predictions.select(*df.columns, probability.alias("probability"))
