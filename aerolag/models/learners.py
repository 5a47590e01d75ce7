"""Fitted regressors. Each evaluates SQL expressions over encoded columns and appends a prediction column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerolag.functions.sql_text import double_literal

VECTOR_COLUMN = "_vector"
TREE_OUTPUT_COLUMN = "_tree_output"

_TREE_MODELS = {
    model.__name__: model for model in (GBTRegressionModel, RandomForestRegressionModel)
}


def dot_product_sql(coefficients: str, inputs: Sequence[str]) -> str:
    """Return SQL for a linear prediction from a per-row ``coefficients`` array that starts with the intercept."""
    terms = f"zip_with({coefficients}, array({', '.join(['1D', *inputs])}), (weight, input) -> weight * input)"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, because a chain of a thousand additions would overflow the parser's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])}) + ({_balanced_sum_sql(terms[mid:])})"
        if mid > 32
        else " + ".join(terms)
    )


def with_feature_vector(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Append the inputs as a Spark ML vector, using a single zero if there are none, as it cannot be empty.

    The array is projected first because the conversion evaluates its argument twice.
    """
    array_df = df.selectExpr(
        "*", f"array({', '.join(inputs) or '0D'}) AS {VECTOR_COLUMN}"
    )
    return array_df.withColumn(VECTOR_COLUMN, array_to_vector(VECTOR_COLUMN))


@dataclass(frozen=True)
class LinearLearner:
    """A fitted linear model. ``coefficients`` starts with the intercept."""

    inputs: Sequence[str]
    coefficients: Sequence[float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        intercept, *weights = map(double_literal, self.coefficients)
        terms = [
            intercept,
            *(
                f"{weight} * ({value})"
                for weight, value in zip(weights, self.inputs, strict=True)
            ),
        ]
        return df.withColumn(output_col, expr(_balanced_sum_sql(terms)))

    def save(self, path: str) -> dict:
        return {"inputs": self.inputs, "coefficients": self.coefficients}


@dataclass(frozen=True)
class TreeLearner:
    inputs: Sequence[str]
    trees: GBTRegressionModel | RandomForestRegressionModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return (
            self.trees.transform(with_feature_vector(df, self.inputs))
            .withColumnRenamed(TREE_OUTPUT_COLUMN, output_col)
            .drop(VECTOR_COLUMN)
        )

    def save(self, path: str) -> dict:
        self.trees.write().overwrite().save(path)
        return {"inputs": self.inputs, "trees": type(self.trees).__name__}


Learner = LinearLearner | TreeLearner


def load_learner(settings: dict, path: str) -> Learner:
    """Load a learner from the ``settings`` returned by its ``save(path)``."""
    if "trees" in settings:
        return TreeLearner(
            settings["inputs"], _TREE_MODELS[settings["trees"]].load(path)
        )
    return LinearLearner(settings["inputs"], settings["coefficients"])
