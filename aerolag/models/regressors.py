"""Regressor types, their hyperparameters, and the feature preprocessing steps they can use."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from typing import ClassVar

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from aerolag.models.encoding import FeatureNames
from aerolag.models.learners import TREE_OUTPUT_COLUMN, VECTOR_COLUMN
from aerolag.operators.metrics import LABEL


def _root_terms(names: FeatureNames) -> list[str]:
    """Return square-root terms, which compress long tails (such as multi-hour delays) and need no fitting."""
    return [f"coalesce(sqrt(if({name} > 0, {name}, 0)), 0)" for name in names.numbers]


def _interaction_terms(names: FeatureNames) -> list[str]:
    """Return each effect multiplied by the sum of all effects, to model multiplicative causes of delay."""
    effects_sum = " + ".join(names.effects)
    return [f"{name} * ({effects_sum})" for name in names.effects]


# Every step's terms are a subset of this step's, so they can all share one Gram matrix.
WIDEST_STEP = "crossed"

FEATURE_STEPS: dict[str, Callable[[FeatureNames], list[str]]] = {
    "plain": lambda names: names.all,
    "rooted": lambda names: [*_root_terms(names), *names.effects],
    "curved": lambda names: [*names.all, *_root_terms(names)],
    "crossed": lambda names: [
        *names.all,
        *_root_terms(names),
        *_interaction_terms(names),
    ],
    "numbers": lambda names: list(names.numbers),
    "effects": lambda names: list(names.effects),
}


@dataclass(frozen=True, kw_only=True)
class Regressor:
    """An unfitted regressor configuration. It is hashable, so a search never fits the same one twice."""

    kind: ClassVar[str]
    step: str = "plain"

    def inputs(self, names: FeatureNames) -> tuple[str, ...]:
        return tuple(FEATURE_STEPS[self.step](names))

    def settings(self) -> dict:
        return {"kind": self.kind, **asdict(self)}

    @property
    def params(self) -> str:
        """The settings serialized as a JSON object."""
        return json.dumps(self.settings())

    @property
    def work(self) -> int:
        """Estimated training cost: the number of tree levels grown, which is roughly proportional to fit time."""
        return 0

    def neighbours(self) -> list[Regressor]:
        """Return neighbouring configurations for hyperparameter tuning, the most promising first."""
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class LinearRegressor(Regressor):
    """Ridge regression."""

    kind = "linear"
    step: str = "curved"
    penalty: float = 30.0

    def neighbours(self) -> list[Regressor]:
        return [
            replace(self, penalty=self.penalty * factor)
            for factor in (4, 1 / 4, 16, 1 / 16)
        ]


@dataclass(frozen=True, kw_only=True)
class TreeEnsembleRegressor(Regressor):
    """A tree ensemble trained by Spark ML on all rows and all inputs."""

    trees: int
    depth: int
    min_leaf_rows: int
    seed: int = 0

    @property
    def work(self) -> int:
        return self.trees * self.depth

    def estimator(self) -> GBTRegressor | RandomForestRegressor:
        raise NotImplementedError

    def _shared_params(self) -> dict:
        return {
            "featuresCol": VECTOR_COLUMN,
            "labelCol": LABEL,
            "predictionCol": TREE_OUTPUT_COLUMN,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }


@dataclass(frozen=True, kw_only=True)
class ForestRegressor(TreeEnsembleRegressor):
    """A random forest. Each tree samples a ``row_share`` fraction of the rows, and each split considers all inputs."""

    kind = "forest"
    trees: int = 10
    depth: int = 6
    min_leaf_rows: int = 5
    row_share: float = 0.7

    def estimator(self) -> RandomForestRegressor:
        sampling_params = {
            "subsamplingRate": self.row_share,
            "bootstrap": False,
            "featureSubsetStrategy": "all",
        }
        return RandomForestRegressor(
            numTrees=self.trees, **sampling_params, **self._shared_params()
        )

    def neighbours(self) -> list[Regressor]:
        return [
            replace(self, depth=self.depth + 2),
            replace(self, trees=self.trees * 2),
        ]


@dataclass(frozen=True, kw_only=True)
class BoostedTreesRegressor(TreeEnsembleRegressor):
    """Gradient-boosted trees. ``rate`` is the learning rate, applied to each tree after the first."""

    kind = "boosted"
    trees: int = 8
    depth: int = 3
    min_leaf_rows: int = 20
    rate: float = 0.6

    def estimator(self) -> GBTRegressor:
        # Spark fits trees to the gradient of the squared error, which is twice the residual.
        return GBTRegressor(
            maxIter=self.trees, stepSize=self.rate / 2, **self._shared_params()
        )

    def neighbours(self) -> list[Regressor]:
        return [
            replace(self, depth=self.depth + 1),
            replace(self, trees=self.trees * 2, rate=self.rate * 0.75),
        ]
