"""K-fold cross-validation and out-of-fold prediction for regressors.

Linear models are solved from Gram matrices, computed for all folds in a single pass. Tree ensembles
are trained by Spark ML on the distributed data, with as many concurrent fits as memory allows.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from aerolag.functions.sql_text import double_array
from aerolag.models.learners import Learner, LinearLearner, TreeLearner, dot_product_sql
from aerolag.models.least_squares import collect_grams, mean_squared_error, solve_ridge
from aerolag.models.regressors import LinearRegressor, Regressor, TreeEnsembleRegressor
from aerolag.models.training_set import TrainingSet
from aerolag.models.tree_memory import room_for_trees
from aerolag.operators.metrics import LABEL, PREDICTION
from aerolag.operators.splitting import FOLD
from aerolag.runtime import map_concurrently


@dataclass(frozen=True)
class FoldResult:
    """One fold's fitted model, its MSE on the ``n_rows`` held-out rows, and the elapsed time."""

    learner: Learner
    n_rows: int
    mse: float
    seconds: float


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for a regressor. ``refitted`` is the model trained on all folds, if available."""

    regressor: Regressor
    folds: Sequence[FoldResult]
    refitted: Learner | None = None

    @property
    def mse(self) -> float:
        """The mean squared error of all out-of-fold predictions."""
        n_rows = sum(fold.n_rows for fold in self.folds)
        return (
            sum(fold.mse * fold.n_rows for fold in self.folds) / n_rows
            if n_rows
            else 0.0
        )

    def final_learner(self, data: TrainingSet) -> Learner:
        return self.refitted or fit_all_folds(data, self.regressor)


def cross_validate(
    data: TrainingSet, regressor: Regressor, refit: bool = False
) -> Trial:
    """Fit and evaluate the regressor on each fold. With ``refit``, tree ensembles are also fitted on all folds."""
    if isinstance(regressor, TreeEnsembleRegressor):
        return _cross_validate_trees(data, regressor, refit)
    return _cross_validate_linear(data, regressor)


def fit_all_folds(data: TrainingSet, regressor: Regressor) -> Learner:
    """Fit the final model on all folds, for scoring new data."""
    if isinstance(regressor, TreeEnsembleRegressor):
        with _reserve_fit_memory(data, regressor, data.n_folds):
            return _fit_trees(data, regressor, data.n_folds)
    features = regressor.inputs(data.names)
    grams = collect_grams(data.examples(data.n_folds), FOLD, features)
    if not grams:
        return LinearLearner((), (0.0,))
    return LinearLearner(
        features,
        solve_ridge(
            sum(grams[fold] for fold in sorted(grams)), regressor.penalty
        ).tolist(),
    )


def predict_out_of_fold(data: TrainingSet, trials: Mapping[str, Trial]) -> DataFrame:
    """Return the training rows with one column of out-of-fold predictions for each named trial."""
    if not any(
        isinstance(trial.regressor, TreeEnsembleRegressor) for trial in trials.values()
    ):
        return data.left_out().withColumns(
            {
                name: expr(_out_of_fold_prediction_sql(trial))
                for name, trial in trials.items()
            }
        )

    def predict_fold(fold_index: int) -> DataFrame:
        holdout = data.for_trees().left_out(fold_index)
        for name, trial in trials.items():
            holdout = trial.folds[fold_index].learner.predict(holdout, name)
        return holdout

    return reduce(
        DataFrame.union,
        map_concurrently(data.rows.sparkSession, predict_fold, range(data.n_folds)),
    )


def _out_of_fold_prediction_sql(linear_trial: Trial) -> str:
    """Build a single SQL expression that scores each row with the linear model coefficients for its fold."""
    coefficients_sql = ", ".join(
        double_array(fold.learner.coefficients) for fold in linear_trial.folds
    )
    return dot_product_sql(
        f"array({coefficients_sql})[{FOLD}]", linear_trial.refitted.inputs
    )


def _cross_validate_linear(data: TrainingSet, regressor: LinearRegressor) -> Trial:
    start_time = time.monotonic()
    features = regressor.inputs(data.names)
    grams = (
        data.gram(features, fold_index, left_out=False)
        for fold_index in range(data.n_folds + 1)
    )
    solutions = [solve_ridge(gram, regressor.penalty) for gram in grams]
    *learners, refitted = (
        LinearLearner(features, solution.tolist()) for solution in solutions
    )
    seconds_per_fold = (time.monotonic() - start_time) / data.n_folds
    fold_mses = (
        mean_squared_error(
            data.gram(features, fold_index, left_out=True), solutions[fold_index]
        )
        for fold_index in range(data.n_folds)
    )
    folds = [
        FoldResult(*fold, seconds_per_fold)
        for fold in zip(learners, data.fold_sizes, fold_mses)
    ]
    return Trial(regressor, folds, refitted)


def _cross_validate_trees(
    data: TrainingSet, regressor: TreeEnsembleRegressor, refit: bool
) -> Trial:
    def fit_and_evaluate(fold_index: int) -> FoldResult:
        with _reserve_fit_memory(data, regressor, fold_index):
            start_time = time.monotonic()
            learner, n_holdout_rows, mse = (
                _fit_trees(data, regressor, fold_index),
                data.n_rows - data.n_examples(fold_index),
                0.0,
            )
        if n_holdout_rows:
            predictions = learner.predict(
                data.for_trees().left_out(fold_index), PREDICTION
            )
            mse = predictions.selectExpr(
                f"avg(pow({LABEL} - {PREDICTION}, 2))"
            ).first()[0]
        return FoldResult(learner, n_holdout_rows, mse, time.monotonic() - start_time)

    results = map_concurrently(
        data.rows.sparkSession, fit_and_evaluate, range(data.n_folds + refit)
    )
    return Trial(
        regressor, results[: data.n_folds], results[-1].learner if refit else None
    )


def _reserve_fit_memory(
    data: TrainingSet, regressor: TreeEnsembleRegressor, fold_index: int
) -> AbstractContextManager[None]:
    return room_for_trees(
        data.narrow.sparkSession,
        data.n_examples(fold_index),
        len(regressor.inputs(data.names)),
    )


def _fit_trees(
    data: TrainingSet, regressor: TreeEnsembleRegressor, fold_index: int
) -> Learner:
    """Fit a tree ensemble, falling back to the mean label if there are too few rows for two leaves.

    With so few rows, a tree's sample could be empty, and that tree would predict NaN.
    """
    if data.n_examples(fold_index) < 2 * regressor.min_leaf_rows:
        return LinearLearner(
            (),
            (data.for_trees().examples(fold_index).agg(avg(LABEL)).first()[0] or 0.0,),
        )
    features = regressor.inputs(data.names)
    return TreeLearner(
        features, regressor.estimator().fit(data.vectors(features, fold_index))
    )
